"""Typed scans of the stored Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``. Scans cast every column to
the declared type with ANSI casts, so a value that does not fit fails the read
instead of silently becoming NULL; all other rows pass through unchanged.
Projection and filters applied later are pushed into the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def cast_strict(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns, casting each one and failing on inexact values."""
    cols = []
    for field in schema.fields:
        src = F.col(field.name)
        if df.schema[field.name].dataType == field.dataType:
            cols.append(src)
            continue
        cast = src.try_cast(field.dataType)
        inexact = cast.isNull()
        if isinstance(df.schema[field.name].dataType, T.NumericType):
            inexact = inexact | (cast.cast(df.schema[field.name].dataType) != src)
        checked = F.when(
            src.isNotNull() & inexact,
            F.raise_error(F.lit(f"value of {field.name} cannot be cast to {field.dataType.simpleString()}")),
        ).otherwise(cast)
        cols.append(checked.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and cast it to ``schema``."""
    return cast_strict(spark.read.parquet(path), schema)


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalogue as (movie_id BIGINT, title STRING, genre STRING)."""
    return scan_table(spark, table_path(data_dir, "movies"), schemas.MOVIES)


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings as (user_id BIGINT, movie_id BIGINT, rating INT, rating_timestamp BIGINT)."""
    return scan_table(spark, table_path(data_dir, "ratings"), schemas.RATINGS)


def scan_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "rating_feed"), schemas.RATING_FEED)


def scan_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "movie_updates"), schemas.MOVIE_UPDATES)


def scan_rating_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "rating_dump"), schemas.RATING_DUMP)
