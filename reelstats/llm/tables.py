"""Reading the corpus tables and writing intermediate tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import workspace


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def store(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    Later steps read the files, so a lost executor costs only the tasks that
    were running on it. Files hold at most ``rows_a_file`` rows, if that isn't 0.
    """
    path = workspace.job_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("maxRecordsPerFile", rows_a_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id, divisor: int):
    """crc32 of the id written as text, modulo ``divisor``: a stable split of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor
