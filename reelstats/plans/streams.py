"""Streaming jobs over a folder of tables, with state under the shared folder.

Each job replays its source table as a stream and resumes from its
checkpoint, so running it again after a stop continues where it left off and
running it after completion adds nothing.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources import tables
from reelstats.streaming import jobs
from reelstats.workspace import job_dir, source_key


# Version of the stream definitions. Streaming state is only valid for the
# query that wrote it, so a changed definition starts from a fresh folder.
STATE_VERSION = "v5"


def _dirs(spark: SparkSession, name: str, data_dir: str):
    base = job_dir(spark, "streams", f"{name}-{STATE_VERSION}", source_key(data_dir))
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def feed_events_table(spark: SparkSession, data_dir: str) -> str:
    """Run the feed de-duplication stream and return the clean event table's path."""
    sink, checkpoint = _dirs(spark, "feed_events", data_dir)
    jobs.stream_feed_dedup(spark, tables.table_path(data_dir, "rating_feed"), sink, checkpoint)
    return sink


def stream_liked_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "liked_ratings", data_dir)
    return jobs.stream_liked_enrichment(spark, tables.table_path(data_dir, "ratings"), sink, checkpoint)


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(feed_events_table(spark, data_dir))


def stream_late_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "late_events", data_dir)
    return jobs.stream_late_event_quarantine(spark, tables.table_path(data_dir, "rating_feed"), sink, checkpoint)


def stream_movie_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _dirs(spark, "movie_running_stats", data_dir)
    return jobs.stream_movie_running_stats(spark, tables.table_path(data_dir, "ratings"), out, checkpoint)


def stream_running_rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _dirs(spark, "running_rating_frequency", data_dir)
    return jobs.stream_running_rating_frequency(spark, tables.table_path(data_dir, "ratings"), out, checkpoint)


def stream_genre_running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _dirs(spark, "genre_running_avg", data_dir)
    return jobs.stream_genre_running_avg(
        spark, tables.table_path(data_dir, "ratings"), tables.scan_movies(spark, data_dir), out, checkpoint
    )


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = feed_events_table(spark, data_dir)
    out, checkpoint = _dirs(spark, "hourly_event_counts", data_dir)
    return jobs.stream_hourly_event_counts(spark, events, out, checkpoint)


def stream_daily_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    events = feed_events_table(spark, data_dir)
    out, checkpoint = _dirs(spark, "daily_top_movies", data_dir)
    return jobs.stream_daily_top_movies(spark, events, out, checkpoint)


def stream_rating_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _dirs(spark, "current_ratings", data_dir)
    return jobs.stream_rating_feed_upsert(
        spark, tables.scan_ratings(spark, data_dir), tables.table_path(data_dir, "rating_feed"), target, checkpoint
    )


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _dirs(spark, "dump_ingest", data_dir)
    return jobs.stream_dump_ingest(spark, tables.table_path(data_dir, "rating_dump"), out, checkpoint)
