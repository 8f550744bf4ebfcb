"""Streaming jobs: results after the whole input equal the batch results, across restarts.

Each source table is cut into three files in row order. The first run sees
only the first file; the other files then land and the job is restarted from
its checkpoint. A second restart with the first file delivered again must
change nothing.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstats.operators import genres, profile
from reelstats.sources import dump, tables
from reelstats.streaming import jobs
from tests.helpers import rows_of


def _split(src: str, folder: str, parts: int = 3) -> list:
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder)
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.fixture()
def work():
    d = tempfile.mkdtemp(prefix="stream-test-")
    yield d
    shutil.rmtree(d)


def _staged(data_dir, work, name, parts=3):
    """A source folder holding only the first part of ``name``; returns (folder, add_rest, redeliver)."""
    os.makedirs(work, exist_ok=True)
    staging = os.path.join(work, "staging")
    paths = _split(tables.table_path(data_dir, name), staging, parts)
    source = os.path.join(work, "source")
    os.makedirs(source)
    shutil.copy(paths[0], source)

    def add_rest():
        for p in paths[1:]:
            shutil.copy(p, source)

    def redeliver():
        shutil.copy(paths[0], os.path.join(source, "part-999-again.parquet"))

    return source, add_rest, redeliver


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _three_runs(run, add_rest, redeliver=None):
    run()
    add_rest()
    out = run()
    if redeliver is not None:
        redeliver()
        out = run()
    return out


def test_liked_enrichment(spark, data_dir, work):
    source, add_rest, _ = _staged(data_dir, work, "ratings")
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    got = _three_runs(lambda: jobs.stream_liked_enrichment(spark, source, sink, ck), add_rest)
    from reelstats.operators.enrich import with_liked

    assert rows_of(got) == rows_of(with_liked(tables.scan_ratings(spark, data_dir)))


def test_feed_dedup_and_quarantine(spark, data_dir, work):
    source, add_rest, redeliver = _staged(data_dir, work, "rating_feed")
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    got = _three_runs(lambda: jobs.stream_feed_dedup(spark, source, sink, ck), add_rest, redeliver)
    feed = tables.scan_rating_feed(spark, data_dir)
    assert rows_of(got) == rows_of(feed.dropDuplicates(["event_id"]))
    qsink, qck = os.path.join(work, "q"), os.path.join(work, "qck")
    late = jobs.stream_late_event_quarantine(spark, source, qsink, qck)
    expected = (
        feed.dropDuplicates(["event_id"])
        .where(
            F.col("rating_timestamp").isNull()
            | (F.unix_micros("received_at") > (F.col("rating_timestamp") + 86400) * 1000000)
        )
        .withColumn("lateness_seconds", jobs.lateness_seconds())
    )
    assert rows_of(late) == rows_of(expected)


def test_running_aggregates(spark, data_dir, work):
    source, add_rest, _ = _staged(data_dir, work, "ratings")
    movies = tables.scan_movies(spark, data_dir)
    ratings = tables.scan_ratings(spark, data_dir)

    def run():
        return (
            jobs.stream_movie_running_stats(spark, source, os.path.join(work, "m"), os.path.join(work, "mck")),
            jobs.stream_running_rating_frequency(spark, source, os.path.join(work, "f"), os.path.join(work, "fck")),
            jobs.stream_genre_running_avg(spark, source, movies, os.path.join(work, "g"), os.path.join(work, "gck")),
        )

    stats, freq, genre = _three_runs(run, add_rest)
    want_stats = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.avg("rating").alias("avg_rating"))
    )
    assert rows_of(stats) == rows_of(want_stats)
    assert rows_of(freq) == rows_of(profile.rating_frequency(ratings).where(F.col("n") > 0))
    assert rows_of(genre) == rows_of(genres.genre_avg_rating(movies, ratings))


def test_dump_ingest_matches_batch(spark, data_dir, work):
    source, add_rest, redeliver = _staged(data_dir, work, "rating_dump")
    out, ck = os.path.join(work, "o"), os.path.join(work, "ck")
    got = _three_runs(lambda: jobs.stream_dump_ingest(spark, source, out, ck), add_rest, redeliver)
    parsed = dump.parse_rating_dump(tables.scan_rating_dump(spark, data_dir))
    assert rows_of(got) == rows_of(dump.typed_rows(parsed))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).select(*dump.QUARANTINE_COLUMNS)
    assert rows_of(quarantine) == rows_of(dump.quarantined_rows(parsed))


def test_hourly_counts_and_daily_top(spark, data_dir, work):
    source, add_rest, redeliver = _staged(data_dir, work, "rating_feed")
    events, eck = os.path.join(work, "events"), os.path.join(work, "eck")

    def run():
        jobs.stream_feed_dedup(spark, source, events, eck)
        return (
            jobs.stream_hourly_event_counts(spark, events, os.path.join(work, "h"), os.path.join(work, "hck")),
            jobs.stream_daily_top_movies(spark, events, os.path.join(work, "d"), os.path.join(work, "dck")),
        )

    hourly, daily = _three_runs(run, add_rest, redeliver)
    feed = tables.scan_rating_feed(spark, data_dir).dropDuplicates(["event_id"])
    on_time = feed.where(
        F.col("rating_timestamp").isNotNull()
        & (F.unix_micros("received_at") <= (F.col("rating_timestamp") + 86400) * 1000000)
    )
    hour = F.timestamp_seconds(F.col("rating_timestamp") - F.pmod("rating_timestamp", F.lit(3600)))
    want_hourly = (
        on_time.where(F.col("op").isin("upsert", "delete"))
        .groupBy(hour.alias("window_start"))
        .agg(
            F.count(F.when(F.col("op") == "upsert", 1)).alias("n_upserts"),
            F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    assert rows_of(hourly) == rows_of(want_hourly)
    counts = (
        on_time.where((F.col("op") == "upsert") & F.col("rating").isNotNull())
        .groupBy(F.to_date(F.timestamp_seconds("rating_timestamp")).alias("day"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    from pyspark.sql import Window

    w = Window.partitionBy("day").orderBy(F.col("n_events").desc(), "movie_id")
    want_daily = (
        counts.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
        .where(F.col("rank") < 3)
        .select("day", "rank", "movie_id", "n_events")
    )
    assert rows_of(daily) == rows_of(want_daily)
    published = spark.read.parquet(os.path.join(work, "d", "published")).drop("batch_id")
    assert published.groupBy("day", "rank").count().where("count > 1").count() == 0
    if data_dir.endswith("sf0.001"):
        # This feed arrives in receipt order, so a published day is final.
        days = published.select("day").distinct()
        assert published.count() > 0
        assert rows_of(published) == rows_of(want_daily.join(days, "day", "left_semi"))
        final = spark.read.parquet(os.path.join(work, "h", "published")).drop("batch_id")
        assert 0 < final.count() == final.select("window_start").distinct().count()
        assert rows_of(final) == rows_of(want_hourly.join(final, "window_start", "left_semi"))
