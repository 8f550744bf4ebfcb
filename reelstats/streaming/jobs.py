"""Structured Streaming jobs over the ratings, the rating feed and the raw exports.

Every job reads its source with the file stream source (files are taken in
name order, rows in file order), keeps its progress and operator state in a
checkpoint folder, and writes idempotently, so a stop at any point followed
by a restart neither loses nor repeats input:

* append-only outputs use the Parquet file sink, whose commit log makes each
  micro-batch land exactly once;
* running aggregates use update or complete output and ``foreachBatch``,
  writing each batch into a folder named by its batch id, so a replayed
  batch overwrites its own earlier attempt.

The rating feed passes through a de-duplicated event table first; the hourly
counts and the daily ranking read that table as their own stream.
"""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions import genre_tokens, liked, ratio_half_up, utc_date
from reelstats.operators import changes
from reelstats.operators.topk import top_k_per_group
from reelstats.schemas import RATING_COLUMNS
from reelstats.sources import dump as dump_parser
from reelstats.workspace import exists, is_dir, list_names

LATE_AFTER_SECONDS = 86400

STREAM_MOVIE_RUNNING_STATS_SQL = """SELECT movie_id, count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated,
  avg(rating)::DOUBLE AS avg_rating FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""

STREAM_LATE_EVENT_QUARANTINE_SQL = """SELECT event_id, user_id, movie_id, rating, rating_timestamp, op, received_at,
  fdiv(epoch_us(received_at) - rating_timestamp * 1000000, 1000000)::BIGINT AS lateness_seconds
FROM (SELECT DISTINCT ON (event_id) * FROM rating_feed)
WHERE rating_timestamp IS NULL OR epoch_us(received_at) > (rating_timestamp + 86400) * 1000000"""

_ON_TIME_FEED = """(SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM rating_feed)
  WHERE rating_timestamp IS NOT NULL AND epoch_us(received_at) <= (rating_timestamp + 86400) * 1000000)"""

STREAM_HOURLY_EVENT_COUNTS_SQL = f"""SELECT make_timestamp((rating_timestamp - ((rating_timestamp % 3600) + 3600) % 3600) * 1000000)
    AS window_start,
  count(*) FILTER (WHERE op = 'upsert')::BIGINT AS n_upserts,
  count(*) FILTER (WHERE op = 'delete')::BIGINT AS n_deletes,
  count(DISTINCT user_id)::BIGINT AS n_users
FROM {_ON_TIME_FEED} WHERE op IN ('upsert', 'delete') GROUP BY 1"""

STREAM_DAILY_TOP_MOVIES_SQL = f"""WITH c AS (
  SELECT make_timestamp(rating_timestamp * 1000000)::DATE AS day, movie_id, count(*) AS n_events
  FROM {_ON_TIME_FEED} WHERE op = 'upsert' AND rating IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_events DESC, movie_id) - 1 AS rank FROM c)
SELECT day, rank::INT AS rank, movie_id, n_events::BIGINT AS n_events FROM r WHERE rank < 3"""
FEED_COLUMNS = [f.name for f in schemas.RATING_FEED.fields]


# Files read by one micro-batch, at most: about 128 GB of full-sized files.
FILES_PER_BATCH = 1000


def stream_source(spark: SparkSession, path: str, schema, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame over a Parquet folder, or over a single Parquet file.

    A single file is addressed through a glob that matches only that file,
    because the file stream source lists folders.
    """
    if not is_dir(spark, path):
        head, tail = path.rstrip("/").rsplit("/", 1)
        path = head + "/" + tail[:-1] + "[" + tail[-1] + "]"
    return (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(path)
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_dir(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


# Every this many micro-batches, per-batch outputs are folded into one
# compacted table, so reads touch one table plus the batches since.
COMPACT_EVERY = 20


def _committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, os.path.join(path, "_SUCCESS"))


def _has_batches(spark: SparkSession, folder: str) -> bool:
    return any(n.startswith("batch_id=") for n in list_names(spark, folder))


def _latest_compaction(spark: SparkSession, root: str, upto: int | None):
    folder = os.path.join(root, "compacted")
    marks = []
    for name in list_names(spark, folder):
        if name.startswith("upto=") and _committed(spark, os.path.join(folder, name)):
            n = int(name[len("upto="):])
            if upto is None or n <= upto:
                marks.append(n)
    return max(marks) if marks else None


def write_part(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch's rows; a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(_batch_dir(os.path.join(root, "parts"), batch_id))


def read_latest(spark: SparkSession, root: str, keys: list, upto: int | None = None):
    """Newest row per key over the latest compaction and the batches after it.

    Returns None when nothing has been written yet.
    """
    mark = _latest_compaction(spark, root, upto)
    pieces = []
    if mark is not None:
        compacted = spark.read.parquet(os.path.join(root, "compacted", f"upto={mark}"))
        pieces.append(compacted.withColumn("batch_id", F.lit(mark)))
    parts_dir = os.path.join(root, "parts")
    if _has_batches(spark, parts_dir):
        parts = spark.read.parquet(parts_dir)
        if mark is not None:
            parts = parts.where(F.col("batch_id") > mark)
        if upto is not None:
            parts = parts.where(F.col("batch_id") <= upto)
        pieces.append(parts)
    if not pieces:
        return None
    rows = pieces[0]
    for p in pieces[1:]:
        rows = rows.unionByName(p)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch_id")


def maybe_compact(spark: SparkSession, root: str, keys: list, batch_id: int) -> None:
    """Fold everything up to ``batch_id`` into a compacted table every COMPACT_EVERY batches."""
    if batch_id % COMPACT_EVERY != COMPACT_EVERY - 1:
        return
    latest = read_latest(spark, root, keys, upto=batch_id)
    if latest is not None:
        latest.write.mode("overwrite").parquet(os.path.join(root, "compacted", f"upto={batch_id}"))


# --- append-only outputs -------------------------------------------------------


def stream_liked_enrichment(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append every arriving ratings row with ``liked`` to the Parquet table at ``sink``."""
    rows = stream_source(spark, source, schemas.RATINGS).select(*RATING_COLUMNS)
    enriched = rows.withColumn("liked", liked(F.col("rating")))
    _run(enriched.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


def deduplicated_feed(feed: DataFrame, delay: str | None = None) -> DataFrame:
    """The feed with redelivered events removed, keyed on event_id.

    Without ``delay`` the state remembers every event id seen, which is exact
    whatever the arrival order. For feeds known to deliver copies within a
    bounded time of each other, ``delay`` (e.g. "1 hour") lets Spark expire
    ids older than the watermark on received_at and keeps the state bounded.
    """
    if delay is None:
        return feed.dropDuplicates(["event_id"])
    return feed.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["event_id"])


def stream_feed_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append each new event id of the feed once to the Parquet table at ``sink``."""
    feed = stream_source(spark, source, schemas.RATING_FEED)
    clean = deduplicated_feed(feed).select(*FEED_COLUMNS)
    _run(clean.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


def _late(feed: DataFrame):
    received_us = F.unix_micros(F.col("received_at"))
    return received_us > (F.col("rating_timestamp") + LATE_AFTER_SECONDS) * 1_000_000


def lateness_seconds():
    received_us = F.unix_micros(F.col("received_at"))
    return F.floor((received_us - F.col("rating_timestamp") * 1_000_000) / 1_000_000).cast("long")


def stream_late_event_quarantine(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append events without an event time, or received over a day late, to ``sink``."""
    feed = deduplicated_feed(stream_source(spark, source, schemas.RATING_FEED))
    late = feed.where(F.col("rating_timestamp").isNull() | _late(feed)).select(
        *FEED_COLUMNS, lateness_seconds().alias("lateness_seconds")
    )
    _run(late.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


# --- running aggregates ----------------------------------------------------------


def stream_movie_running_stats(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Per movie: running rows, rated rows and mean rating, updated per micro-batch."""
    rows = stream_source(spark, source, schemas.RATINGS).where(F.col("movie_id").isNotNull())
    stats = rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").cast("long").alias("s"),
    )
    root = os.path.join(out_dir, "stats")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, root, batch_id)
        maybe_compact(spark, root, ["movie_id"], batch_id)

    _run(stats.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    latest = read_latest(spark, root, ["movie_id"])
    if latest is None:
        return spark.createDataFrame([], "movie_id bigint, n_rows bigint, n_rated bigint, avg_rating double")
    return latest.select(
        "movie_id", "n_rows", "n_rated", F.try_divide(F.col("s"), F.col("n_rated")).cast("double").alias("avg_rating")
    )


def stream_running_rating_frequency(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Counts and percentages per present rating value, republished each micro-batch."""
    rows = stream_source(spark, source, schemas.RATINGS).where(F.col("rating").isNotNull())
    counts = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    table = os.path.join(out_dir, "frequency")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete output: ``batch`` is the whole table, one row per rating value.
        total = batch.agg(F.sum("n")).scalar()
        out = batch.select("rating", "n", ratio_half_up(F.col("n") * 100, total).alias("pct"))
        out.write.mode("overwrite").parquet(table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(table)


def stream_genre_running_avg(
    spark: SparkSession, source: str, movies: DataFrame, out_dir: str, checkpoint: str
) -> DataFrame:
    """Per genre token: running occurrences and mean, joining each movie's ratings to the catalogue.

    The state holds one sum and count per movie. Only these meet the catalogue,
    when a micro-batch publishes, so a popular movie costs no more than others.
    """
    rows = stream_source(spark, source, schemas.RATINGS).where(
        F.col("rating").isNotNull() & F.col("movie_id").isNotNull()
    )
    sums = rows.groupBy("movie_id").agg(F.sum("rating").cast("long").alias("s"), F.count(F.lit(1)).alias("n"))
    catalogue = movies.where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull()).select("movie_id", "genre")
    table = os.path.join(out_dir, "genres")

    def publish(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.join(catalogue, "movie_id").select(F.explode(genre_tokens(F.col("genre"))).alias("genre"), "s", "n")
        tokens.groupBy("genre").agg(
            (F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings")
        ).write.mode("overwrite").parquet(table)

    _run(sums.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(table)


def _event_time():
    return F.timestamp_seconds(F.col("rating_timestamp"))


def _closing(spark: SparkSession, out_dir: str, keys: list, length: int, summarise):
    """A batch writer that keeps running counts and publishes each period once it can no longer change.

    ``keys[0]`` is the start of a period of ``length`` seconds. An on-time event
    is received at most a day after it happened, so once the feed, which arrives
    in receipt order, has delivered an event received more than a day after a
    period's end, no counted event for that period can follow.
    """
    root, published = os.path.join(out_dir, "counts"), os.path.join(out_dir, "published")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, root, batch_id)
        maybe_compact(spark, root, keys, batch_id)
        counts = read_latest(spark, root, keys, upto=batch_id)
        arrival_clock = F.unix_seconds(counts.agg(F.max("last_received")).scalar())
        start = F.unix_seconds(F.col(keys[0])) if length < 86400 else F.unix_date(F.col(keys[0])).cast("long") * 86400
        closed = counts.where(start + length + LATE_AFTER_SECONDS < arrival_clock)
        if _has_batches(spark, published):
            done = spark.read.parquet(published).where(F.col("batch_id") < batch_id).select(keys[0]).distinct()
            closed = closed.join(done, keys[0], "left_anti")
        summarise(closed).write.mode("overwrite").parquet(_batch_dir(published, batch_id))

    return publish


def stream_hourly_event_counts(spark: SparkSession, events: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Per UTC hour of event time: upserts, deletes and distinct users among on-time events.

    Reads the de-duplicated event table. The state holds one small row per
    hour and user, and every hour is published once to the ``published`` table
    when it is final. No event-time watermark is used, because the feed's event
    times are not ordered and a watermark would drop on-time events. The
    result after the whole feed covers the hours still open, too.
    """
    feed = stream_source(spark, events, schemas.RATING_FEED)
    counted = feed.where(
        F.col("rating_timestamp").isNotNull() & F.col("op").isin("upsert", "delete") & ~_late(feed)
    ).withColumn("event_time", _event_time())
    per_user = (
        counted.groupBy(F.window("event_time", "1 hour").alias("w"), "user_id")
        .agg(
            F.count(F.when(F.col("op") == "upsert", 1)).alias("n_upserts"),
            F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
            F.max("received_at").alias("last_received"),
        )
        .select(F.col("w.start").alias("window_start"), "user_id", "n_upserts", "n_deletes", "last_received")
    )

    def summarise(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start").agg(
            F.sum("n_upserts").alias("n_upserts"), F.sum("n_deletes").alias("n_deletes"), F.count("user_id").alias("n_users")
        )

    keys = ["window_start", "user_id"]
    _run(per_user.writeStream.outputMode("update").foreachBatch(_closing(spark, out_dir, keys, 3600, summarise)), checkpoint)
    latest = read_latest(spark, os.path.join(out_dir, "counts"), keys)
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, n_upserts bigint, n_deletes bigint, n_users bigint")
    return summarise(latest)


def stream_daily_top_movies(spark: SparkSession, events: str, out_dir: str, checkpoint: str, k: int = 3) -> DataFrame:
    """Per UTC day of event time, the ``k`` movies with the most on-time upserts.

    Running counts per (day, movie) are kept in the aggregation state. The
    ranking of every day is published once to the ``published`` table when it
    can no longer change. The result after the whole feed ranks every day from
    the running counts.
    """
    feed = stream_source(spark, events, schemas.RATING_FEED)
    counted = feed.where(
        (F.col("op") == "upsert") & F.col("rating").isNotNull() & F.col("rating_timestamp").isNotNull() & ~_late(feed)
    ).withColumn("event_time", _event_time())
    daily = (
        counted.groupBy(F.window("event_time", "1 day").alias("w"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_events"), F.max("received_at").alias("last_received"))
        .select(utc_date(F.unix_seconds(F.col("w.start"))).alias("day"), "movie_id", "n_events", "last_received")
    )
    def rank(counts: DataFrame) -> DataFrame:
        order = [F.col("n_events").desc(), F.col("movie_id").asc()]
        return top_k_per_group(counts, ["day"], order, k, salt_key="movie_id").select(
            "day", "rank", "movie_id", "n_events"
        )

    keys = ["day", "movie_id"]
    _run(daily.writeStream.outputMode("update").foreachBatch(_closing(spark, out_dir, keys, 86400, rank)), checkpoint)
    latest = read_latest(spark, os.path.join(out_dir, "counts"), keys)
    if latest is None:
        return spark.createDataFrame([], "day date, rank int, movie_id bigint, n_events bigint")
    return rank(latest.drop("last_received"))


# --- upserts and ingestion -------------------------------------------------------


def stream_rating_feed_upsert(
    spark: SparkSession, ratings: DataFrame, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Keep the current-ratings table at ``target`` up to date from the streamed feed.

    The table is stored as a base (the snapshot's winning rows, written once)
    plus one folder of winning rows per micro-batch, deletes kept as
    tombstones; every COMPACT_EVERY batches they are folded into a compacted
    table. Reading merges the latest compaction with the batches after it,
    using the same ordering as the batch merge; because that ordering is a
    maximum, a replayed or redelivered event changes nothing. The merged
    current table is then written to ``target/current``.
    """
    base = os.path.join(target, "base")
    if not _committed(spark, base):
        changes.winning_entries(changes.snapshot_entries(ratings)).write.mode("overwrite").parquet(base)
    parts = os.path.join(target, "changes")
    feed = stream_source(spark, source, schemas.RATING_FEED)

    def entries_upto(batch_id: int | None) -> DataFrame:
        mark = _latest_compaction(spark, target, batch_id)
        start = spark.read.parquet(base if mark is None else os.path.join(target, "compacted", f"upto={mark}"))
        if not _has_batches(spark, parts):
            return start
        later = spark.read.parquet(parts)
        if mark is not None:
            later = later.where(F.col("batch_id") > mark)
        if batch_id is not None:
            later = later.where(F.col("batch_id") <= batch_id)
        return start.unionByName(later.drop("batch_id"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        winners = changes.winning_entries(changes.feed_entries(batch))
        winners.write.mode("overwrite").parquet(_batch_dir(parts, batch_id))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            folded = changes.winning_entries(entries_upto(batch_id))
            folded.write.mode("overwrite").parquet(os.path.join(target, "compacted", f"upto={batch_id}"))

    _run(feed.writeStream.foreachBatch(upsert), checkpoint)
    current = changes.current_ratings(changes.winning_entries(entries_upto(None)))
    out = os.path.join(target, "current")
    current.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Export file names hash into this many buckets; each batch's outputs are
# partitioned by bucket, so looking up earlier rows of the same files reads
# only their buckets.
FILE_BUCKETS = 64


def _file_bucket():
    return F.pmod(F.xxhash64(F.col("file_name")), F.lit(FILE_BUCKETS)).cast("int")


def stream_dump_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Type valid export rows and quarantine bad ones as files land, never ingesting a row twice.

    Each micro-batch parses its rows, keeps one row per (file_name, row_num),
    and drops keys already stored by earlier batches for the same file names,
    so a re-delivered file adds nothing. Outputs are written per batch id and
    partitioned by a hash bucket of the file name; the lookup of earlier keys
    is pruned to the buckets of the batch's own files.
    """
    typed_dir = os.path.join(out_dir, "typed")
    quarantine_dir = os.path.join(out_dir, "quarantine")
    rows = stream_source(spark, source, schemas.RATING_DUMP)

    def seen_keys(batch_id: int, buckets: list):
        stored = []
        for d in (typed_dir, quarantine_dir):
            if _has_batches(spark, d):
                earlier = spark.read.parquet(d).where((F.col("batch_id") < batch_id) & F.col("_fb").isin(buckets))
                stored.append(earlier.select("file_name", "row_num"))
        if not stored:
            return None
        return stored[0] if len(stored) == 1 else stored[0].unionByName(stored[1])

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = dump_parser.parse_rating_dump(batch).withColumn("_fb", _file_bucket())
        # At most FILE_BUCKETS small integers.
        buckets = [r[0] for r in parsed.select("_fb").distinct().collect()]
        seen = seen_keys(batch_id, buckets)
        if seen is not None:
            parsed = parsed.join(seen, ["file_name", "row_num"], "left_anti")
        typed = dump_parser.typed_rows(parsed).withColumn("_fb", _file_bucket())
        quarantined = dump_parser.quarantined_rows(parsed).withColumn("_fb", _file_bucket())
        typed.write.mode("overwrite").partitionBy("_fb").parquet(_batch_dir(typed_dir, batch_id))
        quarantined.write.mode("overwrite").partitionBy("_fb").parquet(_batch_dir(quarantine_dir, batch_id))

    _run(rows.writeStream.foreachBatch(ingest), checkpoint)
    if not _has_batches(spark, typed_dir):
        return spark.createDataFrame(
            [], "file_name string, row_num bigint, user_id bigint, movie_id bigint, rating int, rating_timestamp bigint"
        )
    return spark.read.parquet(typed_dir).select(*dump_parser.TYPED_COLUMNS)
