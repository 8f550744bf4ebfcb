"""Per-user and per-movie summaries, release-year means and user lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import liked, release_year, valid_unix_seconds
from reelstats.operators.quality import catalogue_ids
from reelstats.operators.rankings import rated_movie_sums
from reelstats.schemas import RATING_COLUMNS

USER_ACTIVITY_PROFILE_SQL = """SELECT user_id, count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated,
  count(DISTINCT movie_id)::BIGINT AS n_movies, avg(rating)::DOUBLE AS avg_rating,
  avg(CASE WHEN rating BETWEEN 0 AND 6 THEN 0 WHEN rating BETWEEN 7 AND 10 THEN 1 END)::DOUBLE AS liked_share,
  min(rating_timestamp) AS first_rated_at, max(rating_timestamp) AS last_rated_at
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id"""

MOVIE_RATING_PROFILE_SQL = """SELECT r.movie_id, count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated,
  count(DISTINCT user_id)::BIGINT AS n_users, avg(rating)::DOUBLE AS avg_rating,
  min(rating)::INT AS min_rating, max(rating)::INT AS max_rating,
  avg(CASE WHEN rating BETWEEN 0 AND 6 THEN 0 WHEN rating BETWEEN 7 AND 10 THEN 1 END)::DOUBLE AS liked_share,
  r.movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) AS in_catalog
FROM ratings r WHERE r.movie_id IS NOT NULL GROUP BY r.movie_id"""

RELEASE_YEAR_AVG_RATING_SQL = """WITH m AS (
  SELECT movie_id, CAST(regexp_extract(rtrim(title, ' '), '\\(([0-9]{4})\\)$', 1) AS INT) AS release_year
  FROM movies WHERE movie_id IS NOT NULL AND regexp_matches(rtrim(title, ' '), '\\([0-9]{4}\\)$'))
SELECT m.release_year, count(DISTINCT m.movie_id)::BIGINT AS n_movies, count(*)::BIGINT AS n_ratings,
  avg(r.rating)::DOUBLE AS avg_rating
FROM ratings r JOIN m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL
GROUP BY m.release_year"""

USER_SESSION_COUNTS_SQL = """WITH t AS (
  SELECT user_id, rating_timestamp AS ts, count(*) AS n FROM ratings
  WHERE user_id IS NOT NULL AND rating_timestamp BETWEEN 0 AND 253402300799 GROUP BY 1, 2),
g AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM t)
SELECT user_id, count(*) FILTER (WHERE prev IS NULL OR ts - prev > 1800)::BIGINT AS n_sessions,
  sum(n)::BIGINT AS n_ratings
FROM g GROUP BY user_id"""

USER_RATINGS_SQL = "SELECT * FROM ratings WHERE user_id = 255"

BATCH_USER_LOOKUP_SQL = "SELECT * FROM ratings WHERE user_id BETWEEN 1 AND 1000"


def _pair_partials(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """Partial figures per (key, other): the first level of a two-level aggregate.

    Counting distinct ``other`` values per ``key`` becomes counting the rows of
    this table, which avoids the row expansion Spark uses for a distinct
    aggregate next to plain ones and lets a hot key shrink map-side.
    """
    lk = liked(F.col("rating"))
    return (
        ratings.where(F.col(key).isNotNull())
        .groupBy(key, other)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("rating").alias("n_rated"),
            F.sum("rating").cast("long").alias("s"),
            F.sum(lk).cast("long").alias("liked_s"),
            F.count(lk).alias("liked_n"),
            F.min("rating").alias("lo_rating"),
            F.max("rating").alias("hi_rating"),
            F.min("rating_timestamp").alias("lo_ts"),
            F.max("rating_timestamp").alias("hi_ts"),
        )
    )


def _mean(s: str, n: str):
    return F.try_divide(F.sum(s).cast("double"), F.sum(n).cast("double"))


def user_activity_profile(ratings: DataFrame) -> DataFrame:
    """Per user: rows, rated rows, distinct movies, mean, liked share, first and last time."""
    return (
        _pair_partials(ratings, "user_id", "movie_id")
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_rated").alias("n_rated"),
            F.count("movie_id").alias("n_movies"),
            _mean("s", "n_rated").alias("avg_rating"),
            _mean("liked_s", "liked_n").alias("liked_share"),
            F.min("lo_ts").alias("first_rated_at"),
            F.max("hi_ts").alias("last_rated_at"),
        )
    )


def movie_rating_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie id: volume, raters, spread, liked share and catalogue membership."""
    stats = (
        _pair_partials(ratings, "movie_id", "user_id")
        .groupBy("movie_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_rated").alias("n_rated"),
            F.count("user_id").alias("n_users"),
            _mean("s", "n_rated").alias("avg_rating"),
            F.min("lo_rating").alias("min_rating"),
            F.max("hi_rating").alias("max_rating"),
            _mean("liked_s", "liked_n").alias("liked_share"),
        )
    )
    known = catalogue_ids(movies).withColumn("in_catalog", F.lit(True))
    return stats.join(known, "movie_id", "left").withColumn(
        "in_catalog", F.coalesce(F.col("in_catalog"), F.lit(False))
    )


def release_year_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year written at the end of titles: movies, rating pairs, mean."""
    years = movies.where(F.col("movie_id").isNotNull()).select(
        "movie_id", release_year(F.col("title")).alias("release_year")
    ).where(F.col("release_year").isNotNull())
    return (
        rated_movie_sums(ratings)
        .join(years, "movie_id")
        .groupBy("release_year")
        .agg(
            F.count_distinct("movie_id").alias("n_movies"),
            F.sum("n").alias("n_ratings"),
            (F.sum("s") / F.sum("n")).alias("avg_rating"),
        )
    )


def user_ratings(ratings: DataFrame, user_id: int = 255) -> DataFrame:
    """Every ratings row of one user; the equality filter reaches the Parquet scan."""
    return ratings.where(F.col("user_id") == F.lit(user_id).cast("long")).select(*RATING_COLUMNS)


def batch_user_lookup(ratings: DataFrame, user_ids: DataFrame) -> DataFrame:
    """All ratings of the users listed in ``user_ids`` (column ``user_id``), repeats in the list once.

    The id list is a DataFrame, so any number of users works: a semi join,
    broadcast by Spark when the list is small and shuffled otherwise.
    """
    ids = user_ids.select(F.col("user_id").cast("long")).where(F.col("user_id").isNotNull()).distinct()
    return ratings.join(ids, "user_id", "left_semi").select(*RATING_COLUMNS)


def user_id_range(spark, first: int = 1, last: int = 1000) -> DataFrame:
    """A list of user ids from ``first`` to ``last`` as a DataFrame."""
    return spark.range(first, last + 1).select(F.col("id").alias("user_id"))


# A new session starts when a user's previous rating is more than this many
# seconds earlier.
SESSION_GAP_SECONDS = 1800


def user_session_counts(ratings: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user: rating sessions (runs of ratings with gaps of at most ``gap`` seconds) and ratings.

    The previous rating of a time lies at most ``gap`` seconds back, so it is
    in the same ``gap``-wide time bucket or the bucket before. Ordering is
    therefore only needed within (user, bucket), and the latest time of the
    bucket before comes from a join of per-bucket maxima; no task ever holds
    a whole user's history, however heavy the user.
    """
    ts = F.col("rating_timestamp")
    times = (
        ratings.where(F.col("user_id").isNotNull() & valid_unix_seconds(ts))
        .groupBy("user_id", ts.alias("ts"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.floor(F.col("ts") / gap).cast("long"))
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts")
    latest_before = times.groupBy("user_id", (F.col("bucket") + 1).alias("bucket")).agg(
        F.max("ts").alias("prev_bucket_max")
    )
    prev = F.coalesce(F.lag("ts").over(in_bucket), F.col("prev_bucket_max"))
    starts = times.join(latest_before, ["user_id", "bucket"], "left").select(
        "user_id", "n", (prev.isNull() | (F.col("ts") - prev > gap)).alias("starts")
    )
    return starts.groupBy("user_id").agg(
        F.count(F.when(F.col("starts"), 1)).alias("n_sessions"),
        F.sum("n").alias("n_ratings"),
    )
