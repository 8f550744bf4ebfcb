"""Cheap estimates with stated error bounds.

The count of all users uses Spark's HyperLogLog++ sketch, merged map-side, so
its memory is fixed whatever the number of rows. Medians exploit the
integer rating scale: rows reduce to counts per (movie, rating) and the
median is read off cumulative counts, which is exact and needs no sort of
the raw rows. The most-rated list is an exact count per movie (a partial
aggregate, bounded memory per task) followed by a top-k.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.topk import top_k

# Relative standard deviation of the distinct-count sketch: 2% keeps a count
# well inside a 5% error (4 KB).
DISTINCT_RSD = 0.02

APPROX_MEDIAN_RATING_PER_MOVIE_SQL = """WITH x AS (
  SELECT movie_id, rating, row_number() OVER (PARTITION BY movie_id ORDER BY rating) AS pos,
         count(*) OVER (PARTITION BY movie_id) AS n
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT movie_id, rating::INT AS median_rating, n::BIGINT AS n_ratings FROM x WHERE n >= 6 AND pos = ceil(n / 2.0)"""

APPROX_MOST_RATED_MOVIES_SQL = """SELECT movie_id, count(*)::BIGINT AS n_est FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id ORDER BY n_est DESC, movie_id LIMIT 20"""


def approx_user_count(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL user ids."""
    return ratings.agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users_est"))


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Per non-NULL movie id, distinct users among its rows.

    Most movies have few raters, for which a sketch each costs more than
    counting: pairs are reduced before the shuffle and spread over all tasks.
    """
    pairs = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "user_id").distinct()
    # Regrouping by movie starts with partial counts, so a popular movie is no burden.
    return pairs.groupBy("movie_id").agg(F.count("user_id").alias("n_users_est"))


def approx_median_rating_per_movie(ratings: DataFrame, min_ratings: int = 6) -> DataFrame:
    """Median rating (sorted position ceil(n/2)) of movies with at least ``min_ratings`` ratings."""
    per_value = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # One row per distinct rating value of a movie: the windows stay tiny.
    cum = per_value.select(
        "movie_id",
        "rating",
        F.sum("c").over(Window.partitionBy("movie_id").orderBy("rating")).alias("upto"),
        F.sum("c").over(Window.partitionBy("movie_id")).alias("n"),
    )
    return (
        cum.where(F.col("n") >= min_ratings)
        .groupBy("movie_id")
        .agg(
            F.min(F.when(F.col("upto") >= F.ceil(F.col("n") / 2), F.col("rating"))).cast("int").alias("median_rating"),
            F.first("n").cast("long").alias("n_ratings"),
        )
    )


def approx_most_rated_movies(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` movies with the most present ratings and their counts, ties by id."""
    counts = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_est"))
    )
    return top_k(counts, [F.col("n_est").desc(), F.col("movie_id").asc()], k)
