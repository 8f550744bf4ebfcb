"""Movie scores that allow for how generously each movie's raters score in general."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import LIKED_HIGH, LIKED_LOW
from reelstats.operators.quality import latest_ratings

# Scores are settled when none can be off by more than this.
PRECISION = 1e-8
MOST_STEPS = 500


def rater_adjusted_movie_scores(
    ratings: DataFrame, movies: DataFrame, folder: str, m: float = 6.0, precision: float = PRECISION, most_steps: int = MOST_STEPS
) -> DataFrame:
    """For every rated movie the overall mean plus the movie's own offset, with users' offsets taken out.

    Each current rating is explained as mean + user's offset + movie's offset.
    The offsets minimise the squared errors plus ``m`` times the squared offsets,
    which is a linear system with a row for each movie once the users are
    eliminated. Conjugate gradients solve it: each step multiplies by the system's
    matrix, as two joins and sums over the ratings, and stores one row per movie in ``folder``.

    The sum of the entries of each row of the matrix is at least ``m``, and only
    its diagonal is positive. So no offset is off by more than the largest
    remaining error of an equation over ``m``. RuntimeError if that is still
    above ``precision`` after ``most_steps``.
    """
    spark = ratings.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    used = stored(latest_ratings(ratings).where(F.col("rating").between(LIKED_LOW, LIKED_HIGH)).select("user_id", "movie_id", "rating"), "used")
    mean = used.agg(F.avg("rating")).first()[0]
    if mean is None:
        return spark.createDataFrame([], "movie_id bigint, title string, score double, n_ratings bigint")
    users = stored(used.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")), "users")
    share = lambda total: total / (F.col("n") + m)

    def over_users(by_user: DataFrame) -> DataFrame:
        """Sum of a value ``q`` of the users over the raters of each movie."""
        return used.join(by_user, "user_id").groupBy("movie_id").agg(F.sum("q").alias("q"))

    totals = used.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    known = over_users(users.select("user_id", share(F.col("s") - mean * F.col("n")).alias("q")))
    # b: offsets, r: what is left of each equation, p: direction of the next step.
    left = F.col("s") - mean * F.col("n") - F.col("q")
    state = stored(totals.join(known, "movie_id").select("movie_id", "n", F.lit(0.0).alias("b"), left.alias("r"), share(left).alias("p")), "step-0")

    def measure(state: DataFrame, *values: Column) -> tuple:
        return state.agg(*values).first()

    weighted = F.sum(F.col("r") * share(F.col("r")))
    size, worst = measure(state, weighted, F.max(F.abs("r")))
    step = 0
    while worst > m * precision:
        step += 1
        if step > most_steps:
            raise RuntimeError(f"scores have not settled after {most_steps} steps: some may be off by {worst / m}")
        by_user = used.join(state.select("movie_id", "p"), "movie_id").groupBy("user_id").agg(F.sum("p").alias("p"))
        moved = over_users(by_user.join(users, "user_id").select("user_id", share(F.col("p")).alias("q")))
        product = (F.col("n") + m) * F.col("p") - F.col("q")
        # Two folders take turns: one is read while the other is written.
        state = stored(state.join(moved, "movie_id").select("movie_id", "n", "b", "r", "p", product.alias("ap")), f"step-{step % 2}")
        length = size / measure(state, F.sum(F.col("p") * F.col("ap")))[0]
        state = state.select("movie_id", "n", (F.col("b") + length * F.col("p")).alias("b"), (F.col("r") - length * F.col("ap")).alias("r"), "p")
        before = size
        size, worst = measure(state, weighted, F.max(F.abs("r")))
        state = state.withColumn("p", share(F.col("r")) + (size / before) * F.col("p"))
    titles = movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.min("title").alias("title"))
    return state.join(titles, "movie_id", "left").select("movie_id", "title", (F.col("b") + mean).alias("score"), F.col("n").alias("n_ratings"))
