"""Whether the platform keeps its audience: cohorts by first month, and who is likely to return."""

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import month_start_utc, utc_date, valid_unix_seconds
from reelstats.operators.models import TRAIN_CUTOFF

USER_RETENTION_COHORTS_SQL = """WITH m AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rating_timestamp * 1000000))::DATE AS month FROM ratings
  WHERE user_id IS NOT NULL AND rating_timestamp BETWEEN 0 AND 253402300799),
c AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
n AS (SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS n_active FROM c GROUP BY ALL)
SELECT cohort_month, months_since, max(n_active) FILTER (months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
  n_active, n_active / cohort_size AS retained_share FROM n"""


def user_retention_cohorts(ratings: DataFrame) -> DataFrame:
    """How many of the users who began in each month were active so many months later.

    A user's months are gathered in a set, so a user who rates a lot is one
    short row before the cohorts are counted.
    """
    ts = F.col("rating_timestamp")
    users = (
        ratings.where(F.col("user_id").isNotNull() & valid_unix_seconds(ts))
        .groupBy("user_id").agg(F.collect_set(month_start_utc(ts)).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    number = lambda month: F.year(month) * 12 + F.month(month)
    active = users.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    # One row per month and cohort; every user of a cohort is active in its first month.
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(cohort)
    return active.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("retained_share")
    )


# A user returns by rating again within this many days.
RETURN_DAYS = 90

# Spans before the cut-off, in days, whose active days are told apart.
_SPANS = (7, 30, 90, 365)
_FEATURES = ["recency", "age", "days", "pace", *(f"last_{n}" for n in _SPANS)]


def _active_days(ratings: DataFrame) -> DataFrame:
    """One row per user and day with a rating."""
    ts = F.col("rating_timestamp")
    eligible = ratings.where(F.col("user_id").isNotNull() & valid_unix_seconds(ts))
    return eligible.groupBy("user_id", F.unix_date(utc_date(ts)).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def _history(days: DataFrame, cutoff_day: int) -> DataFrame:
    """Each user's activity before ``cutoff_day``: how long ago, since when, how often and how densely."""
    ago = F.lit(cutoff_day) - F.col("day")
    log = lambda c: F.log1p(c.cast("double"))
    seen = days.where(F.col("day") < cutoff_day).groupBy("user_id").agg(
        F.min(ago).alias("latest"),
        F.max(ago).alias("first"),
        F.count(F.lit(1)).alias("n_days"),
        *(F.count(F.when(ago <= n, 1)).alias(f"n_{n}") for n in _SPANS),
    )
    return seen.select(
        "user_id",
        log(F.col("latest")).alias("recency"),
        log(F.col("first")).alias("age"),
        log(F.col("n_days")).alias("days"),
        (F.col("n_days") / F.col("first")).alias("pace"),
        *(log(F.col(f"n_{n}")).alias(f"last_{n}") for n in _SPANS),
    )


def _returned(days: DataFrame, cutoff_day: int) -> DataFrame:
    within = F.col("day").between(cutoff_day, cutoff_day + RETURN_DAYS - 1)
    return days.where(within).select("user_id").distinct().withColumn("returned", F.lit(1))


def _labelled(days: DataFrame, cutoff_day: int) -> DataFrame:
    found = _history(days, cutoff_day).join(_returned(days, cutoff_day), "user_id", "left")
    return found.withColumn("returned", F.coalesce("returned", F.lit(0)))


def user_return_prediction(ratings: DataFrame, model_dir: str, cutoff: int = TRAIN_CUTOFF) -> DataFrame:
    """For every user seen before ``cutoff`` (midnight UTC, in Unix seconds), the probability of a return within 90 days.

    The model is a logistic regression on how recently and how often users
    rated. It learns from the same question asked at earlier dates, all of whose
    answers were known at the cut-off: 90, 180, 270 and 360 days before it. Where
    these hold no users, or only one outcome, everybody gets the smoothed share of returns.
    """
    cutoff_day = cutoff // 86400
    # The ratings are read once; all the questions below are asked of their days.
    active = os.path.join(model_dir, "days")
    _active_days(ratings).write.mode("overwrite").parquet(active)
    days = ratings.sparkSession.read.parquet(active)
    path = os.path.join(model_dir, "examples")
    examples = None
    for back in range(1, 5):
        some = _labelled(days.where(F.col("day") < cutoff_day), cutoff_day - back * RETURN_DAYS)
        examples = some if examples is None else examples.unionByName(some)
    examples.write.mode("overwrite").parquet(path)
    examples = ratings.sparkSession.read.parquet(path)
    n, back = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("returned"), F.lit(0))).first()
    scored = _labelled(days, cutoff_day)
    if not 0 < back < n:
        return scored.select("user_id", "returned", F.lit((back + 1) / (n + 2)).alias("p_return"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(labelCol="returned", featuresCol="features", maxIter=200, regParam=1e-3),
    ])
    pipeline.fit(examples).write().overwrite().save(os.path.join(model_dir, "pipeline"))
    model = PipelineModel.load(os.path.join(model_dir, "pipeline"))
    return model.transform(scored).select("user_id", "returned", vector_to_array("probability").getItem(1).alias("p_return"))
