"""Personal data: ratings that can be shared without naming users, and the erasure of users."""

import hashlib
import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelstats.functions import month_start_utc, strip_white_space, valid_unix_seconds
from reelstats.operators.layout import input_locations, refuse_overlap


def pseudonymised_ratings(ratings: DataFrame, key: bytes) -> DataFrame:
    """Ratings with a code for each user, which only the holder of ``key`` can trace, and months for times.

    The code is a keyed hash (HMAC-SHA256) of the id: the same in every run with
    the key, and useless for guessing without it. It is worked out in Python, so that
    the key never becomes part of a query plan, which Spark writes to its logs.
    """
    if not key:
        raise ValueError("a secret key is needed to replace user ids")

    def encode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keyed = hmac.new(key, digestmod=hashlib.sha256)
        for part in ids:
            codes = {}
            for user in part.dropna().unique():
                code = keyed.copy()
                code.update(user.encode())
                codes[user] = code.hexdigest()
            yield part.map(codes).astype(object)

    code = F.pandas_udf(encode, "string")
    ts = F.col("rating_timestamp")
    return ratings.select(
        code(F.col("user_id").cast("string")).alias("user_code"),
        "movie_id",
        "rating",
        F.when(valid_unix_seconds(ts), month_start_utc(ts)).alias("rated_month"),
    )


ERASE_USER_DATA_SQL = r"""WITH d AS (
  SELECT *, regexp_replace(trim(user_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(12288)), '\.0+$', '') AS u FROM rating_dump),
e AS (SELECT coalesce(regexp_full_match(u, '[0-9０-９]+')
  AND TRY_CAST(translate(u, '０１２３４５６７８９', '0123456789') AS HUGEINT) BETWEEN 1 AND 1000, false) AS gone FROM d),
n AS (
  SELECT 'ratings' AS table_name, count(*) AS n_rows, count(*) FILTER (user_id BETWEEN 1 AND 1000) AS n_erased FROM ratings
  UNION ALL SELECT 'rating_feed', count(*), count(*) FILTER (user_id BETWEEN 1 AND 1000) FROM rating_feed
  UNION ALL SELECT 'rating_dump', count(*), count(*) FILTER (gone) FROM e)
SELECT *, n_rows - n_erased AS n_kept FROM n"""


def written_user_id(text: Column) -> Column:
    """The user id that exported text stands for, NULL if it is no id.

    White space around the digits, leading zeros, a final '.0' and full-width digits don't matter.
    """
    digits = F.regexp_replace(strip_white_space(text), r"\.0+\z", "")
    ascii_digits = F.translate(digits, "０１２３４５６７８９", "0123456789")
    return F.when(ascii_digits.rlike(r"\A[0-9]+\z"), F.regexp_replace(ascii_digits, r"\A0+(?=[0-9])", "").try_cast("long"))


def erase_users(table: DataFrame, users: DataFrame, user_id: Column, target: str) -> tuple[int, int]:
    """Write ``table`` without the rows of ``users`` (user_id) to ``target``; how many rows there were, and how many went.

    Rows are counted while they are written. Repeats in ``users`` count once.
    """
    refuse_overlap(target, input_locations(table))
    listed = users.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("long").alias("_user")).distinct()
    marked = table.withColumn("_id", user_id).join(listed, F.col("_id") == F.col("_user"), "left")
    counts = Observation()
    observed = marked.observe(counts, F.count(F.lit(1)).alias("rows"), F.count("_user").alias("erased"))
    observed.where(F.col("_user").isNull()).select(*table.columns).write.mode("overwrite").parquet(target)
    return counts.get["rows"], counts.get["erased"]


def erase_user_data(tables: dict[str, DataFrame], users: DataFrame, folder: str) -> DataFrame:
    """Write each of ``tables`` without the rows of ``users`` into ``folder``, and report rows before, erased and kept.

    ``user_id`` may be a number or, as in raw exports, text in several spellings.
    """
    report = []
    for name, table in tables.items():
        written = table.schema["user_id"].dataType.simpleString() == "string"
        user_id = written_user_id(F.col("user_id")) if written else F.col("user_id")
        rows, erased = erase_users(table, users, user_id, f"{folder}/{name}.parquet")
        report.append((name, rows, erased, rows - erased))
    return users.sparkSession.createDataFrame(report, "table_name string, n_rows long, n_erased long, n_kept long")
