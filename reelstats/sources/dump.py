"""Parsing raw text exports of ratings into typed rows, with a quarantine for bad rows.

All checks are regular expressions and built-in casts, so parsing runs inside
generated code on the executors. A row is identified by (file_name, row_num);
rows repeated by a reloaded export file are kept once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGEST_RATING_DUMP_SQL = r"""WITH d AS (SELECT DISTINCT ON (file_name, row_num) * FROM rating_dump),
t AS (SELECT file_name, row_num,
  trim(user_id, ' ' || chr(9)) AS u, trim(movie_id, ' ' || chr(9)) AS m,
  trim(rating, ' ' || chr(9)) AS r, trim(rated_at, ' ' || chr(9)) AS a FROM d),
p AS (SELECT *, regexp_extract(a, '^([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
        ['y', 'mo', 'd', 'h', 'mi', 's']) AS f FROM t),
v AS (SELECT *,
  regexp_full_match(coalesce(u, ''), '[0-9]{1,18}') AS u_ok,
  regexp_full_match(coalesce(m, ''), '[0-9]{1,18}') AS m_ok,
  regexp_full_match(coalesce(r, ''), '[0-9]+') AND TRY_CAST(r AS HUGEINT) <= 10 AS r_ok,
  f.y <> '' AND try_strptime(f.y || '-' || f.mo || '-' || f.d || ' ' || f.h || ':' || f.mi || ':' || f.s,
                              '%Y-%m-%d %H:%M:%S') IS NOT NULL AS a_ok
  FROM p)
SELECT file_name, row_num, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id, CAST(r AS INT) AS rating,
  epoch(strptime(f.y || '-' || f.mo || '-' || f.d || ' ' || f.h || ':' || f.mi || ':' || f.s, '%Y-%m-%d %H:%M:%S'))::BIGINT
    AS rating_timestamp
FROM v WHERE u_ok AND m_ok AND r_ok AND a_ok"""

_SPACES = " \t"
_ID = r"^[0-9]{1,18}\z"
_DIGITS = r"^[0-9]+\z"
_TIME = r"^([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _clean(c: Column) -> Column:
    """Trim ASCII spaces and tabs at both ends."""
    return F.trim(c, F.lit(_SPACES))


def _real_time_seconds(fields: list) -> Column:
    """Unix seconds of parsed (y, M, d, H, m, s) fields in UTC, NULL when they name no real time."""
    y, mo, d, h, mi, s = fields
    ok_range = (y >= 1) & mo.between(1, 12) & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59) & (d >= 1)
    safe_y = F.when(y >= 1, y).otherwise(F.lit(1))
    first = F.make_date(safe_y, F.when(mo.between(1, 12), mo).otherwise(F.lit(1)), F.lit(1))
    ok_day = d <= F.dayofmonth(F.last_day(first))
    days = F.unix_date(first) + (d - 1)
    secs = days.cast("long") * 86400 + h * 3600 + mi * 60 + s
    return F.when(ok_range & ok_day, secs)


def parse_rating_dump(dump: DataFrame) -> DataFrame:
    """One row per distinct (file_name, row_num) with parsed values and ``reason``.

    ``reason`` names the first invalid field in the order user_id, movie_id,
    rating, rated_at, and is NULL when the row is valid. The parse runs in
    stages (trim, split the time into fields, validate) so that each regular
    expression is evaluated once per row.
    """
    # Rows that share (file_name, row_num) are exact copies of one exported
    # row, so a distinct over all columns keeps one of each with a hash
    # aggregate (a keyed first() would force a sort-based aggregate).
    rows = dump.select("file_name", "row_num", "user_id", "movie_id", "rating", "rated_at").distinct()
    trimmed = rows.select(
        "file_name",
        "row_num",
        F.col("user_id").alias("raw_user_id"),
        F.col("movie_id").alias("raw_movie_id"),
        F.col("rating").alias("raw_rating"),
        F.col("rated_at").alias("raw_rated_at"),
        _clean(F.col("user_id")).alias("_u"),
        _clean(F.col("movie_id")).alias("_m"),
        _clean(F.col("rating")).alias("_r"),
        F.regexp_extract_all(_clean(F.col("rated_at")), F.lit(_TIME), F.lit(0)).alias("_a"),
        _clean(F.col("rated_at")).rlike(_TIME).alias("_a_ok"),
    )
    parts = F.split(F.element_at(F.col("_a"), 1), ":")
    fielded = trimmed.select(
        "*",
        *[F.when(F.col("_a_ok"), F.element_at(parts, i + 1)).try_cast("int").alias(f"_t{i}") for i in range(6)],
    )
    stripped = F.regexp_replace(F.col("_r"), "^0+", "")
    checked = fielded.select(
        "*",
        F.coalesce(F.col("_u").rlike(_ID), F.lit(False)).alias("_u_ok"),
        F.coalesce(F.col("_m").rlike(_ID), F.lit(False)).alias("_m_ok"),
        F.coalesce(
            F.col("_r").rlike(_DIGITS) & (F.length(stripped) <= 2) & (F.coalesce(stripped.try_cast("int"), F.lit(0)) <= 10),
            F.lit(False),
        ).alias("_r_ok"),
        _real_time_seconds([F.col(f"_t{i}") for i in range(6)]).alias("_ts"),
    )
    reason = (
        F.when(~F.col("_u_ok"), "user_id")
        .when(~F.col("_m_ok"), "movie_id")
        .when(~F.col("_r_ok"), "rating")
        .when(F.col("_ts").isNull(), "rated_at")
    )
    tagged = checked.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return tagged.select(
        "file_name",
        "row_num",
        "raw_user_id",
        "raw_movie_id",
        "raw_rating",
        "raw_rated_at",
        "reason",
        F.when(valid, F.col("_u").cast("long")).alias("user_id"),
        F.when(valid, F.col("_m").cast("long")).alias("movie_id"),
        F.when(valid, F.col("_r").cast("int")).alias("rating"),
        F.when(valid, F.col("_ts")).alias("rating_timestamp"),
    )


TYPED_COLUMNS = ["file_name", "row_num", "user_id", "movie_id", "rating", "rating_timestamp"]
QUARANTINE_COLUMNS = ["file_name", "row_num", "raw_user_id", "raw_movie_id", "raw_rating", "raw_rated_at", "reason"]


def typed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_rating_dump(dump: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to ``typed_path`` and bad ones to ``quarantine_path``; return the typed table.

    Each output is one filtered pass over the input; every distinct row lands
    in exactly one of the two tables.
    """
    parsed = parse_rating_dump(dump)
    typed_rows(parsed).write.mode("overwrite").parquet(typed_path)
    quarantined_rows(parsed).write.mode("overwrite").parquet(quarantine_path)
    return dump.sparkSession.read.parquet(typed_path)
