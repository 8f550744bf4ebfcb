"""Row-level enrichment: the liked label, time parsing and period filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import liked
from reelstats.schemas import RATING_COLUMNS

WITH_LIKED_SQL = """SELECT *, CASE WHEN rating BETWEEN 0 AND 6 THEN 0 WHEN rating BETWEEN 7 AND 10 THEN 1 END::INT AS liked
FROM ratings"""

RATINGS_IN_PERIOD_SQL = "SELECT * FROM ratings WHERE rating_timestamp BETWEEN 1577836800 AND 1609459199"

# Field layout of the time text: year:month:day:hour:minute:second, a 4-digit
# year and 1- or 2-digit other fields.
TIME_TEXT_PATTERN = r"^[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
TIME_TEXT_FORMAT = "yyyy:M:d:H:m:s"


def with_liked(ratings: DataFrame) -> DataFrame:
    """Add ``liked``: 0 for ratings 0..6, 1 for 7..10, NULL otherwise (idempotent)."""
    base = ratings.drop("liked") if "liked" in ratings.columns else ratings
    return base.withColumn("liked", liked(F.col("rating")))


def parse_wall_clock(text: Column, fmt: str = TIME_TEXT_FORMAT, pattern: str | None = TIME_TEXT_PATTERN) -> Column:
    """Parse wall-clock text to TIMESTAMP_NTZ; NULL when it does not fit or names no real time."""
    ok = text.rlike(pattern) if pattern else F.lit(True)
    # Read as UTC, so that no hour that the session zone skips is moved.
    utc = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{fmt} XXX"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(ok, F.timestamp_add("SECOND", F.unix_seconds(utc), epoch))


def wall_clock_to_unix(ntz: Column, zone: str = "UTC") -> Column:
    """Unix seconds of a wall-clock TIMESTAMP_NTZ read in ``zone``."""
    return _unix_seconds(F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz))


def _unix_seconds(utc: Column) -> Column:
    # By fields, since a difference of timestamps would follow the session zone.
    days = F.unix_date(utc.cast("date")).cast("long")
    return days * 86400 + F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc)


def with_unix_time(
    df: DataFrame,
    text_col: str = "time_text",
    fmt: str = TIME_TEXT_FORMAT,
    zone: str = "UTC",
    out_col: str = "unix_time",
    pattern: str | None = TIME_TEXT_PATTERN,
) -> DataFrame:
    """Add ``out_col``: Unix seconds of the text column read as wall-clock time in ``zone``.

    Text that does not fit the format or names no real time fails the job.
    """
    text = F.col(text_col)
    utc = F.when(
        text.isNotNull() & F.col("_wall").isNull(),
        F.raise_error(F.concat(F.lit("unparsable time text: "), text)),
    ).otherwise(F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("_wall")))
    # Columns of their own, since each is read several times and would be worked out as often.
    steps = df.withColumn("_wall", parse_wall_clock(text, fmt, pattern)).withColumn("_utc", utc)
    return steps.withColumn(out_col, _unix_seconds(F.col("_utc")).cast("long")).drop("_wall", "_utc")


def period_bounds(spark, start: str, end: str, zone: str = "UTC", fmt: str = "yyyy-MM-dd HH:mm:ss") -> tuple:
    """Unix seconds of two wall-clock times in ``zone``, computed by Spark once."""
    row = spark.range(1).select(
        wall_clock_to_unix(F.to_timestamp_ntz(F.lit(start), F.lit(fmt)), zone).alias("lo"),
        wall_clock_to_unix(F.to_timestamp_ntz(F.lit(end), F.lit(fmt)), zone).alias("hi"),
    ).first()
    return row["lo"], row["hi"]


def ratings_in_period(
    ratings: DataFrame,
    start: str = "2020-01-01 00:00:00",
    end: str = "2020-12-31 23:59:59",
    zone: str = "UTC",
) -> DataFrame:
    """Ratings given between two wall-clock times in ``zone``, both ends inclusive.

    The bounds become literal Unix seconds, so the range filter is pushed into
    the Parquet scan and skips row groups outside the period.
    """
    lo, hi = period_bounds(ratings.sparkSession, start, end, zone)
    return ratings.where(F.col("rating_timestamp").between(lo, hi)).select(*RATING_COLUMNS)
