"""Column expressions used across the operators.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation and never call into Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest Unix second of year 9999 (9999-12-31 23:59:59 UTC); times outside
# 0 .. MAX_UNIX_SECONDS have no calendar year in the reports.
MAX_UNIX_SECONDS = 253402300799

# Genre strings join single genres with this character.
GENRE_SEPARATOR_PATTERN = "[|]"

# Ratings on the 0 to 10 scale split into disliked (0..6) and liked (7..10).
LIKED_LOW, LIKED_SPLIT, LIKED_HIGH = 0, 7, 10


def liked(rating: Column) -> Column:
    """0 for ratings 0 to 6, 1 for 7 to 10, NULL for NULL or out-of-range ratings."""
    return (
        F.when(rating.between(LIKED_LOW, LIKED_SPLIT - 1), F.lit(0))
        .when(rating.between(LIKED_SPLIT, LIKED_HIGH), F.lit(1))
        .cast("int")
    )


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of long ``a`` by positive long ``b``."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def ratio_half_up(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den`` rounded half-up to ``digits`` decimals on the exact ratio.

    Works in integer arithmetic, so halves such as 41/40 = 1.025 round to 1.03
    regardless of how the quotient would be represented as a double.
    NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    q = floor_div(n * (2 * scale) + d, d * 2)
    return F.when(d > 0, q.cast("double") / float(scale))


def genre_tokens(genre: Column) -> Column:
    """Split a genre string at every '|' into tokens kept exactly as written.

    Empty pieces (from '', '||', or a leading/trailing '|') are kept as ''.
    """
    return F.split(genre, GENRE_SEPARATOR_PATTERN, -1)


def valid_unix_seconds(ts: Column) -> Column:
    """True when ``ts`` is a Unix second inside years 1970 to 9999."""
    return ts.between(0, MAX_UNIX_SECONDS)


def _days(ts: Column) -> Column:
    return F.floor(ts.cast("long") / 86400).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a Unix-seconds column, independent of the session zone."""
    return F.date_from_unix_date(_days(ts))


def utc_year(ts: Column) -> Column:
    """UTC calendar year of a Unix-seconds column."""
    return F.year(utc_date(ts)).cast("int")


def month_start_utc(ts: Column) -> Column:
    """First day of the UTC calendar month of a Unix-seconds column."""
    return F.trunc(utc_date(ts), "month")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a Unix-seconds column, as a TIMESTAMP."""
    secs = ts.cast("long")
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def release_year(title: Column) -> Column:
    """Year written as '(YYYY)' at the end of a title, trailing spaces ignored."""
    stripped = F.rtrim(title)
    return F.when(
        stripped.rlike(r"\([0-9]{4}\)\z"),
        F.regexp_extract(stripped, r"\(([0-9]{4})\)\z", 1).cast("int"),
    )


# Unicode white space, as a regular expression for one character.
WHITE_SPACE = r"\p{IsWhite_Space}"


def strip_white_space(text: Column) -> Column:
    """Text without Unicode white space at either end."""
    return F.regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")
