"""Column expressions shared by the operators (all JVM-side built-ins)."""

from reelstats.functions.columns import (
    MAX_UNIX_SECONDS,
    floor_div,
    genre_tokens,
    hour_start,
    liked,
    month_start_utc,
    ratio_half_up,
    release_year,
    strip_white_space,
    utc_date,
    utc_year,
    valid_unix_seconds,
)

__all__ = [
    "MAX_UNIX_SECONDS",
    "floor_div",
    "genre_tokens",
    "hour_start",
    "liked",
    "month_start_utc",
    "ratio_half_up",
    "release_year",
    "strip_white_space",
    "utc_date",
    "utc_year",
    "valid_unix_seconds",
]
