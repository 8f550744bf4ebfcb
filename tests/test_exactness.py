"""Casts, parsing and binning that must be exact, whatever the session's time zone."""

import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions import release_year
from reelstats.operators import enrich, profile
from reelstats.sources import dump, tables


def test_fractions_do_not_become_ratings(spark):
    rows = spark.sql("SELECT 1L AS user_id, 2L AS movie_id, 7.5D AS rating, 3L AS rating_timestamp")
    with pytest.raises(Exception, match="cannot be cast"):
        tables.cast_strict(rows, schemas.RATINGS).collect()


def test_line_breaks_are_not_digits(spark):
    rows = [("f", 1, "12\n", "5", "7", "2020:1:5:3:4:9"), ("f", 2, "12", "5", "7\r", "2020:1:5:3:4:9"), ("f", 3, " 12", "5", "7", "2020:1:5:3:4:9")]
    parsed = dump.parse_rating_dump(spark.createDataFrame(rows, schemas.RATING_DUMP))
    assert {r["row_num"] for r in parsed.filter("reason IS NULL").collect()} == {3}
    assert spark.range(1).select(release_year(F.lit("A (2014)\n"))).first()[0] is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Paris"])
def test_skipped_hours_of_the_session_zone_do_not_matter(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([("2020:3:8:2:30:0",)], "time_text string")
        assert enrich.with_unix_time(rows).first()["unix_time"] == 1583634600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_wide_ranges_are_binned_exactly(spark):
    ratings = spark.createDataFrame([(0,), (600_000_003,), (2_000_000_011,)], "rating int")
    assert [r["n"] for r in profile.rating_histogram(ratings).orderBy("bin").collect()] == [1, 0, 1, 0, 0, 0, 0, 0, 0, 1]
