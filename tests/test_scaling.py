"""What tasks read, sort and keep in memory when tables are too large to broadcast."""

import pytest

from reelstats import schemas
from reelstats.operators import enrich, genres

RATINGS = [(user, movie, (user * movie) % 11, 100 + user) for user in range(10) for movie in range(10)]


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture()
def stored_tables(spark, tmp_path):
    spark.createDataFrame(RATINGS, schemas.RATINGS).write.parquet(str(tmp_path / "ratings"))
    spark.createDataFrame([(m, "t", "War|Drama") for m in (1, 2, 2, 3)], schemas.MOVIES).write.parquet(str(tmp_path / "movies"))
    return spark.read.parquet(str(tmp_path / "ratings")), spark.read.parquet(str(tmp_path / "movies"))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_genre_preferences_are_counted_in_parts_of_bounded_size(stored_tables, monkeypatch):
    ratings, movies = stored_tables
    monkeypatch.setattr(genres, "RATINGS_PER_TASK", 5)
    counted = genres.user_genre_preferences(movies, ratings)
    assert counted.rdd.getNumPartitions() == len(RATINGS) // 5 + 1
    assert {(r["user_id"], r["genre"], r["n_ratings"]) for r in counted.collect()} == {(u, g, 4) for u in range(10) for g in ("War", "Drama")}


def test_time_text_is_parsed_once(spark):
    rows = spark.range(3).selectExpr("concat('2020:1:5:3:4:', id) AS time_text")
    read = enrich.with_unix_time(rows)
    assert read._jdf.queryExecution().optimizedPlan().toString().count("XXX") == 1
    assert [r["unix_time"] for r in read.orderBy("time_text").collect()] == [1578193440, 1578193441, 1578193442]
