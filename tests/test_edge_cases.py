"""Small hand-built tables with the awkward cases: NULLs, repeats, boundaries, ties."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions import ratio_half_up
from reelstats.operators import enrich, genres, layout, profile, rankings
from reelstats.workspace import overlaps

# Made-up catalogue and ratings for the test, built to hit each awkward case.
MOVIES = [
    (1, "Alpha (2001)", "Drama|War"),
    (2, "Beta (2002)", "Drama"),
    (3, "Gamma (2003)", "News"),
    (4, "Alpha (2001)", None),
    (5, "Empty (2005)", ""),
    (6, "Twice (2006)", "War|War"),
    (7, "Unrated (2007)", "Sport"),
    (8, "Dup (2008)", "Music"),
    (8, "Dup (2008)", "Music"),
    (None, "No id (2009)", "Drama"),
]

RATINGS = [
    (1, 1, 8, 1577836800), (2, 1, 8, 1590000000), (3, 1, 8, 1590000000),
    (4, 1, 8, 1590000000), (5, 1, 9, 1590000000), (6, 1, 9, 1609459199),
    (1, 2, 9, 1577836799), (2, 2, 9, 1590000000), (3, 2, 9, 1590000000),
    (4, 2, 9, 1590000000), (5, 2, 9, 1590000000), (6, 2, 9, 1590000000), (1, 2, 9, 1609459200),
    (1, 3, 10, 1590000000), (2, 3, 10, 1590000000), (3, 3, 10, 1590000000),
    (4, 3, 10, 1590000000), (5, 3, 10, 1590000000), (7, 3, None, 1590000000),
    (1, 4, 6, 1590000000), (2, 4, 7, 1590000000), (3, 4, 6, 1590000000), (4, 4, 7, 1590000000),
    (5, 4, 6, 1590000000), (6, 4, 7, 1590000000), (255, 4, 6, 1590000000),
    (1, 8, 9, None), (2, 8, 9, None), (3, 8, 9, None),
    (255, 5, 0, 1590000000), (None, 6, 2, 1590000000), (255, 99, 5, 1590000000),
]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(MOVIES, schemas.MOVIES), spark.createDataFrame(RATINGS, schemas.RATINGS)


def ratings_of(spark, values):
    return spark.createDataFrame([(1, 1, v, 0) for v in values], schemas.RATINGS)


def test_counts(tables):
    m, r = tables
    assert profile.non_null_ratings(r).count() == 31
    assert profile.movie_count(m).first()[0] == 8
    assert profile.user_count(r).first()[0] == 8
    assert profile.rating_range(r).collect()[0] == (0, 10)


def test_liked(tables):
    _, r = tables
    counts = {row["liked"]: row["count"] for row in enrich.with_liked(r).groupBy("liked").count().collect()}
    assert counts == {0: 7, 1: 24, None: 1}
    twice = enrich.with_liked(enrich.with_liked(r))
    assert twice.columns == schemas.RATING_COLUMNS + ["liked"]


def test_liked_values(spark):
    got = [r["liked"] for r in enrich.with_liked(ratings_of(spark, [-1, 0, 6, 7, 10, 11, None])).collect()]
    assert got == [None, 0, 0, 1, 1, None, None]


def test_period_both_bounds_inclusive(tables):
    _, r = tables
    assert enrich.ratings_in_period(r).count() == 27
    paris = enrich.ratings_in_period(r, "2020-01-01 00:00:00", "2020-12-31 23:59:59", "Europe/Paris")
    paris_times = {x["rating_timestamp"] for x in paris.collect()}
    assert 1577836799 in paris_times and 1609459199 not in paris_times
    assert paris.count() == 27


def test_user_lookup(tables):
    from reelstats.operators import profiles

    _, r = tables
    assert profiles.user_ratings(r, 255).count() == 3


def test_genre_pairs_and_explode(tables):
    m, r = tables
    pairs = genres.genre_ratings(m, r)
    assert pairs.count() == 26
    assert genres.explode_genres(pairs).count() == 33


def test_histogram_bins(tables):
    _, r = tables
    got = [row["n"] for row in profile.rating_histogram(r).orderBy("bin").collect()]
    assert got == [1, 0, 1, 0, 0, 1, 4, 3, 4, 17]


def test_frequency_percentages(tables):
    _, r = tables
    got = [row["pct"] for row in profile.rating_frequency(r).orderBy("rating").collect()]
    assert got == [3.23, 0.0, 3.23, 0.0, 0.0, 3.23, 12.9, 9.68, 12.9, 38.71, 16.13]


def test_top_genres(tables):
    m, r = tables
    got = [(x["rank"], x["genre"], round(x["avg_rating"], 9), x["n_ratings"]) for x in genres.top_genres(m, r).collect()]
    assert got == [
        (0, "News", 10.0, 5), (1, "Music", 9.0, 6), (2, "Drama", round(113 / 13, 9), 13),
        (3, "War", 6.75, 8), (4, "", 0.0, 1),
    ]


def test_top_movies_and_periods(tables):
    m, r = tables
    top = [tuple(x) for x in rankings.top_movies(m, r).select("movie_id", "avg_rating", "n_ratings").collect()]
    assert top == [(2, 9.0, 7), (8, 9.0, 6), (1, 8.33, 6), (4, 6.43, 7)]
    best = rankings.best_movie_in_period(m, r).select("movie_id", "avg_rating", "n_ratings").collect()
    assert [tuple(x) for x in best] == [(1, 8.33, 6)]
    min5 = rankings.top_movies(m, r, min_ratings=5).select("movie_id").collect()
    assert [x[0] for x in min5] == [3, 2, 8, 1, 4]
    most = rankings.most_rated_in_period(m, r).select("movie_id", "avg_rating", "n_ratings").collect()
    assert [tuple(x) for x in most] == [(4, 6.43, 7)]
    title = rankings.movie_avg_rating(m, r).where(F.col("movie_id") == 8).first()["title"]
    assert title == "Dup (2008)"


def test_liked_share_by_genre(tables):
    m, r = tables
    got = [(x["genre"], x["liked_share"]) for x in genres.top_genres_by_liked(m, r).collect()]
    assert got == [("Drama", 1.0), ("Music", 1.0), ("News", 1.0), ("War", 0.75), ("", 0.0)]


def test_empty_period_gives_no_rows(tables):
    m, r = tables
    assert rankings.best_movie_in_period(m, r, 0, 10).count() == 0


def test_rounded_ordering(spark):
    m = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "c", "x")], schemas.MOVIES)
    rows = [(1, 1, 8, 0)] * 4 + [(1, 1, 9, 0)] * 2  # sum 50 over 6
    rows += [(1, 2, 8, 0)] * 133 + [(1, 2, 9, 0)] * 67  # sum 1667 over 200
    rows += [(1, 3, 8, 0)] * 66 + [(1, 3, 9, 0)] * 34  # sum 834 over 100
    r = spark.createDataFrame(rows, schemas.RATINGS)
    got = [(x["movie_id"], x["avg_rating"]) for x in rankings.top_movies(m, r).collect()]
    assert got == [(2, 8.34), (3, 8.34), (1, 8.33)]


def test_genre_mean_is_not_mean_of_movie_means(spark):
    m = spark.createDataFrame([(1, "a", "G"), (2, "b", "G")], schemas.MOVIES)
    r = spark.createDataFrame([(1, 1, 10, 0), (1, 2, 0, 0), (2, 2, 0, 0), (3, 2, 0, 0)], schemas.RATINGS)
    assert genres.genre_avg_rating(m, r).first()["avg_rating"] == 2.5


def test_frequency_gaps_and_empty(spark):
    got = [tuple(x) for x in profile.rating_frequency(ratings_of(spark, [3, 5, 5, None])).orderBy("rating").collect()]
    assert got == [(3, 1, 33.33), (4, 0, 0.0), (5, 2, 66.67)]
    empty = ratings_of(spark, [None, None])
    assert profile.rating_frequency(empty).count() == 0
    assert profile.rating_histogram(empty).count() == 0
    assert profile.rating_range(empty).count() == 0


def test_constant_histogram(spark):
    rows = profile.rating_histogram(ratings_of(spark, [7, 7])).orderBy("bin").collect()
    assert rows[0]["bin_lo"] == 6.5 and rows[-1]["bin_hi"] == 7.5
    assert [x["n"] for x in rows] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


def test_unix_time_parsing(spark):
    df = spark.createDataFrame([("2020:01:01:00:00:00",), ("2020:1:1:0:0:0",)], "time_text string")
    utc = [x["unix_time"] for x in enrich.with_unix_time(df).collect()]
    paris = [x["unix_time"] for x in enrich.with_unix_time(df, zone="Europe/Paris").collect()]
    assert utc == [1577836800, 1577836800]
    assert paris == [1577833200, 1577833200]
    bad = spark.createDataFrame([("2020:02:30:00:00:00",)], "time_text string")
    with pytest.raises(Exception):
        enrich.with_unix_time(bad).collect()


def test_half_up_rounding(spark):
    row = spark.range(1).select(ratio_half_up(F.lit(41), F.lit(40)).alias("x")).first()
    assert row["x"] == 1.03


def test_require_non_null_fails_even_when_unread(spark):
    df = spark.createDataFrame([("Drama", 5), (None, 3)], "genre string, rating int")
    with pytest.raises(Exception, match="genre"):
        genres.require_non_null(df).count()
    ok = spark.createDataFrame([("", 5)], "genre string, rating int")
    assert genres.require_non_null(ok).count() == 1


def test_writers_refuse_their_input(spark, tables):
    _, r = tables
    folder = tempfile.mkdtemp(prefix="overlap-test-")
    try:
        src = os.path.join(folder, "ratings")
        r.write.parquet(src)
        stored = spark.read.parquet(src)
        with pytest.raises(ValueError):
            layout.persist_liked(stored, src)
        with pytest.raises(ValueError):
            layout.cluster_by_user(stored, os.path.join(src, "inside"), 2)
        assert spark.read.parquet(src).count() == len(RATINGS)
        out = layout.persist_liked(stored, os.path.join(folder, "liked"))
        assert out.count() == len(RATINGS)
        again = layout.persist_liked(stored, os.path.join(folder, "liked"))
        assert again.count() == len(RATINGS)
    finally:
        shutil.rmtree(folder)


def test_writers_refuse_folders_of_files_with_any_name(spark, tables, tmp_path):
    _, r = tables
    r.coalesce(1).write.parquet(str(tmp_path / "written"))
    source = tmp_path / "day=1" / "ratings"
    source.mkdir(parents=True)
    file = next((tmp_path / "written").glob("part-*.parquet"))
    (source / "export-1.parquet").write_bytes(file.read_bytes())
    stored = spark.read.parquet(str(source))
    for target in (source, source / "liked", tmp_path / "day=1"):
        with pytest.raises(ValueError):
            layout.persist_liked(stored, str(target))
    assert stored.count() == len(RATINGS)
    assert layout.persist_liked(stored, str(tmp_path / "day=1" / "liked")).count() == len(RATINGS)


@pytest.mark.parametrize("a, b, same", [
    ("hdfs:///data/ratings", "hdfs://nn:8020/data/ratings/part-0.parquet", True),
    ("hdfs://service/data", "hdfs://nn:8020/data/ratings", True),
    ("/data/ratings", "hdfs://nn:8020/data/ratings/year=2020", True),
    ("s3a://bucket/ratings", "s3://bucket/ratings/x", True),
    ("s3a://bucket/ratings", "s3a://other/ratings", False),
    ("hdfs:///data/ratings", "hdfs://nn:8020/data/ratings_liked", False),
    ("file:///data/ratings", "hdfs://nn:8020/data/ratings", False),
    ("file:/data/ratings", "/data/ratings/x", True),
])
def test_paths_that_overlap(a, b, same):
    assert overlaps(a, b) == overlaps(b, a) == same


def test_preview_shows_ratings(spark, tables):
    _, r = tables
    shown = profile.preview_ratings(r)
    assert shown.count() == 10
    assert shown.exceptAll(r.select(*shown.columns)).isEmpty()


def test_wide_frequency_matches_long(spark, tables):
    _, r = tables
    wide = profile.rating_frequency_wide(r).collect()
    assert len(wide) == 1
    long_rows = profile.rating_frequency(r).collect()
    assert {f"prop_{x['rating']}": x["pct"] for x in long_rows} == wide[0].asDict()
    negative = profile.rating_frequency_wide(ratings_of(spark, [-1, 1, 1]))
    assert negative.columns == ["prop_-1", "prop_0", "prop_1"]


def test_sessions_across_bucket_edges(spark):
    from reelstats.operators import profiles

    times = [0, 1800, 3601, 3700, 7301, 7301]
    r = spark.createDataFrame([(9, 1, 5, t) for t in times] + [(None, 1, 5, 0), (9, 1, 5, None)], schemas.RATINGS)
    row = profiles.user_session_counts(r).collect()
    assert [tuple(x) for x in row] == [(9, 3, 6)]
