"""Invariants over generated tables: totals, idempotence, layout and partitioning independence."""

import os
import shutil
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import enrich, genres, layout, profile, profiles, rankings
from reelstats.operators.topk import top_k_per_group
from tests.helpers import rows_of

# Generated, made-up tables for the properties.
ratings_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),
        st.one_of(st.none(), st.integers(1, 5)),
        st.one_of(st.none(), st.integers(-1, 12)),
        st.one_of(st.none(), st.integers(0, 2_000_000_000)),
    ),
    min_size=0,
    max_size=40,
)
movie_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 5)),
        st.sampled_from(["A (2001)", "B (2002)", None]),
        st.one_of(st.none(), st.sampled_from(["", "x", "x|y", "y|y|", "|z"])),
    ),
    min_size=0,
    max_size=10,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ratings_rows)
def test_counts_add_up(spark, rows):
    r = spark.createDataFrame(rows, schemas.RATINGS)
    present = sum(1 for x in rows if x[2] is not None)
    hist = profile.rating_histogram(r).collect()
    freq = profile.rating_frequency(r).collect()
    assert sum(x["n"] for x in hist) == present
    assert sum(x["n"] for x in freq) == present
    assert (len(hist) == 10) == (present > 0)


@SETTINGS
@given(rows=ratings_rows)
def test_liked_is_idempotent(spark, rows):
    r = spark.createDataFrame(rows, schemas.RATINGS)
    once = enrich.with_liked(r)
    assert rows_of(enrich.with_liked(once)) == rows_of(once)


@SETTINGS
@given(rows=ratings_rows, movies=movie_rows, parts=st.integers(1, 7))
def test_repartitioning_changes_nothing(spark, rows, movies, parts):
    r = spark.createDataFrame(rows, schemas.RATINGS)
    m = spark.createDataFrame(movies, schemas.MOVIES)
    r2, m2 = r.repartition(parts), m.repartition(parts)
    for job in (rankings.top_movies, genres.genre_avg_rating, genres.top_genres, rankings.best_movie_per_year):
        assert rows_of(job(m, r)) == rows_of(job(m2, r2))


@SETTINGS
@given(rows=ratings_rows)
def test_clustered_lookup_equals_plain_lookup(spark, rows):
    r = spark.createDataFrame(rows, schemas.RATINGS)
    folder = tempfile.mkdtemp(prefix="prop-layout-")
    try:
        target = os.path.join(folder, "by_user")
        layout.cluster_by_user(r, target, 3)
        for user in (1, 3, 6):
            assert rows_of(layout.user_ratings_clustered(spark, target, user)) == rows_of(profiles.user_ratings(r, user))
    finally:
        shutil.rmtree(folder)


def test_salted_top_k_matches_plain_window_on_a_hot_group(spark):
    # One group holds most rows, as a dominant genre would.
    rows = [("hot", i, (i * 7919) % 101) for i in range(3000)] + [("cold", i, i % 5) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 10, salt_key="id", salt=16)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).where("rank < 10")
    assert rows_of(got) == rows_of(want)
