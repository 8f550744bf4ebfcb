"""Estimates stay within their stated error against exact answers."""

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstats.operators import approx, genres, profile
from reelstats.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, data_root, request):
    d = os.path.join(data_root, request.param)
    return tables.scan_movies(spark, d), tables.scan_ratings(spark, d)


def test_user_count_estimate(data):
    _, r = data
    exact = profile.user_count(r).first()[0]
    est = approx.approx_user_count(r).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_raters_per_movie_estimate(data):
    _, r = data
    exact = r.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count_distinct("user_id").alias("x"))
    est = approx.approx_distinct_raters_per_movie(r)
    j = exact.join(est, "movie_id", "full")
    assert j.where(F.col("x").isNull() | F.col("n_users_est").isNull()).count() == 0
    bad = j.where(
        F.when(F.col("x") < 20, F.abs(F.col("x") - F.col("n_users_est")) > 1).otherwise(
            F.abs(F.col("x") - F.col("n_users_est")) > 0.05 * F.col("x")
        )
    )
    assert bad.count() == 0


def _exact_positions(df, group, p):
    """Value at sorted position ceil(p * n) within each group, by brute force."""
    w = Window.partitionBy(group).orderBy("rating")
    ranked = df.select(group, "rating", F.row_number().over(w).alias("pos"), F.count(F.lit(1)).over(Window.partitionBy(group)).alias("n"))
    return ranked.where(F.col("pos") == F.ceil(F.col("n") * p)).select(group, F.col("rating").alias("want"), "n")


def test_median_is_the_middle_value(data):
    _, r = data
    rated = r.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    want = _exact_positions(rated, "movie_id", 0.5).where(F.col("n") >= 6)
    got = approx.approx_median_rating_per_movie(r)
    j = want.join(got, "movie_id", "full")
    assert j.where(F.col("want").isNull() | F.col("median_rating").isNull()).count() == 0
    assert j.where((F.col("want") != F.col("median_rating")) | (F.col("n") != F.col("n_ratings"))).count() == 0


def test_genre_quartiles(data):
    m, r = data
    occ = genres.explode_genres(genres.genre_ratings(m, r))
    got = genres.approx_genre_quartiles(m, r)
    for p, col in [(0.25, "q1"), (0.5, "q2"), (0.75, "q3")]:
        want = _exact_positions(occ, "genre", p)
        j = want.join(got, "genre", "full")
        assert j.where(F.col("want").isNull() | F.col(col).isNull()).count() == 0
        assert j.where(F.col("want") != F.col(col)).count() == 0


def test_most_rated_movies(data):
    _, r = data
    counts = r.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()).groupBy("movie_id").count()
    top = approx.approx_most_rated_movies(r).collect()
    assert len(top) == min(20, counts.count())
    c20 = sorted((x["count"] for x in counts.collect()), reverse=True)[19]
    exact = {x["movie_id"]: x["count"] for x in counts.collect()}
    assert all(exact[x["movie_id"]] >= c20 and exact[x["movie_id"]] == x["n_est"] for x in top)


def test_sampled_frequency(data):
    _, r = data
    f = 0.1
    exact = profile.rating_counts(r).collect()
    total = sum(x["n"] for x in exact)
    est = {x["rating"]: x["pct_est"] for x in profile.sampled_rating_frequency(r, f, seed=3).collect()}
    again = {x["rating"]: x["pct_est"] for x in profile.sampled_rating_frequency(r, f, seed=3).collect()}
    assert est == again
    for x in exact:
        pct = 100.0 * x["n"] / total
        bound = 4 * math.sqrt(pct * (100 - pct) / (f * total)) + 0.5
        if pct >= 2:
            assert x["rating"] in est
        assert abs(est.get(x["rating"], 0.0) - pct) <= bound
