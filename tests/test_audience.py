"""Learned and iterative jobs against brute force, on ratings made up for the tests."""

import numpy as np
import pytest

from reelstats import schemas
from reelstats.operators import adjusted, audience
from reelstats.operators.topk import number_in_order

CUTOFF = 1704067200


def made_up_ratings(n=600, users=40, movies=25, seed=2):
    random = np.random.default_rng(seed)
    at = CUTOFF + random.integers(-700, 200, n) * 86400 + random.integers(0, 86400, n)
    movie = np.minimum(random.geometric(0.12, n), movies)
    return [tuple(map(int, row)) for row in zip(random.integers(1, users, n), movie, random.integers(0, 11, n), at)]


def test_adjusted_scores_solve_the_system(spark, tmp_path):
    rows = [*dict(((u, m), (u, m, r, t)) for u, m, r, t in sorted(made_up_ratings(), key=lambda r: (r[3], r[2]))).values()]
    odd = [(1, 99, None, CUTOFF), (None, 1, 5, CUTOFF), (2, 98, 11, CUTOFF)]
    ratings = spark.createDataFrame(rows + odd + rows[:50], schemas.RATINGS)
    movies = spark.createDataFrame([(1, "b", None), (1, "a", None), (2, None, None), (2, None, None)], schemas.MOVIES)
    got = {r["movie_id"]: r for r in adjusted.rater_adjusted_movie_scores(ratings, movies, str(tmp_path), m=6).collect()}
    u, users = np.unique([r[0] for r in rows], return_inverse=True)
    v, seen = np.unique([r[1] for r in rows], return_inverse=True)
    score = np.array([r[2] for r in rows], float)
    size = len(u) + len(v)
    system, known = 6 * np.eye(size), np.zeros(size)
    for a, b, e in zip(users, seen + len(u), score - score.mean()):
        system[a, a] += 1
        system[b, b] += 1
        system[a, b] += 1
        system[b, a] += 1
        known[[a, b]] += e
    want = score.mean() + np.linalg.solve(system, known)[len(u):]
    assert [got[m]["score"] for m in v.tolist()] == pytest.approx(want, abs=1e-7)
    assert len(got) == len(v) and got[1]["title"] == "a" and got[2]["title"] is None
    with pytest.raises(RuntimeError):
        adjusted.rater_adjusted_movie_scores(ratings, movies, str(tmp_path), most_steps=1)
    assert adjusted.rater_adjusted_movie_scores(ratings.limit(0), movies, str(tmp_path)).count() == 0


def test_return_prediction_reads_nothing_later(spark, tmp_path):
    rows = made_up_ratings(3000, users=300)
    predict = lambda some, name: {r["user_id"]: r for r in audience.user_return_prediction(spark.createDataFrame(some, schemas.RATINGS), str(tmp_path / name)).collect()}
    full, early = predict(rows, "a"), predict([r for r in rows if r[3] < CUTOFF], "b")
    back = {u for u, _, _, at in rows if CUTOFF <= at < CUTOFF + 90 * 86400}
    assert {u: r["returned"] for u, r in full.items()} == {u: int(u in back) for u in {r[0] for r in rows if r[3] < CUTOFF}}
    assert {u: r["p_return"] for u, r in early.items()} == pytest.approx({u: r["p_return"] for u, r in full.items()})
    assert {r["p_return"] for r in predict([(5, 1, 1, CUTOFF - 86400)], "c").values()} == {0.5}


def test_number_in_order(spark, tmp_path):
    numbers = np.random.default_rng(1).permutation(5000).tolist()
    df = spark.createDataFrame([(n,) for n in numbers], "n long").repartition(7)
    got = number_in_order(df, ["n"], str(tmp_path / "numbers"), "place")
    assert got.where("place <> n").isEmpty() and got.count() == 5000


def test_return_prediction_reads_the_ratings_once(spark, tmp_path):
    rows = [(user, 5, 7, 86400 * day) for user in (1, 2) for day in (19000, 19000, 19500)]
    audience.user_return_prediction(spark.createDataFrame(rows, schemas.RATINGS), str(tmp_path)).collect()
    assert spark.read.parquet(str(tmp_path / "days")).count() == 4
