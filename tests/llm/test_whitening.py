"""Whitening against the covariance matrix of small tables made up for the tests."""

import numpy as np
import pytest

from reelstats.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def exact(vectors):
    x = np.floor(64 * np.array(vectors, float)).astype(int).astype(object) + 1_000_000
    distinct = [list(v) for v in dict.fromkeys(map(tuple, x.tolist()))]
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    deviation = [sum((n * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x.tolist()]
    y = np.array(distinct, float) - np.array(sums, float) / n
    return np.linalg.eigvalsh(y.T @ y / n)[::-1], deviation


def random_vectors(n=60, d=6):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(n, d)) * np.arange(1, d + 1)).tolist()
    return vectors + vectors[:5] + [vectors[0]] * 40


CASES = {
    "random": (random_vectors(), 6),
    "equal variances": ([[s * (i == k) for i in range(5)] for k in range(5) for s in (-1.0, 1.0)], 5),
    "flat": ([[1.0 * a, 2.0 * a, 1.0, 1.0] for a in range(9)], 1),
    "fewer vectors than dimensions": (np.random.default_rng(1).normal(size=(4, 9)).tolist(), 3),
    "far apart": ([[2.0**40, 0.0], [0.0, 1.0], [-(2.0**41), 5.0]], 1),
}


@pytest.mark.parametrize("name", CASES)
def test_components(spark, name):
    vectors, wide = CASES[name]
    on_grid = whitening.on_grid(table(spark, vectors))
    distinct = on_grid.select("x").distinct()
    found = whitening.fit(distinct)
    variance, deviation = exact(vectors)
    assert found.variance == pytest.approx(variance[:wide], rel=1e-9)
    assert found.total == pytest.approx(variance.sum(), rel=1e-9)
    assert np.allclose(found.directions.T @ found.directions, np.eye(wide), atol=1e-9)
    assert whitening.identity_error(distinct, found) < 1e-6
    got = {r["vec_id"]: r for r in whitening.transform(on_grid, found).collect()}
    assert [got[i]["deviation"] for i in range(len(vectors))] == deviation
    if name != "far apart":
        white = np.array(list({tuple(v): got[i]["whitened"] for i, v in enumerate(vectors)}.values()))
        assert np.allclose(white.T @ white / found.centre.n, np.eye(wide), atol=1e-9)


def test_unusable_rows(spark):
    good = [[0.5, 1.0], [1.5, -1.0], [0.0, 0.0]]
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1e300, 1.0], [1.0], [1.0, 2.0, 3.0]]
    got = whitening.on_grid(table(spark, good + bad))
    assert got.columns == ["vec_id", "x"]
    assert sorted(r["vec_id"] for r in got.collect()) == [0, 1, 2]


def test_nothing_to_fit(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitening.fit(whitening.on_grid(table(spark, vectors)).select("x").distinct()) is None


def test_registered_columns(spark, sf001):
    got = whitening.whiten_embeddings(spark, sf001)
    assert got.dtypes == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
        ("whitened", "double"), ("explained", "double"), ("identity_error", "double"),
    ]
    assert got.agg({"component": "max", "identity_error": "max"}).first()[0] == 16
