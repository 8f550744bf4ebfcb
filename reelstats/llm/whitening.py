"""Whitening of embeddings: uncorrelated components of equal spread.

The principal directions come from Golub-Kahan-Lanczos bidiagonalisation of the
table of centred vectors X. It takes turns in multiplying X by a direction v and
its transpose by the result u, each made orthogonal to all earlier ones, which
turns X into a small matrix with two diagonals. Spark does both products in one
pass, where every task works on its own vectors; u never leaves the tasks,
because it is X times a short vector of weights. The driver holds a few square
matrices with a row for each dimension.

Vectors are placed on a grid first, so that equal ones can be told exactly and
means and distances are whole numbers.
"""

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables

#: Grid steps for each unit, and what is added so that places on the grid are positive.
STEPS, SHIFT = 64, 1_000_000
#: Spread, relative to the widest direction, below which a direction counts as flat.
FLAT = 1e-10


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Usable rows of ``vectors`` with ``x`` in place of ``column``: the grid places as packed 64-bit integers.

    Rows are left out if the vector is null or empty, or holds an entry that is
    null, not finite or too large for a 64-bit integer. So are rows whose vector
    has another length than most (the longer one if lengths are equally common).
    """
    entry = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0**56)
    usable = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, entry))
    length = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = [c for c in vectors.columns if c not in (column, "x")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[column].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            x = (np.floor(values * STEPS).astype(np.int64) + SHIFT).reshape(batch.num_rows, -1)
            yield pa.record_batch([*(batch[c] for c in kept), pa.array([row.tobytes() for row in x], pa.binary())], [*kept, "x"])

    schema = vectors.select(*kept, F.lit(b"").alias("x")).schema
    return usable.filter(F.size(column) == (length["length"] if length else 0)).select(*kept, column).mapInArrow(place, schema)


def places(batch: pa.RecordBatch) -> np.ndarray:
    """The grid places of a batch, a row for each vector."""
    packed = batch["x"]
    _, offsets, data = packed.buffers()
    low, *_, high = np.frombuffer(offsets, np.int32)[packed.offset : packed.offset + len(packed) + 1].tolist() or [0, 0]
    return np.frombuffer(data, np.uint8)[low:high].view(np.int64).reshape(len(packed), -1)


class Centre(NamedTuple):
    """Number of vectors and the sum of each dimension, as exact integers."""

    n: int
    sums: list[int]

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """The means as whole numbers and what remains of the sums."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums), strict=True)
        return np.array(whole, np.int64), np.array(rest, np.int64)


def centred(batch: pa.RecordBatch, centre: Centre) -> np.ndarray:
    """Grid places less their means. The whole part is taken off as integers, so that no digit is lost."""
    whole, rest = centre.parts()
    return (places(batch) - whole) - rest / centre.n


def _sums(vectors: DataFrame, part) -> np.ndarray:
    """Sum of the arrays that ``part`` makes of each batch. Few tasks run, each of which returns one array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(batch)
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"part": pa.array([total.ravel().tolist()], pa.list_(pa.float64()))})

    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    found = vectors.select("x").coalesce(tasks).mapInArrow(add, "part array<double>").toArrow()["part"]
    return np.sum([x.as_py() for x in found], axis=0)


def centre_of(vectors: DataFrame) -> Centre | None:
    """The centre of ``vectors`` (x), None without vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = places(batch)
                # Both halves are small enough to add up whole batches.
                high, low = (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)
                yield pa.record_batch({"at": np.arange(x.shape[1]), "n": np.full(x.shape[1], len(x)), "high": high, "low": low})

    found = vectors.select("x").mapInArrow(add, "at long, n long, high long, low long").groupBy("at").agg(
        F.sum("n").alias("n"), *(F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low"))
    ).orderBy("at").collect()
    return Centre(found[0]["n"], [(int(r["high"]) << 32) + int(r["low"]) for r in found]) if found else None


def bidiagonalise(vectors: DataFrame, centre: Centre) -> tuple[np.ndarray, np.ndarray]:
    """Directions V and a small matrix B with X V = U B, where V and U have orthonormal columns.

    There are as many steps as dimensions, each of which costs one pass over the
    vectors. Where a step leads to nothing new, as happens if variances are equal
    or zero, the next one starts in a new direction.
    """
    d = len(centre.sums)
    random = np.random.default_rng(3)
    # A column for each step: its direction v, the weights that make its u, and the transpose of X times u.
    directions, weights, back = (np.empty((d, 0)) for _ in range(3))
    diagonal, above = [], []
    v, width = np.zeros(d), 0.0
    for step in range(d):
        flat = FLAT * max(diagonal + above, default=0)
        if width <= flat:
            v, width = random.normal(size=d), 0.0
        for _ in range(2):
            v = v / np.linalg.norm(v)
            v = v - directions @ (directions.T @ v)
        v /= np.linalg.norm(v)
        weight = v - width * weights[:, -1] if step else v

        def products(batch: pa.RecordBatch, weight=weight, earlier=weights) -> np.ndarray:
            x = centred(batch, centre)
            u = x @ weight
            return np.concatenate([[u @ u], x.T @ u, (x @ earlier).T @ u])

        size, *rest = _sums(vectors, products)
        transposed, overlap = np.split(np.array(rest), [d])
        length = np.sqrt(max(0.0, size - overlap @ overlap))
        if length <= flat:
            length, weight, transposed = 0.0, np.zeros(d), np.zeros(d)
        else:
            weight = (weight - weights @ overlap) / length
            transposed = (transposed - back @ overlap) / length
        if step:
            above.append(width)
        diagonal.append(length)
        directions, weights, back = (np.column_stack(x) for x in ((directions, v), (weights, weight), (back, transposed)))
        v = transposed - length * v
        v = v - directions @ (directions.T @ v)
        width = float(np.linalg.norm(v))
    return directions, np.diag(diagonal) + np.diag(above, 1)


class Components(NamedTuple):
    """Up to ``most`` directions of greatest variance, a column each, with their variances and that of all dimensions together."""

    centre: Centre
    directions: np.ndarray
    variance: np.ndarray
    total: float

    def whiten(self, batch: pa.RecordBatch) -> np.ndarray:
        return centred(batch, self.centre) @ self.directions / np.sqrt(self.variance)


def fit(vectors: DataFrame, most: int = 16) -> Components | None:
    """The principal components of ``vectors`` (x, packed grid places). None if there are none: no vectors, or all equal."""
    centre = centre_of(vectors)
    if centre is None:
        return None
    directions, small = bidiagonalise(vectors, centre)
    _, spread, turn = np.linalg.svd(small)
    wide = np.flatnonzero(spread > FLAT * spread[0])[:most]
    if not len(wide):
        return None
    found = directions @ turn[wide].T
    found = found * np.sign(found[np.abs(found).argmax(0), np.arange(len(wide))])
    return Components(centre, found, spread[wide] ** 2 / centre.n, float(np.square(spread).sum()) / centre.n)


def identity_error(vectors: DataFrame, components: Components) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = components.whiten(batch)
        return white.T @ white

    found = _sums(vectors, products).reshape(2 * (len(components.variance),)) / components.centre.n
    return float(np.abs(found - np.eye(len(found))).max())


def deviations(batch: pa.RecordBatch, centre: Centre) -> list[int]:
    """For each vector the sum of (n x - S)^2 over its dimensions, exactly."""
    whole, rest = centre.parts()
    x = places(batch) - whole
    if x.shape[1] * float(np.abs(x).max(initial=1)) * max(float(np.abs(x).max(initial=1)), centre.n) >= 2.0**62:
        x, rest = x.astype(object), rest.astype(object)
    squares, mixed, last = (x * x).sum(1).tolist(), (x * rest).sum(1).tolist(), sum(r * r for r in rest.tolist())
    return [centre.n**2 * a - 2 * centre.n * b + last for a, b in zip(squares, mixed, strict=True)]


def transform(vectors: DataFrame, components: Components) -> DataFrame:
    """``vectors`` with ``whitened`` (array of double) and ``deviation`` in place of ``x``.

    ``deviation`` is the squared distance from the centre times n^2, null beyond 38 digits.
    """
    kept = [c for c in vectors.columns if c not in ("x", "whitened", "deviation")]

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = [Decimal(v) if v < 10**38 else None for v in deviations(batch, components.centre)]
            white = pa.array(list(components.whiten(batch)), pa.list_(pa.float64()))
            yield pa.record_batch([*(batch[c] for c in kept), white, pa.array(far, pa.decimal128(38, 0))], [*kept, "whitened", "deviation"])

    added = (F.array(F.lit(0.0)).alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation"))
    return vectors.select(*kept, "x").mapInArrow(whitened, vectors.select(*kept, *added).schema)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row of the embeddings in up to 16 whitened components, fitted to each distinct vector once."""
    vectors = tables.store(on_grid(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")), "grid-vectors")
    distinct = tables.store(vectors.select("x").distinct(), "distinct-vectors")
    found = fit(distinct)
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, (found.variance / found.total).tolist()))
    return transform(vectors, found).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.centre.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(identity_error(distinct, found)).alias("identity_error"),
    )
