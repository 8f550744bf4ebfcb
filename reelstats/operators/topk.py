"""Exact top-k per group that stays balanced when one group is huge.

A plain ``row_number()`` window sends every row of a group to one task, so a
group holding a third of the rows becomes one giant sort. Here each group is
first split into ``salt`` sub-groups by a hash of a row key; each sub-group
keeps its own best k rows (a bounded window), and only those ``salt * k``
candidates per group are ranked again. The final ranking is exact because
every row of a group's true top k is in its sub-group's top k.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list,
    order_cols: list,
    k: int,
    salt_key: str,
    salt: int = 32,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep each group's best ``k`` rows by ``order_cols``, numbered 0..k-1 in ``rank_col``.

    ``order_cols`` must give a total order within a group (end with a unique
    key) so that the result is deterministic.
    """
    order: list[Column] = [c if isinstance(c, Column) else F.col(c) for c in order_cols]
    bucket = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt))
    local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    candidates = (
        df.withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        candidates.withColumn(rank_col, (F.row_number().over(final) - 1).cast("int"))
        .where(F.col(rank_col) < k)
    )


def top_k(df: DataFrame, order_cols: list, k: int, rank_col: str | None = None) -> DataFrame:
    """Global top ``k`` (a ``TakeOrderedAndProject``), optionally numbered from 0."""
    order = [c if isinstance(c, Column) else F.col(c) for c in order_cols]
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows reach this window, so a single partition is fine.
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, (F.row_number().over(w) - 1).cast("int"))


def number_in_order(df: DataFrame, order_cols: list, path: str, column: str) -> DataFrame:
    """``df`` stored at ``path`` and numbered from 0 in ``order_cols``, without sorting it in one task.

    Tasks sort consecutive ranges of rows and number their own; the sizes of
    the ranges before give each its start. ``order_cols`` must give a total order.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumns(
        {"_part": F.spark_partition_id(), "_place": place}
    ).write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    # One row per range, so this window over all of them stays small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    return stored.join(starts, "_part").select(*df.columns, (F.col("_start") + F.col("_place")).alias(column))
