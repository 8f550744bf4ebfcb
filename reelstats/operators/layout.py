"""Stored layouts: the liked table and a copy of the ratings clustered by user.

Writers never touch their input: a target that is, contains or lies inside
the input's location is refused before anything is written, because
overwriting a Parquet folder while reading it empties it.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.enrich import with_liked
from reelstats.schemas import RATING_COLUMNS, RATINGS
from reelstats.sources.tables import cast_strict
from reelstats.workspace import overlaps

# Rows per Parquet row group in the clustered copy: small enough that one
# user's rows span few groups, large enough to keep footers small.
CLUSTERED_ROW_GROUP_BYTES = 8 * 1024 * 1024


def refuse_overlap(target: str, sources: list) -> None:
    for src in sources:
        if overlaps(target, src):
            raise ValueError(f"target {target} overlaps the input location {src}")


def input_locations(df: DataFrame) -> list:
    """The tables that a DataFrame reads, as the paths given to the reader, and their files."""
    found = set(map(unquote, df.inputFiles()))
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found.update(roots.apply(i).toString() for i in range(roots.size()))
    return sorted(found)


def persist_liked(ratings: DataFrame, target: str) -> DataFrame:
    """Write the ratings with ``liked`` to ``target`` (replacing it) and read it back."""
    refuse_overlap(target, input_locations(ratings))
    with_liked(ratings.select(*RATING_COLUMNS)).write.mode("overwrite").parquet(target)
    return ratings.sparkSession.read.parquet(target)


def cluster_by_user(ratings: DataFrame, target: str, files: int) -> DataFrame:
    """Write ``ratings`` range-partitioned and sorted by ``user_id`` into ``files`` files.

    Range partitioning gives every file a user_id range disjoint from the
    others (NULL ids sort first and sit together), and sorting within files
    makes each row group cover a narrow range too. Parquet records the
    min/max per row group, so a later equality filter on ``user_id`` skips
    all files and row groups that cannot hold the user. A bloom filter on
    ``user_id`` also lets readers skip groups inside the range that lack it.
    """
    refuse_overlap(target, input_locations(ratings))
    key = F.col("user_id").asc_nulls_first()
    (
        ratings.select(*RATING_COLUMNS)
        .repartitionByRange(files, key)
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .option("parquet.block.size", CLUSTERED_ROW_GROUP_BYTES)
        .option("parquet.bloom.filter.enabled#user_id", "true")
        .parquet(target)
    )
    return ratings.sparkSession.read.parquet(target)


def user_ratings_clustered(spark: SparkSession, clustered_path: str, user_id: int = 255) -> DataFrame:
    """One user's rows from the clustered copy; row-group statistics prune the scan."""
    table = cast_strict(spark.read.parquet(clustered_path), RATINGS)
    return table.where(F.col("user_id") == F.lit(user_id).cast("long")).select(*RATING_COLUMNS)


def files_for(table_bytes: int, target_file_bytes: int = 32 * 1024 * 1024) -> int:
    """Number of output files so that each holds about ``target_file_bytes``, which one task sorts in memory."""
    return max(1, -(-table_bytes // target_file_bytes))
