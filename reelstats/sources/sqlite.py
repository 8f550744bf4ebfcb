"""Parallel import of a table from a single-file SQLite database.

A Python data source splits the table into ``rowid`` ranges, one input
partition each, and every executor opens the file read-only and reads its own
range; the driver only asks SQLite for the smallest and largest rowid. A
table without rowids is read as one partition. A stored value that is not an
integer in range for its column fails the job instead of becoming NULL.

The file must be reachable at the same path from every executor and must not
change while it is read.
"""

import sqlite3
import urllib.parse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT_NAME = "reelstats_sqlite"

# Larger tables get more splits than asked for, so that tasks stay short.
ROWS_PER_SPLIT = 2_000_000
ROWS_PER_BATCH = 10_000

_INT_RANGES = {
    "bigint": (-(2 ** 63), 2 ** 63 - 1),
    "long": (-(2 ** 63), 2 ** 63 - 1),
    "int": (-(2 ** 31), 2 ** 31 - 1),
    "integer": (-(2 ** 31), 2 ** 31 - 1),
}

_ARROW_INTS = {"bigint": pa.int64(), "int": pa.int32()}


def _connect(path: str) -> sqlite3.Connection:
    uri = "file:" + urllib.parse.quote(path) + "?mode=ro"
    return sqlite3.connect(uri, uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowidRange(InputPartition):
    def __init__(self, lo, hi):
        super().__init__((lo, hi))
        self.lo = lo
        self.hi = hi


class _SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.table = options["table"]
        self.splits = int(options.get("partitions", "8"))
        self.schema = schema

    def _has_rowid(self, con) -> bool:
        try:
            con.execute(f"SELECT rowid FROM {_quote(self.table)} LIMIT 1").fetchall()
            return True
        except sqlite3.OperationalError:
            return False

    def partitions(self):
        con = _connect(self.path)
        try:
            if not self._has_rowid(con):
                return [RowidRange(None, None)]
            lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        finally:
            con.close()
        if lo is None:
            return [RowidRange(None, None)]
        n = max(1, min(max(self.splits, (hi - lo) // ROWS_PER_SPLIT + 1), hi - lo + 1))
        step = -(-(hi - lo + 1) // n)
        return [RowidRange(lo + i * step, min(hi, lo + (i + 1) * step - 1)) for i in range(n)]

    def read(self, partition):
        fields = [(f.name, f.dataType.simpleString()) for f in self.schema.fields]
        cols = ", ".join(_quote(name) for name, _ in fields)
        sql = f"SELECT {cols} FROM {_quote(self.table)}"
        args = ()
        if partition.lo is not None:
            sql += " WHERE rowid BETWEEN ? AND ?"
            args = (partition.lo, partition.hi)
        con = _connect(self.path)
        try:
            found = con.execute(sql, args)
            while rows := found.fetchmany(ROWS_PER_BATCH):
                columns = list(zip(*rows, strict=True))
                for (name, kind), values in zip(fields, columns, strict=True):
                    if kind in _INT_RANGES:
                        low, high = _INT_RANGES[kind]
                        for value in values:
                            if value is not None and not (type(value) is int and low <= value <= high):
                                raise TypeError(f"{self.table}.{name} holds {value!r}, not an integer in range for {kind}")
                if all(kind in _ARROW_INTS for _, kind in fields):
                    # Whole columns of integers spare Spark the conversion of each value.
                    yield pa.record_batch({name: pa.array(values, _ARROW_INTS[kind]) for (name, kind), values in zip(fields, columns, strict=True)})
                else:
                    yield from rows
        finally:
            con.close()


class SqliteTableSource(DataSource):
    """``spark.read.format("reelstats_sqlite").schema(...).option("path", ...).option("table", ...)``."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        return self.options.get("schema", "user_id bigint, movie_id bigint, rating int, rating_timestamp bigint")

    def reader(self, schema):
        return _SqliteReader(self.options, schema)


def read_sqlite_table(
    spark: SparkSession, path: str, table: str, schema: str, partitions: int = 8
) -> DataFrame:
    """Read ``table`` of the SQLite file at ``path`` into a DataFrame with ``schema``, in at least ``partitions`` splits."""
    spark.dataSource.register(SqliteTableSource)
    return (
        spark.read.format(FORMAT_NAME)
        .schema(schema)
        .option("path", path)
        .option("table", table)
        .option("partitions", str(partitions))
        .load()
    )


def import_ratings_database(spark: SparkSession, path: str, partitions: int = 8) -> DataFrame:
    """The ``ratings`` table of a SQLite file as typed ratings rows."""
    return read_sqlite_table(
        spark, path, "ratings", "user_id bigint, movie_id bigint, rating int, rating_timestamp bigint", partitions
    )
