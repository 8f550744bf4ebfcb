"""The SQLite import: parallel rowid splits, tables without rowids, strict types, read-only."""

import hashlib
import os
import shutil
import sqlite3
import tempfile

import pytest

from reelstats.sources import sqlite
from reelstats.sources.sqlite import import_ratings_database, read_sqlite_table
from tests.helpers import rows_of

# Made-up rows for the test; the bad_* tables hold deliberately mistyped values.
ROWS = [(1, 10, 8, 1600000000), (2, 10, None, 1600000001), (None, 11, 5, None), (1, 10, 8, 1600000000)]
ROWS += [(u, 20 + u % 3, u % 11, 1500000000 + u) for u in range(3, 60)]


@pytest.fixture()
def db():
    folder = tempfile.mkdtemp(prefix="sqlite-test-")
    path = os.path.join(folder, "ratings.db")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE ratings (user_id INTEGER, movie_id INTEGER, rating INTEGER, rating_timestamp INTEGER)")
    con.executemany("INSERT INTO ratings VALUES (?, ?, ?, ?)", ROWS)
    con.execute(
        "CREATE TABLE keyed (user_id INTEGER, movie_id INTEGER, rating INTEGER, rating_timestamp INTEGER,"
        " PRIMARY KEY (user_id, movie_id, rating_timestamp)) WITHOUT ROWID"
    )
    con.executemany("INSERT INTO keyed VALUES (?, ?, ?, ?)", [(u, 1, 5, u) for u in range(1, 30)])
    con.execute("CREATE TABLE bad_text (user_id INTEGER, movie_id INTEGER, rating INTEGER, rating_timestamp INTEGER)")
    con.execute("INSERT INTO bad_text VALUES (1, 1, 'eight', 1)")
    con.execute("CREATE TABLE bad_real (user_id INTEGER, movie_id INTEGER, rating INTEGER, rating_timestamp INTEGER)")
    con.execute("INSERT INTO bad_real VALUES (1, 1, 7.5, 1)")
    con.execute("CREATE TABLE too_big (user_id INTEGER, movie_id INTEGER, rating INTEGER, rating_timestamp INTEGER)")
    con.execute("INSERT INTO too_big VALUES (1, 1, 4294967296, 1)")
    con.commit()
    con.close()
    yield path
    shutil.rmtree(folder)


def _digest(path):
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def test_reads_every_row_once_in_parallel(spark, db):
    before = _digest(db)
    df = import_ratings_database(spark, db, partitions=4)
    assert df.rdd.getNumPartitions() == 4
    expected = spark.createDataFrame(ROWS, "user_id bigint, movie_id bigint, rating int, rating_timestamp bigint")
    assert rows_of(df) == rows_of(expected)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "int", "bigint"]
    assert _digest(db) == before


def test_table_without_rowid_is_read_whole(spark, db):
    schema = "user_id bigint, movie_id bigint, rating int, rating_timestamp bigint"
    df = read_sqlite_table(spark, db, "keyed", schema, partitions=4)
    assert df.count() == 29


@pytest.mark.parametrize("table", ["bad_text", "bad_real", "too_big"])
def test_wrong_types_fail(spark, db, table):
    schema = "user_id bigint, movie_id bigint, rating int, rating_timestamp bigint"
    with pytest.raises(Exception):
        read_sqlite_table(spark, db, table, schema).collect()


def test_large_tables_get_more_splits(spark, db, monkeypatch):
    monkeypatch.setattr(sqlite, "ROWS_PER_SPLIT", 10)
    df = import_ratings_database(spark, db, partitions=2)
    reader = sqlite._SqliteReader({"path": db, "table": "ratings", "partitions": "2"}, df.schema)
    splits = reader.partitions()
    assert len(splits) == 7
    assert sum(batch.num_rows for split in splits for batch in reader.read(split)) == len(ROWS)
