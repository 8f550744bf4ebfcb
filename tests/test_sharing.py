"""Pseudonyms and erasure, on ratings made up for the tests."""

import hashlib
import hmac

import pytest

from reelstats import schemas
from reelstats.operators import sharing
from reelstats.sources import tables

KEY = b"made-up key for the test"
ROWS = [(1, 10, 5, 1577836800), (1, 11, None, 1580515199), (None, 10, 3, None), (2, 10, 12, -1), (1, 10, 5, 1577836800)]


def test_codes(spark):
    ratings = spark.createDataFrame(ROWS, schemas.RATINGS)
    got = sorted(map(tuple, sharing.pseudonymised_ratings(ratings, KEY).collect()), key=repr)
    code = lambda user: user and hmac.new(KEY, str(user).encode(), hashlib.sha256).hexdigest()
    month = lambda at: "2020-01-01" if at and at > 0 else None
    assert [(u, m, r, d and str(d)) for u, m, r, d in got] == sorted([(code(u), m, r, month(at)) for u, m, r, at in ROWS], key=repr)
    other = {r["user_code"] for r in sharing.pseudonymised_ratings(ratings, KEY + b"2").collect()}
    assert not other & {u for u, *_ in got if u}


def test_a_key_is_needed_and_stays_out_of_the_plan(spark):
    ratings = spark.createDataFrame(ROWS, schemas.RATINGS)
    with pytest.raises(ValueError):
        sharing.pseudonymised_ratings(ratings, b"")
    plan = sharing.pseudonymised_ratings(ratings, KEY)._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan


def test_written_ids(spark):
    spelled = {
        "255": 255, " 255\t": 255, "000255": 255, "２５５": 255, "255.0": 255, "　255.000 ": 255, "0": 0, "00": 0, "2５5": 255,
        "255.": None, "255.5": None, "-255": None, "+255": None, "2 55": None, "": None, " ": None, None: None, "tt255": None, "٢٥٥": None, "9" * 30: None,
        "255.0\n": 255, "255 .0": None,
    }
    rows = spark.createDataFrame([(text,) for text in spelled], "text string").select("text", sharing.written_user_id("text"))
    assert {text: user for text, user in rows.collect()} == spelled


def test_erased_tables_hold_everybody_else(spark, sf001, tmp_path):
    users = spark.createDataFrame([(1,), (2,), (255,), (255,), (None,)], "user_id long")
    named = {"ratings": tables.scan_ratings(spark, sf001), "rating_dump": tables.scan_rating_dump(spark, sf001)}
    first = sharing.erase_user_data(named, users, str(tmp_path / "first"))
    kept = {name: spark.read.parquet(str(tmp_path / "first" / f"{name}.parquet")) for name in named}
    for name, rows, erased, left in first.collect():
        assert (rows, left) == (named[name].count(), kept[name].count()) and rows == erased + left
    gone = named["ratings"].where("user_id IN (1, 2, 255)")
    assert named["ratings"].exceptAll(kept["ratings"]).exceptAll(gone).isEmpty()
    again = sharing.erase_user_data(kept, users, str(tmp_path / "second"))
    assert [r["n_erased"] for r in again.collect()] == [0, 0]
    with pytest.raises(ValueError):
        sharing.erase_user_data(kept, users, str(tmp_path / "first"))
