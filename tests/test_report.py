"""The report table repeats the figures of the individual queries."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from reelstats.functions import liked
from reelstats.operators import genres, profile, rankings, report
from reelstats.sources import tables


def test_sections_equal_the_queries(spark, sf001):
    m, r = tables.scan_movies(spark, sf001), tables.scan_ratings(spark, sf001)
    folder = tempfile.mkdtemp(prefix="report-test-")
    try:
        target = os.path.join(folder, "report")
        report.write_report(report.report_table(m, r), target)
        out = report.write_report(report.report_table(m, r), target)
        rows = out.orderBy("section", "position").collect()
    finally:
        shutil.rmtree(folder)
    by = {}
    for x in rows:
        by.setdefault(x["section"], []).append((x["position"], x["label"], x["value"]))
    assert by["1.1"] == [(0, "movies", float(profile.movie_count(m).first()[0]))]
    assert by["1.2"] == [(0, "users", float(profile.user_count(r).first()[0]))]
    hist = profile.rating_histogram(r).orderBy("bin").collect()
    assert by["1.3"] == [(i, str(x["bin"]), float(x["n"])) for i, x in enumerate(hist)]
    freq = profile.rating_frequency(r).orderBy("rating").collect()
    assert by["1.4"] == [(i, str(x["rating"]), x["pct"]) for i, x in enumerate(freq)]
    lk = {x["liked"]: x["count"] for x in r.groupBy(liked(F.col("rating")).alias("liked")).count().collect()}
    expected_liked = [(v, lk[v]) for v in (0, 1, None) if v in lk]
    assert by["2.1"] == [(i, None if v is None else str(v), float(n)) for i, (v, n) in enumerate(expected_liked)]
    top = genres.top_genres(m, r).orderBy("rank").collect()
    assert by["2.2"] == [(x["rank"], x["genre"], x["avg_rating"]) for x in top]
    movies = rankings.top_movies(m, r).collect()
    assert by["3.1"] == [(i, x["title"], x["avg_rating"]) for i, x in enumerate(movies)]
    best = rankings.best_movie_in_period(m, r).collect()
    assert by.get("3.2", []) == [(0, x["title"], x["avg_rating"]) for x in best]


def test_report_matches_sql(spark, data_root):
    from tests.helpers import duck_rows, rows_of

    for scale in ("sf0.001", "odd"):
        d = os.path.join(data_root, scale)
        m, r = tables.scan_movies(spark, d), tables.scan_ratings(spark, d)
        assert rows_of(report.report_table(m, r)) == duck_rows(d, report.RATINGS_REPORT_SQL)
