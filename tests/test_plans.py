"""Physical plans: filters reach the scan, no Python runs per row, the user layout prunes."""

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from reelstats.operators import layout
from reelstats.plans import batch
from reelstats.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n)) and n not in ("DataFrame", "SparkSession")],
)
def test_no_python_in_batch_plans(spark, sf001, name):
    df = getattr(batch, name)(spark, sf001)
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_period_filter_is_pushed(spark, sf001):
    plan = plan_of(batch.ratings_in_period(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating_timestamp), GreaterThanOrEqual(rating_timestamp,1577836800)" in plan


def test_user_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = plan_of(batch.user_ratings(spark, sf001))
    assert "EqualTo(user_id,255)" in plan
    genre_plan = plan_of(batch.genre_avg_rating(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in genre_plan
    assert "ReadSchema: struct<movie_id:bigint,genre:string>" in genre_plan


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(batch.top_movies(spark, sf001))


def test_ratings_are_reduced_before_the_catalogue_join(spark, sf001):
    plan = batch.movie_avg_rating(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [movie_id" in plan[join_at:]


def test_clustered_layout_has_disjoint_ranges(spark, data_root):
    ratings = tables.scan_ratings(spark, os.path.join(data_root, "sf0.01"))
    folder = tempfile.mkdtemp(prefix="layout-test-")
    try:
        target = os.path.join(folder, "by_user")
        out = layout.cluster_by_user(ratings, target, 6)
        assert out.count() == ratings.count()
        ranges = []
        groups_with_user = 0
        groups = 0
        for path in sorted(glob.glob(os.path.join(target, "part-*.parquet"))):
            meta = pq.ParquetFile(path).metadata
            col = [meta.schema.column(i).name for i in range(meta.num_columns)].index("user_id")
            lo = hi = None
            for g in range(meta.num_row_groups):
                st = meta.row_group(g).column(col).statistics
                groups += 1
                if st is None or not st.has_min_max:
                    continue
                lo = st.min if lo is None else min(lo, st.min)
                hi = st.max if hi is None else max(hi, st.max)
                if st.min <= 255 <= st.max:
                    groups_with_user += 1
            if lo is not None:
                ranges.append((lo, hi))
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
        assert groups_with_user <= 2 < groups
        lookup = layout.user_ratings_clustered(spark, target, 255)
        assert lookup.count() == ratings.where("user_id = 255").count()
    finally:
        shutil.rmtree(folder)
