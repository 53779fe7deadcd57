"""Physical-plan properties that matter at scale."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from firmtrace.operators import search
from firmtrace.operators.resolve import resolve_heads
from firmtrace.sources import responses as rp
from firmtrace.sources import tables as tb


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_capped_hits_is_a_top_k(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    chain = spark.read.parquet(os.path.join(path, "branch_list.parquet")).select(
        "code", "name", F.col("name").alias("head_name"), F.lit(None).cast("string").alias("group_name"),
        "address")
    plan = _plan(search.capped_hits(chain, "瑞曜"))
    assert "TakeOrderedAndProject" in plan


def test_reading_one_landed_day_prunes_partitions(spark):
    path = tempfile.mkdtemp(prefix="landed-plan-")
    resp = spark.createDataFrame(
        [(i, "heads", dt.date(2026, 1, 1 + i), dt.datetime(2026, 1, 1 + i), 0, 200, "[{}]") for i in range(3)],
        "response_id long, source string, snapshot_date date, fetched_at timestamp, part_no int, "
        "status int, body string")
    rp.land_snapshot(rp.landed_pages(resp), path)
    one_day = rp.read_landed(spark, path).where(F.col("snapshot_date") == dt.date(2026, 1, 2))
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert one_day.count() == 1


def test_resolution_keeps_branches_unshuffled(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    out = resolve_heads(tb.branch_list(spark, path), tb.head_list(spark, path), tb.aliases(spark, path),
                        strategy="broadcast")
    plan = _plan(out)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "NestedLoop" not in plan
