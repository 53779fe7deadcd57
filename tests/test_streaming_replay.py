"""Re-running a micro-batch with the same id, as after a failure, changes nothing."""

import datetime as dt
import tempfile
from collections import Counter

from tables import rows
from firmtrace.sources import responses as rp
from firmtrace.streaming.ingest import IngestLocations, land_micro_batch, landed_summary

D1 = dt.date(2026, 1, 1)
T0 = dt.datetime(2026, 1, 1, 9, 0, 0)
RESP = ("response_id long, source string, snapshot_date date, fetched_at timestamp, part_no int, "
        "status int, body string")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_batch_replay_and_late_refetch(spark):
    base = tempfile.mkdtemp(prefix="ingest-replay-")
    where = IngestLocations(landed=f"{base}/landed", arrivals=f"{base}/arrivals",
                            quarantine=f"{base}/quarantine", checkpoint=f"{base}/ck")
    first = spark.createDataFrame([(1, "heads", D1, T0, 0, 200, '[{"Code": "1"}]'),
                                   (2, "heads", D1, T0, 1, 503, "<html/>")], RESP)
    land_micro_batch(first, 0, where)
    once = _bag(rp.read_landed(spark, where.landed))
    land_micro_batch(first, 0, where)
    assert _bag(rp.read_landed(spark, where.landed)) == once
    later = spark.createDataFrame([(3, "heads", D1, T0 + dt.timedelta(hours=2), 0, 200,
                                    '[{"Code": "1"}, {"Code": "2"}]')], RESP)
    land_micro_batch(later, 1, where)
    land_micro_batch(later, 1, where)
    landed = rows(rp.read_landed(spark, where.landed))
    assert [(r["part_no"], r["response_id"], r["n_records"]) for r in landed] == [(0, 3, 2)]
    assert [(r["pages"], r["records"]) for r in rows(landed_summary(spark, where))] == [(1, 2)]


def test_arrivals_of_a_day_share_a_file(spark, tmp_path):
    where = IngestLocations(*(str(tmp_path / folder) for folder in ("landed", "arrivals", "quarantine", "checkpoint")))
    # Made-up pages for the test.
    batch = spark.createDataFrame([(i, "heads", D1 + dt.timedelta(days=i % 2), T0, i, 200, "[]") for i in range(60)], RESP)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        land_micro_batch(batch, 0, where)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "arrivals").rglob("part-*.parquet"))) == 2
    assert rp.read_landed(spark, where.landed).count() == 60
