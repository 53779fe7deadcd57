"""Fetched directory responses: verdicts, landed snapshots, latest pages, records.

A *response* is one fetched page: ``response_id, source, snapshot_date,
fetched_at, part_no, status, body``.  Valid pages (HTTP status below 400 and
a body that is exactly one JSON array of objects) are *landed*: per
``(source, snapshot_date, part_no)`` the latest fetch wins, ties going to
the larger ``response_id``.  The landed table is partitioned by ``source``
and ``snapshot_date``, so re-landing a day replaces just that day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmtrace.functions.payloads import page_records, response_verdict

# Record keys of each source, in the order code, name, address, phone.
SOURCE_KEYS = {
    "heads": ("Code", "Name", "Address", "Telephone"),
    "branches": ("證券商代號", "證券商名稱", "地址", "電話"),
}
RECORD_FIELDS = ("code", "name", "address", "phone")
DEFAULT_SOURCES = ("heads", "branches")
PAGE_KEY = ("source", "snapshot_date", "part_no")

LANDED_SCHEMA = T.StructType([
    T.StructField("part_no", T.IntegerType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])
LANDED_COLUMNS = ("source", "snapshot_date", "part_no", "response_id", "fetched_at", "body")


class MissingSnapshotError(RuntimeError):
    """A source that a job needs has no landed snapshot."""


def with_verdicts(responses: DataFrame) -> DataFrame:
    """``responses`` plus ``valid``, ``n_records`` and ``reason``."""
    v = response_verdict(F.col("status"), F.col("body"))
    return responses.withColumn("__v", v).select(
        *[F.col(c) for c in responses.columns],
        F.col("__v.valid").alias("valid"),
        F.col("__v.n_records").alias("n_records"),
        F.col("__v.reason").alias("reason"))


def validate_payloads(responses: DataFrame) -> DataFrame:
    """One verdict row per response."""
    return with_verdicts(responses).select(
        "response_id", "source", "snapshot_date", "valid", "n_records", "reason")


def latest_fetch_per_page(pages: DataFrame) -> DataFrame:
    """Keep per page key the row with the latest ``fetched_at``, then the larger ``response_id``.

    A max over a struct aggregates map-side, so a page fetched very many
    times is reduced before the shuffle.
    """
    carried = [c for c in pages.columns if c not in PAGE_KEY and c not in ("fetched_at", "response_id")]
    best = F.max(F.struct("fetched_at", "response_id", *carried)).alias("__best")
    return (pages.groupBy(*PAGE_KEY).agg(best)
            .select(*PAGE_KEY, "__best.fetched_at", "__best.response_id",
                    *[F.col(f"__best.{c}").alias(c) for c in carried]))


def pages_from_judged(judged: DataFrame) -> DataFrame:
    """Landed pages from responses that already carry verdicts."""
    valid = (judged.where(F.col("valid"))
             .select("source", "snapshot_date", "part_no", "response_id", "fetched_at",
                     "n_records", "body"))
    return latest_fetch_per_page(valid).select(
        "source", "snapshot_date", "part_no", "response_id", "fetched_at", "n_records", "body")


def landed_pages(responses: DataFrame) -> DataFrame:
    """Valid responses, latest fetch per page, with their record counts."""
    return pages_from_judged(with_verdicts(responses))


def rejected_from_judged(judged: DataFrame) -> DataFrame:
    """Rejected responses with their id and reason."""
    return (judged.where(~F.col("valid"))
            .select("response_id", "source", "snapshot_date", "part_no", "fetched_at",
                    "status", "reason"))


def quarantined(responses: DataFrame) -> DataFrame:
    """Rejected responses with their id and reason."""
    return rejected_from_judged(with_verdicts(responses))


def land_snapshot(pages: DataFrame, path: str) -> None:
    """Write landed pages partitioned by source and snapshot date.

    Dynamic partition overwrite replaces exactly the (source, day) partitions
    present in ``pages`` and leaves every other day untouched.  Bodies are
    stored as received.  Pages are gathered by day, but a day too large for one
    task is written by several.
    """
    (pages.select(*[f.name for f in LANDED_SCHEMA.fields])
     .hint("rebalance", "source", "snapshot_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "snapshot_date").parquet(path))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed table written by :func:`land_snapshot`."""
    return (spark.read.schema(LANDED_SCHEMA).parquet(path)
            .select("source", "snapshot_date", "part_no", "response_id", "fetched_at",
                    "n_records", "body"))


def latest_dates(pages: DataFrame, sources: Iterable[str] = DEFAULT_SOURCES) -> DataFrame:
    """Newest landed ``snapshot_date`` per listed source; fails naming any source without one.

    The check collects one row per source, which is bounded by the number of
    sources.
    """
    wanted = list(sources)
    dates = (pages.where(F.col("source").isin(wanted))
             .groupBy("source").agg(F.max("snapshot_date").alias("snapshot_date")))
    found = {r["source"] for r in dates.select("source").collect()}
    missing = [s for s in wanted if s not in found]
    if missing:
        raise MissingSnapshotError(
            "no landed snapshot for source(s): " + ", ".join(missing))
    return dates


def latest_pages(pages: DataFrame, sources: Iterable[str] = DEFAULT_SOURCES) -> DataFrame:
    """Landed pages of each listed source's newest snapshot date."""
    dates = latest_dates(pages, sources)
    return pages.join(F.broadcast(dates), ["source", "snapshot_date"], "left_semi")


def _field(m, source_col, i):
    expr = None
    for source, keys in SOURCE_KEYS.items():
        value = F.try_element_at(m, F.lit(keys[i]))
        expr = F.when(source_col == source, value) if expr is None else expr.when(source_col == source, value)
    return expr


def _standard_keys(source_col):
    expr = None
    for source, keys in SOURCE_KEYS.items():
        arr = F.array(*[F.lit(k) for k in keys])
        expr = F.when(source_col == source, arr) if expr is None else expr.when(source_col == source, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def exploded_records(pages: DataFrame) -> DataFrame:
    """One row per array element: page columns plus ``pos`` and the record map ``rec``.

    String values come out unescaped, JSON null as null and other values as
    their JSON text.
    """
    parsed = pages.withColumn("__recs", page_records(F.col("body")))
    keep = [c for c in pages.columns if c != "body"]
    return parsed.select(*keep, F.posexplode("__recs").alias("pos", "rec"))


def json_records(pages: DataFrame) -> DataFrame:
    """source, response_id, part_no, pos, code, name, address, phone per record."""
    recs = exploded_records(pages)
    src = F.col("source")
    return recs.select("source", "response_id", "part_no", "pos",
                       *[_field(F.col("rec"), src, i).alias(f) for i, f in enumerate(RECORD_FIELDS)])


def conform_columns(pages: DataFrame) -> DataFrame:
    """Standard record fields plus ``extras``, a map of every other key the source sent."""
    recs = exploded_records(pages)
    src = F.col("source")
    std = _standard_keys(src)
    return recs.select(
        "response_id", "pos",
        *[_field(F.col("rec"), src, i).alias(f) for i, f in enumerate(RECORD_FIELDS)],
        F.map_filter("rec", lambda k, v: ~F.array_contains(std, k)).alias("extras"))


def latest_records(pages: DataFrame, sources: Iterable[str] = DEFAULT_SOURCES) -> DataFrame:
    """Records of each source's newest snapshot with ``ord`` = rank by (part_no, pos), from 0.

    Ranks are offsets: each page starts after the records of the pages before
    it, summed over a body-less page table (one small row per page) and
    joined back, so records and bodies are never gathered into one task.
    """
    latest = latest_pages(pages, sources)
    w = (Window.partitionBy("source").orderBy("part_no")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (latest.select("source", "part_no", "n_records")
               .withColumn("__offset", F.coalesce(F.sum("n_records").over(w), F.lit(0)).cast("long"))
               .drop("n_records"))
    placed = latest.select("source", "snapshot_date", "part_no", "response_id", "body") \
        .join(offsets, ["source", "part_no"])
    recs = exploded_records(placed)
    src = F.col("source")
    return recs.select(
        "source", "snapshot_date",
        (F.col("__offset") + F.col("pos")).cast("long").alias("ord"),
        *[_field(F.col("rec"), src, i).alias(f) for i, f in enumerate(RECORD_FIELDS)])


def snapshot_summary(pages: DataFrame) -> DataFrame:
    """Pages and records per (source, snapshot_date) of a landed table."""
    return pages.groupBy("source", "snapshot_date").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n_records").cast("long").alias("records"))


def snapshot_gaps(responses: DataFrame) -> DataFrame:
    """How complete the fetched pages of every source and day are.

    A page is lost if no response for it was valid, and shrunk if the one that
    counts has fewer records than another valid one.  ``typical_records`` is the
    median over the source's days with a landed page, so that a day of unusual
    size stands out even if no page is missing.
    """
    judged = with_verdicts(responses).select(*PAGE_KEY, "response_id", "fetched_at", "n_records")
    landed = F.max(F.when(F.col("n_records").isNotNull(), F.struct("fetched_at", "response_id", "n_records")))["n_records"]
    pages = judged.groupBy(*PAGE_KEY).agg(landed.alias("landed"), F.max("n_records").alias("most"))
    days = pages.groupBy("source", "snapshot_date").agg(
        F.count("*").alias("pages"), F.count_if(F.col("landed").isNull()).alias("lost_pages"),
        F.count_if(F.col("landed") < F.col("most")).alias("shrunk_pages"), F.sum("landed").alias("records"))
    typical = days.groupBy("source").agg(F.median("records").alias("typical_records"))
    return days.join(typical, "source").select(
        "source", "snapshot_date", "pages", "lost_pages", "shrunk_pages", F.coalesce("records", F.lit(0)).alias("records"),
        "typical_records", (F.col("lost_pages") + F.col("shrunk_pages") == 0).alias("complete"))


def snapshot_records(pages: DataFrame) -> DataFrame:
    """Distinct (source, snapshot_date, code, name) over every landed page (non-null codes)."""
    code, name = (_field(F.col("rec"), F.col("source"), i).alias(f) for i, f in enumerate(RECORD_FIELDS[:2]))
    return (exploded_records(pages.select("source", "snapshot_date", "body"))
            .select("source", "snapshot_date", code, name)
            .where(F.col("code").isNotNull()).distinct())


def snapshot_changes(pages: DataFrame) -> DataFrame:
    """Directory churn between consecutive landed snapshots of each source.

    One row per source and snapshot date that has an earlier snapshot:
    ``added`` codes not listed the previous day, ``removed`` codes no longer
    listed, ``renamed`` codes listed both days whose set of names changed.  A
    landed day without records is a snapshot that lists nothing.  Dates are paired on a small table of distinct (source, date); the
    (code, name) rows of both days meet in one null-safe full outer join and
    are reduced per code and then per pair, so no snapshot or code is
    gathered into one task.
    """
    recs = snapshot_records(pages)
    order = Window.partitionBy("source").orderBy("snapshot_date")
    pairs = (pages.select("source", "snapshot_date").distinct()
             .withColumn("prev_date", F.lag("snapshot_date").over(order))
             .where(F.col("prev_date").isNotNull()))
    cur = recs.join(pairs, ["source", "snapshot_date"]).select(
        "source", "snapshot_date", "prev_date", "code", "name", F.lit(True).alias("in_cur"))
    prev = (recs.withColumnRenamed("snapshot_date", "prev_date").join(pairs, ["source", "prev_date"])
            .select(F.col("source").alias("p_source"), F.col("snapshot_date").alias("p_date"),
                    F.col("prev_date").alias("p_prev"), F.col("code").alias("p_code"),
                    F.col("name").alias("p_name"), F.lit(True).alias("in_prev")))
    cond = ((cur["source"] == prev["p_source"]) & (cur["snapshot_date"] == prev["p_date"])
            & (cur["prev_date"] == prev["p_prev"]) & (cur["code"] == prev["p_code"])
            & cur["name"].eqNullSafe(prev["p_name"]))
    both = cur.join(prev, cond, "full").select(
        F.coalesce("source", "p_source").alias("source"),
        F.coalesce("snapshot_date", "p_date").alias("snapshot_date"),
        F.coalesce("prev_date", "p_prev").alias("prev_date"),
        F.coalesce("code", "p_code").alias("code"),
        F.coalesce("in_cur", F.lit(False)).alias("in_cur"),
        F.coalesce("in_prev", F.lit(False)).alias("in_prev"))
    per_code = both.groupBy("source", "snapshot_date", "prev_date", "code").agg(
        F.max("in_cur").alias("listed_now"), F.max("in_prev").alias("listed_before"),
        F.max(F.col("in_cur") != F.col("in_prev")).alias("names_differ"))
    changes = per_code.groupBy("source", "snapshot_date", "prev_date").agg(
        F.count_if(F.col("listed_now") & ~F.col("listed_before")).cast("long").alias("added"),
        F.count_if(~F.col("listed_now") & F.col("listed_before")).cast("long").alias("removed"),
        F.count_if(F.col("listed_now") & F.col("listed_before") & F.col("names_differ"))
         .cast("long").alias("renamed"))
    return pairs.join(changes, ["source", "snapshot_date", "prev_date"], "left").fillna(
        0, ["added", "removed", "renamed"])
