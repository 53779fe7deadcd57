"""Continuous ingest of fetched responses with Structured Streaming.

Responses arrive as Parquet files in a folder.  Every micro-batch is judged
once; rejected responses go to a quarantine table and valid pages to an
append-only *arrivals* log, both written under the batch id so that a
replayed batch rewrites exactly its own files.  The landed snapshot table is
then recomputed for the (source, day) partitions the batch touched, from all
arrivals of those days: the latest fetch of each page wins even when an
earlier fetch of the same page landed in an earlier batch, and late pages
still land.  Progress is kept in the stream's checkpoint, so a stopped job
resumes without losing or repeating pages; the landed table always equals a
batch ingest of everything received so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmtrace.sources.responses import (
    land_snapshot, latest_fetch_per_page, pages_from_judged, read_landed, rejected_from_judged,
    snapshot_summary, with_verdicts,
)

RESPONSE_SCHEMA = ("response_id BIGINT, source STRING, snapshot_date DATE, fetched_at TIMESTAMP, "
                   "part_no INT, status INT, body STRING")
ARRIVAL_SCHEMA = ("part_no INT, response_id BIGINT, fetched_at TIMESTAMP, n_records BIGINT, "
                  "body STRING, batch_id BIGINT, source STRING, snapshot_date DATE")


@dataclass(frozen=True)
class IngestLocations:
    """Folders of a continuous ingest (all on shared storage)."""

    landed: str
    arrivals: str
    quarantine: str
    checkpoint: str


def land_micro_batch(batch: DataFrame, batch_id: int, where: IngestLocations) -> None:
    """Judge, log and land one micro-batch; safe to run again for the same id."""
    spark = batch.sparkSession
    judged = with_verdicts(batch).persist()
    try:
        (rejected_from_judged(judged).write.mode("overwrite")
         .parquet(f"{where.quarantine}/batch_id={batch_id}"))
        (pages_from_judged(judged).select("part_no", "response_id", "fetched_at", "n_records", "body", "source",
                                          "snapshot_date")
         # A day's pages are gathered, or every task would write a file for every day.
         .hint("rebalance", "source", "snapshot_date")
         .write.mode("overwrite").partitionBy("source", "snapshot_date")
         .parquet(f"{where.arrivals}/batch_id={batch_id}"))
        touched = judged.where("valid").select("source", "snapshot_date").distinct()
        # As literals, the days of a batch keep the scan to their own folders.
        days = touched.agg(F.collect_set("source"), F.collect_set("snapshot_date")).first()
        arrivals = (spark.read.schema(ARRIVAL_SCHEMA).option("basePath", where.arrivals)
                    .parquet(where.arrivals)
                    .where((F.col("batch_id") <= batch_id) & F.col("source").isin(days[0]) & F.col("snapshot_date").isin(days[1]))
                    .join(touched, ["source", "snapshot_date"], "left_semi")
                    .drop("batch_id"))
        land_snapshot(latest_fetch_per_page(arrivals), where.landed)
    finally:
        judged.unpersist()


def start_ingest_stream(spark: SparkSession, input_dir: str, where: IngestLocations, *,
                        max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over the response files in ``input_dir``.

    With ``available_now`` the query processes what is there and stops, which
    suits scheduled runs; otherwise it polls continuously.
    """
    stream = (spark.readStream.schema(RESPONSE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(input_dir))
    writer = (stream.writeStream.foreachBatch(lambda df, bid: land_micro_batch(df, bid, where))
              .option("checkpointLocation", where.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_until_drained(spark: SparkSession, input_dir: str, where: IngestLocations,
                         max_files_per_trigger: int = 1) -> None:
    """Run the stream over everything available now and wait for it to finish."""
    query = start_ingest_stream(spark, input_dir, where, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed_summary(spark: SparkSession, where: IngestLocations) -> DataFrame:
    """Pages and records per (source, snapshot_date) landed so far."""
    return snapshot_summary(read_landed(spark, where.landed))
