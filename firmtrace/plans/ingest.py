"""Ingest fetched responses: validate all, land the valid pages, quarantine the rest."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrace.sources.responses import (
    land_snapshot, pages_from_judged, read_landed, rejected_from_judged, snapshot_summary,
    with_verdicts,
)
from firmtrace.storage import materialize


QUARANTINE_SCHEMA = ("response_id BIGINT, source STRING, snapshot_date DATE, part_no INT, fetched_at TIMESTAMP, "
                     "status INT, reason STRING, ingest BIGINT")
INGESTED_SCHEMA = "source STRING, snapshot_date DATE, ingest BIGINT"


@dataclass
class IngestResult:
    """Where an ingest wrote and what it landed."""

    landed_path: str
    quarantine_path: str
    landed: DataFrame
    summary: DataFrame
    per_source: DataFrame


def write_quarantine(judged: DataFrame, path: str) -> None:
    """Add the rejected responses of ``judged``, which replace those of earlier ingests for every day it holds.

    A small table lists the days of each ingest.  It is written last, so an
    ingest that breaks off replaces nothing, and a day whose responses are all
    valid now is replaced as well.
    """
    number = F.lit(time.time_ns()).alias("ingest")
    (rejected_from_judged(judged).select("*", number).hint("rebalance")
     .write.mode("append").parquet(f"{path}/responses"))
    (judged.select("source", "snapshot_date").distinct().select("*", number).hint("rebalance")
     .write.mode("append").parquet(f"{path}/days"))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected responses of every ingested day, as its last ingest found them."""
    last = (spark.read.schema(INGESTED_SCHEMA).parquet(f"{path}/days")
            .groupBy("source", "snapshot_date").agg(F.max("ingest").alias("ingest")))
    found = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{path}/responses")
    return found.join(last, ["source", "snapshot_date", "ingest"], "left_semi").drop("ingest")


def ingest_responses(spark: SparkSession, responses: DataFrame, landed_path: str,
                     quarantine_path: str) -> IngestResult:
    """Land valid pages per (source, snapshot_date); quarantine rejected ones with a reason.

    Every response is judged once (the verdicts are written) and both
    outputs are written from that.  Re-ingesting a day replaces only that
    day's partitions; bodies are stored exactly as received.
    """
    judged = materialize(with_verdicts(responses))
    land_snapshot(pages_from_judged(judged), landed_path)
    write_quarantine(judged, quarantine_path)
    landed = read_landed(spark, landed_path)
    return IngestResult(landed_path=landed_path, quarantine_path=quarantine_path,
                        landed=landed, summary=snapshot_summary(landed),
                        per_source=source_report(spark, landed_path, quarantine_path))


def source_report(spark: SparkSession, landed_path: str, quarantine_path: str) -> DataFrame:
    """Landed pages and rejected responses per source."""
    landed = read_landed(spark, landed_path).groupBy("source").agg(
        F.count(F.lit(1)).alias("landed_pages"))
    rejected = read_quarantine(spark, quarantine_path).groupBy("source").agg(
        F.count(F.lit(1)).alias("rejected"))
    return (landed.join(rejected, "source", "full")
            .select("source", F.coalesce("landed_pages", F.lit(0)).alias("landed_pages"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected")))
