"""Branches that closed and opened again under another code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmtrace.storage import materialize

# What may prove that two codes are one branch, strongest first.
EVIDENCE = (("address", "phone"), ("address",), ("phone",))


def code_spans(listings: DataFrame) -> DataFrame:
    """When each code of ``listings(snapshot_date, code, address, phone)`` was listed, with its first and last contact details."""
    details = F.struct("address", "phone")
    return listings.groupBy("code").agg(
        F.min("snapshot_date").alias("opened_on"), F.max("snapshot_date").alias("closed_on"),
        F.min_by(details, "snapshot_date").alias("first"), F.max_by(details, "snapshot_date").alias("last"))


def matched_events(events: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``old_code, new_code, closed_on, opened_on`` among ``events(code, date, closes, address, phone)`` with equal ``key``.

    Each opening takes the latest closing before it that is still free, like a
    closing bracket.  A running count gives every bracket its depth, and at one
    depth of one key openings and closings alternate, so neighbours belong
    together.  No key is turned into all its pairs.
    """
    known = events.where(" AND ".join(f"{k} IS NOT NULL" for k in key))
    # On one day openings come first: a code must close before another one opens.
    order = ("date", "closes", "code")
    depth = F.sum(F.when(F.col("closes"), 1).otherwise(-1)).over(
        Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    level = known.withColumn("depth", F.when(F.col("closes"), depth).otherwise(depth + 1))
    before = F.lag(F.struct("closes", "code", "date")).over(Window.partitionBy(*key, "depth").orderBy(*order))
    return (level.withColumn("before", before).where("NOT closes AND before.closes")
            .select(F.col("before.code").alias("old_code"), F.col("code").alias("new_code"),
                    F.col("before.date").alias("closed_on"), F.col("date").alias("opened_on")))


def branch_successors(listings: DataFrame) -> DataFrame:
    """Codes that closed, each with the code under which the branch opened again, if it did.

    A code closes when later snapshots no longer list it, and opens when earlier
    ones did not.  Codes are opaque.  Both are one branch if address and telephone
    agree, else if one of them does; codes matched on stronger evidence don't
    take part again, so each is an old code once at most, and a new code once.
    """
    spans = materialize(code_spans(listings), "spans")
    first, last = spans.agg(F.min("opened_on"), F.max("closed_on")).first()
    free = (spans.where(F.col("closed_on") < last).select("code", F.col("closed_on").alias("date"), F.lit(True).alias("closes"), "last.*")
            .unionByName(spans.where(F.col("opened_on") > first)
                         .select("code", F.col("opened_on").alias("date"), F.lit(False).alias("closes"), "first.*")))
    found = []
    for key in EVIDENCE:
        found.append(materialize(matched_events(free, key), "successions"))
        used = (found[-1].select(F.col("old_code").alias("code"), F.lit(True).alias("closes"))
                .unionByName(found[-1].select(F.col("new_code").alias("code"), F.lit(False).alias("closes"))))
        free = free.join(used, ["code", "closes"], "left_anti")
    return reduce(DataFrame.unionByName, found)
