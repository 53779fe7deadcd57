"""Build the curated layer: resolve branches, attach groups, publish, report coverage.

Two entry points share the same steps.  :func:`build_from_tables` starts
from directory tables that are already flat (heads, branches, the group
map); :func:`build_from_snapshots` starts from the landed raw pages and the
hand-kept group CSV, taking each source's newest snapshot (sources may end
on different days) and failing with the name of a source that has none.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrace.operators.hierarchy import coverage_report
from firmtrace.operators.history import resolved_listings
from firmtrace.operators.resolve import KeyRules, resolve_heads
from firmtrace.plans.publish import (
    DEFAULT_VIEW, publish_chain_view, publish_tables, published_build, replace_table, table_location,
)
from firmtrace.sources.group_map import parse_group_map_lines
from firmtrace.sources.responses import latest_records

CURATED_BRANCH_COLUMNS = ("code", "name", "address", "phone", "head_name", "matched_by")


@dataclass
class BuildResult:
    """What a build published and how well it covered the branches."""

    root: str
    chain: DataFrame
    coverage: dict

    def curated(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(table_location(self.root, table))


def build_from_tables(spark: SparkSession, heads: DataFrame, branches: DataFrame,
                      aliases: DataFrame | None, group_map: DataFrame, root: str, *,
                      view_name: str = DEFAULT_VIEW, rules: KeyRules = KeyRules(),
                      strategy: str = "auto") -> BuildResult:
    """Resolve, publish the three curated tables and the chain view, and report coverage."""
    resolved = resolve_heads(branches.select("code", "name", "address", "phone"), heads, aliases,
                             rules=rules, strategy=strategy)
    publish_tables(heads, resolved.select(*CURATED_BRANCH_COLUMNS),
                   group_map.select("firm", "group_name"), root)
    chain = publish_chain_view(spark, root, view_name)
    stored = spark.read.parquet(table_location(root, "branches"))
    stored_map = spark.read.parquet(table_location(root, "firm_to_group"))
    row = coverage_report(stored, stored_map).first()
    return BuildResult(root=root, chain=chain, coverage=row.asDict())


def snapshot_inputs(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Heads and branches of the newest snapshot of each source, ranked in listing order."""
    records = latest_records(pages, ("heads", "branches"))
    heads = (records.where(F.col("source") == "heads")
             .select("ord", "code", "name", "address", "phone"))
    branches = (records.where(F.col("source") == "branches")
                .select("ord", "code", "name", "address", "phone"))
    return heads, branches


def build_from_snapshots(spark: SparkSession, pages: DataFrame, group_map_lines: DataFrame,
                         aliases: DataFrame | None, root: str, *, view_name: str = DEFAULT_VIEW,
                         rules: KeyRules = KeyRules(), strategy: str = "auto") -> BuildResult:
    """Rebuild the curated layer from landed pages and the group-map CSV lines."""
    heads, branches = snapshot_inputs(pages)
    group_map = parse_group_map_lines(group_map_lines).select("firm", "group_name")
    return build_from_tables(spark, heads, branches, aliases, group_map, root,
                             view_name=view_name, rules=rules, strategy=strategy)


def publish_build(branches: DataFrame, heads: DataFrame, group_map: DataFrame, root: str, build: str,
                  view_name: str = DEFAULT_VIEW) -> None:
    """Publish resolved ``branches`` and the lists behind them as one whole build.

    The tables go to a new folder under ``root``.  Replacing the view comes last
    and switches readers over; a build that fails before that changes nothing for them.
    """
    own = f"{root.rstrip('/')}/{build}-{uuid.uuid4().hex}"
    publish_tables(heads, branches, group_map, own)
    publish_chain_view(branches.sparkSession, own, view_name, build)


def publish_days(snapshots: DataFrame, heads: DataFrame, aliases: DataFrame, group_map: DataFrame, root: str,
                 view_name: str = DEFAULT_VIEW) -> DataFrame:
    """Publish the directory of every snapshot day in turn; the coverage of each build, and which one readers see.

    All days are resolved together, once for each distinct name, and written
    before the first is published.  Then the view moves on from day to day.
    """
    spark, own = snapshots.sparkSession, f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    listings = resolved_listings(snapshots, heads, aliases).hint("rebalance", "snapshot_date")
    replace_table(heads, own, "heads")
    replace_table(group_map.select("firm", "group_name"), own, "firm_to_group")
    listings.write.partitionBy("snapshot_date").parquet(table_location(own, "branches"))
    listed, mapping = (spark.read.schema(df.schema).parquet(table_location(own, t))
                       for df, t in ((listings, "branches"), (group_map.select("firm", "group_name"), "firm_to_group")))
    days = sorted(r[0] for r in listed.select("snapshot_date").distinct().collect())
    for day in days:
        publish_chain_view(spark, own, view_name, str(day), f"b.snapshot_date = DATE'{day}'")
    per_firm = mapping.groupBy(F.col("firm").alias("head_name")).agg(F.count("group_name").alias("groups"))
    current = published_build(spark, view_name) if days else ""
    return (listed.join(per_firm, "head_name", "left").groupBy("snapshot_date")
            .agg(F.count("*").alias("total"), F.count("head_name").alias("matched"),
                 F.coalesce(F.sum("groups"), F.lit(0)).alias("with_group"))
            .withColumn("current", F.col("snapshot_date").cast("string") == current))
