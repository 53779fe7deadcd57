"""The branch -> head office -> parent group chain and its coverage figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.operators.resolve import KeyRules, resolve_heads

CHAIN_COLUMNS = ("code", "name", "head_name", "group_name", "address")
# The published order of the chain: by head office, then code, the remaining
# columns breaking ties, each ascending with nulls last.
CHAIN_ORDER = ("head_name", "code", "name", "group_name", "address")


def chain_sort_keys(prefix: str = "") -> list:
    return [F.col(prefix + c).asc_nulls_last() for c in CHAIN_ORDER]


def attach_groups(df: DataFrame, group_map: DataFrame, *, on: str = "head_name",
                  firm_col: str = "firm", group_col: str = "group_name") -> DataFrame:
    """Left join the curated map on exact name equality (no trimming or folding).

    A firm listed twice multiplies its rows; rows without a match keep a null
    group.  The map is normally small and is broadcast by Spark's own size
    check; a large map falls back to a shuffle join, where adaptive execution
    splits a hot head office.
    """
    g = group_map.select(F.col(firm_col).alias("__firm"), F.col(group_col).alias(group_col))
    return df.join(g, df[on] == g["__firm"], "left").drop("__firm")


def resolved_branches(branches: DataFrame, heads: DataFrame, aliases: DataFrame | None, *,
                      rules: KeyRules = KeyRules(), strategy: str = "auto") -> DataFrame:
    """Branches with the stored (decoded once) name, ``head_name`` and ``matched_by``."""
    return resolve_heads(branches, heads, aliases, rules=rules, strategy=strategy)


def build_chain(branches: DataFrame, heads: DataFrame, aliases: DataFrame | None,
                group_map: DataFrame, *, rules: KeyRules = KeyRules(),
                strategy: str = "auto") -> DataFrame:
    """One wide row per branch (times matching map rows): code, name, head_name, group_name, address."""
    resolved = resolved_branches(branches, heads, aliases, rules=rules, strategy=strategy)
    return chain_from_resolved(resolved, group_map)


def chain_from_resolved(resolved: DataFrame, group_map: DataFrame) -> DataFrame:
    return attach_groups(resolved, group_map).select(*CHAIN_COLUMNS)


def grouped_only(chain: DataFrame) -> DataFrame:
    return chain.where(F.col("group_name").isNotNull())


def match_coverage(resolved: DataFrame) -> DataFrame:
    """total, matched and unmatched branch rows, before any group is attached."""
    return resolved.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("head_name").alias("matched"),
    ).select("total", "matched", (F.col("total") - F.col("matched")).alias("unmatched"))


def group_coverage(chain: DataFrame) -> DataFrame:
    return chain.agg(F.count(F.lit(1)).alias("chain_rows"),
                     F.count("group_name").alias("with_group"))


def coverage_report(resolved: DataFrame, group_map: DataFrame) -> DataFrame:
    """total / matched / unmatched branch rows and chain rows with a group, in one row.

    The with-group count is the number of (branch row, map row) pairs that
    carry a non-null group, computed by counting map rows per firm and
    summing over resolved branches, so no chain is materialised.
    """
    per_firm = (group_map.where(F.col("group_name").isNotNull())
                .groupBy(F.col("firm").alias("__firm")).agg(F.count(F.lit(1)).alias("__n")))
    joined = resolved.join(per_firm, resolved["head_name"] == per_firm["__firm"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("head_name").alias("matched"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("with_group"),
    ).select("total", "matched", (F.col("total") - F.col("matched")).alias("unmatched"),
             "with_group")


def group_footprint(chain: DataFrame) -> DataFrame:
    """Branch rows per (group_name, head_name) over the chain, grouped rows only."""
    return (chain.where(F.col("group_name").isNotNull())
            .groupBy("group_name", "head_name").agg(F.count(F.lit(1)).alias("branch_count")))


def head_group_rows(heads: DataFrame, group_map: DataFrame) -> DataFrame:
    """Each head's parent groups by exact raw name; heads without a group keep one null row."""
    h = heads.select("ord", "name")
    return attach_groups(h, group_map, on="name").select("ord", "name", "group_name")


def group_rollup(chain: DataFrame, heads: DataFrame, group_map: DataFrame) -> DataFrame:
    """One row per parent group of the map: listed heads, resolved heads, branch rows, codes.

    ``listed_heads`` counts the group's firms that name a listed head exactly;
    ``resolved_heads`` the distinct head offices its chain rows resolve to;
    ``branch_rows`` its chain rows (a firm mapped twice counts its branches
    twice); ``distinct_codes`` the distinct branch codes among them.  Groups
    without branches appear with zeros.  Distinct counts run as two-phase
    aggregations, so a group holding much of the chain is never gathered.
    """
    mapped = group_map.where(F.col("group_name").isNotNull()).select("firm", "group_name")
    names = heads.where(F.col("name").isNotNull()).select(F.col("name").alias("firm")).distinct()
    listed = (mapped.join(names, "firm", "left_semi").groupBy("group_name")
              .agg(F.countDistinct("firm").alias("listed_heads")))
    rows = (chain.where(F.col("group_name").isNotNull()).groupBy("group_name")
            .agg(F.countDistinct("head_name").alias("resolved_heads"),
                 F.count(F.lit(1)).alias("branch_rows"),
                 F.countDistinct("code").alias("distinct_codes")))
    groups = mapped.select("group_name").distinct()
    return (groups.join(listed, "group_name", "left").join(rows, "group_name", "left")
            .select("group_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("listed_heads", "resolved_heads", "branch_rows", "distinct_codes")]))


def introducing_brokers(chain: DataFrame, pairs: DataFrame, heads: DataFrame, aliases: DataFrame) -> DataFrame:
    """``chain`` with the futures firms that each branch introduces customers to.

    ``pairs(futures_firm, ib)`` names introducing brokers as loosely as branches
    are named, so they are resolved to head offices like branches.  A chain row
    appears once for every pair of its head office, and once with nulls without any.
    """
    named = resolve_heads(pairs.select("futures_firm", F.col("ib").alias("name")), heads, aliases, keep_raw_name="ib")
    named = named.where("head_name IS NOT NULL").select("head_name", "futures_firm", "ib")
    return chain.join(named, "head_name", "left").select(*chain.columns, "futures_firm", "ib")
