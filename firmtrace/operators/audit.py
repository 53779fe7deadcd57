"""Curation audits over the resolution and the group map.

They answer the questions a curator asks after a build: which branches
resolve to nothing, which resolved heads have no group, which aliases are
dead or overreaching, which branch names fit several heads, which heads
collide on one match key, and which firms are mapped more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.operators.resolve import KeyRules, candidate_heads


def head_branch_counts(resolved: DataFrame) -> DataFrame:
    """Branch rows and distinct codes per resolved head name (alias targets included)."""
    return (resolved.where(F.col("head_name").isNotNull())
            .groupBy("head_name")
            .agg(F.count(F.lit(1)).alias("branch_rows"),
                 F.countDistinct("code").alias("distinct_codes")))


def alias_usage(resolved_with_ord: DataFrame, aliases: DataFrame, heads: DataFrame) -> DataFrame:
    """Per declared alias: branch rows it resolves and whether its target is a listed head."""
    used = (resolved_with_ord.where(F.col("matched_by") == "alias")
            .groupBy(F.col("matched_ord").alias("ord")).agg(F.count(F.lit(1)).alias("branch_rows")))
    listed = (heads.where(F.col("name").isNotNull()).select(F.col("name").alias("__t"))
              .distinct().withColumn("__listed", F.lit(True)))
    return (aliases.select(F.col("ord").cast("long").alias("ord"), "prefix", "target")
            .join(used, "ord", "left")
            .join(listed, F.col("target") == F.col("__t"), "left")
            .select("ord", "prefix", "target",
                    F.coalesce("branch_rows", F.lit(0)).cast("long").alias("branch_rows"),
                    F.coalesce("__listed", F.lit(False)).alias("target_listed")))


def ambiguous_prefix_matches(branches: DataFrame, heads: DataFrame, *,
                             rules: KeyRules = KeyRules(), strategy: str = "auto") -> DataFrame:
    """Branch rows whose name fits at least two differently named heads, with the chosen one."""
    cands = candidate_heads(branches.select("code", "name"), heads, rules=rules, strategy=strategy)
    return (cands.where(F.col("candidate_names") >= 2)
            .select("code", "name", F.col("candidates").cast("long").alias("candidates"), "chosen"))


def head_key_collisions(heads: DataFrame, *, rules: KeyRules = KeyRules()) -> DataFrame:
    """Match keys shared by at least two distinct raw head names, with the winning name."""
    named = heads.where(F.col("name").isNotNull())
    keyed = named.select(rules.head_key(F.col("name")).alias("match_key"), "name", "ord")
    return (keyed.groupBy("match_key")
            .agg(F.countDistinct("name").alias("names"),
                 F.count(F.lit(1)).alias("head_rows"),
                 F.min(F.struct((-F.length("name")).alias("l"), F.col("ord").cast("long").alias("o"),
                                F.col("name").alias("n"))).alias("__w"))
            .where(F.col("names") >= 2)
            .select("match_key", "names", "head_rows", F.col("__w.n").alias("winner")))


def unresolved_branches(resolved: DataFrame) -> DataFrame:
    """Branch rows that resolve to no head office (null names included)."""
    return resolved.where(F.col("head_name").isNull()).select("code", "name", "address")


def unmapped_heads(resolved: DataFrame, group_map: DataFrame) -> DataFrame:
    """Resolved head names with no row in the group map, and their branch rows."""
    firms = group_map.select(F.col("firm").alias("head_name")).distinct()
    return (resolved.where(F.col("head_name").isNotNull())
            .join(firms, "head_name", "left_anti")
            .groupBy("head_name").agg(F.count(F.lit(1)).alias("branch_rows")))


def group_map_conflicts(group_map: DataFrame) -> DataFrame:
    """Firms listed more than once: rows, distinct non-null groups, any null group."""
    return (group_map.groupBy("firm")
            .agg(F.count(F.lit(1)).alias("map_rows"),
                 F.countDistinct("group_name").alias("distinct_groups"),
                 F.max(F.col("group_name").isNull()).alias("has_null_group"))
            .where(F.col("map_rows") > 1))


def approx_group_branch_counts(chain: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Distinct branch codes per group, estimated by one sketch a group.

    Sketches have a fixed size and merge before the shuffle, so a group that
    holds a large share of the chain costs one small buffer per task.  With
    2**14 registers the standard error is below 1%, and small groups come out
    almost exactly.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("code", log2_registers))
    return (chain.where(F.col("group_name").isNotNull()).groupBy("group_name")
            .agg(sketch.cast("double").alias("approx_branches")))
