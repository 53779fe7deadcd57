"""Suggestions for the lists that are kept by hand: aliases and the group map.

Both compare names by their match keys.  Spellings that are one character apart
are found by equi-joins on the keys with one character left out, so no name is
compared with all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtrace.operators.resolve import KeyRules

# What separates a head office from the place in a branch name.
LABEL = r"^[^-\x{FF0D}]*"


def _without_one(text: Column) -> Column:
    """``text`` with each of its characters left out in turn, and the place of that character."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.struct(
        i.alias("place"), F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)).alias("rest")))


def similar_keys(labels: DataFrame, keys: DataFrame) -> DataFrame:
    """``label, key, edits``: keys that a label begins, or that are one added, dropped or other character away.

    ``labels(label)`` and ``keys(key)`` are distinct and not empty.  A pair can occur twice.
    """
    # Only these lengths can match, so that long texts never turn into all their variants.
    lengths = keys.select(F.explode(F.array(*[F.length("key") + d for d in (-1, 0, 1)])).alias("n")).distinct()
    near = labels.join(lengths, F.length("label") == F.col("n"), "left_semi")
    short = near.select("label", F.explode(_without_one(F.col("label"))).alias("cut")).select("label", "cut.*")
    cut = keys.select("key", F.explode(_without_one(F.col("key"))).alias("cut")).select("key", "cut.*")
    other = short.join(cut, ["place", "rest"]).where("label <> key")
    added = near.join(cut, near["label"] == cut["rest"])
    dropped = short.join(keys, short["rest"] == keys["key"])
    one = [df.select("label", "key", F.lit(1).alias("edits")) for df in (other, added, dropped)]

    label_lengths = labels.select(F.length("label").alias("n")).distinct()
    begins = (keys.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).join(label_lengths, "n")
              .select("key", F.substr("key", F.lit(1), F.col("n")).alias("label")))
    begun = begins.join(labels, "label").select("label", "key", (F.length("key") - F.length("label")).alias("edits"))
    return reduce(DataFrame.unionByName, [*one, begun])


def alias_candidates(resolved: DataFrame, heads: DataFrame, *, rules: KeyRules = KeyRules()) -> DataFrame:
    """For every spelling that leaves branches unresolved, the head office it most likely means.

    A branch's spelling, its ``label``, is its match key up to the first hyphen.
    ``candidates`` counts the names of head offices that are like it (see
    :func:`similar_keys`).  The one with the fewest ``edits`` is suggested, the
    earliest where several have as many.  Labels without a candidate are left out.
    """
    labels = (resolved.where("head_name IS NULL AND name IS NOT NULL")
              .select(F.regexp_extract(rules.branch_key(F.col("name")), LABEL, 0).alias("label"))
              .where("label <> ''").groupBy("label").agg(F.count("*").alias("branch_rows")))
    listed = (heads.where("name IS NOT NULL").groupBy("name").agg(F.min("ord").alias("ord"))
              .withColumn("key", rules.head_key(F.col("name"))).where("key <> ''"))
    pairs = similar_keys(labels.select("label"), listed.select("key").distinct())
    best = F.min(F.struct("edits", "ord", "name")).alias("best")
    return (pairs.groupBy("label", "key").agg(F.min("edits").alias("edits")).join(listed, "key")
            .groupBy("label").agg(F.count("*").alias("candidates"), best).join(labels, "label")
            .select("label", "branch_rows", "candidates", F.col("best.name").alias("suggested_head"),
                    F.col("best.edits").cast("long").alias("edits")))


def group_map_repairs(resolved: DataFrame, heads: DataFrame, aliases: DataFrame, group_map: DataFrame, *,
                      rules: KeyRules = KeyRules()) -> DataFrame:
    """Firms of the group map that no branch can reach, each with the listed spelling that would repair it.

    A branch reaches a firm only through the exact name of a head office or the
    exact target of an alias.  The repair is the head office with the same match
    key, the longest name first, then the earliest; ``branch_rows`` are those that
    resolve to it.  ``already_mapped`` says whether the map has it as well.
    """
    reached = (heads.select(F.col("name").alias("firm")).unionByName(aliases.select(F.col("target").alias("firm")))
               .where("firm IS NOT NULL").distinct())
    firms = group_map.where("firm IS NOT NULL").groupBy("firm").agg(F.count("*").alias("map_rows"))
    dead = firms.join(reached, "firm", "left_anti").withColumn("key", rules.head_key(F.col("firm")))
    first = F.min(F.struct(-F.length("name"), "ord", "name"))["name"]
    by_key = (heads.where("name IS NOT NULL").withColumn("key", rules.head_key(F.col("name")))
              .groupBy("key").agg(first.alias("suggested_head")))
    mapped = firms.select(F.col("firm").alias("suggested_head"), F.lit(True).alias("mapped"))
    branches = resolved.groupBy(F.col("head_name").alias("suggested_head")).agg(F.count("*").alias("rows"))
    return (dead.join(by_key, "key", "left").join(mapped, "suggested_head", "left").join(branches, "suggested_head", "left")
            .select("firm", "map_rows", "suggested_head",
                    F.when(F.col("suggested_head").isNotNull(), F.coalesce("mapped", F.lit(False))).alias("already_mapped"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("branch_rows")))
