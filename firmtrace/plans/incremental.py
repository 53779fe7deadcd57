"""Bringing a published chain up to date by its changes.

The chain is stored in buckets of branch codes.  An update resolves only names
that are new, or that a changed head office or alias may touch, and writes only
buckets that hold a difference.  They go to a folder of their own; replacing the
view, which says where each bucket lies, publishes the update.  Until then
readers see the chain as it was, and an update that broke off can simply run again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrace.operators.hierarchy import CHAIN_COLUMNS
from firmtrace.operators.resolve import KeyRules, attach_best_match, head_dictionary, resolve_heads
from firmtrace.storage import materialize

DEFAULT_VIEW = "firm_chain_buckets"
STORED = ", ".join(f"{c} STRING" for c in CHAIN_COLUMNS) + ", bucket INT"


def names_to_resolve(names: DataFrame, old: DataFrame, new: DataFrame, *, rules: KeyRules = KeyRules()) -> DataFrame:
    """Those of ``names(raw_name, ...)`` whose head office can differ between two dictionaries of head offices and aliases.

    A name can only resolve differently if it begins with a key that was added,
    removed or given another priority.
    """
    before, after = (d.select("key", F.col("prio").alias(p)) for d, p in ((old, "before"), (new, "after")))
    changed = (before.join(after, "key", "full").where("NOT before <=> after")
               .select("key", F.coalesce("after", "before").alias("prio")))
    keyed = names.withColumn("__key", rules.branch_key(rules.stored_name(F.col("raw_name"))))
    return attach_best_match(keyed, "__key", changed, out_col="__changed").where("__changed IS NOT NULL").select(*names.columns)


def resolve_incrementally(branches: DataFrame, known: DataFrame, old: tuple[DataFrame, DataFrame],
                          new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``branches`` resolved with the ``new`` heads and aliases, reusing what the ``old`` ones gave.

    ``known(raw_name, name, head_name)`` are the distinct names resolved before.
    """
    stale = names_to_resolve(known, head_dictionary(*old), head_dictionary(*new)).select("raw_name")
    kept = known.join(stale, "raw_name", "left_anti")
    listed = branches.withColumnRenamed("name", "raw_name")
    unknown = (listed.select("raw_name").where("raw_name IS NOT NULL").distinct().join(kept, "raw_name", "left_anti")
               .select(F.col("raw_name").alias("name")))
    fresh = resolve_heads(unknown, *new, keep_raw_name="raw_name").select("raw_name", "name", "head_name")
    return listed.join(kept.unionByName(fresh), "raw_name", "left")


def chain_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that two chains hold in different numbers: the row, ``change`` (added or removed) and ``copies``."""
    signed = old.select(*CHAIN_COLUMNS, F.lit(-1).alias("n")).unionByName(new.select(*CHAIN_COLUMNS, F.lit(1).alias("n")))
    return (signed.groupBy(*CHAIN_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
            .select(*CHAIN_COLUMNS, F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("n").alias("copies")))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("code"), F.lit(buckets)).cast("int").alias("bucket")


def _show(spark: SparkSession, view_name: str, buckets: int, parts: dict[str, list[int]]) -> None:
    """Point the view at the folder of every bucket."""
    parts = {path: own for path, own in parts.items() if own}
    # Names the columns even if no bucket has a row.
    selects = ["SELECT " + ", ".join(f"CAST(NULL AS STRING) AS {c}" for c in CHAIN_COLUMNS) + " WHERE FALSE"]
    selects += [f"SELECT {', '.join(CHAIN_COLUMNS)} FROM parquet.`{path}` WHERE bucket IN ({', '.join(map(str, own))})"
                for path, own in parts.items()]
    layout = json.dumps({"buckets": buckets, "parts": parts})
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} TBLPROPERTIES ('layout' = '{layout}') AS\n" + "\nUNION ALL\n".join(selects))


def _write(rows: DataFrame, root: str) -> dict[str, list[int]]:
    """Store rows by bucket in a new folder; the folder and its buckets."""
    path = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    stored = rows.sparkSession.read.schema(STORED).parquet(path).select("bucket").distinct()
    return {path: sorted(r.bucket for r in stored.collect())}


def publish_buckets(chain: DataFrame, root: str, view_name: str = DEFAULT_VIEW, buckets: int = 64) -> None:
    """Publish a whole chain under ``view_name``, ready to be updated in ``buckets`` parts."""
    _show(chain.sparkSession, view_name, buckets, _write(chain.select(*CHAIN_COLUMNS, _bucket(buckets)), root))


def apply_changes(changes: DataFrame, root: str, view_name: str = DEFAULT_VIEW) -> list[int]:
    """Apply :func:`chain_changes` to the chain published under ``view_name``; returns the buckets written."""
    spark = changes.sparkSession
    layout = json.loads(spark.sql(f"SHOW TBLPROPERTIES {view_name} ('layout')").first()["value"])
    buckets, parts = layout["buckets"], layout["parts"]
    signed = materialize(changes.select(*CHAIN_COLUMNS, F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
                                        .alias("n"), _bucket(buckets)), "changes")
    touched = sorted(r.bucket for r in signed.select("bucket").distinct().collect())
    if not touched:
        return []
    present = signed
    for path, own in parts.items():
        if shared := sorted(set(own) & set(touched)):
            stored = spark.read.schema(STORED).parquet(path).where(F.col("bucket").isin(shared))
            present = present.unionByName(stored.withColumn("n", F.lit(1).cast("long")))
    rows = (present.groupBy(*CHAIN_COLUMNS, "bucket").agg(F.sum("n").cast("int").alias("n")).where("n > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).select(*CHAIN_COLUMNS, "bucket"))
    left = {path: sorted(set(own) - set(touched)) for path, own in parts.items()}
    _show(spark, view_name, buckets, left | _write(rows, root))
    return touched
