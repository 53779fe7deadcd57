"""Mixing sources to target weights by exact word budgets.

Each document gets a random key from a hash.  Hashed keys are even, so equal
key ranges hold equal shares of a source: they sort it without sampling, and a
source of any size is spread over as many ranges as it needs.  Sums per range
and a running sum inside each range give every document the number of words
before it, and a source is cut where that number reaches its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmtrace.storage import materialize

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """``sources(source, source_size)`` plus ``target``.

    The weights repeat over the sources by name, null last, and share ``share``
    times all words.  No target passes ``repeats`` times its source's size; the
    excess goes to the others by weight.  Taken in order of limit to weight, a
    source is at its limit exactly if its part of what is left would pass it.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * repeats)
            .withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight"))
                    .cast("double").alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                rows_per_range: int = 1000) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs(doc_id, text, source)``.

    ``size`` is the number of words, ``taken`` how many of them the mix uses,
    repeats counted.  Whole passes over a source come first; in the last one
    documents are taken in random order up to the exact budget, so the document
    at the cut is used in part.  A rerun takes the same.

    A null text has no words and is not taken.  A null source is a source of
    its own, null ids are kept, rows that repeat are documents of their own, an
    empty table gives no rows, and other columns are ignored.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id", "text").alias("key")), "sizes")
    ranges = max(1, -(-sized.count() // rows_per_range))
    # 31 bits of the key, so that the product fits a long with up to 2^32 ranges.
    sized = sized.withColumn("range", F.shiftright(F.shiftrightunsigned("key", 33) * F.lit(ranges), 31))
    sums = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "range", F.coalesce(F.sum("range_size").over(by_range), F.lit(0)).alias("words_before"),
                       F.col("range_size"))
    totals = sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    cuts = sums.alias("s").join(source_targets(totals, weights, share, repeats).alias("t"),
                                F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")
    in_range = (Window.partitionBy("d.source", "d.range").orderBy("key", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("words_before") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - passes * F.col("source_size") - before))
    return (sized.alias("d").join(cuts.alias("c"), F.expr("d.source <=> c.source AND d.range = c.range"))
            .select("doc_id", "size", "source_size", "target", (passes * F.col("size") + last).alias("taken")))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it does.

    Documents stay whole: the one at a source's cut is kept in full.  Rows that
    share a ``doc_id``, or have none, count as one document here: all are taken as
    often as the one that is taken most.  Texts that are null or have no words are
    not taken, a null source is a source of its own, and an empty table gives no rows.
    """
    copies = (mix_sources(docs, **options).where("taken > 0")
              .groupBy(F.col("doc_id").alias("__taken_id"))
              .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("__copies")))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["__taken_id"]))
    return joined.select(*[docs[c] for c in docs.columns],
                         F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy")
