"""A stored index of the chain, so that a search reads few files.

The chain is stored in parts that follow its published order, so branches of one
head office lie together.  A table of grams says in which parts each character and
each pair of neighbouring characters occurs, in buckets by gram.  A search looks up
the grams of its keyword, reads only the parts that have them all, and finds there
what a search of the whole chain would find.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrace.operators import search
from firmtrace.operators.hierarchy import CHAIN_COLUMNS, chain_sort_keys, group_footprint
from firmtrace.operators.multisearch import character_grams, searched_values
from firmtrace.plans.publish import table_location

GRAM_BUCKETS = 64
ROWS = ", ".join(f"{c} STRING" for c in CHAIN_COLUMNS) + ", part INT"
GRAMS = "gram STRING, in_part INT, bucket INT"
FOOTPRINTS = "group_name STRING, head_name STRING, branch_count BIGINT"


def write_search_index(chain: DataFrame, root: str, rows_per_part: int = 1_000_000) -> None:
    """Store ``chain`` and its index under ``root``, a folder that does not exist yet.

    ``chain`` should be a stored table, since it is read several times.
    """
    spark = chain.sparkSession
    parts = chain.count() // rows_per_part + 1
    (chain.select(*CHAIN_COLUMNS).repartitionByRange(parts, *chain_sort_keys()).withColumn("part", F.spark_partition_id())
     .write.partitionBy("part").parquet(table_location(root, "rows")))
    rows = spark.read.schema(ROWS).parquet(table_location(root, "rows"))
    grams = (searched_values(rows, keep=("part",)).select(F.explode(character_grams(F.col("v"))).alias("gram"), F.col("part").alias("in_part"))
             .distinct().withColumn("bucket", (F.crc32("gram") % GRAM_BUCKETS).cast("int")))
    grams.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(table_location(root, "grams"))
    group_footprint(rows).select("group_name", "head_name", "branch_count").write.parquet(table_location(root, "footprints"))


def keyword_grams(keyword: str) -> set[str]:
    """What every text that matches ``keyword`` contains: pairs of neighbouring characters, and characters between wildcards."""
    segments = re.split("[%_]", keyword)
    return {s for s in segments if len(s) == 1} | {s[i:i + 2] for s in segments for i in range(len(s) - 1)}


def candidate_rows(spark: SparkSession, root: str, keyword: str | None) -> DataFrame:
    """The chain rows in parts that can hold a match.

    Only the numbers of these parts reach the driver.  A keyword of nothing but
    wildcards or white space can match anywhere.
    """
    rows = spark.read.schema(ROWS).parquet(table_location(root, "rows"))
    wanted = keyword_grams(search.clean_keyword(keyword) or "")
    if wanted:
        buckets = sorted({zlib.crc32(g.encode()) % GRAM_BUCKETS for g in wanted})
        found = (spark.read.schema(GRAMS).parquet(table_location(root, "grams"))
                 .where(F.col("bucket").isin(buckets) & F.col("gram").isin(sorted(wanted)))
                 .groupBy("in_part").agg(F.count("*").alias("n")).where(F.col("n") == len(wanted)).collect())
        rows = rows.where(F.col("part").isin(sorted(r.in_part for r in found)))
    return rows.select(*CHAIN_COLUMNS)


def search_stored_index(spark: SparkSession, root: str, keywords: Iterable[str], cap: int = search.DEFAULT_CAP) -> search.SearchResult:
    """The same hits and footprints as :func:`firmtrace.operators.search.search_keywords` over the whole chain."""
    footprints = spark.read.schema(FOOTPRINTS).parquet(table_location(root, "footprints"))

    def answer(keyword: str | None) -> search.SearchResult:
        hits = search.capped_hits(candidate_rows(spark, root, keyword), keyword, cap)
        return search.SearchResult(keyword, hits, footprints.join(search.hit_groups(hits), "group_name", "left_semi"))

    return search.answer_each(keywords, answer)
