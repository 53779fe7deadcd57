"""Keyword search over the chain and the footprint of the groups it reaches.

A keyword is trimmed of surrounding Unicode white space and used as a LIKE
pattern ``%keyword%`` against the branch name, head office and group label:
``%`` and ``_`` are wildcards, a backslash is an ordinary character, case and
臺/台 matter, and nulls never match.  An empty keyword finds nothing; a blank
one finds every row with any non-null searched value.

Hits are the matching rows in chain order, cut to a cap (500 by default).
The footprint counts, over the whole chain, the branches of every group that
a capped hit reaches, per group and head office; it is a semi join on the
hit groups, never a list collected on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.operators.hierarchy import chain_sort_keys
from firmtrace.operators.ranking import small_with_position, with_position

DEFAULT_CAP = 500
SEARCHED_COLUMNS = ("name", "head_name", "group_name")


def footprint_sort_keys() -> list:
    """Footprint order: group ascending, branch count descending, head office ascending."""
    return [F.col("group_name").asc_nulls_last(), F.col("branch_count").desc(),
            F.col("head_name").asc_nulls_last()]


def clean_keyword(keyword: str | None) -> str | None:
    """None for an absent or empty keyword, else the keyword without edge white space."""
    if keyword is None or keyword == "":
        return None
    return keyword.strip()


def like_literal(term: str) -> str:
    """``%term%`` with every backslash doubled, so that only ``%`` and ``_`` are special."""
    return "%" + term.replace("\\", "\\\\") + "%"


def keyword_filter(chain: DataFrame, keyword: str | None,
                   columns: tuple[str, ...] = SEARCHED_COLUMNS) -> DataFrame:
    """Every chain row whose searched columns match the keyword, repeats kept, no cap."""
    term = clean_keyword(keyword)
    if term is None:
        return chain.where(F.lit(False))
    pattern = like_literal(term)
    cond = None
    for c in columns:
        m = F.col(c).like(pattern)
        cond = m if cond is None else (cond | m)
    return chain.where(F.coalesce(cond, F.lit(False)))


def capped_hits(chain: DataFrame, keyword: str | None, cap: int = DEFAULT_CAP) -> DataFrame:
    """The first ``cap`` hits in chain order, with ``position`` from 1.

    Spark plans the ordered limit as a top-k (each task keeps ``cap`` rows),
    so the full hit list is never sorted.
    """
    hits = keyword_filter(chain, keyword).orderBy(*chain_sort_keys()).limit(cap)
    return small_with_position(hits, chain_sort_keys())


def hit_groups(hits: DataFrame) -> DataFrame:
    """Distinct non-null groups among the hits."""
    return hits.select("group_name").where(F.col("group_name").isNotNull()).distinct()


def group_expansion(chain: DataFrame, hits: DataFrame) -> DataFrame:
    """Every chain row in a group that a hit reaches, hit or not."""
    return chain.join(hit_groups(hits), "group_name", "left_semi").select(*chain.columns)


def footprint(chain: DataFrame, hits: DataFrame) -> DataFrame:
    """Branch rows per (group_name, head_name) over the groups the hits reach."""
    return (group_expansion(chain, hits)
            .groupBy("group_name", "head_name").agg(F.count(F.lit(1)).alias("branch_count")))


def ordered_footprint(fp: DataFrame) -> DataFrame:
    """Footprint with ``position``: by group, then descending count, then head office."""
    return with_position(fp, footprint_sort_keys())


@dataclass
class SearchResult:
    """Answer to one keyword search."""

    keyword: str | None
    hits: DataFrame
    footprint: DataFrame

    def hit_count(self) -> int:
        return self.hits.count()


def search_chain(chain: DataFrame, keyword: str | None, cap: int = DEFAULT_CAP) -> SearchResult:
    """Capped hits (with positions) and the footprint of every group they reach.

    The hit order is total (ties broken on every column, identical rows being
    interchangeable), so the top-k is deterministic and evaluating it again
    for the footprint reaches the same groups.
    """
    hits = capped_hits(chain, keyword, cap)
    fp = footprint(chain, hits.drop("position"))
    return SearchResult(keyword=keyword, hits=hits, footprint=fp)


def search_keywords(chain: DataFrame, keywords: Iterable[str], cap: int = DEFAULT_CAP) -> SearchResult:
    """:func:`search_chain` for each distinct keyword, told apart by a column ``keyword``; no keywords find nothing."""
    return answer_each(keywords, lambda keyword: search_chain(chain, keyword, cap))


def answer_each(keywords: Iterable[str], answer: Callable[[str | None], SearchResult]) -> SearchResult:
    """What ``answer`` finds for each distinct keyword, told apart by a column ``keyword``."""
    found = [(k, answer(k)) for k in dict.fromkeys(keywords) or [None]]
    hits, footprint = (reduce(DataFrame.unionByName, [getattr(r, part).select(F.lit(k).cast("string").alias("keyword"), "*") for k, r in found])
                       for part in ("hits", "footprint"))
    columns = ["keyword", "position", *[c for c in hits.columns if c not in ("keyword", "position")]]
    return SearchResult(keyword=None, hits=hits.select(*columns), footprint=footprint)
