"""Ready-to-run jobs over a folder of directory tables.

Each job takes a Spark session and the folder that holds the input Parquet
tables (``head_list``, ``branch_list``, ``aliases``, ``firm_groups``,
``group_map_lines``, ``fetch_responses``, ``search_requests``) and returns
a DataFrame.  Jobs that publish or land data write under a fresh folder in
the session's checkpoint folder (shared storage on a cluster) and return
what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrace.functions.text import decode_entities, match_key
from firmtrace.operators import audit, hierarchy, history, search, suggest
from firmtrace.operators.hierarchy import chain_sort_keys
from firmtrace.operators.ranking import with_position
from firmtrace.operators.resolve import resolve_heads
from firmtrace.plans import build as build_plan
from firmtrace.plans import publish
from firmtrace.plans.ingest import ingest_responses
from firmtrace.plans.searchindex import search_stored_index, write_search_index
from firmtrace.plans.searchlog import (
    batch_search_requests as answer_search_log,
    dedup_search_requests as dedup_log,
    group_search_demand as demand_per_group,
    keyword_group_footprints as footprints_per_term,
    search_corrections as corrected_terms,
    searches_as_of as answers_as_of,
    zero_hit_terms as terms_without_hits,
)
from firmtrace.sources import group_map as gm
from firmtrace.sources import responses as rp
from firmtrace.sources import tables as tb
from firmtrace.storage import materialize, scratch_dir

# The keyword searched when a job is run without one: the term the search log
# asks for most often.
DEFAULT_KEYWORD = "瑞曜"


# -- shared inputs ------------------------------------------------------------

def _resolved(spark: SparkSession, d: str, with_ord: bool = False) -> DataFrame:
    return resolve_heads(tb.branch_list(spark, d), tb.head_list(spark, d), tb.aliases(spark, d),
                         with_ord=with_ord)


def _chain(spark: SparkSession, d: str) -> DataFrame:
    return hierarchy.chain_from_resolved(_resolved(spark, d), tb.firm_groups(spark, d))


def _pages(spark: SparkSession, d: str) -> DataFrame:
    """Landed pages, judged once and written, as a landing step would leave them."""
    return materialize(rp.landed_pages(tb.read_table(spark, d, "fetch_responses")), "pages")


def _shared_chain(spark: SparkSession, d: str) -> DataFrame:
    """The chain written once, for jobs that read it more than once."""
    return materialize(_chain(spark, d), "chain")


# -- the chain ----------------------------------------------------------------

def chain_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch -> head office -> parent group, one wide row per branch and map row."""
    return _chain(spark, tables_dir)


def chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain with its published order as explicit positions."""
    return with_position(_shared_chain(spark, tables_dir), chain_sort_keys())


def grouped_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain rows that reach a parent group."""
    return hierarchy.grouped_only(_chain(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each directory input a build reads."""
    parts = [tb.read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows")
             for t in ("branch_list", "head_list", "aliases", "firm_groups")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved and unresolved branch rows, before groups are attached."""
    return hierarchy.match_coverage(_resolved(spark, tables_dir))


def group_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain rows and chain rows with a parent group."""
    return hierarchy.group_coverage(_chain(spark, tables_dir))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """total, matched, unmatched and with_group in one row."""
    return hierarchy.coverage_report(_resolved(spark, tables_dir), tb.firm_groups(spark, tables_dir))


# -- publishing ---------------------------------------------------------------

def _publish_directory(spark: SparkSession, d: str, root: str) -> build_plan.BuildResult:
    return build_plan.build_from_tables(
        spark, tb.head_list(spark, d), tb.branch_list(spark, d), tb.aliases(spark, d),
        tb.firm_groups(spark, d), root)


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the curated tables and return branches."""
    root = scratch_dir(spark, "curated", keep=True)
    _publish_directory(spark, tables_dir, root)
    return (spark.read.parquet(publish.table_location(root, "branches"))
            .select("code", "name", "address", "phone", "head_name"))


def chain_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the curated tables and the chain view; return the view's rows."""
    root = scratch_dir(spark, "curated", keep=True)
    result = _publish_directory(spark, tables_dir, root)
    return result.chain


def curated_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish once, then open the published chain read-only."""
    root = scratch_dir(spark, "curated", keep=True)
    _publish_directory(spark, tables_dir, root)
    return publish.open_chain(spark, root)


def build_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild from the newest raw snapshots and the group CSV; return the published chain."""
    root = scratch_dir(spark, "curated", keep=True)
    result = build_plan.build_from_snapshots(
        spark, _pages(spark, tables_dir), tb.read_table(spark, tables_dir, "group_map_lines"),
        tb.aliases(spark, tables_dir), root)
    return result.chain


def atomic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every snapshot day as one whole build, in order; report each build's coverage."""
    snapshots, heads, aliases = _dated(spark, tables_dir)
    return build_plan.publish_days(snapshots, heads, aliases, tb.firm_groups(spark, tables_dir),
                                   scratch_dir(spark, "curated", keep=True), "firm_chain_of_day")


# -- resolution and audits ----------------------------------------------------

def decode_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch names with their HTML character references decoded once."""
    b = tb.branch_list(spark, tables_dir)
    return b.select("code", "name", decode_entities(F.col("name")).alias("decoded"))


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head names with their match keys."""
    h = tb.head_list(spark, tables_dir)
    return h.select("ord", "name", match_key(F.col("name")).alias("match_key"))


def longest_prefix_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch with the head whose name is its longest prefix, no aliases."""
    r = resolve_heads(tb.branch_list(spark, tables_dir), tb.head_list(spark, tables_dir), None,
                      keep_raw_name="raw_name")
    return r.select("code", F.col("raw_name").alias("name"), "head_name")


def alias_fallback_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch resolved by longest head prefix, else the first matching alias."""
    return _resolved(spark, tables_dir).select("code", "name", "head_name", "matched_by")


def group_enrichment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each head office with its parent groups by exact name."""
    return hierarchy.head_group_rows(tb.head_list(spark, tables_dir), tb.firm_groups(spark, tables_dir))


def unresolved_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches that resolve to no head office."""
    return audit.unresolved_branches(_resolved(spark, tables_dir))


def unmapped_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved heads without a parent group, with their branch rows."""
    return audit.unmapped_heads(_resolved(spark, tables_dir), tb.firm_groups(spark, tables_dir))


def group_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firms listed more than once in the group map."""
    return audit.group_map_conflicts(tb.firm_groups(spark, tables_dir))


def head_branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch rows and distinct codes per resolved head office."""
    return audit.head_branch_counts(_resolved(spark, tables_dir))


def alias_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many branches each declared alias resolves."""
    return audit.alias_usage(_resolved(spark, tables_dir, with_ord=True),
                             tb.aliases(spark, tables_dir), tb.head_list(spark, tables_dir))


def ambiguous_prefix_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches whose name fits several differently named heads."""
    return audit.ambiguous_prefix_matches(tb.branch_list(spark, tables_dir),
                                          tb.head_list(spark, tables_dir))


def head_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head names that share one match key."""
    return audit.head_key_collisions(tb.head_list(spark, tables_dir))


def alias_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A head office for every spelling that leaves branches unresolved."""
    return suggest.alias_candidates(materialize(_resolved(spark, tables_dir), "resolved"), tb.head_list(spark, tables_dir))


def group_map_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firms of the group map that no branch reaches, with the spelling that would repair them."""
    return suggest.group_map_repairs(_resolved(spark, tables_dir), tb.head_list(spark, tables_dir),
                                     tb.aliases(spark, tables_dir), tb.firm_groups(spark, tables_dir))


def approx_group_branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct branch codes per parent group."""
    return audit.approx_group_branch_counts(_chain(spark, tables_dir))


# -- history ------------------------------------------------------------------

def _dated(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tb.read_table(spark, d, "branch_snapshots"), tb.head_list(spark, d), tb.aliases(spark, d)


def head_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches whose head office changed between the two newest snapshots."""
    return history.head_moves(*_dated(spark, tables_dir))


def branch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every branch's details with the dates from and to which they held."""
    return history.branch_history(*_dated(spark, tables_dir))


def head_takeovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heads that lost all branches between neighbouring snapshots, and who took them."""
    return history.head_takeovers(*_dated(spark, tables_dir))


def head_successors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vanished head office with the head that holds its branches today."""
    return history.head_successors(*_dated(spark, tables_dir))


# -- raw sources --------------------------------------------------------------

def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every fetched response."""
    return rp.validate_payloads(tb.read_table(spark, tables_dir, "fetch_responses"))


def land_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land valid pages partitioned by source and day; return the landed table."""
    path = scratch_dir(spark, "landed")
    rp.land_snapshot(_pages(spark, tables_dir), path)
    return rp.read_landed(spark, path).select(*rp.LANDED_COLUMNS)


def ingest_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, land and quarantine every response; report pages and records per day."""
    base = scratch_dir(spark, "ingest")
    result = ingest_responses(spark, tb.read_table(spark, tables_dir, "fetch_responses"),
                              f"{base}/landed", f"{base}/quarantine")
    return result.summary


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of each source's newest landed snapshot."""
    return rp.latest_pages(_pages(spark, tables_dir)).select(
        "source", "snapshot_date", "part_no", "response_id")


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every landed page."""
    return rp.json_records(_pages(spark, tables_dir))


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in one schema, with every other key kept in ``extras``."""
    return rp.conform_columns(_pages(spark, tables_dir))


def latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each source's newest snapshot, ranked in listing order."""
    return rp.latest_records(_pages(spark, tables_dir))


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost and shortened pages, and the usual size, of every fetched snapshot."""
    return rp.snapshot_gaps(tb.read_table(spark, tables_dir, "fetch_responses"))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes added, removed and renamed between consecutive landed snapshots of each source."""
    return rp.snapshot_changes(_pages(spark, tables_dir))


def commented_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-kept group CSV as firm and group pairs."""
    return gm.parse_group_map_lines(tb.read_table(spark, tables_dir, "group_map_lines"))


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated group map with edge white space removed."""
    return gm.trimmed_group_map(tb.firm_groups(spark, tables_dir))


# -- search -------------------------------------------------------------------

def keyword_filter(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """All chain rows matching the keyword."""
    return search.keyword_filter(_chain(spark, tables_dir), keyword)


def capped_hits(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD,
                cap: int = search.DEFAULT_CAP) -> DataFrame:
    """The keyword's first hits in chain order, with positions."""
    return search.capped_hits(_chain(spark, tables_dir), keyword, cap)


def hit_groups(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Distinct groups of the keyword's capped hits."""
    return search.hit_groups(search.capped_hits(_chain(spark, tables_dir), keyword))


def group_expansion(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every chain row in a group the keyword's capped hits reach."""
    chain = _shared_chain(spark, tables_dir)
    return search.group_expansion(chain, search.capped_hits(chain, keyword).drop("position"))


def group_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent group: listed heads, resolved heads, branch rows and distinct codes."""
    return hierarchy.group_rollup(_chain(spark, tables_dir), tb.head_list(spark, tables_dir),
                                  tb.firm_groups(spark, tables_dir))


def group_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch rows per group and head office over the whole chain."""
    return hierarchy.group_footprint(_chain(spark, tables_dir))


def footprint_order(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The keyword's footprint with explicit positions."""
    result = search.search_chain(_shared_chain(spark, tables_dir), keyword)
    return search.ordered_footprint(result.footprint)


def search_chain(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Publish the chain, then answer the keyword from the published view: the footprint."""
    _publish_directory(spark, tables_dir, scratch_dir(spark, "curated", keep=True))
    return search.search_chain(publish.open_published_chain(spark), keyword).footprint


def published_chain_search(spark: SparkSession, tables_dir: str,
                           keywords: tuple[str, ...] = (DEFAULT_KEYWORD, "臺穎", "澄沛金控"),
                           cap: int = search.DEFAULT_CAP) -> DataFrame:
    """Publish the chain, then search it by name from a session that did not: hits per keyword, with positions."""
    _publish_directory(spark, tables_dir, scratch_dir(spark, "curated", keep=True))
    return search_published(spark.newSession(), keywords, cap).hits


def indexed_chain_search(spark: SparkSession, tables_dir: str, keywords: tuple[str, ...] = (DEFAULT_KEYWORD, "臺穎", "澄沛金控"),
                         cap: int = search.DEFAULT_CAP) -> DataFrame:
    """Store the chain with a search index, then find the hits of each keyword in the few files that can hold them."""
    root = scratch_dir(spark, "search-index", keep=True)
    write_search_index(_shared_chain(spark, tables_dir), root)
    return search_stored_index(spark, root, keywords, cap).hits


def search_published(spark: SparkSession, keywords: Iterable[str], cap: int = search.DEFAULT_CAP) -> search.SearchResult:
    """Hits and group footprint of every keyword in the chain that is published already; nothing is written."""
    return search.search_keywords(publish.open_published_chain(spark), keywords, cap)


def search_answer(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD,
                  cap: int = search.DEFAULT_CAP) -> search.SearchResult:
    """Both halves of a keyword search (hits with positions, and footprint)."""
    return search.search_chain(_shared_chain(spark, tables_dir), keyword, cap)


# -- the search log -----------------------------------------------------------

def dedup_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logged request, with the term and cap its search uses."""
    return dedup_log(tb.read_table(spark, tables_dir, "search_requests"))


def batch_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped hit count, groups and footprint size for every logged request."""
    return answer_search_log(_chain(spark, tables_dir),
                             tb.read_table(spark, tables_dir, "search_requests"))


def keyword_group_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group footprint of every distinct searched term."""
    return footprints_per_term(_chain(spark, tables_dir),
                               tb.read_table(spark, tables_dir, "search_requests"))


def zero_hit_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched terms that find nothing, with request counts per client."""
    return terms_without_hits(_chain(spark, tables_dir),
                              tb.read_table(spark, tables_dir, "search_requests"))


def group_search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged searches and distinct terms that reach each parent group."""
    return demand_per_group(_chain(spark, tables_dir), tb.read_table(spark, tables_dir, "search_requests"))


def search_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that found nothing and the terms by which users then found something."""
    return corrected_terms(_chain(spark, tables_dir), tb.read_table(spark, tables_dir, "search_requests"))


def searches_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every logged search found in the directory of its own day."""
    snapshots, heads, aliases = _dated(spark, tables_dir)
    chain = history.dated_chain(snapshots, heads, aliases, tb.firm_groups(spark, tables_dir))
    return answers_as_of(chain, snapshots.select("snapshot_date").distinct(), tb.read_table(spark, tables_dir, "search_requests"))
