"""Publishing the curated layer, opening it read-only, and building from raw snapshots."""

import json
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest

import brute
from tables import rows
from firmtrace import jobs
from firmtrace.plans import build, publish
from firmtrace.plans.ingest import ingest_responses
from firmtrace.sources import tables as tb

CHAIN = ("code", "name", "head_name", "group_name", "address")


def _inputs(spark, path):
    return (tb.head_list(spark, path), tb.branch_list(spark, path), tb.aliases(spark, path),
            tb.firm_groups(spark, path))


def test_rebuild_gives_identical_tables(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="curated-")
    first = build.build_from_tables(spark, *_inputs(spark, path), root)
    snap = {t: Counter(tuple(r) for r in spark.read.parquet(publish.table_location(root, t)).collect())
            for t in publish.CURATED_TABLES}
    second = build.build_from_tables(spark, *_inputs(spark, path), root)
    again = {t: Counter(tuple(r) for r in spark.read.parquet(publish.table_location(root, t)).collect())
             for t in publish.CURATED_TABLES}
    assert snap == again
    assert first.coverage == second.coverage
    assert sum(snap["branches"].values()) == first.coverage["total"]
    fresh = tempfile.mkdtemp(prefix="curated-")
    build.build_from_tables(spark, *_inputs(spark, path), fresh)
    assert Counter(tuple(r) for r in spark.read.parquet(publish.table_location(fresh, "branches")).collect()) \
        == snap["branches"]


def test_open_chain_requires_a_build(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="curated-"), "nothing-here")
    with pytest.raises(publish.ChainNotBuiltError, match="not built"):
        publish.open_chain(spark, missing)
    assert not os.path.exists(missing)


def test_view_reads_curated_tables(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="curated-")
    build.build_from_tables(spark, *_inputs(spark, path), root, view_name="chain_under_test")
    files = spark.table("chain_under_test").inputFiles()
    assert files and all(root in f for f in files)
    expected = Counter(tuple(r[c] for c in CHAIN) for r in rows(jobs.chain_projection(spark, path)))
    assert Counter(tuple(r[c] for c in CHAIN) for r in rows(spark.table("chain_under_test"))) == expected


def test_build_from_snapshots_matches_latest_records(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = rows(jobs.build_chain(spark, path))
    recs = rows(jobs.latest_records(spark, path))
    heads = [dict(r) for r in recs if r["source"] == "heads"]
    branches = [dict(r) for r in recs if r["source"] == "branches"]
    lines = rows(jobs.commented_csv(spark, path))
    aliases = [r.asDict() for r in tb.aliases(spark, path).collect()]
    resolved = brute.resolve(branches, heads, aliases)
    exp = brute.chain(resolved, lines)
    assert Counter(tuple(r[c] for c in CHAIN) for r in got) == Counter(tuple(r[c] for c in CHAIN) for r in exp)


def test_ingest_summary(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    pdf = pd.read_parquet(os.path.join(path, "fetch_responses.parquet"))
    best = {}
    for r in pdf.itertuples():
        ok, n = brute.verdict(int(r.status), r.body)
        if ok:
            k = (r.source, r.snapshot_date, r.part_no)
            if k not in best or (r.fetched_at, r.response_id) > best[k][:2]:
                best[k] = (r.fetched_at, r.response_id, n)
    exp = Counter()
    recs = Counter()
    for (s, d, _), (_, _, n) in best.items():
        exp[(s, d)] += 1
        recs[(s, d)] += n
    base = tempfile.mkdtemp(prefix="ingest-")
    result = ingest_responses(spark, tb.read_table(spark, path, "fetch_responses"),
                              f"{base}/landed", f"{base}/quarantine")
    got = {(r["source"], r["snapshot_date"]): (r["pages"], r["records"]) for r in rows(result.summary)}
    assert got == {k: (exp[k], recs[k]) for k in exp}
    per = {r["source"]: (r["landed_pages"], r["rejected"]) for r in rows(result.per_source)}
    rejected = Counter(s for s, st, b in zip(pdf.source, pdf.status, pdf.body) if not brute.verdict(int(st), b)[0])
    assert {s: v[1] for s, v in per.items()} == {s: rejected.get(s, 0) for s in per}


def test_readers_leave_the_published_view_alone(spark, data_root):
    """Opening an older build, and searching the published one, change nothing for other sessions."""
    old, new = (os.path.join(data_root, d) for d in ("odd", "sf0.001"))
    roots = [tempfile.mkdtemp(prefix="curated-") for _ in range(2)]
    for path, root in zip((old, new), roots):
        build.build_from_tables(spark, *_inputs(spark, path), root)
    shown = spark.sql(f"SHOW CREATE TABLE {publish.DEFAULT_VIEW}").first()[0]
    reader = spark.newSession()
    opened = publish.open_chain(reader, roots[0])
    assert Counter(map(tuple, opened.collect())) == Counter(map(tuple, jobs.chain_projection(spark, old).collect()))
    assert opened.columns == list(CHAIN)
    found = jobs.search_published(reader, ["瑞曜", ""])
    assert found.hits.count() and spark.sql(f"SHOW CREATE TABLE {publish.DEFAULT_VIEW}").first()[0] == shown
    assert all(roots[1] in f for f in spark.table(publish.DEFAULT_VIEW).inputFiles())


def test_published_search_gives_hits_and_footprint_of_every_keyword(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    chain = rows(jobs.chain_projection(spark, path))
    keywords = ["瑞曜", " 臺", "", "證券", "臺"]
    hits = jobs.published_chain_search(spark, path, tuple(keywords), 7)
    assert hits.columns == ["keyword", "position", *CHAIN]
    answer = jobs.search_published(spark, keywords, 7)
    expected, footprint = [], []
    for k in keywords:
        found = brute.capped(chain, brute.search_term(k), 7)
        expected += [(k, i, *(r[c] for c in CHAIN)) for i, r in enumerate(found, 1)]
        footprint += [(k, r["group_name"], r["head_name"], r["branch_count"]) for r in brute.footprint(chain, found)]
    assert Counter(map(tuple, hits.collect())) == Counter(expected)
    assert Counter(map(tuple, answer.footprint.collect())) == Counter(footprint)
    nothing = jobs.search_published(spark, [])
    assert nothing.hits.count() == 0 and nothing.footprint.count() == 0
