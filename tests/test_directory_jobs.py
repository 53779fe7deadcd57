"""Jobs over the directory tables, checked against the plain-Python statements."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from tables import rows
from firmtrace import jobs

CHAIN = ("code", "name", "head_name", "group_name", "address")


def _records(path, name):
    df = pd.read_parquet(os.path.join(path, f"{name}.parquet"))
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    heads = _records(path, "head_list")
    branches = _records(path, "branch_list")
    aliases = _records(path, "aliases")
    groups = _records(path, "firm_groups")
    resolved = brute.resolve(branches, heads, aliases)
    chain = brute.chain(resolved, groups)
    return {"path": path, "heads": heads, "branches": branches, "aliases": aliases,
            "groups": groups, "resolved": resolved, "chain": chain}


def ms(records, cols):
    return Counter(tuple(r[c] for c in cols) for r in records)


def test_chain_projection(spark, case):
    got = rows(jobs.chain_projection(spark, case["path"]))
    assert ms(got, CHAIN) == ms(case["chain"], CHAIN)


def test_chain_order_positions(spark, case):
    got = sorted(rows(jobs.chain_order(spark, case["path"])), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    expected = brute.chain_sorted(case["chain"])
    assert [tuple(r[c] for c in CHAIN) for r in got] == [tuple(r[c] for c in CHAIN) for r in expected]


def test_grouped_only(spark, case):
    got = rows(jobs.grouped_only(spark, case["path"]))
    assert ms(got, CHAIN) == ms([r for r in case["chain"] if r["group_name"] is not None], CHAIN)


def test_coverage(spark, case):
    total = len(case["resolved"])
    matched = sum(1 for r in case["resolved"] if r["head_name"] is not None)
    with_group = sum(1 for r in case["chain"] if r["group_name"] is not None)
    assert rows(jobs.match_coverage(spark, case["path"])) == [
        {"total": total, "matched": matched, "unmatched": total - matched}]
    assert rows(jobs.coverage_report(spark, case["path"])) == [
        {"total": total, "matched": matched, "unmatched": total - matched, "with_group": with_group}]
    assert rows(jobs.group_coverage(spark, case["path"])) == [
        {"chain_rows": len(case["chain"]), "with_group": with_group}]


def test_row_counts(spark, case):
    got = {r["table_name"]: r["rows"] for r in rows(jobs.row_counts(spark, case["path"]))}
    assert got == {"branch_list": len(case["branches"]), "head_list": len(case["heads"]),
                   "aliases": len(case["aliases"]), "firm_groups": len(case["groups"])}


def test_resolution_jobs(spark, case):
    r = case["resolved"]
    got = rows(jobs.alias_fallback_join(spark, case["path"]))
    assert ms(got, ("code", "name", "head_name", "matched_by")) == ms(r, ("code", "name", "head_name", "matched_by"))
    plain = brute.resolve(case["branches"], case["heads"], None)
    got = rows(jobs.longest_prefix_join(spark, case["path"]))
    exp = [{"code": x["code"], "name": x["raw_name"], "head_name": x["head_name"]} for x in plain]
    assert ms(got, ("code", "name", "head_name")) == ms(exp, ("code", "name", "head_name"))
    got = rows(jobs.unresolved_branches(spark, case["path"]))
    exp = [x for x in r if x["head_name"] is None]
    assert ms(got, ("code", "name", "address")) == ms(exp, ("code", "name", "address"))


def test_head_counts_and_unmapped(spark, case):
    per = defaultdict(list)
    for x in case["resolved"]:
        if x["head_name"] is not None:
            per[x["head_name"]].append(x["code"])
    got = {g["head_name"]: (g["branch_rows"], g["distinct_codes"])
           for g in rows(jobs.head_branch_counts(spark, case["path"]))}
    assert got == {h: (len(c), len(set(c))) for h, c in per.items()}
    firms = {g["firm"] for g in case["groups"]}
    got = {g["head_name"]: g["branch_rows"] for g in rows(jobs.unmapped_heads(spark, case["path"]))}
    assert got == {h: len(c) for h, c in per.items() if h not in firms}


def test_alias_usage(spark, case):
    used = Counter(x["matched_ord"] for x in case["resolved"] if x["matched_by"] == "alias")
    names = {h["name"] for h in case["heads"]}
    got = {g["ord"]: (g["branch_rows"], g["target_listed"]) for g in rows(jobs.alias_usage(spark, case["path"]))}
    assert got == {a["ord"]: (used.get(a["ord"], 0), a["target"] in names) for a in case["aliases"]}


def test_ambiguous_prefix_matches(spark, case):
    heads = [h for h in case["heads"] if h["name"] is not None]
    exp = []
    for b in case["branches"]:
        bk = brute.branch_key(b["name"])
        if bk is None:
            continue
        cands = [h for h in heads if bk.startswith(brute.key(h["name"]))]
        if len({h["name"] for h in cands}) >= 2:
            best = min(cands, key=lambda h: (-len(h["name"]), h["ord"]))
            exp.append({"code": b["code"], "name": b["name"], "candidates": len(cands), "chosen": best["name"]})
    got = rows(jobs.ambiguous_prefix_matches(spark, case["path"]))
    cols = ("code", "name", "candidates", "chosen")
    assert ms(got, cols) == ms(exp, cols)


def test_head_key_collisions(spark, case):
    by = defaultdict(list)
    for h in case["heads"]:
        if h["name"] is not None:
            by[brute.key(h["name"])].append(h)
    exp = {}
    for k, hs in by.items():
        if len({h["name"] for h in hs}) >= 2:
            w = min(hs, key=lambda h: (-len(h["name"]), h["ord"]))
            exp[k] = (len({h["name"] for h in hs}), len(hs), w["name"])
    got = {g["match_key"]: (g["names"], g["head_rows"], g["winner"])
           for g in rows(jobs.head_key_collisions(spark, case["path"]))}
    assert got == exp


def test_group_map_jobs(spark, case):
    by = defaultdict(list)
    for g in case["groups"]:
        by[g["firm"]].append(g["group_name"])
    exp = {f: (len(v), len({x for x in v if x is not None}), any(x is None for x in v))
           for f, v in by.items() if len(v) > 1}
    got = {g["firm"]: (g["map_rows"], g["distinct_groups"], g["has_null_group"])
           for g in rows(jobs.group_map_conflicts(spark, case["path"]))}
    assert got == exp
    exp_rows = []
    for h in case["heads"]:
        gs = by.get(h["name"], []) if h["name"] is not None else []
        for g in (gs or [None]):
            exp_rows.append({"ord": h["ord"], "name": h["name"], "group_name": g})
    got = rows(jobs.group_enrichment_join(spark, case["path"]))
    assert ms(got, ("ord", "name", "group_name")) == ms(exp_rows, ("ord", "name", "group_name"))
    got = rows(jobs.trim_strings(spark, case["path"]))
    exp_rows = [{"firm": None if g["firm"] is None else g["firm"].strip(),
                 "group_name": None if g["group_name"] is None else g["group_name"].strip()}
                for g in case["groups"]]
    assert ms(got, ("firm", "group_name")) == ms(exp_rows, ("firm", "group_name"))


def test_footprint_and_approx(spark, case):
    exp = Counter((r["group_name"], r["head_name"]) for r in case["chain"] if r["group_name"] is not None)
    got = {(g["group_name"], g["head_name"]): g["branch_count"] for g in rows(jobs.group_footprint(spark, case["path"]))}
    assert got == dict(exp)
    codes = defaultdict(set)
    for r in case["chain"]:
        if r["group_name"] is not None and r["code"] is not None:
            codes[r["group_name"]].add(r["code"])
    got = {g["group_name"]: g["approx_branches"] for g in rows(jobs.approx_group_branch_counts(spark, case["path"]))}
    assert set(got) == {r["group_name"] for r in case["chain"] if r["group_name"] is not None}
    for g, est in got.items():
        assert abs(est - len(codes[g])) <= 0.05 * len(codes[g]), g


def test_names_jobs(spark, case):
    got = rows(jobs.decode_entities_job(spark, case["path"]))
    exp = [{"code": b["code"], "name": b["name"], "decoded": brute.decode(b["name"])} for b in case["branches"]]
    assert ms(got, ("code", "name", "decoded")) == ms(exp, ("code", "name", "decoded"))
    got = {r["ord"]: r["match_key"] for r in rows(jobs.normalize_names(spark, case["path"]))}
    assert got == {h["ord"]: brute.key(h["name"]) for h in case["heads"]}


@pytest.mark.parametrize("keyword", ["瑞曜", "台", "_", " ", "%證%", "\\"])
def test_keyword_search_family(spark, case, keyword):
    from firmtrace.operators import search
    from firmtrace.operators.hierarchy import chain_from_resolved
    from firmtrace.operators.resolve import resolve_heads
    from firmtrace.sources import tables as tb
    p = case["path"]
    chain_df = chain_from_resolved(resolve_heads(tb.branch_list(spark, p), tb.head_list(spark, p),
                                                 tb.aliases(spark, p)), tb.firm_groups(spark, p))
    term = brute.search_term(keyword)
    all_hits = [r for r in case["chain"] if term is not None and brute.row_matches(r, term)]
    assert ms(rows(search.keyword_filter(chain_df, keyword)), CHAIN) == ms(all_hits, CHAIN)
    exp_hits = brute.capped(case["chain"], term)
    result = search.search_chain(chain_df, keyword)
    got_hits = sorted(rows(result.hits), key=lambda r: r["position"])
    assert [tuple(r[c] for c in CHAIN) for r in got_hits] == [tuple(r[c] for c in CHAIN) for r in exp_hits]
    exp_fp = brute.footprint(case["chain"], exp_hits)
    cols = ("group_name", "head_name", "branch_count")
    assert ms(rows(result.footprint), cols) == ms(exp_fp, cols)
    ordered = sorted(rows(search.ordered_footprint(result.footprint)), key=lambda r: r["position"])
    exp_order = sorted(exp_fp, key=lambda r: (r["group_name"], -r["branch_count"], r["head_name"] or ""))
    assert [tuple(r[c] for c in cols) for r in ordered] == [tuple(r[c] for c in cols) for r in exp_order]


def test_group_rollup(spark, case):
    names = {h["name"] for h in case["heads"] if h["name"] is not None}
    groups = {g["group_name"] for g in case["groups"] if g["group_name"] is not None}
    exp = {}
    for g in groups:
        firms = {m["firm"] for m in case["groups"] if m["group_name"] == g}
        rows_g = [r for r in case["chain"] if r["group_name"] == g]
        exp[g] = (len(firms & names), len({r["head_name"] for r in rows_g if r["head_name"] is not None}),
                  len(rows_g), len({r["code"] for r in rows_g if r["code"] is not None}))
    got = {r["group_name"]: (r["listed_heads"], r["resolved_heads"], r["branch_rows"], r["distinct_codes"])
           for r in rows(jobs.group_rollup(spark, case["path"]))}
    assert got == exp
