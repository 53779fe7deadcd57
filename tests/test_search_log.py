"""The search log: de-duplication, per-request answers and per-term footprints."""

import datetime as dt
import os
import random
import re

import pandas as pd
import pytest

import brute
from tables import rows
from firmtrace import jobs


def _records(path, name):
    df = pd.read_parquet(os.path.join(path, f"{name}.parquet"))
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


def _chain(path):
    resolved = brute.resolve(_records(path, "branch_list"), _records(path, "head_list"),
                             _records(path, "aliases"))
    return brute.chain(resolved, _records(path, "firm_groups"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dedup_search_requests(spark, data_root, which):
    path = os.path.join(data_root, which)
    raw = _records(path, "search_requests")
    exp = {r["request_id"]: r for r in brute.dedup_requests(raw)}
    got = rows(jobs.dedup_search_requests(spark, path))
    assert len(got) == len(exp)
    for g in got:
        e = exp[g["request_id"]]
        assert (g["keyword"], g["search_term"], g["cap"], g["retries"]) == \
            (e["keyword"], e["search_term"], e["cap"], e["retries"]), g["request_id"]


def test_batch_search_requests_small_scale(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    chain = _chain(path)
    reqs = brute.dedup_requests(_records(path, "search_requests"))
    cache = {}
    got = {r["request_id"]: r for r in rows(jobs.batch_search_requests(spark, path))}
    assert len(got) == len(reqs)
    for r in reqs:
        k = (r["search_term"], r["cap"])
        if k not in cache:
            cache[k] = brute.answer(chain, *k)
        g = got[r["request_id"]]
        assert (g["search_term"], g["hit_count"], g["groups"], g["footprint_rows"]) == \
            (r["search_term"], *cache[k]), r


def _tiny_chain(spark):
    # Made-up chain rows for the test: repeats, nulls, a hot head, wildcard-like text.
    base = [("c1", "甲-一", "甲", "G1", "a"), ("c2", "甲-二", "甲", "G1", "b"),
            ("c3", "乙_x", "乙", "G2", None), ("c4", "丙%y", "丙", None, "c"),
            ("c5", None, None, None, None), ("c6", "a\\b", "丁", "G3", "d"),
            ("c7", "甲-三", "甲", "G1", "e")]
    data = base + [base[0]] * 5 + [("h%d" % i, "熱-%d" % i, "熱", "GH", None) for i in range(40)]
    return spark.createDataFrame(data, "code string, name string, head_name string, "
                                       "group_name string, address string"), data


def test_keyword_group_footprints_small_scale(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    chain = _chain(path)
    terms = {brute.search_term(r["keyword"]) for r in _records(path, "search_requests")} - {None}
    exp = set()
    for t in terms:
        for f in brute.footprint(chain, brute.capped(chain, t, 500)):
            exp.add((t, f["group_name"], f["head_name"], f["branch_count"]))
    got = {(r["search_term"], r["group_name"], r["head_name"], r["branch_count"])
           for r in rows(jobs.keyword_group_footprints(spark, path))}
    assert got == exp


def test_zero_hit_terms_small_scale(spark, data_root):
    from collections import Counter
    path = os.path.join(data_root, "sf0.001")
    chain = _chain(path)
    reqs = brute.dedup_requests(_records(path, "search_requests"))
    clients = {r["request_id"]: r["client"] for r in _records(path, "search_requests")}
    hit = {}
    exp = Counter()
    for r in reqs:
        t = r["search_term"]
        if t is None:
            continue
        if t not in hit:
            hit[t] = bool(brute.capped(chain, t, 1))
        if not hit[t]:
            exp[(t, clients[r["request_id"]])] += 1
    got = {(r["search_term"], r["client"]): r["requests"] for r in rows(jobs.zero_hit_terms(spark, path))}
    assert got == dict(exp)


def _found(chain, cache, term, cap=1):
    if (term, cap) not in cache:
        cache[term, cap] = brute.capped(chain, term, cap)
    return cache[term, cap]


def _log(path):
    """Deduplicated requests with the session and time of their first row."""
    firsts = {}
    for r in sorted(_records(path, "search_requests"), key=lambda r: (r["received_at"], r["keyword"] is None, r["keyword"] or "")):
        firsts.setdefault(r["request_id"], r)
    return [{**r, "session_id": firsts[r["request_id"]]["session_id"], "requested_at": firsts[r["request_id"]]["requested_at"]}
            for r in brute.dedup_requests(_records(path, "search_requests"))]


def test_group_search_demand(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    chain, cache = _chain(path), {}
    reached = {r["group_name"]: [] for r in chain if r["group_name"] is not None}
    for r in _log(path):
        for group in {h["group_name"] for h in _found(chain, cache, r["search_term"], r["cap"])} - {None}:
            reached[group].append(r["search_term"])
    got = {r["group_name"]: (r["requests"], r["terms"]) for r in rows(jobs.group_search_demand(spark, path))}
    assert got == {g: (len(t), len(set(t))) for g, t in reached.items()}
    answers = rows(jobs.batch_search_requests(spark, path))
    assert sum(n for n, _ in got.values()) == sum(a["groups"] for a in answers)


def _corrections(log, found):
    log = sorted((r for r in log if r["search_term"]), key=lambda r: (r["session_id"], r["requested_at"], r["request_id"]))
    total, pairs = {}, {}
    for r in log:
        total[r["search_term"]] = total.get(r["search_term"], 0) + 1
    for a, b in zip(log, log[1:]):
        if a["session_id"] == b["session_id"] and not found(a["search_term"]) and found(b["search_term"]):
            pairs.setdefault((a["search_term"], b["search_term"]), []).append(a["session_id"])
    return {(*k, len(s), len(set(s)), total[k[0]], total[k[1]]) for k, s in pairs.items()}


def test_search_corrections(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    chain, cache = _chain(path), {}
    expected = _corrections(_log(path), lambda t: bool(_found(chain, cache, t)))
    got = [tuple(r) for r in jobs.search_corrections(spark, path).collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_searches_as_of(spark, data_root, which):
    path = os.path.join(data_root, which)
    days = brute.listings(_records(path, "branch_snapshots"), _records(path, "head_list"), _records(path, "aliases"))
    chains = {day: brute.chain(list(found.values()), _records(path, "firm_groups")) for day, found in days.items()}
    got = {r["request_id"]: r for r in rows(jobs.searches_as_of(spark, path))}
    log, cache = _log(path), {}
    assert len(got) == len(log)
    for r in log[::1 if which == "odd" else 3]:
        as_of = max((d for d in days if d <= r["requested_at"].date()), default=None)
        k = as_of, r["search_term"], r["cap"]
        if k not in cache:
            hits = brute.capped(chains[as_of], k[1], k[2]) if as_of else []
            cache[k] = len(hits), len({h["group_name"] for h in hits} - {None})
        g = got[r["request_id"]]
        assert (g["as_of"], g["search_term"], g["hit_count"], g["groups"]) == (as_of, r["search_term"], *cache[k]), r
