"""Suggested aliases and repairs of the group map, against a comparison of every name with all others."""

import os
import re
from collections import Counter, defaultdict

import pytest

import brute
from tables import records
from firmtrace import jobs
from firmtrace.operators.resolve import resolve_heads
from firmtrace.operators.suggest import alias_candidates, group_map_repairs


def plain_candidates(resolved, heads):
    labels = Counter()
    for b in resolved:
        if b["name"] is not None and b["head_name"] is None:
            labels[re.split("[-－]", brute.key(b["name"]))[0]] += 1
    found = {}
    named = [(h, brute.key(h["name"])) for h in heads if h["name"] is not None]
    for label, n in labels.items():
        like = [(1 if brute.one_edit(label, k) else len(k) - len(label), h["ord"], h["name"]) for h, k in named
                if label and (k.startswith(label) or brute.one_edit(label, k))]
        if like:
            edits, _, best = min(like)
            found[label] = (n, len({x[2] for x in like}), best, edits)
    return found


def plain_repairs(resolved, heads, aliases, groups):
    alive = {h["name"] for h in heads} | {a["target"] for a in aliases}
    rows, branches = Counter(g["firm"] for g in groups if g["firm"] is not None), Counter(r["head_name"] for r in resolved)
    found = {}
    for firm, n in rows.items():
        if firm not in alive:
            same = [h for h in heads if h["name"] is not None and brute.key(h["name"]) == brute.key(firm)]
            best = min(same, key=lambda h: (-len(h["name"]), h["ord"]))["name"] if same else None
            found[firm] = (n, best, None if best is None else best in rows, branches[best] if best else 0)
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    heads, aliases = records(path, "head_list"), records(path, "aliases")
    return path, brute.resolve(records(path, "branch_list"), heads, aliases), heads, aliases


def test_alias_candidates(spark, case):
    path, resolved, heads, _ = case
    got = jobs.alias_candidates(spark, path)
    assert {r.label: tuple(r)[1:] for r in got.collect()} == plain_candidates(resolved, heads)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_group_map_repairs(spark, case):
    path, resolved, heads, aliases = case
    got = {r.firm: tuple(r)[1:] for r in jobs.group_map_repairs(spark, path).collect()}
    assert got == plain_repairs(resolved, heads, aliases, records(path, "firm_groups"))


def test_suggestions_for_made_up_spellings(spark):
    names = ["ABCD", "AB CD", "XBCD", "臺Q", "😀R", None, "", " ", "ABCDEFG", "&#65;Z"]
    heads = [{"ord": 9 - i, "name": n} for i, n in enumerate(names) if n not in ("", " ")]
    spelled = ["ABC－x", "ABxCD-", "BCD", "ACBD", "台", "台R", "😀", "A", "ZZZZ", "-", None, "ABCDEFGH"[1:], "L" * 30_000]
    branches = [{"name": n} for n in spelled + spelled[:2]]
    h = spark.createDataFrame([(x["ord"], x["name"]) for x in heads], "ord long, name string")
    b = spark.createDataFrame([(x["name"],) for x in branches], "name string")
    got = {r.label: tuple(r)[1:] for r in alias_candidates(resolve_heads(b, h), h).collect()}
    assert got == plain_candidates(brute.resolve(branches, heads), heads)
    assert got["ABC"] == (2, 3, "AB CD", 1) and "ACBD" not in got and got["台R"][2] in ("臺Q", "😀R")
    firms = spark.createDataFrame([("A BCD", "g"), ("台Q", None), ("台Q", "g"), ("gone", "g"), ("ABCD", "g")], "firm string, group_name string")
    none = spark.createDataFrame([], "ord long, prefix string, target string")
    repairs = {r.firm: tuple(r)[1:] for r in group_map_repairs(resolve_heads(b, h), h, none, firms).collect()}
    assert repairs == {"A BCD": (1, "AB CD", False, 0), "台Q": (2, "臺Q", False, 0), "gone": (1, None, None, 0)}
