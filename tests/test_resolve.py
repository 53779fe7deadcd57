import random

import pytest
from pyspark.sql import functions as F

import brute
from firms import ALIASES, BRANCHES, HEADS
from tables import rows
from firmtrace.operators.resolve import resolve_heads


def _frames(spark, heads=HEADS, aliases=ALIASES, branches=None):
    h = spark.createDataFrame([(o, f"H{o}", n, None, None) for o, n in heads],
                              "ord long, code string, name string, address string, phone string")
    a = spark.createDataFrame(aliases, "ord long, prefix string, target string")
    b = spark.createDataFrame([(c, n, None, None) for c, n, *_ in (branches or BRANCHES)],
                              "code string, name string, address string, phone string")
    return b, h, a


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_golden_resolution(spark, strategy):
    b, h, a = _frames(spark)
    got = {r["code"]: r for r in rows(resolve_heads(b, h, a, strategy=strategy))}
    for code, _, expected in BRANCHES:
        assert got[code]["head_name"] == expected, code
    assert got["007"]["name"] == "&#28304;流中站" and got["002"]["name"] == "北 辰-山城"
    assert [got[c]["matched_by"] for c in ("001", "008", "010")] == ["head", "alias", None]


@pytest.mark.parametrize("heads,branch,expected", [
    ([(5, "Q R"), (6, "QRS"), (7, "Q  R")], "QRST", "Q  R"),  # raw names rank, spaces included
    ([(5, "台Q"), (6, "臺Q")], "臺Q7", "台Q"),                 # equally long: the earlier one
    ([(5, "北")], "北斗九", "北"),                             # any head comes before an alias
    ([(5, "QR"), (6, "")], "水", ""),                          # an empty name begins every name
])
@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_priority_cases(spark, heads, branch, expected, strategy):
    b, h, a = _frames(spark, heads=heads, branches=[("X", branch)])
    got = rows(resolve_heads(b, h, a, strategy=strategy))
    assert got[0]["head_name"] == expected


def test_randomised_against_startswith(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", " ", "臺", "台", "&amp;", "&#97;"]

    def word(n):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, n)))
    heads = [{"ord": i * 3, "name": word(3) if rng.random() > 0.1 else None} for i in range(25)]
    heads.append({"ord": 1000, "name": heads[0]["name"]})
    aliases = [{"ord": i, "prefix": word(3), "target": f"T{i}"} for i in range(6)]
    branches = [{"code": f"C{i}", "name": word(6) if rng.random() > 0.05 else None,
                 "address": None, "phone": None} for i in range(300)]
    branches += branches[:20]
    h = spark.createDataFrame([(x["ord"], "c", x["name"], None, None) for x in heads],
                              "ord long, code string, name string, address string, phone string")
    a = spark.createDataFrame([(x["ord"], x["prefix"], x["target"]) for x in aliases],
                              "ord long, prefix string, target string")
    b = spark.createDataFrame([(x["code"], x["name"], None, None) for x in branches],
                              "code string, name string, address string, phone string")
    expected = sorted((r["code"], r["name"] or "", r["head_name"] or "", r["matched_by"] or "")
                      for r in brute.resolve(branches, heads, aliases))
    for strategy in ("broadcast", "shuffle"):
        out = resolve_heads(b.repartition(5), h, a, strategy=strategy)
        got = sorted((r["code"], r["name"] or "", r["head_name"] or "", r["matched_by"] or "")
                     for r in rows(out))
        assert got == expected, strategy


def test_plan_has_no_nested_loop(spark):
    b, h, a = _frames(spark)
    for strategy in ("broadcast", "shuffle"):
        plan = resolve_heads(b, h, a, strategy=strategy)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_strategies_agree_on_odd_tables(spark, data_root):
    import os
    from firmtrace.operators.resolve import candidate_heads
    from firmtrace.sources import tables as tb
    path = os.path.join(data_root, "odd")
    b, h, a = tb.branch_list(spark, path), tb.head_list(spark, path), tb.aliases(spark, path)
    cols = ["code", "name", "head_name", "matched_by"]
    from collections import Counter
    results = [Counter(tuple(r) for r in resolve_heads(b, h, a, strategy=s).select(*cols).collect())
               for s in ("broadcast", "shuffle")]
    assert results[0] == results[1]
    cands = [Counter(tuple(r) for r in candidate_heads(b.select("code", "name"), h, strategy=s).collect())
             for s in ("broadcast", "shuffle")]
    assert cands[0] == cands[1]
