"""Mixes against a plain statement of the weights, limits and budgets."""

import random
from collections import defaultdict

import pytest
from firmtrace.llm.mixing import apply_mix, mix_sources


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("rows_per_range", [3, 1000])
def test_mix_meets_every_budget(spark, rows_per_range):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(60), draw.choice(["a", "a", "a", "b", "Z", "é", None])) for i in range(400)]
    rows += [(900, None, "a"), (901, "", "empty"), (None, "no id", "b"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    mixed = mix_sources(docs, rows_per_range=rows_per_range)
    got = mixed.collect()
    source_of = {r[0]: r[2] for r in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for r in got:
        s = source_of[r.doc_id]
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[s]
        taken[s] += r.taken
        target[s] = r.target
    assert target == pytest.approx(expected_targets(sizes))
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs, rows_per_range=rows_per_range).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_thousands_of_ranges(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat('w ', 1 + CAST(id % 9 AS int)) AS text",
                                        "IF(id % 3 = 0, 'a', 'b') AS source")
    taken, target = defaultdict(int), {}
    for r in mix_sources(docs, rows_per_range=1).collect():
        source = "ab"[r.doc_id % 3 > 0]
        taken[source] += r.taken
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in "ab")


def test_applied_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(i, f"t{i} " * (1 + i % 7), "ab"[i % 5 == 0]) for i in range(200)],
                                 "doc_id long, text string, source string")
    copies = {r.doc_id: -(-r.taken // r.size) for r in mix_sources(docs).collect()}
    out = apply_mix(docs)
    assert out.columns == docs.columns
    seen = defaultdict(int)
    for r in out.collect():
        seen[r.doc_id] += 1
    assert dict(seen) == {k: n for k, n in copies.items() if n}
