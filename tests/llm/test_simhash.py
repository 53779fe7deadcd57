"""SimHash fingerprints and components against a brute-force version."""

import random
import re

import numpy as np
import pytest
import xxhash
from firmtrace.llm.components import connected_components
from firmtrace.llm.simhash import close_links, keep_one_of_each, near_duplicates


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, close):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if close(values[i], values[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    words = ["Aa", "b", "ç", "dd", "e,", "F"]
    long = draw.choices(words, k=700)
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three four five", "İ x", *[" ".join(long)] * 3]
    for _ in range(40):
        changed = list(long)
        for _ in range(draw.randrange(1, 12)):
            changed[draw.randrange(700)] = draw.choice(words)
        texts.append("  ".join(changed))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id string")
    prints = [fingerprint(t) for t in texts]
    expected = components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in range(len(texts))}
    assert len(set(expected)) < len(texts) - 12
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, "alone here")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cell", [8, 4096])
def test_links_join_all_close_fingerprints(spark, cell):
    """Large buckets are split without losing what connects them."""
    draw = np.random.default_rng(4)
    seeds = draw.integers(0, 2**63, 6, dtype=np.int64).tolist()
    values = sorted({s ^ sum(1 << int(b) for b in draw.integers(0, 63, draw.integers(0, 7)))
                     for s in seeds for _ in range(60)})
    links = close_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4, cell=cell)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = components(values, lambda a, b: (a ^ b).bit_count() <= 4)
    assert [roots.get(v, v) for v in values] == [values[e] for e in expected]
    assert links.count() < 40 * len(values)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_one_row_of_each_component_stays(spark):
    """Whatever ids are missing or repeated."""
    rows = [(None, "a b"), (4, "a b"), (4, "a b"), (None, "alone here"), (None, "alone here"), (5, "x"), (5, "quite another text"), (6, "x"), (7, None), (8, "")]
    kept = keep_one_of_each(spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, component_id string"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(4, "a b"), (5, "quite another text"), (5, "x"), (7, None), (None, "alone here")]
