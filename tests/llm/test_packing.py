"""Packings keep every word once and break no limit."""

import random
from collections import Counter, defaultdict

import pytest

from firmtrace.llm.packing import best_fit, pack_documents, source_limits


def test_tightest_compatible_bin_is_chosen():
    # Room left after the first three: 4, 3, 2.  The next item fits 2 but its copy is there, so it goes to 3.
    assert best_fit([8, 7, 6, 2], "abcd", [1, 2, 3, 1], 10, 1) == [0, 1, 2, 1]
    # Four large items fill bins of their own; of the small ones two share a bin, twice their even part.
    assert best_fit([1, 1, 1, 1, 10, 10, 10, 10], "aaaabbbb", [None] * 8, 10, 1) == [4, 4, 5, 5, 0, 1, 2, 3]
    assert best_fit([], [], [], 10, 1) == []


def test_packing_is_whole_and_within_limits(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.choice([0, 3, 40, 70, 130, 260]) + f"d{draw.randrange(150)}", draw.choice("aaab")) for i in range(300)]
    rows += [(900, None, "a"), (901, " ", None), (None, "no id", "b"), rows[0], (903, rows[1][1].upper(), "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, bin_id int")
    got = pack_documents(docs, capacity=100, per_source=2, rows_per_task=120).collect()
    words, text, source = Counter(), {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    bins = defaultdict(list)
    for r in got:
        words[r.doc_id] += r.n_words
        bins[r.bin_id].append(r)
    expected = Counter()
    for doc_id, t, _ in rows:
        expected[doc_id] += len((t or "").split())
    assert words == expected
    tasks = defaultdict(list)
    for r in got:
        tasks[r.bin_id >> 32].append(r)
    limits = {t: source_limits([r.n_words for r in own], [source[r.doc_id] for r in own], 100, 2) for t, own in tasks.items()}
    for number, held in bins.items():
        assert sum(r.n_words for r in held) == held[0].bin_words <= 100
        assert all(n <= limits[number >> 32][s] for s, n in Counter(source[r.doc_id] for r in held).items())
        copies = Counter(text[r.doc_id].lower() for r in held if (text[r.doc_id] or "").strip())
        assert not copies or max(copies.values()) == 1
    pieces = sorted((r.first_word, r.n_words) for r in got if r.doc_id == 5)
    assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sources", ["a", "abc"])
def test_short_texts_fill_their_bins(spark, sources):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat(repeat('w ', 59), id) AS text",
                                        f"substring('{sources}', int(id % {len(sources)}) + 1, 1) AS source")
    bins = {r.bin_id: r.bin_words for r in pack_documents(docs).collect()}
    assert sum(bins.values()) == 180_000 and sum(bins.values()) >= 0.95 * 2048 * len(bins)


def test_named_clusters_stay_apart(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 3, "a") for i in range(40)] + [(None, "x", "a")], "doc_id long, text string, source string")
    clusters = spark.createDataFrame([(i, i % 4) for i in range(40)] + [(3, 3), (None, 1)], "doc_id long, cluster long")
    bins = defaultdict(list)
    for r in pack_documents(docs, clusters, capacity=30).collect():
        bins[r.bin_id].append(r.doc_id)
    assert sum(map(len, bins.values())) == 41
    for held in bins.values():
        own = [i % 4 for i in held if i is not None]
        assert len(own) == len(set(own))
