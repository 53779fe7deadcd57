"""Repeated passages against a plain comparison of all windows, and the index against plain search."""

import random
import re

import numpy as np
import pytest
from firmtrace.llm.fm_index import FMIndex
from firmtrace.llm.repeats import dealt_segments, remove_repeats, text_sum
from pyspark.sql import functions as F


def plain_removal(rows, window):
    """(id, words, removed, kept) of each row; a null id comes last."""
    order = lambda i: float("inf") if i is None else i
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            w = tuple(words[k:k + window])
            first[w] = min(first.get(w, float("inf")), order(i))
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < order(i) for j in range(window)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def test_index_finds_what_occurs_twice():
    draw = np.random.default_rng(2)
    text = np.concatenate([[0], draw.integers(1, 6, 700), [0]])
    index = FMIndex(text, 5)
    ends = np.arange(6, 702)
    found, low, high = index.repeated(text, ends, 5, np.full(len(ends), 2))
    places = {}
    for e in ends:
        places.setdefault(tuple(text[e - 5:e]), set()).add(e - 5)
    assert set(ends[found]) == {e for e in ends if len(places[tuple(text[e - 5:e])]) > 1}
    for f, a, b in zip(found, low, high):
        assert set(index.suffixes[a:b]) == places[tuple(text[ends[f] - 5:ends[f]])]


@pytest.mark.parametrize("shard_bytes, max_copies", [(4000, 1 << 20), (1 << 24, 1 << 20), (4000, 3), (1 << 24, 1)])
def test_removal_equals_plain_comparison(spark, shard_bytes, max_copies):
    draw = random.Random(9)
    words = ["a", "b", "ccc", "dé", "longerword", "Longerword", "x" * 20]
    passage = draw.choices(words, k=60)
    rows = [(0, None), (1, ""), (2, " ".join(passage)), (3, "\n".join(passage)), (4, " ".join(passage[:12])), (5, "z " * 300),
            (6, "z " * 40), (None, " ".join(passage[5:50])), (None, "only here " * 3 + " ".join(map(str, range(40)))),
            (7, " ".join(passage[20:])), (7, " ".join(passage[:40])), (7, " ".join(passage[:40]))]
    for i in range(8, 90):
        text = draw.choices(words, k=draw.randrange(60))
        for _ in range(draw.randrange(3)):
            a = draw.randrange(50)
            text[draw.randrange(len(text) + 1):0] = passage[a:a + draw.randrange(10, 40)]
        rows.append((i, " ".join(text)))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    got = sorted(map(tuple, remove_repeats(docs, 13, shard_bytes, max_copies).collect()), key=str)
    assert got == plain_removal(rows, 13)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_no_shard_grows_with_one_word(spark):
    draw = random.Random(4)
    rows = []
    for i in range(3000):
        text = [f"w{draw.randrange(3000)}" for _ in range(30)]
        text[15] = "https://example.org/everywhere"
        rows.append((i, " ".join(text)))
    rows += [(3000 + i, rows[i][1]) for i in range(0, 3000, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = (dealt_segments(docs.withColumn("text_sum", text_sum(F.col("text"))), 13, 20_000).segments.groupBy("shard")
              .agg(F.sum(F.length("block")).alias("size")).collect())
    sizes = [r.size for r in shards]
    assert len(sizes) > 20 and max(sizes) < 3 * sum(sizes) / len(sizes)
    got = sorted(map(tuple, remove_repeats(docs, shard_bytes=20_000).collect()), key=str)
    assert got == plain_removal(rows, 13)


def test_no_shard_grows_with_the_copies_of_a_passage(spark):
    draw = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, " ".join(f"w{draw.randrange(9999)}" for _ in range(20)) + " " + passage) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    cut = docs.withColumn("text_sum", text_sum(F.col("text")))

    def copies(max_copies):
        """The most copies that one shard gets of words too deep in the passage to stand in a window with others."""
        from firmtrace.llm import repeats

        blocks = dealt_segments(cut, 13, 40_000, max_copies).segments.collect()
        found = {}
        for b in blocks:
            found[b.shard] = found.get(b.shard, 0) + repeats._unpacked(bytes(b.block), (None, np.int64, np.int64, np.int16, np.int32))[0].count(b"p13 p14 ")
        return max(found.values())

    assert copies(1 << 20) >= 4000 and copies(500) < 400
    got = sorted(map(tuple, remove_repeats(docs, 13, 40_000, 500).collect()), key=str)
    assert got == plain_removal(rows, 13)


def test_every_repeat_is_found_by_the_index(spark, monkeypatch):
    from firmtrace.llm import repeats

    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "x " + text), (4, text + " y")], "doc_id long, text string")
    blocks = dealt_segments(docs.withColumn("text_sum", text_sum(F.col("text"))), 13, 1 << 40).segments.collect()

    def found():
        shard = repeats._Shard(13)
        shard.add([bytes(b.block) for b in blocks])
        return {int(i) for i in shard.repeats()[0]}

    assert found() == {2, 3, 4}
    nothing = np.zeros(0, np.int64)
    monkeypatch.setattr(FMIndex, "repeated", lambda *_: (nothing, nothing, nothing))
    assert found() == set()
