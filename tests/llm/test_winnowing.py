"""Marks against a window-by-window version, and what two texts that share a passage have in common."""

import random

import pytest
from firmtrace.llm import winnowing
from firmtrace.llm.winnowing import Winnower, fingerprints, likeness, written
from pyspark.sql import functions as F


def plain_hash(gram):
    h = sum((ord(c) + 1) * winnowing.BASE ** i for i, c in enumerate(gram)) % 2**64
    return ((h ^ h >> 29) * 0xBF58476D1CE4E5B9 % 2**64) >> 32


def plain_marks(text, gram, window):
    hashes = [plain_hash(text[i:i + gram]) for i in range(max(1, len(text) - gram + 1))] if text else []
    marks = set()
    for i in range(max(1, len(hashes) - window + 1) if hashes else 0):
        part = hashes[i:i + window]
        least = max(range(len(part)), key=lambda j: (-part[j], j))
        marks.add((i + least, part[least]))
    return sorted(marks)


@pytest.mark.parametrize("block", [7, 1 << 18])
def test_marks_equal_window_by_window(monkeypatch, block):
    monkeypatch.setattr(winnowing, "BLOCK", block)
    draw = random.Random(1)
    winnow = Winnower(4, 6)
    for n in [0, 1, 3, 4, 5, 8, 9, 10, 11, 60, 300]:
        for letters in ("a", "ab", "aé\0😀xyz"):
            text = "".join(draw.choice(letters) for _ in range(n))
            assert list(zip(*(x.tolist() for x in winnow(text)))) == plain_marks(text, 4, 6), (n, letters)


def test_shared_passages_share_a_mark(spark):
    draw = random.Random(6)

    def text(n):
        return "".join(draw.choice("abcdefgh ") for _ in range(n))

    passage = text(64)
    rows = [(i, text(draw.randrange(900)) + passage + text(20), text(draw.randrange(900)) + passage, "x") for i in range(60)]
    rows += [(60, "same", "same", "x"), (60, "same", "same", "x"), (61, None, "", "x"), (None, "", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, at string")
    found = fingerprints(docs, ("text", "other"))
    assert found.columns == ["doc_id", "at", "text", "other"]
    got = found.select("doc_id", likeness("text", "other").alias("near"), written("text").alias("a"), written("other").alias("b")).collect()
    near = {r.doc_id: r.near for r in got}
    assert len(got) == len(rows) and all(0 < near[i] < 1 for i in range(60))
    assert near[60] == 1 and near[61] == 1 and near[None] == 0
    assert all((r.a == r.b) == (r.near == 1) for r in got)
    assert fingerprints(docs.limit(0)).where(F.size("text") > 0).count() == 0
