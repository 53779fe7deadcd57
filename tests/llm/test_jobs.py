"""What the corpus jobs return, and every stage of the pipeline, on tables with nulls and repeated rows."""

import hashlib
import os
import re
import zlib

import corpus_pipeline
import pytest
from firmtrace.llm import jobs
from firmtrace.llm.simhash import near_duplicates
from firmtrace.storage import materialize
from pyspark.sql import functions as F

from test_repeats import plain_removal
from test_rules import plain_statistics

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def case(spark, data_root):
    path = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text").collect()
    return path, {r.doc_id: r.text for r in rows}, [tuple(r) for r in rows]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_without_repeats(spark, case):
    path, _, rows = case
    got = sorted(map(tuple, jobs.documents_without_repeats(spark, path).collect()))
    assert got == sorted((i, n, removed, digest(kept)) for i, n, removed, kept in plain_removal(rows, 13))


def test_document_languages(spark, case):
    path, texts, rows = case
    got = {r.doc_id: r for r in jobs.document_languages(spark, path).collect()}
    for i, text in texts.items():
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert (got[i].lang_pred == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= got[i].score <= 1


def plain_secrets(text):
    found = []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for order, (kind, pattern, group, least) in enumerate([("assign", assign, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_document_secrets(spark, case):
    path, texts, _ = case
    for r in jobs.document_secrets(spark, path).collect():
        base = plain_secrets(texts[r.doc_id] or "")
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == kind for s in base) for kind in ("assign", "access", "hex"))
        written = [":".join(map(str, s)) for s in base]
        assert r.base_sha256 == digest(",".join(written))
        assert [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")] == written


def test_document_quality(spark, case):
    path, texts, _ = case
    for r in jobs.document_quality(spark, path).collect():
        n, chars, symbols, lines, repeated = plain_statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and not (r.base_failed and r.kept)


def test_every_stage_of_the_pipeline(spark, case):
    path, texts, _ = case
    docs, names = spark.read.parquet(os.path.join(path, "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        after = materialize(stage(spark, docs, path))
        if name != "sequence packing":
            assert after.columns == docs.columns
        if name == "near-duplicate removal":
            groups = near_duplicates(docs).select("component_id").distinct().count()
            assert after.count() == groups == near_duplicates(after).select("component_id").distinct().count()
        elif name == "secret masking":
            assert after.count() == docs.count()
            assert not any(plain_secrets(r.text or "") for r in after.select("text").collect())
        elif name == "source mixing":
            assert set(after.select("doc_id").distinct().collect()) <= set(docs.select("doc_id").collect())
            assert after.groupBy("doc_id").count().where("count > 2").isEmpty()
        elif name == "sequence packing":
            words = docs.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0]
            assert after.agg(F.sum("n_words")).first()[0] == words and after.where("bin_words > 2048").isEmpty()
        else:
            assert after.count() >= 0.9 * sum(any(map(str.isalpha, t or "")) for t in texts.values())
        docs = after
        names.append(name)
    assert len(names) == 5 and not docs.isEmpty()
