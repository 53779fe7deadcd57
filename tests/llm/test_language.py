"""Held-out accuracy of language identification, and its odd cases."""

import os
import random

import numpy as np
from firmtrace.llm import language
from pyspark.sql import functions as F


def test_kernel_counts_shared_ngrams():
    a, b, c = language.presence(["abab", "abc", ""])
    assert a.sum() == 2 + 2 + 2 and b.sum() == 3 + 2 + 1 and not c.any()
    assert a @ b == 3  # a, b and ab


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.train(docs.where(~held), per_language=100, n_landmarks=48)
    right = language.predict_languages(docs.where(held), model).select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.98 and 0 <= right[1] and right[2] <= 1
    assert language.keep_known_languages(docs, model).count() == docs.count()


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the hat", "en"), ("le chat et la souris", "fr"), (None, "en"), ("x", None)],
                                     "text string, lang string")
    model = language.train(labelled)
    assert model.languages == ["en", "fr"]
    rows = [(1, None, "a"), (2, "", "b"), (3, "12 ²½ _ 34", "c"), (4, "the hat " * 20_000, "d"), (4, "la souris", "e"), (None, "the", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in language.predict_languages(docs, model).collect()))
    assert got == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "fr")]
    kept = language.keep_known_languages(docs, model)
    assert kept.columns == docs.columns and sorted(r.score for r in kept.collect()) == ["d", "e", "f"]
    assert language.train(labelled.limit(0)) is None
    assert {r.lang_pred for r in language.predict_languages(docs, None).collect()} == {"und"}
    assert language.predict_languages(docs.limit(0), model).count() == 0
    assert np.isfinite(model.weights).all()


def test_unlearned_languages_are_dropped(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    draw = random.Random(1)
    # Letters without sense, made up for the test.
    gibberish = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(2, 10))) for _ in range(900))
    english = "All human beings are born free and equal in dignity and rights. "
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. "
    rows = [("ru", russian), ("long ru", russian * 300), ("zh", "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心。"), ("none", gibberish),
            ("en", english), ("late en", "0123 4567 89ab " * 300 + english * 70), ("short en", "the house")]
    kept = language.keep_known_languages(spark.createDataFrame(rows, "name string, text string"), language.train(docs))
    assert {r.name for r in kept.collect()} == {"en", "late en", "short en"}
