"""Text statistics against a plain version, and what learned rules decide."""

import os
import random
import re
from collections import Counter

import numpy as np
from firmtrace.llm import rules
from pyspark.sql import functions as F


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_version(spark):
    draw = random.Random(8)
    texts = [None, "", " \n \n", "a b a b a b a", "x\nx\n x\nx", "é\x1f\x85 ü#"]
    texts += ["".join(draw.choices(["a", "b", "cé", " ", " ", "\n", "#", "\t"], k=draw.randrange(400))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:] for r in rules.text_statistics(docs).collect()}
    assert got == {None: (1, 1, 0, 0, 0), **{i: plain_statistics(t) for i, t in enumerate(texts)}}
    assert rules.text_statistics(docs.limit(0)).count() == 0


def test_rules_find_a_planted_conjunction():
    draw = np.random.default_rng(1)
    table = {f: draw.random(3000) for f in rules.FEATURES}
    poor = (table["symbol_share"] > 0.7) & (table["word_length"] <= 0.4) | (table["repeat_share"] > 0.9)
    learned = rules.learn_rules(table, poor)
    found = np.logical_or.reduce([r.covers(table) for r in learned])
    assert (found == poor).mean() > 0.97 and len(learned) <= 4
    assert rules.learn_rules(table, np.zeros(3000, bool)) == rules.learn_rules({f: v[:0] for f, v in table.items()}, poor[:0]) == []


def test_expression_and_held_out_accuracy(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    statistics, labels = rules.text_statistics(read("documents")).cache(), read("labels")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    learned = rules.train(statistics, labels.where(~held))
    judged = rules.judge_quality(statistics, learned).join(labels.where(held), "doc_id")
    good, poor = (judged.where(F.col("quality") == q).agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    print(learned, good, poor)
    assert good > 0.9 and poor < 0.5


def test_rules_decide_only_what_the_fixed_limits_leave(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    statistics = rules.text_statistics(read("documents")).cache()
    learned = rules.train(statistics, read("labels"))
    rest = statistics.where(f"NOT ({rules.BASE_FAILED})")
    assert all(rest.where(r.sql()).count() for r in learned), learned
