"""Top-k search against all inner products."""

import numpy as np
import pytest
from firmtrace.llm.topk import top_matches
from pyspark.sql import functions as F


def brute_force(rows, k):
    usable = [(i, np.floor(64 * np.array(v, np.float64))) for i, v in rows
              if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    pad = lambda v: np.pad(v, (0, 80 - len(v)))
    out = []
    for q, x in {i: x for i, x in usable if i % 20 == 0}.items():
        scores = sorted((-int(pad(x) @ pad(y)), i) for i, y in usable if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("group", [100, 8192])
def test_top_matches_equal_brute_force(spark, group):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(5, 70)) / 4
    rows = [(i, (centres[i % 5] * (i % 3) + draw.normal(size=70) / 30).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[i % 7][1]) for i in range(400, 450)]  # ties
    rows += [(460, None), (480, [1.0, None]), (500, [float("nan")] * 70), (501, [float("inf")] * 70), (520, [0.5]),
             (521, []), (None, [1.0] * 70), (7, rows[7][1])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    got = top_matches(vectors, F.col("vec_id") % 20 == 0, k=9, group=group)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 9)


def test_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_matches(vectors, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert top_matches(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
