"""Exact search for the vectors with the largest inner products.

Vectors are held dimension by dimension.  Scores are added up one block of
dimensions at a time; what the remaining dimensions can still add or take away
is bounded by the product of the remaining lengths (Cauchy-Schwarz).  After each
block, candidates that can no longer reach the k-th best are dropped and the
others are moved together.

Queries and candidates are dealt into groups of bounded size, and each pair of
groups is one task, so no side is ever broadcast or held whole.  A first wave
searches about as many groups as the square root of their number.  Its k-th best
score is a floor for the second wave, which drops candidates and results below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmtrace.storage import materialize

BLOCK = 16


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``(vec_id, v)``: components of ``embedding`` as floor(scale * x), packed as doubles.

    Vectors that are null, or hold a null or non-finite component, are left out, as are null ids.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for vec_id, x in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if vec_id is None or not x.is_valid or x.values.null_count:
                    continue
                v = x.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(v).all():
                    ids.append(vec_id)
                    packed.append(np.floor(scale * v).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "v"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, "vec_id long, v binary")


def _columns(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors side by side, one dimension a row; shorter ones are zero beyond their end."""
    out = np.zeros((len(packed), width))
    for row, value in zip(out, packed.to_pylist()):
        v = np.frombuffer(value)
        row[:len(v)] = v
    return np.ascontiguousarray(out.T)


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Length of each vector in the dimensions after each block."""
    ends = range(BLOCK, len(columns) + BLOCK, BLOCK)
    return np.array([np.sqrt((columns[e:] ** 2).sum(0)) for e in ends])


def best_matches(query: np.ndarray, rest: np.ndarray, others: np.ndarray, columns: np.ndarray, remaining: np.ndarray,
                 ids: np.ndarray, k: int, floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best among ``others`` that score at least ``floor``, ties to the smaller id.

    ``rest`` holds the query's own remaining lengths.
    """
    alive, score = others, np.zeros(len(others))
    for block, start in enumerate(range(0, len(query), BLOCK)):
        part = columns[start:start + BLOCK]
        score = score + query[start:start + BLOCK] @ (part if len(alive) == part.shape[1] else part[:, alive])
        # Rounded outwards, so that the bound never cuts off an equal score.
        slack = rest[block] * remaining[block][alive] * (1 + 1e-9)
        least = np.partition(score - slack, len(alive) - k)[len(alive) - k] if len(alive) > k else floor
        kept = score + slack >= max(least, floor)
        alive, score = alive[kept], score[kept]
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def top_matches(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, group: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` best other rows of ``vectors(vec_id, embedding)``.

    ``is_query`` is a condition on ``vec_id``.  Scores are integer inner products
    of the components floor(scale * x), exact below 2**53, and ties go to the
    smaller id.

    Rows without an id, null vectors and vectors with a null or non-finite
    component take no part.  A vector shorter than another is zero beyond its
    end.  Rows that repeat an id are candidates of their own for other ids; as
    a query, an id asks once.  An empty table gives no rows, and other columns
    are ignored.
    """
    packed = materialize(quantized(vectors, scale), "vectors")
    queries = packed.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    n_vectors, n_queries = packed.count(), packed.where(is_query).count()
    rows, columns = max(1, -(-n_queries // group)), max(1, -(-n_vectors // group))

    def dealt(df: DataFrame, key, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[], [], []]
        if asked.num_rows and held.num_rows:
            width = max(pc.max(pc.binary_length(t.column("v"))).as_py() for t in (asked, held)) // 8
            ids, own = held.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
            floors = asked.column("floor").fill_null(-np.inf).to_numpy()
            table, wanted = _columns(held.column("v"), width), _columns(asked.column("v"), width)
            remaining, rest = _remaining(table), _remaining(wanted)
            for i, query_id in enumerate(own):
                found, score = best_matches(wanted[:, i], rest[:, i] if width else [], np.flatnonzero(ids != query_id),
                                            table, remaining, ids, k, floors[i])
                for column, values in zip(out, (np.full(len(found), query_id), ids[found], score.astype(np.int64))):
                    column.append(values)
        return pa.table({name: pa.array(np.concatenate(c) if c else [], pa.int64())
                         for name, c in zip(("query_id", "vec_id", "score"), out)})

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    def matches(asked: DataFrame, held: DataFrame, columns: int) -> DataFrame:
        # The new name tells the queries' ids apart from those of the same vectors on the other side.
        pairs = (dealt(asked.select(F.col("vec_id").alias("vec_id"), "v", "floor"), "vec_id", "i", rows, "j", columns).groupBy("i", "j")
                 .cogroup(dealt(held, F.monotonically_increasing_id(), "j", columns, "i", rows).groupBy("i", "j")))
        return best(pairs.applyInArrow(search, "query_id long, vec_id long, score long"))

    wave, first = F.pmod(F.xxhash64("vec_id", F.lit("wave")), F.lit(columns)), isqrt(columns)
    found = matches(queries.withColumn("floor", F.lit(None).cast("double")), packed.where(wave < first), first)
    if first == columns:
        return found
    found = materialize(found, "first-matches")
    floors = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    others = matches(queries.join(floors, "vec_id", "left"), packed.where(wave >= first), columns - first)
    return best(found.unionByName(others).drop("rank"))
