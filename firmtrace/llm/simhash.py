"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` of 64 bits are linked.  Cut
into ``max_bits + k`` blocks, two such fingerprints agree in at least ``k``
whole blocks, so joining on every choice of ``k`` blocks finds each close pair;
the Hamming distance is then verified.  Only distinct fingerprints take part:
exact copies, however many, are one of them.  Within a bucket of equal blocks
the links that hold it together are enough, so a large group of near copies
never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.llm.batches import pieces, utf8
from firmtrace.llm.components import connected_components
from firmtrace.storage import materialize

SHINGLE_SEED = 42

# Fingerprints compared at once.  Larger buckets are dealt out as all pairs of
# parts of this size, so none is left out and no task holds a whole bucket.
CELL = 4096

LANES = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A fingerprint for each run of ``counts`` hashes: bits set in over half of them."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    starts = np.cumsum(sizes) - sizes
    # Eight counters of eight bits share a word, so at most 255 hashes are added up at a time.
    groups = -(-sizes // 255)
    first_group = np.cumsum(groups) - groups
    within = np.arange(groups.sum()) - np.repeat(first_group, groups)
    cuts = np.repeat(starts, groups) + 255 * within
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, cuts)
        sums = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_group)
        for byte in range(8):
            out[full] |= (2 * sums[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fp long)`` for each row of ``docs(doc_id, text)``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than ``shingle_words`` words is one shingle; one without
    words, or null, has fingerprint zero.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest as digest

        for batch in pieces(batches):
            hashes, counts = [], []
            for text in utf8(batch.column("text")):
                words = text.lower().split()
                joined = b" ".join(words)
                begins = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
                width = min(shingle_words, len(words))
                n = len(words) - width + 1 if words else 0
                hashes.append(np.fromiter(
                    (digest(joined[a:b], SHINGLE_SEED)
                     for a, b in zip(begins[:n].tolist(), (begins[width:] - 1).tolist())), np.uint64, n))
                counts.append(n)
            fp = _majority_bits(np.concatenate(hashes), np.array(counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    read = docs.select("doc_id", "text")
    return read.mapInArrow(hashed, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, fp long")


def _spanning_links(values: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect whatever is connected within ``max_bits`` among ``values``."""
    links, rest = [], np.unique(values)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count(rest ^ x) <= max_bits
            if near.any():
                links.append(np.column_stack([np.full(near.sum(), x), rest[near]]))
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def close_links(prints: DataFrame, max_bits: int = 4, cell: int = CELL) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints ``prints(fp)`` that join all close ones."""
    # Enough agreeing blocks that a bucket holds few unrelated fingerprints; any number finds every pair.
    size, agree = max(2, prints.count()), 1
    while agree < 6 and 64 * agree / (max_bits + agree) < log2(size) + 2:
        agree += 1
    edges = [round(64 * i / (max_bits + agree)) for i in range(max_bits + agree + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(blocks, agree)]
    keyed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("choice", "bits"))
    shared = (keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("parts", F.ceil(F.col("n") / cell).cast("int")))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = (keyed.join(shared, ["choice", "bits"])
             .select("choice", "bits", "fp", part.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .groupBy("choice", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("fp").alias("fps")).select("fps"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fps")
            values = fps.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = fps.value_lengths().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            pairs = starts[sizes == 2]
            a, b = values[pairs], values[pairs + 1]
            close = np.bitwise_count(a ^ b) <= max_bits
            links = [np.column_stack([a[close], b[close]])]
            for start, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                links += _spanning_links(values[start:start + n], max_bits)
            found = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return cells.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` differing
    bits, the row's own included.

    Null and empty texts share fingerprint zero and link like any other.  A
    null ``doc_id`` is kept and never the smallest unless its component has no
    other.  Repeated rows give repeated results, an empty table gives no rows,
    and other columns are ignored.
    """
    hashed = materialize(fingerprints(docs, shingle_words), "fingerprints")
    prints = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = materialize(connected_components(close_links(prints.select("fp"), max_bits))
                        .select(F.col("node").alias("fp"), "root"), "components")
    grouped = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "root").select("fp", "component_id")
    return hashed.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each component, that with the smallest id.

    A null id comes after all others.  Of rows that share an id, or have none, one
    stays for each component; it depends on their texts alone, and repeated rows
    leave one.  Null and empty texts are near duplicates of each other.  An empty
    table gives no rows, and all columns stay.
    """
    text_sum = F.xxhash64("text")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_sum.alias("text_sum"))
    found = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = found.select("component_id.*").distinct().select(F.col("doc_id").alias("kept_id"), F.col("text_sum").alias("kept_sum"))
    summed = docs.withColumn("__text_sum", text_sum)
    return (summed.join(kept, summed["doc_id"].eqNullSafe(kept["kept_id"]) & (summed["__text_sum"] == kept["kept_sum"]), "left_semi")
            .dropDuplicates(["doc_id", "__text_sum"]).drop("__text_sum"))
