"""Packing documents into training sequences of fixed capacity, best fit first.

Bins are kept by the room they have left.  Each carries bitmaps of the sources
and duplicate clusters in it.  A document goes to the tightest bin that takes
it: where that one holds a conflict, the search moves on to the next.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.llm.mixing import word_count
from firmtrace.storage import materialize


class _Bin:
    """Room left, clusters as a bitmap, and one bitmap of the sources that are in it once, twice and so on."""

    __slots__ = ("number", "room", "clusters", "sources")

    def __init__(self, number: int, room: int, most: int):
        self.number, self.room, self.clusters, self.sources = number, room, 0, [0] * most

    def takes(self, cluster: int, source: int, limit: int) -> bool:
        return not (self.clusters & cluster or self.sources[limit - 1] & source)

    def add(self, size: int, cluster: int, source: int) -> None:
        self.room -= size
        self.clusters |= cluster
        level = next(i for i, held in enumerate(self.sources) if not held & source)
        self.sources[level] |= source


def source_limits(sizes: list[int], sources: list, capacity: int, per_source: int) -> dict:
    """How many items of each source a bin may hold: twice its part of an even mixture, ``per_source`` at least."""
    bins = max(1, sum(sizes) / capacity)
    return {s: max(per_source, ceil(2 * n / bins)) for s, n in Counter(sources).items()}


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[int]:
    """The bin number of each item; large items are placed first.

    No bin holds more than ``capacity``, one cluster twice, or more items of a
    source than :func:`source_limits` says.  A null cluster conflicts with nothing.
    """
    limits = source_limits(sizes, sources, capacity, per_source)
    most = min(max(limits.values(), default=1), len(sizes))
    repeated = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    by_room: dict[int, list[_Bin]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has r left
    placed, n_bins = [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, cluster, source = sizes[i], cluster_bit.get(clusters[i], 0), source_bit[sources[i]]
        limit = min(limits[sources[i]], most)
        chosen, larger = None, rooms >> size << size
        while larger and chosen is None:
            room = (larger & -larger).bit_length() - 1
            chosen = next((b for b in by_room[room] if b.takes(cluster, source, limit)), None)
            larger &= larger - 1
        if chosen is None:
            chosen = _Bin(n_bins, capacity, most)
            n_bins += 1
        else:
            by_room[chosen.room].remove(chosen)
            if not by_room[chosen.room]:
                rooms &= ~(1 << chosen.room)
        chosen.add(size, cluster, source)
        by_room[chosen.room].append(chosen)
        rooms |= 1 << chosen.room
        placed[i] = chosen.number
    return placed


def pack_documents(docs: DataFrame, clusters: DataFrame | None = None, capacity: int = 2048, per_source: int = 4,
                   rows_per_task: int = 4000) -> DataFrame:
    """``doc_id, piece, first_word, n_words, bin_id, bin_words`` for ``docs(doc_id, text, source)``.

    A document longer than ``capacity`` words is cut into pieces of that size
    and a rest, so all its words are packed.  No bin holds more than ``capacity``
    words or two documents of one cluster.  ``clusters(doc_id, cluster)`` may name
    groups of near duplicates; without it, documents of the same text (letter case
    aside) are a cluster.  No source has more than ``per_source`` documents in a
    bin, or twice its part of an even mixture where that is more.  Documents are
    dealt evenly, whatever their source, to tasks that fill bins of their own.
    Bins stay underfilled only where conflicts leave nothing that fits, as in a
    corpus made mostly of copies.

    A null or empty text is one piece of no words, and takes room in no bin but
    still has one.  A null source is a source of its own, null ids are kept,
    repeated rows go to different bins, an empty table gives no rows, and other
    columns are ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"),
                        F.xxhash64(F.lower("text")).alias("cluster"))
    # Written before dealing, so that a row's number is the same in every attempt of a task.
    if clusters is not None:
        named = (clusters.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("named_id"))
                 .agg(F.xxhash64(F.min("cluster")).alias("named")))
        sized = (sized.join(named, sized["doc_id"] == named["named_id"], "left")
                 .withColumn("cluster", F.coalesce("named", "cluster")).drop("named_id", "named"))
    sized = materialize(sized.withColumn("cluster", F.when(F.col("words") > 0, F.col("cluster"))), "sizes")
    tasks = max(1, -(-sized.count() // rows_per_task))
    last = F.greatest(F.ceil(F.col("words") / capacity) - 1, F.lit(0)).cast("int")
    items = (sized.withColumn("task", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(tasks)))
             .select("task", "doc_id", "source", "words", "cluster", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
             .withColumn("first_word", F.col("piece").cast("long") * capacity)
             .withColumn("n_words", F.least(F.lit(capacity), F.col("words") - F.col("first_word"))))

    def fill(table: pa.Table) -> pa.Table:
        sizes = table.column("n_words").to_pylist()
        bins = best_fit(sizes, table.column("source").to_pylist(), table.column("cluster").to_pylist(),
                        capacity, per_source)
        filled = Counter()
        for size, number in zip(sizes, bins):
            filled[number] += size
        first = table.column("task")[0].as_py() << 32
        return pa.table({**{c: table.column(c) for c in ("doc_id", "piece", "first_word", "n_words")},
                         "bin_id": pa.array([first + b for b in bins], pa.int64()),
                         "bin_words": pa.array([filled[b] for b in bins], pa.int64())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return items.groupBy("task").applyInArrow(
        fill, f"doc_id {id_type}, piece int, first_word long, n_words long, bin_id long, bin_words long")
