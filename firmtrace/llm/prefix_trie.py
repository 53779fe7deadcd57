"""The tree of shared beginnings of conversations, for training on each only once.

A node stands for the conversations that begin with the same turns.  In sorted
order these are neighbours, so a node of some depth is a run of conversations
whose neighbours share at least that many turns.  Union-find joins neighbours in
descending order of what they share.  Every merge creates a branching node, and
on the way up to it each side passes through the nodes without a branch.

Tasks hold ranges of the sorted order and finish every node that lies inside one.
What reaches a range's edge is contracted to a few fragments.  Those of
neighbouring ranges are merged in the same way, level by level, until one task
holds the fragments that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.storage import materialize

# A path names each turn by this many bytes, so that paths sort like sequences of turns.
NAME = 16

# A fragment stands for members that end at or below its path and belong to no other fragment.
# ``edges`` says whether they include the first (1) or last (2) conversation of its range.
FRAGMENT = "path binary, sizes array<long>, first_end long, edges long"
FIRST, LAST = 1, 2
TOTALS = "conv_id long, n_convs long, n_children long, n_leaves long, saved long"
NODE = "depth long, parent_conv_id long, parent_key binary, key binary"
FOUND = f"{FRAGMENT}, {TOTALS}, {NODE}, part long"

# Ranges whose fragments are merged by one task.
FAN_IN = 64


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: the names of a conversation's turns in order, and their sizes in bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * NAME)
    steps = turns.select("conv_id", F.struct("turn", name.alias("name"), F.octet_length(text).cast("long").alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = (steps.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
              .agg(F.sort_array(F.collect_list("step")).alias("steps")))
    return listed.select("conv_id", F.unhex(F.array_join("steps.name", "")).alias("path"), F.col("steps.size").alias("sizes"))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with together."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // NAME
    return next(i for i in range(0, n, NAME) if a[i:i + NAME] != b[i:i + NAME]) // NAME


class _Forest:
    """Joins sorted fragments into nodes; those with fragments at an edge stay open, as more of them may follow."""

    def __init__(self, fragments: list[dict], keyed: bool):
        self.of, self.keyed = fragments, keyed
        self.up = list(range(len(fragments)))
        self.at_edge = [f["edges"] > 0 for f in fragments]
        self.top = [{**f, "depth": len(f["path"]) // NAME, "kids": []} for f in fragments]
        self.nodes: list[dict] = []
        self.open: list[dict] = []

    def grow(self) -> None:
        shared = [_shared(a["path"], b["path"]) for a, b in zip(self.of, self.of[1:])]
        for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
            left, right = self._find(i), self._find(i + 1)
            self._lift(left, shared[i])
            self._lift(right, shared[i])
            self._merge(left, right)
        if self.of:
            self._lift(self._find(0), -1)

    def _find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def _merge(self, left: int, right: int) -> None:
        """Both tops are parts of one node."""
        a, b = self.top[left], self.top[right]
        if len(a["kids"]) < len(b["kids"]):
            a["kids"], b["kids"] = b["kids"], a["kids"]
        a["kids"] += b["kids"]
        for total in ("n_convs", "n_children", "n_leaves", "saved"):
            a[total] += b[total]
        for least in ("conv_id", "first_end"):
            a[least] = min((x[least] for x in (a, b) if x[least] is not None), default=None)
        a["edges"] |= b["edges"]
        self.at_edge[left] |= self.at_edge[right]
        self.up[right], self.top[right] = left, None

    def _lift(self, at: int, depth: int) -> None:
        """Finish the top and the nodes above it, until the top has this depth."""
        top, path, sizes, edge = self.top[at], self.of[at]["path"], self.of[at]["sizes"], self.at_edge[at]
        while top["depth"] > depth:
            d = top["depth"]
            if edge:
                if top["n_convs"]:
                    own = path[:NAME * d]
                    self.open.append({**top, "path": own, "sizes": sizes[:d]})
                    for kid in top["kids"]:
                        kid["parent_key"] = _key(own)
                top.update(conv_id=None, n_convs=0, n_children=0, n_leaves=0, saved=0, edges=0)
            else:
                saved = top["saved"] + ((top["n_convs"] - 1) * sizes[d - 1] if d else 0)
                node = {**top, "n_leaves": top["n_leaves"] or 1, "saved": saved,
                        "key": _key(path[:NAME * d]) if self.keyed else None}
                for kid in top["kids"]:
                    kid["parent_conv_id"] = top["conv_id"]
                self.nodes.append(node)
                top.update(n_children=1, n_leaves=node["n_leaves"], saved=saved)
            top.update(depth=d - 1, first_end=None, kids=[] if edge else [node])


def _key(path: bytes) -> bytes:
    return hashlib.sha256(path).digest()[:NAME]


def _grown(fragments: list[dict], part: int, keyed: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Finished nodes, and the fragments that are left, as rows of ``FOUND``."""
    forest = _Forest(fragments, keyed)
    forest.grow()
    for rows, own in ((forest.nodes, {"path", "sizes", "edges", "part"}), (forest.open, {"depth"})):
        for a in range(0, len(rows), 10_000):
            some = rows[a:a + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part if f.name == "part" and "part" not in own else None if f.name in own else r.get(f.name)
                           for r in some], f.type) for f in schema], schema=schema)


def _node_rows(paths: DataFrame, turns_per_task: int) -> list[DataFrame]:
    """Tables of ``FOUND`` rows, one for each level of merging."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(paths.sparkSession.createDataFrame([], FOUND).schema)
    tasks = (paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0) // turns_per_task + 1

    def grow_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [r for batch in batches for r in batch.to_pylist()]
        if own:
            leaf = {"n_convs": 1, "n_children": 0, "n_leaves": 0, "saved": 0, "edges": 0}
            own = [{**r, "first_end": r["conv_id"], **leaf} for r in own]
            own[0]["edges"] |= FIRST
            own[-1]["edges"] |= LAST
            yield from _grown(own, own[0]["part"], False, schema)

    in_order = (paths.repartitionByRange(tasks, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                .withColumn("part", F.spark_partition_id().cast("long")))
    levels = [materialize(in_order.mapInArrow(grow_range, FOUND), "trie")]
    while (last := levels[-1].where("part IS NOT NULL").agg(F.max("part")).first()[0]) is not None:
        whole = last < FAN_IN

        def merge_ranges(key: tuple, table: pa.Table) -> pa.Table:
            own = sorted(table.to_pylist(), key=lambda r: (r["path"], r["part"]))
            first, last = min(r["part"] for r in own), max(r["part"] for r in own)
            for r in own:
                r["edges"] &= 0 if whole else FIRST * (r["part"] == first) | LAST * (r["part"] == last)
            return pa.Table.from_batches(_grown(own, key[0].as_py(), True, schema), schema)

        fragments = levels[-1].where("part IS NOT NULL")
        levels.append(materialize(fragments.groupBy(F.expr(f"part DIV {FAN_IN}").alias("range")).applyInArrow(merge_ranges, FOUND), "trie"))
    return levels


def _end_digests(paths: DataFrame) -> DataFrame:
    """``first_id, ends_sha256`` for each distinct path: the digest of all ids that have it, in order.

    Ids stream through the digest, so a path that very many conversations share takes no more memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = first = state = None
        for batch in batches:
            done = []
            for own, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
                if own == path:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    done.append((first, state.hexdigest()))
                path, first, state = own, conv_id, hashlib.sha256(b"%d" % conv_id)
            yield _pairs(done)
        if state:
            yield _pairs([(first, state.hexdigest())])

    def _pairs(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                          ["first_id", "ends_sha256"])

    named = paths.select(F.sha2("path", 256).alias("path"), "conv_id")
    return (named.repartition("path").sortWithinPartitions("path", "conv_id")
            .mapInArrow(digest, "first_id long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_task: int = 200_000) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conv_id, depth`` name a node: its smallest member, and the number of turns
    that its members share.  ``parent_conv_id`` names its parent and is null for
    the root.  ``n_convs`` counts members, ``n_children`` children and
    ``n_leaves`` the childless nodes below or at the node.  ``saved`` adds up,
    over the same nodes, the bytes of text that need not be read again: those of
    the last turn for every member but one.  ``ends_sha256`` is the digest of the
    ids of members that end at the node, ascending and joined by commas.

    Turns stand in order of ``turn``, null first; equal ones in an order that
    depends on their content alone.  Null roles and texts are empty, and repeated
    rows are turns of their own.  ``conversations(conv_id)`` may name further ones
    that have no turns: they end at the root.  Rows without ``conv_id`` are left
    out, an empty table gives no rows, and other columns are ignored.
    """
    paths = materialize(conversation_paths(turns, conversations), "paths")
    found = reduce(DataFrame.unionByName, _node_rows(paths, turns_per_task)).where("part IS NULL")
    # Parents that reached over several ranges were finished after their children.
    late = found.where("key IS NOT NULL").select(F.col("key").alias("late_key"), F.col("conv_id").alias("late_id"))
    ends = _end_digests(paths)
    return (found.join(late, found["parent_key"] == late["late_key"], "left")
            .join(ends, found["first_end"] == ends["first_id"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "late_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
