"""Vectors as short codes: each part of a vector becomes the number of a codebook entry.

Codebooks are learned by k-means over the whole table, in integers.  Finding the
nearest entry of a part starts from the cell of a coarse grid that the part lies
in.  An entry is dominated there if another one is nearer in the whole box: the
least difference of their distances over the box is positive.  The entries that
remain are remembered by cell, and only they are compared with the part exactly.

Every round is one pass over the vectors.  Tasks add up the parts of each entry,
so what is shuffled and what reaches the driver has the size of the codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

# Cells that a task remembers for one part, and parts compared at once.
KNOWN_CELLS, TOGETHER = 1 << 16, 2048


class VectorCodes(NamedTuple):
    """``codes``: the vectors' other columns with ``code`` and ``error``; ``codebooks``: parts x entries x components."""

    codes: DataFrame
    codebooks: np.ndarray


def scaled_vectors(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and floor(scale * x) of their components.

    A vector is usable if neither it nor a component is null and all components
    are finite.  One that is shorter than ``width`` is zero beyond its end.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~np.isfinite(values)]] = False
    table = np.zeros((len(column), width))
    table[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    kept = np.flatnonzero(usable)
    return kept, np.floor(scale * table[kept])


class NearestEntries:
    """Finds the nearest entry of one codebook, remembering by grid cell which entries can be it."""

    def __init__(self, book: np.ndarray, side: int):
        self.book, self.side = book.astype(np.float64), side
        self.apart = np.abs(self.book[:, None] - self.book).sum(2)
        self.known: dict[bytes, np.ndarray] = {}

    def undominated(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell the entries that no other is nearer than throughout its box, in order."""
        # The box of a cell holds the whole numbers from cell * side to cell * side + side - 1.
        half = (self.side - 1) / 2
        middle = cells * float(self.side) + half
        distance = (middle ** 2).sum(1)[:, None] - 2 * middle @ self.book.T + (self.book ** 2).sum(1)
        best = distance.argmin(1)
        lead = distance - distance[np.arange(len(cells)), best][:, None]
        # Going from the middle to the farthest corner changes the lead by at most this; the rest is rounding.
        change = 2 * half * self.apart[best] + 1e-9 * np.abs(distance).max(1, initial=1)[:, None]
        cell, entry = np.nonzero(lead <= change)
        return np.split(entry, np.searchsorted(cell, np.arange(1, len(cells))))

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance for each row of ``parts``, ties to the lower entry."""
        cells = np.floor(parts / self.side)
        names = [c.tobytes() for c in cells]
        if len(self.known) > KNOWN_CELLS:
            self.known.clear()
        new = {name: i for i, name in enumerate(names) if name not in self.known}
        if new:
            self.known.update(zip(new, self.undominated(cells[list(new.values())])))
        entries = [self.known[name] for name in names]
        sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        entry, row = np.concatenate(entries), np.repeat(np.arange(len(parts)), sizes)
        distance = ((parts[row] - self.book[entry]) ** 2).sum(1)
        least = np.minimum.reduceat(distance, np.cumsum(sizes) - sizes)
        at = np.flatnonzero(distance == least[row])
        return entry[at[np.diff(row[at], prepend=-1) > 0]], least


class _Coder:
    """Codes and errors of whole vectors by all codebooks."""

    def __init__(self, codebooks: np.ndarray, side: int):
        self.nearest = [NearestEntries(book, side) for book in codebooks]

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = np.zeros((len(vectors), len(self.nearest)), np.int64)
        errors = np.zeros(len(vectors))
        for a in range(0, len(vectors), TOGETHER):
            part = slice(a, a + TOGETHER)
            for i, (nearest, own) in enumerate(zip(self.nearest, np.split(vectors[part], len(self.nearest), axis=1))):
                codes[part, i], distance = nearest(own)
                errors[part] += distance
        return codes, errors


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray, scale: int, side: int) -> np.ndarray:
    """One round of k-means: every entry becomes the floored mean of the parts nearest to it."""
    n_parts, n_entries, size = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _Coder(codebooks, side)
        sums = np.zeros((n_parts * n_entries, size), np.int64)
        counts = np.zeros(n_parts * n_entries, np.int64)
        for batch in batches:
            _, table = scaled_vectors(batch.column("embedding"), n_parts * size, scale)
            slot = coder(table)[0] + n_entries * np.arange(n_parts)
            np.add.at(sums, slot.ravel(), table.astype(np.int64).reshape(-1, size))
            counts += np.bincount(slot.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *map(pa.array, sums[used].T)], names)

    names = ["slot", "n", *(f"x{i}" for i in range(size))]
    added = (vectors.select("embedding").mapInArrow(add_up, ", ".join(f"{c} long" for c in names))
             .groupBy("slot").agg(*[F.sum(c).alias(c) for c in names[1:]]))
    new = codebooks.reshape(-1, size).copy()
    for row in added.collect():  # one row for each entry at most
        new[row.slot] = [row[c] // row.n for c in names[2:]]
    return new.reshape(codebooks.shape)


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                   side: int = 64) -> VectorCodes:
    """Codes of ``vectors(vec_id, embedding, ...)`` and the codebooks that they refer to.

    Components become floor(scale * x), and a vector is cut into ``parts`` equal
    parts.  Each codebook starts from the ``entries`` (256 at most) smallest ids.
    ``code`` holds one byte a part; ``error`` is the squared distance between the
    vector and the entries that stand for it.  ``side`` is the width of grid
    cells; it changes the time taken, never the result.

    Vectors that are null or hold a null or non-finite component are left out.
    One that is shorter than the longest is zero beyond its end.  A null id comes
    after all others, repeated rows are coded alike and count each time, and
    an empty table gives no rows and no entries.  Distances are exact up to 2**53.
    """
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    size = max(1, -(-longest // parts))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, table = scaled_vectors(batch.column("embedding"), parts * size, scale)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept)),
                                              pa.array([v.tobytes() for v in table], pa.binary())], ["vec_id", "v"])

    own = vectors.select("vec_id", "embedding")
    id_type = own.schema["vec_id"].dataType.simpleString()
    first = (own.mapInArrow(usable, f"vec_id {id_type}, v binary")
             .orderBy(F.asc_nulls_last("vec_id"), "v").limit(min(256, entries)).collect())
    start = np.array([np.frombuffer(r.v) for r in first]).reshape(-1, parts, size)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2)).astype(np.int64)
    for _ in range(rounds if len(first) else 0):
        codebooks = _next_codebooks(vectors, codebooks, scale, side)

    rest = vectors.drop("code", "error")
    names = [c for c in rest.columns if c != "embedding"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _Coder(codebooks, side)
        for batch in batches:
            kept, table = scaled_vectors(batch.column("embedding"), parts * size, scale)
            codes, errors = coder(table)
            columns = [batch.column(c).take(pa.array(kept)) for c in names]
            packed = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, packed, pa.array(errors.astype(np.int64))], [*names, "code", "error"])

    schema = StructType([*[rest.schema[c] for c in names], StructField("code", BinaryType()), StructField("error", LongType())])
    return VectorCodes(rest.mapInArrow(encode, schema), codebooks)
