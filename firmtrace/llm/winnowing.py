"""Fingerprints of documents by winnowing.

Every run of ``gram`` characters is hashed with a rolling hash.  From each window
of ``window`` neighbouring hashes the smallest is marked, the rightmost one where
several are equal.  Neighbouring windows mostly mark the same hash, so few remain,
yet no window is without one: two texts that share ``gram + window - 1``
characters in a row share a mark, and positions tell where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from firmtrace.llm.batches import pieces

# Characters hashed at once; a longer text is read in blocks that share a window.
BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15

MARKS = ArrayType(StructType([StructField("at", IntegerType()), StructField("hash", LongType())]))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class Winnower:
    """Marks of single texts."""

    def __init__(self, gram: int, window: int):
        self.gram, self.window = gram, window
        longest = BLOCK + gram + window
        self.up, self.down = _powers(BASE, longest), _powers(pow(BASE, -1, 1 << 64), longest)

    def _hashes(self, chars: np.ndarray, gram: int) -> np.ndarray:
        """A 32-bit hash of each run of ``gram`` characters, as the difference of two running sums."""
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * self.up[:len(chars)], out=sums[1:])
        own = (sums[gram:] - sums[:-gram]) * self.down[:len(chars) - gram + 1]
        own = (own ^ (own >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return own >> np.uint64(32)

    def _block(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = self._hashes(chars, min(self.gram, len(chars)))
        # The hash decides, then the position from the right.
        least = (hashes << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
        known, window = 1, min(self.window, len(hashes))
        while known < window:
            step = min(known, window - known)
            least, known = np.minimum(least[:-step], least[step:]), known + step
        least = least[np.diff(least, prepend=np.uint64(0)) != 0]
        return (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64), (least >> np.uint64(32)).astype(np.int64)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Positions, ascending, and hashes of the marks."""
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        if not len(chars):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts = range(0, max(1, len(chars) - self.gram - self.window + 2), BLOCK)
        found = [self._block(chars[a:a + BLOCK + self.gram + self.window - 2]) for a in starts]
        at = np.concatenate([own + a for a, (own, _) in zip(starts, found)])
        new = np.diff(at, prepend=-1) > 0
        return at[new], np.concatenate([h for _, h in found])[new]


def fingerprints(docs: DataFrame, texts: tuple[str, ...] = ("text",), gram: int = 20, window: int = 45) -> DataFrame:
    """The other columns of ``docs``, and the marks of each text column under its own name.

    Marks are position and hash, by position.  A text shorter than a window has
    one mark, one shorter than ``gram`` characters is hashed whole, and an empty
    or null text has none.  All rows stay, repeated ones included, and an empty
    table gives no rows.
    """
    names = [c for c in docs.columns if c not in texts]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnow = Winnower(gram, window)
        for batch in pieces(batches, texts[0]):
            columns = [batch.column(c) for c in names]
            for text in texts:
                found = [winnow(t or "") for t in batch.column(text).to_pylist()]
                ends = np.cumsum([0, *(len(at) for at, _ in found)])
                at, hashes = (np.concatenate(x) for x in zip(*found))
                marks = pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(hashes)], ["at", "hash"])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), marks))
            yield pa.RecordBatch.from_arrays(columns, [*names, *texts])

    schema = StructType([*[docs.schema[c] for c in names], *[StructField(t, MARKS) for t in texts]])
    return docs.select(*names, *texts).mapInArrow(mark, schema)


def likeness(a: str, b: str) -> Column:
    """The share of distinct hashes that two columns of marks have in common, from 0 to 1; 1 if both have none."""
    own, other = F.col(f"{a}.hash"), F.col(f"{b}.hash")
    together = F.size(F.array_union(own, other))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(own, other)) / together)


def written(marks: str) -> Column:
    """Marks as text: position and hash, both in hexadecimal digits, for each."""
    return F.lower(F.array_join(F.transform(marks, lambda m: F.concat(F.hex(m["at"]), F.lit(":"), F.hex(m["hash"]))), " "))
