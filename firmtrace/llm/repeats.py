"""Removing passages that an earlier document already holds.

A window of ``window`` words is a repeat if its words also start somewhere in a
document with a smaller id.  Comparing every document with an index of all
others would grow with the square of the corpus, so texts are dealt to shards by
content: a window belongs to the shard of its anchor, the word that comes first
in a fixed order of all words.  Equal windows have equal anchors and meet.
Neighbouring windows mostly share their anchor and travel as one segment.  An
anchor that stands in too many different windows for one shard is crowded: its
windows are dealt by all their words instead, and equal ones still meet.

Each shard builds an FM-index of its distinct segments and streams their words
through it.  Ranges found for whole windows give the smallest document id for
each, and every copy of a segment is judged by those.  Copies of one segment are
indexed once, so a passage that many documents share stays small.  Of a segment with
too many copies for one task, only the smallest ids go to the shard; it returns
what it found for each window, and a join brings that to all copies.
"""

from __future__ import annotations

import hashlib
import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.llm.batches import SEPARATORS, pieces, utf8
from firmtrace.llm.fm_index import FMIndex
from firmtrace.storage import materialize

LAST_ID = np.iinfo(np.int64).max  # stands for a null id, which no document comes after
PAGE = 1 << 15  # bits in a bitmap that Spark builds
PAGES = 1 << 11

ODD = np.uint64(0x9E3779B97F4A7C15)
IS_WORD = np.ones(256, bool)
IS_WORD[list(SEPARATORS)] = False
# A 64-bit value for each byte.
BYTE_CODES = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last (exclusive) byte of every word in ``text``, and a 64-bit code of its bytes."""
    inside = np.concatenate([[False], IS_WORD[text], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    codes = np.zeros(len(begins), np.uint64)
    # Words of like length are read together, a byte at a time.
    order = np.argsort(begins - ends, kind="stable")
    lengths = (ends - begins)[order]
    longest = int(lengths[0]) if len(lengths) else 0
    starts, ordered = begins[order], np.zeros(len(begins), np.uint64)
    live = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for k in range(longest):
        n = live[k]
        ordered[:n] = (ordered[:n] ^ BYTE_CODES[text[starts[:n] + k]]) * ODD
        ordered[:n] ^= ordered[:n] >> np.uint64(32)
    codes[order] = _mixed(ordered)
    return begins, ends, codes


def anchors(codes: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """For each window start, the code of the window's anchor: long words, as rarer ones, come first."""
    rank = (codes >> np.uint64(4)) | ((np.uint64(15) - np.minimum(lengths, 15).astype(np.uint64)) << np.uint64(60))
    least, known = rank, 1
    while known < window:
        step = min(known, window - known)
        least, known = np.minimum(least[:-step], least[step:]), known + step
    return least


def window_codes(codes: np.ndarray, window: int) -> np.ndarray:
    """For each window start, a 64-bit code of all words of the window."""
    known = 1
    while known < window:
        step = min(known, window - known)
        codes, known = _mixed(codes[:-step] * ODD + codes[step:]), known + step
    return codes


def _joined(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one, with first and last (exclusive) byte, code and text number of every word."""
    raw = b"\n".join(texts).translate(bytes(32 if b in SEPARATORS else b for b in range(256)))
    begins, ends, codes = word_codes(np.frombuffer(raw, np.uint8))
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return raw, begins, ends, codes, np.searchsorted(offsets, begins, side="right") - 1


class Marks:
    """A set of 64-bit codes that never takes more than 8 MB: it keeps their last 26 bits.

    It holds every code that was marked and, by chance, a few others.
    """

    def __init__(self, pages: dict[int, bytes]):
        self.row = np.zeros(PAGES, np.int64)
        self.row[list(pages)] = np.arange(1, len(pages) + 1)
        self.bits = np.frombuffer(bytes(PAGE // 8) + b"".join(pages.values()), np.uint8).reshape(-1, PAGE // 8)

    def __bool__(self) -> bool:
        return len(self.bits) > 1

    def holds(self, codes: np.ndarray) -> np.ndarray:
        slot = slots(codes)
        return (self.bits[self.row[slot // PAGE], slot % PAGE >> 3] >> (slot & 7) & 1).astype(bool)


def slots(codes: np.ndarray) -> np.ndarray:
    return (codes % np.uint64(PAGE * PAGES)).astype(np.int64)


def marked(counts: DataFrame) -> tuple[Marks, int]:
    """The slots of ``counts(slot, n)`` as a set, and the sum of ``n``."""
    pages = (counts.groupBy(F.expr(f"slot div {PAGE}").alias("page"))
             .agg(F.bitmap_construct_agg(F.col("slot") % PAGE).alias("bits"), F.sum("n").alias("n")).collect())
    return Marks({r.page: bytes(r.bits) for r in pages}), sum(r.n for r in pages)


def crowded_anchors(docs: DataFrame, window: int, limit: int) -> tuple[Marks, int]:
    """Anchors of more than ``limit`` different windows in ``docs(text)``, and the number of those windows.

    Large numbers are estimated from the windows whose code is a multiple of
    some number: copies of a window are all in or all out, and count once.
    """
    every = min(64, max(1, limit // 256))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=6 << 20):
            _, begins, ends, codes, doc = _joined(utf8(batch.column("text")))
            if len(codes) < window:
                continue
            code = window_codes(codes, window)
            chosen = (doc[:len(code)] == doc[window - 1:]) & (code % np.uint64(every) == 0)
            anchor = anchors(codes, ends - begins, window)
            yield pa.RecordBatch.from_arrays([pa.array(slots(anchor[chosen])), pa.array(code[chosen].view(np.int64))], ["slot", "code"])

    found, n = marked(docs.select("text").mapInArrow(read, "slot long, code long").distinct()
                      .groupBy("slot").agg(F.count("*").alias("n")).where(F.col("n") > limit // every))
    return found, every * n


@dataclass
class _Cut:
    """The segments of some texts: windows ``starts`` to ``stops`` (exclusive), counted in words of all texts."""

    ids: np.ndarray
    sums: np.ndarray
    raw: bytes
    begins: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    doc: np.ndarray
    first_word: np.ndarray
    anchor: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def names(self, window: int) -> np.ndarray:
        sizes = self.stops - self.starts + window - 1
        return segment_names(self.codes[np.repeat(self.starts, sizes) + _ramp(sizes)], sizes)

    def places(self) -> np.ndarray:
        """The place of each segment's first word in its document."""
        return self.starts - self.first_word[self.doc[self.starts]]


def segment_names(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Segments are told apart by a sum over their words and places, 64 bits wide."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    return _mixed(np.add.reduceat(_mixed(codes + (_ramp(sizes) + 1).astype(np.uint64) * ODD), np.cumsum(sizes) - sizes))


def _cut(batches: Iterator[pa.RecordBatch], window: int, crowded: Marks) -> Iterator[_Cut]:
    for batch in pieces(batches, max_bytes=6 << 20):
        ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        sums = batch.column("text_sum").to_numpy(zero_copy_only=False)
        texts = utf8(batch.column("text"))
        raw, begins, ends, codes, doc = _joined(texts)
        if len(codes) < window:
            continue
        anchor = anchors(codes, ends - begins, window)
        if crowded:
            anchor = np.where(crowded.holds(anchor), window_codes(codes, window), anchor)
        whole = doc[:len(anchor)] == doc[window - 1:]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
        starts = np.flatnonzero(new & whole)
        # A segment's windows end where the next segment, or the document's last window, does.
        breaks = np.flatnonzero(np.concatenate([new | ~whole, [True]]))
        stops = breaks[np.searchsorted(breaks, starts, side="right")]
        yield _Cut(ids, sums, raw, begins, ends, codes, doc, np.searchsorted(doc, np.arange(len(texts))), anchor, starts, stops)


def common_segments(docs: DataFrame, window: int, crowded: Marks, limit: int) -> Marks:
    """Segments that occur more than about ``limit`` times, estimated from documents drawn by their ids."""
    every = min(256, max(1, limit // 256))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cut in _cut(batches, window, crowded):
            yield pa.RecordBatch.from_arrays([pa.array(slots(cut.names(window)))], ["slot"])

    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(every)) == 0)
    return marked(drawn.mapInArrow(read, "slot long").groupBy("slot").agg(F.count("*").alias("n"))
                  .where(F.col("n") > limit // every))[0]


def _without_most_copies(cut: _Cut, window: int, common: Marks) -> None:
    """Keep two copies of each common segment, those with the smallest ids."""
    names = cut.names(window)
    held = np.flatnonzero(common.holds(names))
    held = held[np.lexsort((cut.ids[cut.doc[cut.starts[held]]], names[held]))]
    spare = held[2:][names[held[2:]] == names[held[:-2]]]
    cut.starts, cut.stops = np.delete(cut.starts, spare), np.delete(cut.stops, spare)


def _segments(batches: Iterator[pa.RecordBatch], window: int, shards: int, crowded: Marks,
              common: Marks) -> Iterator[pa.RecordBatch]:
    """For each shard a block of segments: their words, and the document and first word of each."""
    for cut in _cut(batches, window, crowded):
        if common:
            _without_most_copies(cut, window, common)
        starts, doc = cut.starts, cut.doc
        shard = (_mixed(cut.anchor[starts]) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
        first_byte, last_byte = cut.begins[starts].tolist(), cut.ends[cut.stops + window - 2].tolist()
        places = cut.places().astype(np.int32)
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            own = order[a:b]
            words = b"\n".join([cut.raw[first_byte[i]:last_byte[i]] for i in own.tolist()])
            docs, which = np.unique(doc[starts[own]], return_inverse=True)
            rows.append((int(shard[own[0]]), _packed(words, cut.ids[docs], cut.sums[docs], np.diff(which, prepend=0).astype(np.int16),
                                                     places[own])))
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                          pa.array([r[1] for r in rows], pa.binary())], ["shard", "block"])


def _packed(*parts) -> bytes:
    import zstandard

    raw = [p if isinstance(p, bytes) else p.tobytes() for p in parts]
    return zstandard.compress(struct.pack(f"{len(raw)}q", *map(len, raw)) + b"".join(raw), 3)


def _unpacked(block: bytes, kinds: tuple) -> list:
    import zstandard

    raw = zstandard.decompress(block)
    out, at = [], 8 * len(kinds)
    for size, kind in zip(struct.unpack_from(f"{len(kinds)}q", raw), kinds):
        part = raw[at:at + size]
        out.append(np.frombuffer(part, kind) if kind else part)
        at += size
    return out


class _Shard:
    """The distinct segments of a shard and every place where one stands."""

    def __init__(self, window: int):
        self.window = window
        self.places = defaultdict(list)  # name of a column -> its parts
        self.codes, self.sizes = [], []  # words of the segments that are kept, and their numbers
        self.seen = np.zeros(0, np.uint64)
        self.number = np.zeros(0, np.int64)
        self.judged = None  # indexed segments, the numbers of their windows, and the smallest id for each window

    def add(self, blocks: list[bytes]) -> None:
        kinds = (None, np.int64, np.int64, np.int16, np.int32)
        words, ids, sums, at = [], [], [], []
        for block in blocks:
            text, docs, doc_sums, which, starts = _unpacked(block, kinds)
            which = np.cumsum(which, dtype=np.int64)
            words.append(text)
            ids.append(docs[which])
            sums.append(doc_sums[which])
            at.append(starts)
        raw = np.frombuffer(b"\n".join(words), np.uint8)
        begins, _, codes = word_codes(raw)
        sizes = np.diff(np.searchsorted(begins, np.concatenate([[0], np.flatnonzero(raw == 10), [len(raw)]])))
        starts = np.cumsum(sizes) - sizes
        name = segment_names(codes, sizes)
        distinct, first, which = np.unique(name, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.seen, distinct)
        known = np.zeros(len(distinct), bool)
        inside = slot < len(self.seen)
        known[inside] = self.seen[slot[inside]] == distinct[inside]
        number = np.empty(len(distinct), np.int64)
        number[known] = self.number[slot[known]]
        number[~known] = len(self.seen) + np.arange((~known).sum())
        fresh = np.zeros(len(sizes), bool)
        fresh[first[~known]] = True
        # Numbers follow the order of names here, words that of the text.
        order = first[~known]
        index = np.repeat(starts[order], sizes[order]) + _ramp(sizes[order])
        self.codes.append(codes[index])
        self.sizes.append(sizes[order])
        self.seen, self.number = _merged(self.seen, self.number, distinct[~known], number[~known])
        for key, value in (("segment", number[which]), ("doc", np.concatenate(ids)), ("sum", np.concatenate(sums)),
                           ("at", np.concatenate(at))):
            self.places[key].append(value)

    def repeats(self) -> tuple[np.ndarray, ...]:
        """Id, text sum, first word and length of each run of words in windows that a smaller id holds too."""
        window = self.window
        place = {k: np.concatenate(v) for k, v in self.places.items()}
        codes, sizes = np.concatenate(self.codes), np.concatenate(self.sizes)
        first_id = np.full(len(sizes), LAST_ID)
        np.minimum.at(first_id, place["segment"], place["doc"])
        copies = np.bincount(place["segment"], minlength=len(sizes))

        # A window can only repeat if its first words do: segments without such a seed stay out of the index.
        starts = np.cumsum(sizes) - sizes
        seed = _mixed(codes)
        for k in range(1, min(8, window)):
            seed[:-k] = seed[:-k] * ODD + codes[k:]
        n_windows = sizes - window + 1
        window_at = np.repeat(starts, n_windows) + _ramp(n_windows)
        owner = np.repeat(np.arange(len(sizes)), n_windows)
        ordered = np.sort(seed[window_at])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        slot = np.minimum(np.searchsorted(twice, seed[window_at]), max(0, len(twice) - 1))
        seeded = twice[slot] == seed[window_at] if len(twice) else np.zeros(len(window_at), bool)
        indexed = np.flatnonzero((np.bincount(owner[seeded], minlength=len(sizes)) > 0) | (copies > 1))
        if not len(indexed):
            return tuple(np.zeros(0, np.int64) for _ in range(4))

        # The text of the index: symbol 0, then each segment followed by 0, once however many copies it has.
        own = sizes[indexed]
        word = np.repeat(starts[indexed], own) + _ramp(own)
        begin = np.cumsum(own + 1) - own
        text = np.zeros(int((own + 1).sum()) + 1, np.int64)
        text[np.repeat(begin, own) + _ramp(own)] = np.unique(codes[word], return_inverse=True)[1] + 1
        id_at = np.full(len(text), LAST_ID)
        id_at[np.repeat(begin, own) + _ramp(own)] = np.repeat(first_id[indexed], own)
        index = FMIndex(text, window)
        windows = own - window + 1
        ends = np.repeat(begin, windows) + _ramp(windows) + window
        least = np.full(len(ends), LAST_ID)
        # A window that stands in the index once is a repeat only if its segment has copies.
        found, low, high = index.repeated(text, ends, window, np.where(np.repeat(copies[indexed] > 1, windows), 1, 2))
        if len(found):
            ranges, which = np.unique(low, return_inverse=True)
            upto = np.zeros(len(ranges), np.int64)
            upto[which] = high
            held = np.concatenate([id_at[index.suffixes], [LAST_ID]])
            least[found] = np.minimum.reduceat(held, np.column_stack([ranges, upto]).ravel())[::2][which]

        self.judged = indexed, windows, least

        # Every copy of an indexed segment, window by window.
        row = np.full(len(sizes), -1)
        row[indexed] = np.arange(len(indexed))
        offset = np.cumsum(windows) - windows
        out = []
        for part in np.array_split(np.flatnonzero(row[place["segment"]] >= 0), 1 + len(place["segment"]) // 200_000):
            segment = row[place["segment"][part]]
            n = windows[segment]
            step = _ramp(n)
            held_before = least[np.repeat(offset[segment], n) + step] < np.repeat(place["doc"][part], n)
            begins = held_before & ~(np.concatenate([[False], held_before[:-1]]) & (step > 0))
            last = np.concatenate([step[1:] == 0, [True]])[:len(step)]
            stops = held_before & (last | ~np.concatenate([held_before[1:], [False]]))
            a, b = np.flatnonzero(begins), np.flatnonzero(stops)
            source = np.repeat(part, n)[a]
            out.append((place["doc"][source], place["sum"][source], place["at"][source] + step[a], b - a + window))
        return tuple(np.concatenate(c) for c in zip(*out))

    def first_holders(self, common: Marks) -> tuple[np.ndarray, ...]:
        """For common segments: name, and for each run of windows with one smallest id that id, the first window and the words."""
        if self.judged is None:
            return tuple(np.zeros(0, np.int64) for _ in range(4))
        indexed, windows, least = self.judged
        names = np.empty(len(self.seen), np.uint64)
        names[self.number] = self.seen
        owner, step = np.repeat(np.arange(len(indexed)), windows), _ramp(windows)
        a = np.flatnonzero((step == 0) | (np.diff(least, prepend=0) != 0))
        n = np.diff(a, append=len(least))
        name = names[indexed[owner[a]]]
        kept = common.holds(name) & (least[a] < LAST_ID)
        return name[kept].view(np.int64), least[a][kept], step[a][kept], n[kept] + self.window - 1


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _merged(keys, values, new_keys, new_values) -> tuple[np.ndarray, np.ndarray]:
    keys, values = np.concatenate([keys, new_keys]), np.concatenate([values, new_values])
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


@dataclass
class Dealt:
    """``segments(shard, block)``, and which anchors are crowded and which segments common."""

    segments: DataFrame
    crowded: Marks
    common: Marks


def dealt_segments(docs: DataFrame, window: int, shard_bytes: int, max_copies: int = 1 << 20) -> Dealt:
    """The segments of ``docs(doc_id, text, text_sum)``, in shards of about ``shard_bytes`` of text.

    No anchor brings a shard more than about a sixteenth of the different windows
    that it is meant to hold, and no segment more than about ``max_copies`` copies.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    crowded, alone = crowded_anchors(docs, window, shard_bytes // 128)
    common = common_segments(docs, window, crowded, max_copies)
    # Windows that travel alone bring all their words, of about 8 bytes.
    shards = (total + 8 * window * alone) // shard_bytes + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _segments(batches, window, shards, crowded, common)

    return Dealt(docs.mapInArrow(deal, "shard int, block binary"), crowded, common)


def repeated_passages(docs: DataFrame, window: int = 13, shard_bytes: int = 8 << 20, max_copies: int = 1 << 20) -> DataFrame:
    """``doc_id, text_sum, at, n``: runs of words of ``docs(doc_id, text)`` that smaller ids hold, window by window.

    ``text_sum`` is a checksum of the text, so that rows that share an id keep
    their own runs.  Runs may overlap.  A null id is ``LAST_ID``.
    """
    own = docs.select(F.col("doc_id").cast("long"), "text", text_sum(F.col("text")).alias("text_sum"))
    dealt = dealt_segments(own, window, shard_bytes, max_copies)
    crowded, common = dealt.crowded, dealt.common
    columns = ("doc_id", "text_sum", "at", "n")

    def search(table: pa.Table) -> pa.Table:
        held, waiting, size = _Shard(window), [], 0
        for block in table.column("block"):
            waiting.append(block.as_py())
            size += len(waiting[-1])
            if size > 1 << 20:
                held.add(waiting)
                waiting, size = [], 0
        if waiting:
            held.add(waiting)
        runs = pa.table({name: pa.array(c, pa.int64()) for name, c in zip(columns, held.repeats())})
        if not common:
            return runs
        holders = pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("segment", "doc_id", "at", "n"), held.first_holders(common))})
        return pa.concat_tables([runs, holders], promote_options="default").select([*columns, "segment"])

    by_shard = dealt.segments.groupBy("shard")
    schema = ", ".join(f"{c} long" for c in columns)
    if not common:
        return by_shard.applyInArrow(search, schema)

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cut in _cut(batches, window, crowded):
            names = cut.names(window)
            held = np.flatnonzero(common.holds(names))
            doc = cut.doc[cut.starts[held]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names[held].view(np.int64), cut.ids[doc], cut.sums[doc], cut.places()[held])],
                                             ["segment", "doc_id", "text_sum", "place"])

    found = materialize(by_shard.applyInArrow(search, f"{schema}, segment long"), "passages")
    holders = found.where("segment IS NOT NULL").select("segment", F.col("doc_id").alias("holder"), "at", "n")
    judged = (own.mapInArrow(copies, "segment long, doc_id long, text_sum long, place long").join(holders, "segment")
              .where("holder < doc_id").select("doc_id", "text_sum", (F.col("place") + F.col("at")).alias("at"), "n"))
    return found.where("segment IS NULL").select(*columns).unionByName(judged)


def text_sum(text):
    return F.crc32(F.coalesce(text, F.lit("")))


def remove_repeats(docs: DataFrame, window: int = 13, shard_bytes: int = 8 << 20, max_copies: int = 1 << 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row of ``docs(doc_id, text)``.

    Every word in a window of ``window`` words that also starts in a document
    with a smaller id is removed; ``kept`` joins the others by single spaces.
    Windows are judged on the texts as they came, so what one removal leaves
    never decides another.

    A null text has no words.  A null id comes after all others and is kept.
    Rows that repeat an id are one document: none is removed for another's sake.
    An empty table gives no rows, and other columns are ignored.
    """
    runs = materialize(repeated_passages(docs, window, shard_bytes, max_copies), "repeats")
    by_doc = (runs.groupBy(F.col("doc_id").alias("run_id"), F.col("text_sum").alias("run_sum"))
              .agg(F.collect_list(F.struct("at", "n")).alias("runs")))
    own = docs.select("doc_id", "text")
    joined = own.join(by_doc, (F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST_ID))) == F.col("run_id"))
                      & (text_sum(F.col("text")) == F.col("run_sum")), "left").select("doc_id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n_words, n_removed, kept = [], [], []
            for text, runs in zip(utf8(batch.column("text")), batch.column("runs")):
                words = text.split()
                n_words.append(len(words))
                if runs.is_valid:
                    at, n = (runs.values.field(i).to_numpy() for i in (0, 1))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    id_type = own.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
