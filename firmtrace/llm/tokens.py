"""Exact token counts of whole documents, however long.

A byte-level BPE first splits a text into pre-tokens and then encodes each on
its own.  Two facts make it possible to encode a text in parts:

* A space followed by a visible character always starts a pre-token, whatever
  stands before it.  Short documents are counted by such units, and a unit that
  occurs again is encoded once.
* The splitter reads left to right and keeps no state between pre-tokens.  If
  two encodings of overlapping chunks both start a pre-token at one position,
  and the left one was right up to there, the right one is right from there on.

Longer documents are therefore encoded in overlapping chunks with offsets and
spliced at a common pre-token boundary.  Where the overlap holds none, as in a
run of letters without end, the overlap is doubled until one is found or the
right chunk starts where the left one did and replaces it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrace.llm.batches import pieces

UNIT = re.compile(r" (?=\S)")

# Characters at a chunk's right edge whose boundaries may change with what
# follows; longer than any added token of the vocabulary.
EDGE = 64

# Distinct units remembered by a task.
CACHED_UNITS = 400_000


class _Chunk:
    """An encoding of ``text[start:stop]`` that is asked for pre-tokens only near its edges."""

    def __init__(self, tokenizer, text: str, start: int, stop: int):
        self.encoding = tokenizer.encode(text[start:stop], add_special_tokens=False)
        self.start, self.stop, self.n_tokens = start, stop, len(self.encoding)

    def _begins(self, tokens: range, within: range) -> dict[int, int]:
        found, word = {}, self.encoding.token_to_word
        for i in tokens:
            at = self.encoding.token_to_chars(i)[0] + self.start
            if at not in within:
                break
            if i == 0 or word(i) != word(i - 1):
                found[at] = i
        return found

    def first_begins(self, stop: int) -> dict[int, int]:
        """Where the pre-tokens before ``stop`` begin, with the index of each one's first token."""
        return self._begins(range(self.n_tokens), range(self.start, stop))

    def last_begins(self, start: int) -> dict[int, int]:
        """The same for those from ``start`` on."""
        return self._begins(range(self.n_tokens - 1, -1, -1), range(start, self.stop))


def spliced_count(tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> int:
    """Tokens of ``text``, encoded in overlapping chunks and joined at proven boundaries."""
    left = _Chunk(tokenizer, text, 0, min(chunk_chars, len(text)))
    total, counted = 0, 0  # tokens up to the last splice; those of `left` that lie before it
    splice = 0             # left of here everything is settled
    while left.stop < len(text):
        overlap = overlap_chars
        while True:
            start = max(splice, left.stop - overlap)
            right = _Chunk(tokenizer, text, start, min(len(text), left.stop + max(chunk_chars, overlap)))
            if start == splice:
                left, counted = right, 0
                break
            before, after = left.last_begins(start), right.first_begins(left.stop - EDGE + 1)
            if common := before.keys() & after.keys():
                splice = max(common)
                total += before[splice] - counted
                left, counted = right, after[splice]
                break
            overlap *= 2
    return total + left.n_tokens - counted


class _UnitCounter:
    """Counts the tokens of ordinary texts by units that start at a space."""

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}

    def __call__(self, texts: list[str]) -> list[int]:
        # The first unit has no space before it; a leading space marks the others.
        units = [UNIT.sub("\0 ", t).split("\0") if "\0" not in t else [t] for t in texts]
        if len(self.known) > CACHED_UNITS:
            self.known.clear()
        new = list(set().union(*units) - self.known.keys())
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, map(len, encoded)))
        return [sum(map(self.known.__getitem__, u)) for u in units]


def token_counts(docs: DataFrame, tokenizer_file: str, max_tokens: int = 1024,
                 chunk_chars: int = 1 << 14, overlap_chars: int = 128) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs(doc_id, text)``.

    ``tokenizer_file`` is a byte-level BPE of the tokenizers library (.json),
    read here and sent to the tasks.  Texts are taken whole, without added
    special tokens; special strings inside a text count as the library counts
    them.  ``over_limit`` says whether there are more than ``max_tokens``.

    A null text counts as empty (0 bytes, 0 tokens), a null ``doc_id`` is kept,
    repeated rows give repeated results, an empty table gives no rows, and
    other columns are ignored.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        by_unit = _UnitCounter(tokenizer)
        for batch in pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            short = [i for i, t in enumerate(texts) if len(t) <= chunk_chars]
            counts = dict(zip(short, by_unit([texts[i] for i in short])))
            n_tokens = [counts[i] if i in counts else spliced_count(tokenizer, t, chunk_chars, overlap_chars)
                        for i, t in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens, pa.int64())], ["doc_id", "n_tokens"]
            ).append_column("n_bytes", batch.column("n_bytes"))

    read = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = read.schema["doc_id"].dataType.simpleString()
    counted = read.mapInArrow(count, f"doc_id {id_type}, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
