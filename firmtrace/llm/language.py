"""Language identification with a string kernel.

Two texts are alike as far as they hold the same character n-grams of one to
``MAX_N`` characters, whatever their number: a blended-spectrum presence kernel,
scaled so that a text is 1 to itself.  Landmark texts approximate the kernel
(Nyström), and one ridge regression per language over the landmarks, fitted
against the rest, scores a text.  Presence is a row of hashed 0/1 columns, so a
batch of texts is scored by matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from firmtrace.llm.batches import pieces

MAX_N = 3
COLUMNS = 4096

UNDETERMINED = "und"

# Characters compared at once with what a language usually holds; much longer texts would fill all columns.
PART = 2000
PLAIN_WORD = re.compile(r"\b[^\W\d_]+\b")


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text: 1 in the column of every n-gram that it holds."""
    rows = np.zeros((len(texts), COLUMNS), np.float32)
    shift = np.uint32(33 - COLUMNS.bit_length())
    for row, text in zip(rows, texts):
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        code = np.zeros(len(chars) + 1, np.uint32)
        for n in range(1, min(MAX_N, len(chars)) + 1):
            code = code[:-1] * np.uint32(0x9E3779B1) + chars[n - 1:] + np.uint32(n)
            row[(code * np.uint32(0x85EBCA6B)) >> shift] = 1
    return rows


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmarks and, for each language, their weights in its regression."""

    languages: list[str]
    landmarks: np.ndarray  # landmarks x columns, scaled
    weights: np.ndarray    # (landmarks + 1) x languages; the last row is constant
    usual: np.ndarray      # columns x languages: how much more texts of the language hold a column than the average one
    floor: float           # the least mean of these over the columns of a text in a learned language

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language for each text, and a score from 0 to 1."""
        kernel = _scaled(presence([t.lower() for t in texts])) @ self.landmarks.T
        values = kernel @ self.weights[:-1] + self.weights[-1]
        best = values.argmax(1)
        return best, np.clip((values.max(1) + 1) / 2, 0, 1)

    def knows(self, texts: list[str]) -> np.ndarray:
        """Whether at least half of each text's parts hold the n-grams that are usual in some learned language."""
        known = self._known_share(texts) >= 0.5
        # Numbers, codes and markup can hide a language: the plain words alone are looked at as well.
        rest = np.flatnonzero(~known)
        known[rest] = self._known_share([" ".join(PLAIN_WORD.findall(texts[i])) for i in rest.tolist()]) >= 0.5
        return known

    def _known_share(self, texts: list[str]) -> np.ndarray:
        """The share of parts of about ``PART`` characters, one at least, that are like a learned language."""
        share = np.zeros(len(texts))
        for i, text in enumerate(texts):
            cuts = np.linspace(0, len(text), max(1, len(text) // PART) + 1).astype(int).tolist()
            for a in range(0, len(cuts) - 1, 256):
                parts = [text[b:c].lower() for b, c in zip(cuts[a:a + 256], cuts[a + 1:])]
                share[i] += (_likeness(presence(parts), self.usual) >= self.floor).sum() / (len(cuts) - 1)
        return share + 1e-9


def _likeness(rows: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """About 1 for a text unlike all languages, and more for one that is like some language."""
    return (rows @ usual).max(1) / np.maximum(rows.sum(1), 1)


def fit(rows: np.ndarray, labels: list[str], n_landmarks: int = 96, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression on presence ``rows``; landmarks are spread over the languages."""
    languages = sorted(set(labels))
    index = np.array([languages.index(x) for x in labels])
    rank = np.zeros(len(labels), np.int64)
    for k in range(len(languages)):
        rank[index == k] = np.arange((index == k).sum())
    marks = _scaled(rows[np.lexsort((index, rank))[:max(n_landmarks, len(languages))]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6
    whiten = vectors[:, kept] / np.sqrt(values[kept])  # Nyström: the kernel among landmarks becomes the identity
    features = np.column_stack([_scaled(rows) @ marks.T @ whiten, np.ones(len(rows))])
    target = np.where(index[:, None] == np.arange(len(languages)), 1.0, -1.0)
    balance = 1 / np.bincount(index)[index][:, None]  # each language weighs the same
    penalty = ridge * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ (features * balance) + penalty, features.T @ (target * balance))
    held = np.column_stack([rows[index == k].mean(0) for k in range(len(languages))])
    usual = (held / np.maximum(held.mean(0), 1e-9)).astype(np.float32)
    # A third of the way from unlike texts to the least typical of the labelled ones, so that these stay.
    floor = 1 + (float(np.quantile(_likeness(rows, usual), 0.01)) - 1) / 3
    return LanguageModel(languages, marks.astype(np.float32),
                         np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32), usual, floor)


def train(labelled: DataFrame, per_language: int = 300, n_landmarks: int = 96) -> LanguageModel | None:
    """Fit on ``labelled(text, lang)``: at most ``per_language`` texts each, picked by a hash of the text.

    The texts are turned into presence rows on the executors, and only those
    (512 bytes each) reach the driver.  Null labels and texts are left out;
    without any labelled text there is no model.
    """
    hashed = (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
              .select("text", "lang", F.xxhash64("text").alias("pick")))
    # The texts stay where they are: hashes alone decide which of them are in the sample,
    # and what is broadcast is one row per language, like the model itself.
    order = Window.partitionBy("lang").orderBy("pick")
    cutoffs = (hashed.select("lang", "pick").distinct().withColumn("n", F.row_number().over(order))
               .where(F.col("n") <= per_language).groupBy("lang").agg(F.max("pick").alias("last")))
    picked = hashed.join(F.broadcast(cutoffs), "lang").where("pick <= last").select("text", "lang", "pick")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = presence([t.lower() for t in batch.column("text").to_pylist()])
            bits = [r.tobytes() for r in np.packbits(rows.astype(bool), axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), batch.column("lang"), batch.column("pick")],
                                             ["bits", "lang", "pick"])

    rows = picked.mapInArrow(packed, "bits binary, lang string, pick long").dropDuplicates(["lang", "pick"])
    sample = sorted((r.lang, r.pick, bytes(r.bits)) for r in rows.collect())
    if not sample:
        return None
    rows = np.unpackbits(np.frombuffer(b"".join(b for *_, b in sample), np.uint8)).reshape(-1, COLUMNS)
    return fit(rows.astype(np.float32), [lang for lang, *_ in sample], n_landmarks)


def predict_languages(docs: DataFrame, model: LanguageModel | None, known_only: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) appended, from the column ``text`` alone.

    A text that is null or holds no letter is ``und`` with score 0, as is every
    text where there is no model, and with ``known_only`` every text unlike all
    learned languages.  All rows stay, repeated ones included.
    Columns of ``docs`` with the new names are replaced.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=2 << 20):
            texts = batch.column("text").to_pylist()
            langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model else []
            for k in range(0, len(known), 1024):
                part = known[k:k + 1024]
                if known_only:
                    part = [i for i, own in zip(part, model.knows([texts[i] for i in part])) if own]
                if not part:
                    continue
                for i, best, score in zip(part, *(x.tolist() for x in model.score([texts[i] for i in part]))):
                    langs[i], scores[i] = model.languages[best], score
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.25) -> DataFrame:
    """The rows of ``docs`` whose text has a learned language: not ``und``, and scored at least ``min_score``.

    Texts in other languages and letters without sense are ``und`` here; a few
    senseless words are too short to tell from a language of the same letters.
    A score of 0.5 is where a language's regression says neither yes nor no;
    short or mixed texts of a known language come somewhat lower.  Null texts and
    those without a letter go.  Null ids, repeated rows and all columns stay, an
    empty table gives no rows, and without a model none stay.
    """
    own = docs.select(F.struct(*docs.columns).alias("row"), "text")
    known = predict_languages(own, model, known_only=True).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
    return known.select("row.*")
