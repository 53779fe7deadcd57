"""Quality rules learned as a decision list over text statistics.

Sequential covering learns one rule at a time.  A rule is a conjunction of
thresholds that grows, on two thirds of the labelled texts, by the condition
that best separates poor texts from good ones, and is pruned back on the rest.
Texts that it covers are set aside before the next rule is learned.  The list
becomes one ordered ``CASE WHEN`` expression, which Spark evaluates like any
other column and a person can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtrace.llm.batches import SEPARATORS, pieces

SYMBOLS = "#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# What conditions may test, as Spark SQL over the statistics.
FEATURES = {
    "words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}

# Texts of fewer words, or with a larger part of their words in repeated windows, fail whatever is learned.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
BASE_FAILED = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"


def _repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur at least twice, the first occurrence included."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(number) == len(words):
        return 0
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    again = np.flatnonzero(times[window] > 1)
    for i in range(3):
        covered[again + i] = True
    return int(covered.sum())


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``STATISTICS`` for each row of ``docs(doc_id, text)``.

    A null text has only zeros.  Null ids and repeated rows are kept, an empty
    table gives no rows, and other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                raw = text.encode()
                words = raw.split()
                lines = [x for x in raw.split(b"\n") if x.strip()]
                rows.append((len(words), len(text) - sum(text.count(chr(c)) for c in SEPARATORS),
                             sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words)))
            columns = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *STATISTICS])

    read = docs.select("doc_id", "text")
    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(measure, ", ".join([f"doc_id {id_type}", *(f"{s} long" for s in STATISTICS)]))


@dataclass(frozen=True)
class Rule:
    """Poor texts: all conditions ``(feature, above, threshold)`` hold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        tests = [table[f] > t if above else table[f] <= t for f, above, t in self.conditions]
        return np.logical_and.reduce(tests)

    def sql(self) -> str:
        return " AND ".join(f"{FEATURES[f]} {'>' if above else '<='} {t!r}D" for f, above, t in self.conditions)


def _grow(table: dict[str, np.ndarray], poor: np.ndarray, most: int) -> Rule | None:
    """Conditions added while they raise the share of poor texts (information gained per poor text kept)."""
    chosen, alive = (), np.ones(len(poor), bool)
    while len(chosen) < most and poor[alive].any() and not poor[alive].all():
        now, best = np.log2(poor[alive].mean()), (1e-9, None)
        for feature, values in table.items():
            order = np.argsort(values[alive], kind="stable")
            ordered, hits = values[alive][order], np.cumsum(poor[alive][order])
            cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
            if not len(cuts):
                continue
            below, n = hits[cuts], cuts + 1
            for above, p, size in ((False, below, n), (True, hits[-1] - below, len(ordered) - n)):
                gain = p * (np.log2(np.maximum(p, 1e-9) / size) - now)
                if gain.max() > best[0]:
                    cut = cuts[gain.argmax()]
                    best = gain.max(), (feature, above, float((ordered[cut] + ordered[cut + 1]) / 2))
        if best[1] is None:
            break
        chosen += (best[1],)
        alive &= Rule(chosen[-1:]).covers(table)
    return Rule(chosen) if chosen else None


def learn_rules(table: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.9, min_cover: int = 5,
                most_rules: int = 8, most_conditions: int = 4) -> list[Rule]:
    """An ordered list of rules for poor texts, each right for ``min_precision`` of the texts that prune it."""
    rules, left = [], np.ones(len(poor), bool)
    third = np.arange(len(poor)) % 3 == 2
    while len(rules) < most_rules:
        grow, prune = left & ~third, left & third
        rule = _grow({f: v[grow] for f, v in table.items()}, poor[grow], most_conditions)
        if rule is None:
            break
        held = {f: v[prune] for f, v in table.items()}

        def worth(r: Rule) -> tuple[float, int]:
            covered = r.covers(held)
            good, bad = int((covered & ~poor[prune]).sum()), int((covered & poor[prune]).sum())
            return (bad - good) / max(1, bad + good), bad

        rule = max((Rule(rule.conditions[:n]) for n in range(len(rule.conditions), 0, -1)), key=worth)
        covered = rule.covers(table) & left
        value, bad = worth(rule)
        if bad < min_cover or (value + 1) / 2 < min_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def passes(rules: list[Rule]) -> Column:
    """The decision list as an ordered conditional: false at the first rule that holds, else true."""
    if not rules:
        return F.lit(True)
    return F.expr("CASE " + " ".join(f"WHEN {r.sql()} THEN false" for r in rules) + " ELSE true END")


def train(statistics: DataFrame, labels: DataFrame, most_rows: int = 20_000, **options) -> list[Rule]:
    """Learn from ``statistics`` joined to ``labels(doc_id, quality)``, where quality 0 is poor and 1 is good.

    About ``most_rows`` labelled texts at most, picked by a hash of their id,
    reach the driver, as a few numbers each.  Texts that fail the fixed limits
    anyway teach nothing and are left out, as are null ids and labels.  Repeated
    rows count each time.  Without labelled texts there are no rules.
    """
    statistics = statistics.where(f"NOT ({BASE_FAILED})")
    labelled = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, most_rows / max(1, labelled.count()))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    features = [F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    sample = statistics.join(picked, "doc_id").select("doc_id", "quality", *features).toPandas()
    sample = sample.sort_values(["doc_id", "quality", *FEATURES])
    return learn_rules({f: sample[f].to_numpy(np.float64) for f in FEATURES}, sample["quality"].to_numpy() == 0, **options)


def judge_quality(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with ``base_failed`` and ``kept``: neither too short nor repetitive, and covered by no rule.

    All rows stay, repeated ones and those without an id included; a null text is too short.
    """
    failed = F.expr(BASE_FAILED)
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(rules))
