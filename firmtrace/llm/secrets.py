"""Secret scanning with a ledger of what has been scanned.

Every version of every text is addressed by the SHA-256 of its content.  A
ledger on shared storage records, per rule version, each content seen and what
was found in it.  A scan reads only contents that the ledger lacks for the
current rules, one copy of each, and joins the findings back to all rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtrace.llm.batches import pieces

# A key reaches to its END line, or without one over the header fields and base64 that follow.  Lines may be
# joined by spaces, quoted, or broken by a written-out \n.
_GAP = r"""(?:\s|\\[nrt]|["'>,]|\+(?=\s))"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}+[A-Z][A-Za-z-]+:\x20[\w,-]+)*(?:{_GAP}+[A-Za-z0-9+/]{{16,}}={{0,2}})*"
    r"""(?:(?:\s|\\[nr])+[A-Za-z0-9+/]+={1,2}|(?:[\r\n]|\\[nr])+[\t\x20]*[A-Za-z0-9+/]+(?![^\s\\"']|[\t\x20]+\S))?)"""
)

# Kind, pattern, flags, and the least length that counts: of a group, or of the whole match (group 0).
# Matches are taken from the left without overlap; those too short are dropped afterwards.
RULES = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     re.IGNORECASE | re.ASCII, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 0, 18),
    ("hex", r"[0-9a-f]+", 0, 0, 16),
    ("private_key", PRIVATE_KEY, 0, 0, 1),
    ("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0, 30),
)

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, findings {FINDINGS}, rule_version string"


def rule_version(rules=RULES) -> str:
    """Changes whenever a rule does, so that changed rules scan everything again."""
    return "v" + hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules=RULES) -> list[dict]:
    """Spans in code points, by start and then in the order of the rules."""
    found = []
    for order, (kind, pattern, flags, group, least) in enumerate(rules):
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        if kind == "hex":  # greedy runs: asking for the length at once finds the same ones sooner
            pattern = f"[0-9a-f]{{{least},}}"
        for m in re.finditer(pattern, text, flags):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, {"kind": kind, "start": m.start(), "end": m.end()}))
    return [span for *_, span in sorted(found, key=lambda x: x[:2])]


def blob_address(text: Column) -> Column:
    """SHA-256 of the content; null is the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark, ledger: str, version: str) -> DataFrame:
    """``(blob, findings)`` recorded for one rule version; empty where nothing has been recorded yet."""
    try:
        known = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], LEDGER)
    return known.where(F.col("rule_version") == version).select("blob", "findings")


def update_ledger(docs: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """Scan what the ledger lacks of ``docs(text)``, record it, and return ``(blob, findings)`` of these rules.

    Contents are recorded by one committed write: a scan that breaks off
    records nothing, and the next one takes it up again.  Let one scan at a
    time write to a ledger.
    """
    version = rule_version(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in pieces(batches):
            found = [find_secrets(t, rules) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, kind)], ["blob", "findings"])

    known = read_ledger(docs.sparkSession, ledger, version)
    unseen = (docs.select(blob_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
              .join(known.select("blob"), "blob", "left_anti").dropDuplicates(["blob"]))
    (unseen.mapInArrow(scan, f"blob string, findings {FINDINGS}").withColumn("rule_version", F.lit(version))
     .write.mode("append").partitionBy("rule_version").parquet(ledger))
    return read_ledger(docs.sparkSession, ledger, version)


def scan_secrets(docs: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """``doc_id, blob, findings`` for each row of ``docs(doc_id, text)``, scanning only unseen contents.

    ``findings`` lists kind, start and end (exclusive, in code points), by
    start.  A null text is the empty text and has none.  Null ids and repeated
    rows are kept, an empty table gives no rows, other columns are ignored.
    """
    found = update_ledger(docs, ledger, rules).where(F.size("findings") > 0)
    return (docs.select("doc_id", blob_address(F.col("text")).alias("blob")).join(found, "blob", "left")
            .select("doc_id", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")))


def redact_secrets(docs: DataFrame, ledger: str, mask: str = "[secret]", rules=RULES) -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; spans that overlap or touch become one.

    All rows and columns stay, repeated rows and null ids included.  Texts without
    findings are unchanged, a null text stays null, and an empty table gives no rows.
    """
    found = (update_ledger(docs, ledger, rules).where(F.size("findings") > 0)
             .select(F.col("blob").alias("__blob"), F.col("findings").alias("__findings")))

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("__findings").to_pylist()):
                if spans:
                    kept, at = [], 0
                    for span in spans:
                        if span["start"] > at or not kept:
                            kept.append(texts[i][at:span["start"]])
                        at = max(at, span["end"])
                    texts[i] = mask.join([*kept, texts[i][at:]])
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)

    joined = docs.join(found, blob_address(docs["text"]) == found["__blob"], "left").drop("__blob")
    return joined.mapInArrow(redact, docs.schema)
