"""The operators applied to a folder of corpus tables.

Each job takes the session and the folder, reads whole tables and returns a
DataFrame with one row per document (or per query and rank, or conversation).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrace.llm import language, mixing, packing, repeats, rules, secrets, simhash, tokens, topk, vector_codes
from firmtrace.sources.tables import read_table
from firmtrace.storage import materialize, scratch_dir


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by the byte-level BPE in ``$TOKENIZER_DIR``, flagged beyond 1,024."""
    return tokens.token_counts(read_table(spark, tables_dir, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one holds their 13-word windows, and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by their id, that language models never learn from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and score of every document, learned from the labels of those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    own = docs.select("doc_id", "text", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"))
    return language.predict_languages(own, model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of weights 5, 2, 1 over one and a half corpora takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words, near duplicates apart."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, simhash.near_duplicates(docs).select("doc_id", F.col("component_id").alias("cluster")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and spans of the secrets in every document, scanned into a ledger of this run."""
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents"), scratch_dir(spark, "ledger"))
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products for every twentieth vector against all others."""
    return topk.top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept, by rules learned from the quality labels."""
    statistics = materialize(rules.text_statistics(read_table(spark, tables_dir, "documents")), "statistics")
    learned = rules.train(statistics, read_table(spark, tables_dir, "labels"))
    return rules.judge_quality(statistics, learned)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for every vector, its error and that of its label, and a digest of the codebooks."""
    found = vector_codes.encode_vectors(read_table(spark, tables_dir, "embeddings"))
    codes = materialize(found.codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, codes["label"].eqNullSafe(by_label["of"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
