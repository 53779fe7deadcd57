"""From raw documents to packed training sequences.

Five stages, each over everything its predecessor kept: drop texts without a
known language, keep one document of each group of near duplicates, mask
secrets, mix the sources, and pack what is left.  Every stage is written as
Parquet to shared storage and read back by the next.
"""

from pyspark.sql import DataFrame, SparkSession

from firmtrace.llm import jobs, language, mixing, packing, secrets, simhash
from firmtrace.sources.tables import read_table
from firmtrace.storage import materialize, scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language learned from the labels of the corpus; the held-out quarter isn't learned from."""
    labelled = read_table(spark, sf_dir, "documents")
    return language.keep_known_languages(docs, language.train(labelled.where(~jobs.held_out(labelled["doc_id"]))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secrets.redact_secrets(docs, scratch_dir(spark, "ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.apply_mix(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's words in sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
