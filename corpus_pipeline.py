"""From raw documents to token ids, in five stages.

Each stage takes all documents that the stage before kept.  ``run`` writes what a
stage returns to the folder that all executors share, so a later failure never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.llm import byte_bpe, jaccard_join, quality_rules, secret_scan, source_mixing
from rfmforge.llm.jobs import MIXTURE, byte_bpe_tokenizer
from rfmforge.llm.storage import stored
from rfmforge.sources.tables import read_table


def drop_rejected(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the current quality policy rejects; null and empty texts are among them."""
    ledger = quality_rules.rule_ledger(docs.select("doc_id", "text", F.struct("*").alias("document")), carry=["document"])
    return ledger.where(quality_rules.passes()).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar texts.

    Documents are told apart by id and text, so different texts with one id are
    judged separately, and rows that repeat both become one.
    """
    key = F.xxhash64("doc_id", "text")
    groups = jaccard_join.similarity_components(docs.select(key.alias("key"), "text"), id_col="key")
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct("*").alias("document")).join(chosen, "key")
    return rows.dropDuplicates(["key"]).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return secret_scan.redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Select and repeat documents until domains, languages and sources have their target weights."""
    return source_mixing.repeated_documents(source_mixing.mix_sources(docs, MIXTURE))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every document: ``doc_id``, ``ids`` (packed) and ``n_tokens``."""
    return byte_bpe.encode_documents(docs, byte_bpe_tokenizer())


STAGES = [
    ("quality rules", drop_rejected),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents stored under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
