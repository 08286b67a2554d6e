"""Corpus jobs of ``(spark, root)`` over the tables stored under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.llm import byte_bpe, importance_resampling, jaccard_join, lexical_search, nearest_vectors, personal_data
from rfmforge.llm import quality_model, quality_rules, secret_scan, source_mixing, token_shards
from rfmforge.llm.repeated_passages import remove_repeated_passages
from rfmforge.llm.repeated_text import remove_repeats
from rfmforge.llm.storage import new_path
from rfmforge.sources.tables import read_table


# Relative weights of the training mixture; values that are not listed weigh 1.
MIXTURE = {"mix_domain": {"long": 3.0, "short": 1.0}, "mix_lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def byte_bpe_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer whose rank file lies in ``folder``, or else in ``TOKENIZER_DIR``."""
    return byte_bpe.tokenizer_from_ranks(byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", folder)))


def byte_bpe_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded bytes."""
    tokenizer = byte_bpe_tokenizer(tokenizer_dir)
    encoded = byte_bpe.encode_documents(read_table(spark, root, "documents"), tokenizer)
    decoded = byte_bpe.decode_documents(encoded, tokenizer)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_shard_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store all documents as token shards and list where each document lies in them."""
    tokenizer = _tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    path = new_path(spark, "token-shards")
    token_shards.write_shards(read_table(spark, root, "documents"), path, tokenizer, end_id=1)
    return token_shards.read_documents(spark, path)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the secrets of every document."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    known = F.filter("secrets", lambda s: s["kind"].isin(secret_scan.KINDS[: secret_scan.BASE_KINDS]))
    counts = [_count_kind("secrets", kind) for kind in secret_scan.KINDS]
    digest = F.sha2(secret_scan.span_list(known), 256).alias("base_sha256")
    return found.select("doc_id", *counts[:3], digest, secret_scan.span_list(F.col("secrets")).alias("spans"), counts[3])


def quality_scores(spark: SparkSession, root: str, held_out_share: int = 5, threshold: float = 0.3) -> DataFrame:
    """Learn quality from the labelled documents that are not held out, then score every document."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % held_out_share == 0
    model = quality_model.train(documents, read_table(spark, root, "labels").where(~held_out))
    scored = quality_model.score_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document against all quality rules and apply the current policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, root, "documents"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(*counts, (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes().alias("kept"), "failed")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 100, k: int = 10) -> DataFrame:
    """The nearest vectors of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the training mixture and how often each is used."""
    mixture = source_mixing.mix_sources(read_table(spark, root, "documents"), MIXTURE)
    document = ["document.doc_id", F.col("mix_domain").alias("domain"), "document.lang", "document.source"]
    return mixture.select(*document, F.col("mix_tokens").alias("n_tokens"), F.col("mix_copies").alias("copies"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the personal data of every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    context = personal_data.KINDS.index("context")
    counts = [F.size(F.filter("found", _is_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    base = F.filter("found", lambda s: s["kind"] != context)
    digest = F.sha2(personal_data.span_list(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts[:4], digest, personal_data.span_list(F.col("found")).alias("spans"), counts[4])


def _is_kind(number: int):
    return lambda s: s["kind"] == number


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to."""
    return jaccard_join.similarity_components(read_table(spark, root, "documents"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long strings that occur elsewhere too."""
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a quarter of them."""
    drawn = importance_resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share most with each benchmark text, to find what may have leaked into the corpus."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the word passages that occur elsewhere too."""
    cleaned = remove_repeated_passages(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
