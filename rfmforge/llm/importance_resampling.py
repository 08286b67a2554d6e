"""Draw the documents of a corpus that are most like a target text collection.

Both collections are described by how often hashed one- and two-word features
occur.  A document's weight is the mean log ratio of target to corpus frequency over
its features, and random noise of a fixed seed turns the highest sums into a draw
without replacement in proportion to the weights.

Corpora repeat many lines.  So texts are cut into lines, the features within each
different line are counted once and multiplied by how often the line occurs, and
pairs of words across line ends are counted separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.storage import stored
from rfmforge.llm.text_arrays import slices
from rfmforge.llm.word_features import word_features
from rfmforge.operators.ranking import global_positions

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7


def _bucket_sums(texts: DataFrame, across_lines: bool) -> DataFrame:
    """Features per bucket of all rows (``text``, ``times``), each counted ``times`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            times = batch.column(1).to_numpy()
            for part in slices(batch.column(0)):
                features = word_features(part, BUCKETS, across_lines)
                weights = times[part.first_row + features.text]
                total += np.bincount(features.buckets, weights, minlength=BUCKETS).astype(np.int64)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return texts.select("text", "times").mapInArrow(count, "bucket long, n long")


def feature_counts(texts: DataFrame) -> DataFrame:
    """How many features of a ``text`` column fall in each bucket: ``bucket``, ``n``."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    across = texts.select("text", F.lit(1).cast("long").alias("times"))
    counted = _bucket_sums(lines, across_lines=False).unionByName(_bucket_sums(across, across_lines=True))
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """Per bucket, 1000 times the smoothed log ratio of target to corpus frequency, rounded down."""

    def counts(texts: DataFrame) -> np.ndarray:
        found = feature_counts(texts).toArrow()
        out = np.zeros(BUCKETS)
        out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
        return out

    s, t = counts(corpus), counts(target)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each row's ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                features = word_features(part, BUCKETS)
                n = np.bincount(features.text, minlength=len(part))
                total = np.bincount(features.text, gains[features.buckets], minlength=len(part)).astype(np.int64)
                columns = [(n + 1) // 2, n, total // np.maximum(n, 1)]
                ids = batch.column(0).slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draw a quarter of the documents by their likeness to the target texts.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``
    for every document; ``rank`` counts from 1 in descending order of the score and is
    null for documents not drawn.  Only documents of ``LEAST_WORDS`` words or more can
    be drawn, and ties go to the smaller id.  Null and empty texts have no features and
    weight 0.  Repeated rows are separate documents.  An empty target weighs buckets by
    rarity in the corpus; an empty corpus gives no rows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(texts, target.select(F.col(target_col).alias("text")))
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(document_weights(texts, gains).withColumn("score", score), "resampling-scores")
    can_be_drawn = F.col("n_words") >= LEAST_WORDS
    n_drawn = DRAWN_PERCENT * scored.where(can_be_drawn).count() // 100
    order = [F.desc(can_be_drawn), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    placed = global_positions(scored, order, "position")
    return placed.withColumn("rank", F.when(F.col("position") <= n_drawn, F.col("position"))).drop("position")
