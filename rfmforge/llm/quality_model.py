"""A factorization machine that scores the quality of texts.

Inputs are hashed words and statistics of a text's structure.  Each input has a
weight and a short vector, and the product of two inputs' vectors weighs their
interaction.  All interactions together cost linear time, because their sum is
half the difference between the square of the vectors' sum and the sum of their
squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.text_arrays import TextSlice, slices, span_hashes, words_of

WORD_INPUTS = 1 << 15
RANK = 6
MAX_TRAINING_ROWS = 20_000

_CLASS_OF_BYTE = np.full(256, 5)
_CLASS_OF_BYTE[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
_CLASS_OF_BYTE[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASS_OF_BYTE[[ord(c) for c in "0123456789"]] = 2
_CLASS_OF_BYTE[[ord(c) for c in "#*$%&|<>{}[]\\^~=+_@"]] = 3
_CLASS_OF_BYTE[[ord(c) for c in "!?"]] = 4
_CLASS_OF_BYTE[[ord(c) for c in " \t\n\r\v\f.,;:'\"()-/"]] = 6
STEPS = 12
STATISTICS = 11


@dataclass
class Inputs:
    """Sparse inputs of some texts: the text, number and value of each input."""

    text: np.ndarray
    index: np.ndarray
    value: np.ndarray
    texts: int


def _steps(share: np.ndarray) -> np.ndarray:
    """Place shares in ``STEPS`` steps that are finest near 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * STEPS, STEPS - 1).astype(np.int64)


def inputs_of(part: TextSlice) -> Inputs:
    """Word and structure inputs of a slice of texts; an empty text has structure inputs only."""
    n = len(part)
    words = words_of(part)
    hashes = span_hashes(part.data, words.starts, words.ends, fold_case=True)
    pairs, counts = np.unique(words.text * np.int64(1 << 40) + (hashes % np.uint64(WORD_INPUTS)).astype(np.int64), return_counts=True)
    distinct, totals = np.unique(words.text * np.int64(1 << 44) + (hashes >> np.uint64(20)).astype(np.int64) % (1 << 44), return_counts=True)
    text, index = pairs >> 40, pairs & (1 << 40) - 1
    value = np.log1p(counts)
    norm = np.sqrt(np.bincount(text, value * value, n))
    value = value / np.maximum(norm, 1e-9)[text]

    lengths = np.maximum(np.diff(part.offsets), 1)
    owner = np.repeat(np.arange(n), np.diff(part.offsets))
    classes = np.bincount(owner * 7 + _CLASS_OF_BYTE[part.data], minlength=7 * n).reshape(n, 7)
    n_words = np.bincount(words.text, minlength=n)
    some = np.maximum(n_words, 1)
    lines = np.bincount(owner[part.data == 10], minlength=n)
    word_bytes = np.bincount(words.text, words.ends - words.starts, n)
    repeated = 1 - np.bincount(distinct >> 44, minlength=n)[:n] / some
    commonest = np.zeros(n)
    np.maximum.at(commonest, distinct >> 44, totals)
    shares = [classes[:, c] / lengths for c in range(6)]
    shares += [repeated, lines / some, word_bytes / some / 30, np.log1p(n_words) / 12, commonest / some]
    structure = np.stack([i * STEPS + _steps(s) for i, s in enumerate(shares)], 1) + WORD_INPUTS
    return Inputs(
        np.concatenate([text, np.repeat(np.arange(n), STATISTICS)]),
        np.concatenate([index, structure.ravel()]),
        np.concatenate([value, np.full(n * STATISTICS, STATISTICS**-0.5)]).astype(np.float32),
        n,
    )


@dataclass
class QualityModel:
    """Bias, weights and interaction vectors."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, x: Inputs) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sum of its weighted vectors."""
        weighted = self.vectors[x.index] * x.value[:, None]
        sums = np.stack([np.bincount(x.text, weighted[:, f], x.texts) for f in range(self.vectors.shape[1])], 1)
        squares = np.bincount(x.text, (weighted * weighted).sum(1), x.texts)
        linear = np.bincount(x.text, self.weights[x.index] * x.value, x.texts)
        return self.bias + linear + ((sums * sums).sum(1) - squares) / 2, sums

    def scores(self, x: Inputs) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x)[0], -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 12, batch_bytes: int = 1 << 19, rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Fit by stochastic gradient steps with per-weight rates on the log loss."""
    rng = np.random.default_rng(7)
    size = WORD_INPUTS + STATISTICS * STEPS
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.05, (size, RANK)))
    batches = [(inputs_of(part), labels[part.first_row : part.first_row + len(part)]) for part in slices(texts, batch_bytes)]
    seen_w, seen_v = np.full(size, 1e-8), np.full((size, RANK), 1e-8)
    for _ in range(epochs):
        for i in rng.permutation(len(batches)):
            x, y = batches[i]
            margin, sums = model.margins(x)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
            by_input = error[x.text] * x.value
            used, place = np.unique(x.index, return_inverse=True)
            grad_w = np.bincount(place, by_input) + decay * model.weights[used]
            own = model.vectors[x.index] * x.value[:, None]
            grad_v = np.stack([np.bincount(place, by_input * (sums[x.text, f] - own[:, f])) for f in range(RANK)], 1) + decay * model.vectors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            model.weights[used] -= rate * 10 * grad_w / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * grad_v / np.sqrt(seen_v[used])
    return QualityModel(model.bias, model.weights.astype(np.float32), model.vectors.astype(np.float32))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on labelled texts (``doc_id``, ``quality``), at most ``max_rows`` of them.

    Beyond that many, the rows with the lowest hash of their id are used.  Rows
    with a null id, text or label teach nothing.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    rows = documents.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", "quality").toArrow()
    rows = rows.combine_chunks()
    texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return fit(texts, rows.column("quality").to_numpy())


def score_documents(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` from 0 to 1.

    A null text is scored as an empty one.  Rows with equal or null ids stay
    separate rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(inputs_of(part)) for part in slices(batch.column(1))]
            values = pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "score"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")
