"""Ranked search of all documents by the words they share with each query text.

A shared term scores its weight, which falls with the number of documents that hold
it, times a share that grows with its occurrences and falls with the text's length.
So a score is an inner product of sparse vectors.  Each task puts its documents in
ball trees and searches them for all queries; what it found so far lets it skip most
of the later balls.  All scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.llm.ball_tree import BallTree, Best, SparseQueries
from rfmforge.llm.storage import stored
from rfmforge.llm.text_arrays import IS_MARK, TextSlice, slices, span_hashes, words_of

RESULTS = 50
# Queries are searched in blocks of about so many terms, which is what a task holds of them.
BLOCK_TERMS = 200_000
# Vector entries of one tree.
TREE_ENTRIES = 1 << 20


def _terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a slice in order, and the text that holds each."""
    words = words_of(part, IS_MARK)
    return span_hashes(part.data, words.starts, words.ends, fold_case=True), words.text


def _query_terms(queries: DataFrame) -> DataFrame:
    """The different terms of each item: ``item_id``, ``term``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                terms, text = _terms(part)
                items = batch.column(0).take(pa.array(part.first_row + text))
                yield pa.RecordBatch.from_arrays([items, pa.array(terms.view(np.int64))], ["item_id", "term"])

    return queries.mapInArrow(cut, "item_id long, term long").distinct()


def _counts(part: TextSlice, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and how often it holds each term of the vocabulary."""
    terms, text = _terms(part)
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[place] == terms
    pairs, times = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
    return np.bincount(text, minlength=len(part)), pairs // len(vocabulary), pairs % len(vocabulary), times


def _corpus_figures(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of documents with terms, number of all their terms, and documents per term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        figures = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for part in slices(batch.column(1)):
                lengths, _, term, _ = _counts(part, vocabulary)
                figures[:-2] += np.bincount(term, minlength=len(vocabulary))
                figures[-2:] += np.count_nonzero(lengths), lengths.sum()
        held = np.flatnonzero(figures)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(figures[held])], ["place", "n"])

    found = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    figures = np.zeros(len(vocabulary) + 2, np.int64)
    figures[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return int(figures[-2]), int(figures[-1]), figures[:-2]


def _search_block(texts: DataFrame, block: pa.Table) -> DataFrame:
    """The best documents of each task for a block of ``item_id`` and ``term``."""
    block = block.sort_by("item_id").combine_chunks()
    items = block.column("item_id").unique()
    vocabulary, term = np.unique(block.column("term").to_numpy().view(np.uint64), return_inverse=True)
    n_documents, n_terms, holding = _corpus_figures(texts, vocabulary)
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)
    place = {item: i for i, item in enumerate(items.to_pylist())}
    numbers = np.array([place[item] for item in block.column("item_id").to_pylist()], np.int64)
    by_item = np.argsort(numbers, kind="stable")
    queries = SparseQueries(numbers[by_item], term[by_item], weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.size, RESULTS)
        held: list[tuple[np.ndarray, ...]] = []

        def look_up() -> None:
            ids, sizes, terms, values = (np.concatenate(c) for c in zip(*held, strict=True))
            BallTree(ids, np.append(0, np.cumsum(sizes)), terms, values, queries).search(best)
            held.clear()

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                lengths, text, terms, times = _counts(part, vocabulary)
                if not len(text):
                    continue
                # Python's integers, since the product may pass 64 bits.
                spread = np.array([50 + 50 * n * n_documents // n_terms for n in lengths.tolist()], np.int64)
                values = 1_000_000_000 * times // (1000 * times + 20 * spread[text])
                rows, sizes = np.unique(text, return_counts=True)
                held.append((ids[part.first_row + rows], sizes, terms, values))
                if sum(len(h[2]) for h in held) >= TREE_ENTRIES:
                    look_up()
        if held:
            look_up()
        found = [(i, -row, score) for i, heap in enumerate(best.heaps) for score, row in heap]
        item, row, score = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([items.take(pa.array(item)), pa.array(row), pa.array(score)], ["item_id", "doc_id", "score"])

    return texts.where("doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long")


def _best(found: DataFrame, *group) -> DataFrame:
    order = Window.partitionBy("item_id", *group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RESULTS)


def search(documents: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``RESULTS`` best documents of each query text: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in
    lower case.  Only scores above 0 count, and equal scores rank by ascending
    ``doc_id``.  Queries of one id are one item.  Null and empty texts have no terms:
    such documents are not found, and such queries find nothing.  Documents without an
    id count in the statistics but are not returned; repeated rows are returned each.
    Without documents or queries the result is empty.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    terms = stored(_query_terms(queries.select(F.col(item_col).cast("long").alias("item_id"), F.col(query_col).alias("text"))), "query-terms")
    blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    number = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    tables = [t for t in (terms.where(number == i).toArrow() for i in range(blocks)) if t.num_rows]
    if not tables:
        return texts.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = reduce(DataFrame.unionByName, [_search_block(texts, t) for t in tables])
    # Two steps, so that no task gets what all others found for an item.
    return _best(_best(found, F.pmod("doc_id", F.lit(64))).drop("rank")).select("item_id", "rank", "doc_id", "score")
