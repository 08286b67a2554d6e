"""Approximate nearest neighbours by collision counting.

Every vector is projected on a set of random lines.  Around a query, a window
on each line widens step by step (virtual rehashing), and a vector that falls
into enough windows is measured exactly.  Vectors and queries meet in bounded
blocks, so no task holds more than one block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
# Share of the lines on which a vector must fall into the window to be measured.
COLLISIONS = 0.65
GROWTH = 1.4
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
# The search ends when the window reaches this many times the distance of the k-th
# neighbour; a vector as near as that one is then in three of four windows on average.
REACH = 1.2


def _nearest(index: np.ndarray, ids: np.ndarray, query: np.ndarray, own: np.ndarray, k: int, lines: np.ndarray) -> list[tuple]:
    """Up to k neighbours of each query among the block's vectors."""
    projected = index @ lines
    order = np.argsort(projected, axis=0, kind="stable")
    arrays = np.take_along_axis(projected, order, 0)
    centres = query @ lines
    first_width = max(float(projected.std(0).mean()) / 8, 1e-12)
    needed, n, found = int(np.ceil(COLLISIONS * lines.shape[1])), len(index), []
    for q, centre in enumerate(centres):
        counts = np.zeros(n, np.int16)
        low = high = np.array([np.searchsorted(arrays[:, j], c) for j, c in enumerate(centre)])
        width, distances = first_width, np.full(n, np.inf)
        while True:
            new_low = np.array([np.searchsorted(arrays[:, j], c - width, "left") for j, c in enumerate(centre)])
            new_high = np.array([np.searchsorted(arrays[:, j], c + width, "right") for j, c in enumerate(centre)])
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            entered = [order[a:b, j] for j in range(len(centre)) for a, b in ((new_low[j], low[j]), (high[j], new_high[j])) if b > a]
            if entered:
                counts += np.bincount(np.concatenate(entered), minlength=n).astype(np.int16)
            low, high = new_low, new_high
            fresh = np.flatnonzero((counts >= needed) & np.isinf(distances))
            distances[fresh] = np.sqrt(((index[fresh] - query[q]) ** 2).sum(1))
            distances[ids == own[q]] = np.nan
            near = np.flatnonzero(np.isfinite(distances))
            everything = bool((low == 0).all() and (high == n).all())
            if everything or len(near) >= k and np.partition(distances[near], k - 1)[k - 1] * REACH <= width:
                break
            width *= GROWTH
        best = near[np.lexsort((ids[near], distances[near]))][:k]
        found += [(own[q], ids[i], distances[i]) for i in best]
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 11) -> DataFrame:
    """The k nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance between the original vectors in double
    precision, and ties go to the smaller id.  A vector is never its own
    neighbour.  Vectors that are null, all zero, or hold null or non-finite
    components take no part, nor do rows with a null id; repeated rows count
    once.  Vectors of different lengths are never compared.
    """

    def usable(df: DataFrame) -> DataFrame:
        values = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return values.where(F.col("id").isNotNull() & sound).distinct()

    n_vectors, n_queries = vectors.count(), queries.count()
    vector_blocks, query_blocks = -(-n_vectors // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select("id", "v", F.size("v").alias("length"), block.alias(own), every.alias(other))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(index) and len(asked):
            x, q = np.stack(index["v"].to_list()), np.stack(asked["v"].to_list())
            lines = np.random.default_rng(seed).normal(size=(x.shape[1], LINES))
            rows = _nearest(x, index["id"].to_numpy(), q, asked["id"].to_numpy(), k, lines)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["length", "vector_block", "query_block"]
    index = dealt(usable(vectors), "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys)
    asked = dealt(usable(queries), "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
    found = index.cogroup(asked).applyInPandas(search, "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
