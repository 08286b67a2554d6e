"""Exact search for the largest inner products among sparse vectors, with a ball tree."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 32


def _entries_of(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the entries of some rows, and the place in ``rows`` that each belongs to."""
    n = starts[rows + 1] - starts[rows]
    owner = np.repeat(np.arange(len(rows)), n)
    return np.repeat(starts[rows] - (np.cumsum(n) - n), n) + np.arange(len(owner)), owner


@dataclass
class SparseQueries:
    """Queries as sets of dimensions: entry ``i`` says that query ``query[i]`` (ascending) holds ``term[i]``.

    A query's score for a row is the sum of ``weights * values`` over its terms, in integers.
    """

    query: np.ndarray
    term: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.size = int(self.query[-1]) + 1 if len(self.query) else 0
        self.ends = np.searchsorted(self.query, np.arange(self.size + 1))


class Best:
    """The ``k`` best rows of each query so far, by descending score and then ascending id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(queries)]

    def least(self, query: int) -> int:
        """The score that a row needs to matter."""
        heap = self.heaps[query]
        return heap[0][0] if len(heap) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        heap = self.heaps[query]
        for score, row in zip(scores.tolist(), ids.tolist(), strict=True):
            if len(heap) < self.k:
                heapq.heappush(heap, (score, -row))
            else:
                heapq.heappushpop(heap, (score, -row))


class BallTree:
    """A tree of balls over sparse rows with integer ``values`` of at least 0.

    Both sides of the product are scaled by the root of the dimension's weight, which
    leaves products as they are and keeps frequent dimensions from filling the balls.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, queries: SparseQueries) -> None:
        self._queries = queries
        self._root = np.sqrt(queries.weights.astype(float))
        scaled = values * self._root[terms]
        norms = np.add.reduceat(scaled * scaled, starts[:-1])
        order = np.arange(len(ids))
        self._nodes: list[tuple[int, int]] = []
        self._children: list[list[int]] = []
        bounds = []
        waiting = [(0, len(ids), -1)]
        while waiting:
            low, high, parent = waiting.pop()
            rows = order[low:high]
            entries, owner = _entries_of(starts, rows)
            at, size = terms[entries], scaled[entries]

            def distances(point: np.ndarray, rows=rows, owner=owner, at=at, size=size) -> np.ndarray:
                return norms[rows] - 2 * np.bincount(owner, size * point[at], minlength=len(rows)) + point @ point

            centre = np.bincount(at, size, minlength=len(self._root)) / len(rows)
            away = distances(centre)
            # What rounding may have taken from a squared distance is added to it.
            radius = np.sqrt(max(away.max(), 0) + 1e-12 * norms[rows].max())
            bounds.append(self._bounds(centre, radius))
            node = len(self._nodes)
            self._nodes.append((low, high))
            self._children.append([])
            if parent >= 0:
                self._children[parent].append(node)
            if len(rows) > LEAF_ROWS:
                first = self._point(starts, terms, scaled, rows[away.argmax()])
                from_first = distances(first)
                second = self._point(starts, terms, scaled, rows[from_first.argmax()])
                half = len(rows) // 2
                order[low:high] = rows[np.argpartition(from_first - distances(second), half)]
                waiting += [(low, low + half, node), (low + half, high, node)]
        self._limits = np.array(bounds)
        entries, _ = _entries_of(starts, order)
        self._ids, self._terms, self._values = ids[order], terms[entries], values[entries]
        self._starts = np.append(0, np.cumsum(np.diff(starts)[order]))

    def _point(self, starts: np.ndarray, terms: np.ndarray, scaled: np.ndarray, row: int) -> np.ndarray:
        point = np.zeros(len(self._root))
        point[terms[starts[row] : starts[row + 1]]] = scaled[starts[row] : starts[row + 1]]
        return point

    def _bounds(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """At least the best score of each query in a ball; dimensions that no row has do not count."""
        q, here = self._queries, centre[self._queries.term]
        product = np.bincount(q.query, self._root[q.term] * here, minlength=q.size)
        length = np.sqrt(np.bincount(q.query, q.weights[q.term] * (here > 0), minlength=q.size))
        return np.ceil((product + length * radius) * (1 + 1e-9)) + 1

    def search(self, best: Best) -> None:
        """Add the rows of this tree to the best of each query, taking the most promising balls first."""
        q = self._queries
        weights = np.zeros(len(self._root), np.int64)
        for query in range(q.size):
            limits = self._limits[:, query]
            least = best.least(query)
            if limits[0] < least:
                continue
            own = q.term[q.ends[query] : q.ends[query + 1]]
            weights[own] = q.weights[own]
            open_balls = [(-limits[0], 0)]
            while open_balls and -open_balls[0][0] >= least:
                node = heapq.heappop(open_balls)[1]
                for child in self._children[node]:
                    if limits[child] >= least:
                        heapq.heappush(open_balls, (-limits[child], child))
                if self._children[node]:
                    continue
                low, high = self._nodes[node]
                a, b = self._starts[low], self._starts[high]
                scores = np.add.reduceat(weights[self._terms[a:b]] * self._values[a:b], self._starts[low:high] - a)
                good = np.flatnonzero(scores >= least)
                if len(good):
                    best.add(query, scores[good], self._ids[low:high][good])
                    least = best.least(query)
            weights[own] = 0
