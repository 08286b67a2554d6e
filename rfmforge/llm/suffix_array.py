"""Suffix arrays by induced sorting, with whole buckets moved at a time."""

from __future__ import annotations

import numpy as np

from rfmforge.llm.text_arrays import span_hashes


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later (type S)."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    follows = np.searchsorted(change, np.arange(n))
    inner = follows < len(change)
    out = np.zeros(n, bool)
    at = change[follows[inner]]
    out[inner] = text[at] < text[at + 1]
    return out


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from sorted leftmost-smaller ones (``seeds``).

    Each bucket passes the order of its suffixes on to those one byte earlier: the
    larger ones from the first bucket up, then the smaller ones from the last down.
    """
    size = len(text)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    out = np.full(size, -1, np.int64)
    chars = text[seeds]
    seed_counts = np.bincount(chars, minlength=256)
    seed_ends = np.cumsum(seed_counts)
    by_char = seeds[np.argsort(chars, kind="stable")]

    def pass_on(order: np.ndarray, heads: np.ndarray, wanted: bool, step: int, char: int) -> np.ndarray:
        """Place the predecessors of ``order``; return those of the same bucket."""
        before = order[order > 0] - 1
        before = before[small[before] == wanted]
        keys = text[before]
        place = np.argsort(keys, kind="stable")
        before, keys = before[place], keys[place]
        rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
        out[heads[keys] + step * rank] = before
        heads += step * np.bincount(keys, minlength=256)
        return before[keys == char]

    heads = starts.copy()
    # The last suffix is larger than the empty one after it, so it leads its bucket.
    out[heads[text[-1]]] = size - 1
    heads[text[-1]] += 1
    for char in np.flatnonzero(counts):
        order = out[starts[char] : heads[char]].copy()
        while len(order):
            order = pass_on(order, heads, False, 1, char)
        pass_on(by_char[seed_ends[char] - seed_counts[char] : seed_ends[char]], heads, False, 1, char)
    larger_ends = heads.copy()
    heads = ends - 1
    for char in np.flatnonzero(counts)[::-1]:
        order = out[heads[char] + 1 : ends[char]][::-1].copy()
        while len(order):
            order = pass_on(order, heads, True, -1, char)
        pass_on(out[starts[char] : larger_ends[char]][::-1], heads, True, -1, char)
    return out


def _sorted_by_rank(names: np.ndarray) -> np.ndarray:
    """Suffix order of a sequence of names, doubling the sorted length in each pass."""
    rank, length = names.astype(np.int64), 1
    while True:
        following = np.full(len(rank), -1, np.int64)
        following[: len(rank) - length] = rank[length:]
        key = rank * (len(rank) + 2) + following + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        if new[-1] == len(rank) - 1:
            return order
        rank = np.empty_like(rank)
        rank[order] = new
        length *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in sorted order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _smaller_than_next(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) > 1:
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = _induce(text, small, seeds)
        order = order[is_seed[order]]
        # Each sorted piece reaches to the next seed, and equal pieces get one name.
        last = np.append(seeds[1:] + 1, len(text))
        piece = np.searchsorted(seeds, order)
        hashes = span_hashes(text, order, last[piece])
        lengths = last[piece] - order
        lengths[piece == len(seeds) - 1] = -1
        names = np.empty(len(seeds), np.int64)
        names[piece] = np.concatenate([[0], np.cumsum((hashes[1:] != hashes[:-1]) | (lengths[1:] != lengths[:-1]))])
        seeds = seeds[_sorted_by_rank(names)]
    return _induce(text, small, seeds)


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each sorted suffix has its first ``length`` bytes in common with the one before it."""
    wide = -(-length // 8) * 8
    padded = np.concatenate([text, np.zeros(wide + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    equal = np.zeros(len(order), bool)
    at = np.flatnonzero(np.maximum(order[1:], order[:-1]) + length <= len(text)) + 1
    for step in [*range(0, length - 7, 8), length - 8]:
        at = at[words[order[at] + step] == words[order[at - 1] + step]]
    equal[at] = True
    return equal
