"""Hashed one- and two-word features of many texts at once.

A feature's bucket is the CRC-32 of its bytes modulo the number of buckets.  A CRC
is linear: what single bytes add to the register, each moved on by the bytes that
follow, combines by exclusive or.  So tables give the CRCs of all words of a slice
in a few array operations, and those of word pairs from the words' own.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from rfmforge.llm.text_arrays import IS_MARK, TextSlice, Words, words_of

# Longer words are hashed one by one.
TABLE_BYTES = 64
_ONES = 0xFFFFFFFF


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Where ``n`` zero bytes take each byte of a register, and where they take the starting register."""
    step = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)
    moved = np.zeros((2 * TABLE_BYTES + 2, 4, 256), np.uint32)
    start = np.full(len(moved), _ONES, np.uint32)
    moved[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for table in (moved, start):
        for n in range(1, len(table)):
            table[n] = step[table[n - 1] & np.uint32(255)] ^ (table[n - 1] >> np.uint32(8))
    return moved, start


_MOVED, _START = _tables()
_ADDED = _MOVED[1 : TABLE_BYTES + 2, 0].copy()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Features:
    """Buckets of a slice's features, and the text that holds each."""

    buckets: np.ndarray
    text: np.ndarray


def _registers(data: np.ndarray, words: Words, lengths: np.ndarray) -> np.ndarray:
    """What each word's bytes make of an empty register; longer words than the tables hold get no valid one."""
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(words.starts - firsts, lengths)
    left = np.minimum(np.repeat(words.ends, lengths) - at - 1, TABLE_BYTES)
    return np.bitwise_xor.reduceat(_ADDED[left, data[at]], firsts)


def word_features(part: TextSlice, buckets: int, across_lines: bool = False) -> Features:
    """All runs of one or two neighbouring words of each text, with A to Z in lower case.

    A word is a maximal run of ASCII letters, digits and characters beyond ASCII.
    With ``across_lines``, only pairs that a line end separates are returned.
    """
    words = words_of(part, IS_MARK)
    pairs = np.flatnonzero(words.text[1:] == words.text[:-1])
    if across_lines:
        line = np.cumsum(part.data == ord("\n"))[words.starts]
        pairs = pairs[line[pairs + 1] != line[pairs]]
        used = np.union1d(pairs, pairs + 1)
        words = Words(words.starts[used], words.ends[used], words.text[used])
        pairs = np.searchsorted(used, pairs)
    if not len(words.starts):
        return Features(np.zeros(0, np.int64), np.zeros(0, np.int64))
    data = _LOWER[part.data]
    lengths = words.ends - words.starts
    short = np.minimum(lengths, TABLE_BYTES)
    register = _registers(data, words, lengths)
    first, second = register[pairs], register[pairs + 1]
    after = short[pairs + 1]
    both = second ^ _ADDED[after, ord(" ")] ^ _START[short[pairs] + after + 1]
    for k in range(4):
        both ^= _MOVED[after + 1, k, first >> np.uint32(8 * k) & np.uint32(255)]
    single = register ^ _START[short]

    long = lengths > TABLE_BYTES
    for i in np.flatnonzero(long):
        single[i] = zlib.crc32(data[words.starts[i] : words.ends[i]]) ^ _ONES
    for i in np.flatnonzero(long[pairs] | long[pairs + 1]):
        a, b = pairs[i], pairs[i] + 1
        head = zlib.crc32(b" ", zlib.crc32(data[words.starts[a] : words.ends[a]]))
        both[i] = zlib.crc32(data[words.starts[b] : words.ends[b]], head) ^ _ONES

    found, text = (both, words.text[pairs]) if across_lines else (np.concatenate([single, both]), np.concatenate([words.text, words.text[pairs]]))
    return Features(((found ^ np.uint32(_ONES)) % np.uint32(buckets)).astype(np.int64), text)
