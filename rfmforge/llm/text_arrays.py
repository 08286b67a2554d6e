"""Words and substrings of many texts at once, as NumPy arrays.

An Arrow column keeps its texts end to end in one buffer.  The functions here
find and hash words in that buffer without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20250101)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_WORD_WEIGHTS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII characters other than letters and digits.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut batches, so that few texts at a time become Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


@dataclass
class TextSlice:
    """Some neighbouring texts: their bytes and where each begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes; null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    if texts.null_count and np.diff(offsets)[texts.is_null().to_numpy(zero_copy_only=False)].any():
        yield from slices(texts.fill_null(b""), limit)
        return
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(33)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (self._row(b, size) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up, self.down

    @staticmethod
    def _row(base: int, size: int) -> np.ndarray:
        row = np.full(size, base, np.uint64)
        row[0] = 1
        return np.cumprod(row)


_powers = _Powers()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes wherever they stand."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


class RunHashes:
    """64-bit hashes of runs of neighbouring values, equal for equal runs wherever they stand."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers.upto(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


@dataclass
class Words:
    """Words of a slice in order: byte spans and the slice's text that holds each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def words_of(part: TextSlice, separators: np.ndarray = _IS_SPACE) -> Words:
    """Maximal runs of bytes that do not separate words: by default, all but space and U+0009 to U+000D."""
    inside = ~separators[part.data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = part.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(part.offsets, starts, "right") - 1)


def shingles(part: TextSlice, size: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word windows, sorted by text and hash, and their texts.

    A text of fewer than ``size`` words gives its whole word sequence as one
    window; a text without words gives none.
    """
    words = words_of(part)
    if not len(words.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = span_hashes(part.data, words.starts, words.ends, fold_case)
    counts = np.bincount(words.text, minlength=len(part))
    firsts = np.cumsum(counts) - counts
    n = len(hashes)
    left = (firsts + counts)[words.text] - np.arange(n)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        here = np.zeros(n, np.uint64)
        here[: n - i] = hashes[i:] * _WORD_WEIGHTS[i]
        total += np.where(left > i, here, np.uint64(0))
    whole = (left >= size) | (np.arange(n) == firsts[words.text])
    length = np.minimum(left, size).astype(np.uint64)
    values, text = mixed(total + length * _WORD_WEIGHTS[size])[whole], words.text[whole]
    ends = np.searchsorted(text, np.arange(len(part) + 1))
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        values[start:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], text[new]
