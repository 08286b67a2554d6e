"""Removal of long byte strings that a corpus holds more than once.

A string of ``LEAST_BYTES`` bytes is named by the smallest hash among the shorter
strings (grams) in it, so equal strings have equal names wherever they stand.
Neighbouring strings of one name form a span.  Names that occur once are done with,
and the texts of the other spans meet in shards by name.  A suffix array of each
shard puts equal strings side by side, and common prefixes of neighbours show them.

A name that very many different spans share would not fit one shard.  Such spans are
named again by longer grams, and in the end by the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.storage import stored
from rfmforge.llm.suffix_array import shares_prefix, suffix_array
from rfmforge.llm.text_arrays import TextSlice, slices, small_batches, span_hashes

LEAST_BYTES = 400
GRAMS = (200, 360)
GROUP_SPANS = 1_000
SHARD_BYTES = 1 << 20


def _sliding(extreme: np.ufunc, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    """The extreme of every ``width`` neighbours, in linear time."""
    size = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, fill, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = extreme.accumulate(blocks, axis=1).ravel()
    behind = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(behind[:size], ahead[width - 1 : width - 1 + size])


def _named_spans(part: TextSlice, gram: int) -> tuple[np.ndarray, ...]:
    """Spans of a slice: start, number of strings, name, content hash, and whether
    the naming gram comes back within the span."""
    size, width = len(part.data), LEAST_BYTES - gram + 1
    if size < LEAST_BYTES:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    places = np.arange(size - gram + 1)
    hashes = span_hashes(part.data, places, places + gram)
    names = _sliding(np.minimum, hashes, width, 2**64 - 1)
    inside = np.zeros(size + 1, np.int8)
    has_string = np.diff(part.offsets) >= LEAST_BYTES
    inside[part.offsets[:-1][has_string]] += 1
    inside[part.offsets[1:][has_string] - LEAST_BYTES + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
    new = np.ones(len(at), bool)
    new[1:] = (names[at[1:]] != names[at[:-1]]) | (np.diff(at) > 1)
    heads = np.flatnonzero(new)
    starts, counts = at[heads], np.diff(np.append(heads, len(at)))
    name = names[starts]

    around = np.concatenate([np.zeros(width - 1, np.uint64), names, np.zeros(width - 1, np.uint64)])
    naming = np.flatnonzero(_sliding(np.maximum, around, width, 0) == hashes)
    low, high = np.searchsorted(naming, starts), np.searchsorted(naming, starts + counts + width - 1)
    span = np.repeat(np.arange(len(starts)), high - low)
    nth = np.arange(len(span)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    own = hashes[naming[low[span] + nth]] == name[span]
    contents = span_hashes(part.data, starts, starts + counts + LEAST_BYTES - 1)
    return starts, counts, name, contents, np.bincount(span[own], minlength=len(starts)) > 1


def _spans(pieces: DataFrame, gram: int) -> DataFrame:
    """Name all strings of the pieces (``text``, ``at``, ``data``) by their grams."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, at = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for part in slices(batch.column(2)):
                starts, counts, names, contents, loops = _named_spans(part, gram)
                row = np.searchsorted(part.offsets, starts, "right") - 1
                begins = starts - part.offsets[row] + at[row + part.first_row]
                columns = [text[row + part.first_row], begins, counts, names.view(np.int64), contents.view(np.int64), loops]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text", "at", "n", "name", "content", "loops"])

    return pieces.select("text", "at", "data").mapInArrow(name, "text long, at long, n long, name long, content long, loops boolean")


def _repeated_in_shard(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that occur twice or more: piece, first start and number."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(text))
    order = suffix_array(text)
    order = order[left[order] >= LEAST_BYTES]
    same = shares_prefix(text, order, LEAST_BYTES)
    same[:-1] |= same[1:]
    marked = np.zeros(len(text) + 2, np.int8)
    marked[order[same] + 1] = 1
    change = np.diff(marked)
    starts, stops = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    piece = np.searchsorted(ends, starts, "right")
    return piece, starts - (ends - lengths)[piece], stops - starts


def _compared(pieces: DataFrame) -> DataFrame:
    """Repeated strings among pieces that share a ``name``: ``text``, ``at``, ``n``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int]] = []
        held: list[bytes] = []
        size, last = 0, None

        def repeated() -> pa.RecordBatch:
            piece, start, n = _repeated_in_shard(held)
            text, at = np.array(rows, np.int64).T
            return pa.RecordBatch.from_arrays([pa.array(text[piece]), pa.array(at[piece] + start), pa.array(n)], ["text", "at", "n"])

        for batch in small_batches(batches):
            for name, text, at, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_BYTES and name != last:
                    yield repeated()
                    rows, held, size = [], [], 0
                rows.append((text, at))
                held.append(data)
                size, last = size + len(data), name
        if held:
            yield repeated()

    by_name = pieces.select("name", "text", "at", "data").repartition("name").sortWithinPartitions("name")
    return by_name.mapInArrow(compare, "text long, at long, n long")


def _repeated_strings(texts: DataFrame) -> DataFrame:
    """Starts of all repeated strings, as runs: ``text``, ``at`` and ``n``."""
    pieces = texts.select("text", F.lit(0).cast("long").alias("at"), "data")
    found = []
    for gram in GRAMS:
        spans = stored(_spans(pieces, gram), "named-spans")
        contents = spans.groupBy("name", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct("text", "at", "n")).alias("first"), F.max("loops").alias("loops")
        )
        contents = stored(contents, "span-contents")
        twice = contents.where("copies > 1").select("name", "content")
        found.append(spans.join(twice, ["name", "content"], "left_semi").select("text", "at", "n"))
        shared = contents.groupBy("name").agg(F.count("*").alias("contents"), F.max("loops").alias("loops")).where("contents > 1 or loops")
        firsts = contents.select("name", "first.*").join(shared.select("name", "contents"), "name")
        data = F.expr(f"substring(data, int(at) + 1, int(n) + {LEAST_BYTES - 1})").alias("data")
        cut = stored(texts.select("text", "data").join(firsts, "text").select("name", "contents", "text", "at", data), "span-texts")
        found.append(_compared(cut.where(F.col("contents") <= GROUP_SPANS)))
        pieces = cut.where(F.col("contents") > GROUP_SPANS)
        if pieces.isEmpty():
            break
    else:
        strings = stored(_spans(pieces, LEAST_BYTES), "named-strings")
        twice = strings.groupBy("name").agg(F.sum("n").alias("copies")).where("copies > 1")
        found.append(strings.join(twice, "name", "left_semi").select("text", "at", "n"))
    return reduce(DataFrame.unionByName, found)


def _without(data: bytes, runs: list[dict]) -> tuple[bytes, int]:
    """The bytes that no run of repeated strings covers, and the number of gaps."""
    kept, end, gaps = [], 0, 0
    last = 0
    for run in sorted(runs, key=lambda r: r["at"]):
        if run["at"] > end or not gaps:
            kept.append(data[last : run["at"]])
            gaps += 1
        end = last = max(end, run["at"] + run["n"] + LEAST_BYTES - 1)
    return b"".join([*kept, data[last:]]), gaps


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of any repeated string of ``LEAST_BYTES`` bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining UTF-8 bytes.  All occurrences go, the first included, and
    strings never cross documents.  Null texts count as empty.  Rows with equal or
    null ids stay separate documents, so a repeated row of a long text is removed.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text"), text.cast("binary").alias("data"))
    texts = stored(rows.groupBy("text").agg(F.first("data").alias("data"), F.count("*").alias("copies")), "distinct-texts")
    runs = _repeated_strings(texts).distinct().groupBy("text").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for text, data, copies, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole = copies > 1 and len(data) >= LEAST_BYTES
                kept, gaps = (b"", 1) if whole else _without(data, found or [])
                out.append((text, len(data), len(data) - len(kept), gaps, kept))
            types = [pa.int64()] * 4 + [pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["text", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "text long, n_bytes long, n_removed long, n_spans long, kept binary"
    cleaned = texts.join(runs, "text", "left").select("text", "data", "copies", "runs").mapInArrow(remove, schema)
    return rows.select("doc_id", "text").join(cleaned, "text").drop("text")
