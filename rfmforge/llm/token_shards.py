"""Token ids in compressed shards that answer queries without being unpacked.

A shard holds the ids of neighbouring documents as a wavelet matrix: one plane
of bits for each binary digit of the ids, most significant first, each plane
sorted stably by the digits before it.  Counts of set bits at regular steps
make ``access``, ``count`` and ``find`` cost a few lookups per plane.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmforge.llm.chunk_encoder import shared_encoder, split_at_whitespace
from rfmforge.llm.text_arrays import small_batches

SHARD_TOKENS = 1 << 18
_HEADER = struct.Struct("<4sIQ")
_MAGIC = b"WVM1"
_STEP = 64
# The words of a common family of lower-casing tokenizers, and the same for ASCII text.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ASCII_WORDS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


def ascii_words(chunk: bytes) -> list[bytes] | None:
    """The words of a chunk of visible ASCII in lower case; None for others and for possible special tokens."""
    if b"<|" in chunk or not chunk.isascii() or not chunk.decode().isprintable():
        return None
    return _ASCII_WORDS.findall(chunk.lower())


def _cuts_into_words(tokenizer_json: str) -> bool:
    """Whether the tokenizer lowers its input, encodes each match of ``_WORDS`` by itself and marks special tokens by ``<|``."""
    described = json.loads(tokenizer_json)
    steps = [described.get(part) or {} for part in ("normalizer", "pre_tokenizer")]
    lowers = any(s["type"] == "Lowercase" for s in steps[0].get("normalizers", []))
    marked = all("<|" in token["content"] for token in described.get("added_tokens", []))
    return lowers and marked and any(s.get("pattern") == {"Regex": _WORDS} for s in steps[1].get("pretokenizers", []))


class WaveletMatrix:
    """A sequence of ids with rank and select support, backed by one buffer."""

    def __init__(self, buffer: bytes):
        magic, self.levels, self.size = _HEADER.unpack_from(buffer)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        width, blocks = (self.size + 7) // 8, self.size // _STEP + 1
        at = _HEADER.size
        self._zeros = np.frombuffer(buffer, "<u4", self.levels, at)
        at += 4 * self.levels
        self._planes = np.frombuffer(buffer, np.uint8, self.levels * width, at).reshape(self.levels, width)
        at += self.levels * width
        self._ones = np.frombuffer(buffer, "<u4", self.levels * blocks, at).reshape(self.levels, blocks)

    @staticmethod
    def build(ids: np.ndarray) -> bytes:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        rest = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, planes, ones = [], [], []
        for level in reversed(range(levels)):
            bits = (rest >> level & 1).astype(bool)
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            padded = np.zeros((len(bits) // _STEP + 1) * _STEP, np.uint8)
            padded[: len(bits)] = bits
            counts = padded.reshape(-1, _STEP).sum(1, dtype=np.uint32)
            ones.append((np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes())
            low = rest[~bits]
            zeros.append(len(low))
            rest = np.concatenate([low, rest[bits]])
        return b"".join([_HEADER.pack(_MAGIC, levels, len(ids)), np.array(zeros, "<u4").tobytes(), *planes, *ones])

    def _rank(self, level: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        block = at // _STEP
        part = self._planes[level, block * _STEP // 8 : (at + 7) // 8]
        return int(self._ones[level, block]) + int(np.unpackbits(part, bitorder="little")[: at - block * _STEP].sum())

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        out = 0
        for level in range(self.levels):
            bit = int(self._planes[level, at // 8]) >> at % 8 & 1
            rank = self._rank(level, at)
            at = int(self._zeros[level]) + rank if bit else at - rank
            out = out << 1 | bit
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            low, high = self._rank(level, start), self._rank(level, end)
            if token >> self.levels - 1 - level & 1:
                start, end = int(self._zeros[level]) + low, int(self._zeros[level]) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id between two positions."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int, nth: int) -> int:
        """Position of the nth occurrence of an id, counted from 0, or -1."""
        first, last = self._range(token, 0, self.size)
        if nth < 0 or first + nth >= last:
            return -1
        at = first + nth
        for level in reversed(range(self.levels)):
            zeros = int(self._zeros[level])
            at = self._select(level, at - zeros, 1) if at >= zeros else self._select(level, at, 0)
        return at

    def _select(self, level: int, nth: int, bit: int) -> int:
        """Position of the nth set (or clear) bit of a plane."""
        before = self._ones[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _STEP - before
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self._planes[level, block * _STEP // 8 : (block + 1) * _STEP // 8], bitorder="little")
        return block * _STEP + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def ids(self) -> np.ndarray:
        """The whole sequence, by undoing the stable sorts from the last plane up."""
        out = np.zeros(self.size, np.uint16 if self.levels <= 16 else np.uint32)
        for level in reversed(range(self.levels)):
            bits = np.unpackbits(self._planes[level], count=self.size, bitorder="little").astype(bool)
            below, out = out, np.empty_like(out)
            out[~bits] = below[: self._zeros[level]]
            out[bits] = below[self._zeros[level] :] | out.dtype.type(1 << self.levels - 1 - level)
        return out


_SHARD = "part long, seq long, part_start long, doc_ids array<long>, doc_tokens array<long>, matrix binary"


def write_shards(documents: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and store shards at ``path``.

    Shards follow ascending document ids, null ids first.  A null or empty text
    is the end id alone, and a text that spells a special token gets its id.  Rows with equal ids are each stored, in the order of
    their texts' hashes.  A shard closes after the document that takes it to
    ``SHARD_TOKENS`` ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    pieces = ascii_words if _cuts_into_words(tokenizer_json) else None
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, split_at_whitespace, pieces, special_tokens=True)
        part = TaskContext.get().partitionId()
        ids: list[bytes] = []
        docs: list[int | None] = []
        seq = start = size = 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            values = [[part], [seq], [start], [docs], [[len(x) // 4 for x in ids]], [matrix]]
            types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            names = ["part", "seq", "part_start", "doc_ids", "doc_tokens", "matrix"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append((encoder.encode(text) if text else b"") + end)
                docs.append(doc_id)
                size += len(ids[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield shard()
                    seq, start, size, ids, docs = seq + 1, start + size, 0, [], []
        if docs:
            yield shard()

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, _SHARD).write.option("compression", "none").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids before it in all shards),
    ``n_tokens`` and ``ids_crc32``, all taken from the stored shards."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=1):
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["matrix"]).ids().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [row["doc_ids"], [row["part"]] * len(ends), starts + row["part_start"], row["doc_tokens"], sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "part", "at", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    totals = shards.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, so this table does not grow with the documents.
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    rows = shards.mapInArrow(unpack, "doc_id long, part long, at long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, "part").select("doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
