"""Byte-level BPE encoding and decoding of whole documents.

The tokenizer is built from a rank file (one base64 token and its rank per
line) and a split pattern.  Texts pass through the workers as Arrow batches.
Ids are stored packed, four little-endian bytes each, which is the layout that
training loaders map into memory.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from rfmforge.llm.chunk_encoder import shared_encoder, split_before_spaces
from rfmforge.llm.text_arrays import small_batches

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, and the others take the
    characters from U+0100 on, in order.
    """
    itself = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in set(itself)]
    return {b: chr(b) for b in itself} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a rank file's content."""
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives ``token``: what lower ranks leave of it."""
    parts, limit = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        joined = [ranks.get(a + b, limit) for a, b in zip(parts, parts[1:], strict=False)]
        lowest = min(joined)
        at = joined.index(lowest)
        if lowest >= limit:
            raise ValueError(f"token {token!r} cannot be built from tokens of lower rank")
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A serialized byte-level tokenizer with these ranks and no special tokens."""
    shown = byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [tuple(name[part] for part in _last_merge(token, ranks)) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


@lru_cache(maxsize=2)
def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id, by reversing the table of byte characters."""
    byte_of = {c: b for b, c in byte_characters().items()}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    out = [b""] * (max(vocabulary.values()) + 1)
    for name, i in vocabulary.items():
        out[i] = bytes(byte_of[c] for c in name)
    return out


def encode_documents(documents: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (packed) and ``n_tokens``.

    A null or empty text has no ids.  Rows with equal or null ids stay separate
    rows, and other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, split_before_spaces)
        for batch in small_batches(batches):
            ids = [encoder.encode(text) if text else b"" for text in batch.column(1).to_pylist()]
            n_tokens = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), n_tokens], ["doc_id", "ids", "n_tokens"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the packed ``ids`` stand for.

    Bytes are joined before anything reads them as characters, so a character
    split between tokens comes back whole.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(shared.value)
        for batch in small_batches(batches):
            packed = batch.column(1).to_pylist()
            decoded = [b"".join([table[i] for i in np.frombuffer(x or b"", "<u4").tolist()]) for x in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "n_tokens", "decoded"])

    return encoded.select("doc_id", "ids", "n_tokens").mapInArrow(decode, "doc_id long, ids binary, n_tokens long, decoded binary")


def token_spans(ids: bytes, tokenizer_json: str) -> list[tuple[int, int]]:
    """Character offsets of each token of one encoded text, end exclusive.

    A token that holds only part of a character spans that whole character, so
    the parts of a split character share one span.
    """
    table = token_bytes(tokenizer_json)
    lengths = np.array([len(table[i]) for i in np.frombuffer(ids, "<u4").tolist()], dtype=np.int64)
    raw = np.frombuffer(b"".join(table[i] for i in np.frombuffer(ids, "<u4").tolist()), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    return [(int(character[e - n]), int(character[e - 1]) + 1) for e, n in zip(ends, lengths, strict=True)]
