"""Finding credentials in documents.

Three patterns find what has a known form.  A second scan finds random-looking
strings of no known form: a window slides over each long candidate string, and
the Shannon entropy of the window is kept up to date by changing only the
counts of the characters that enter and leave.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.text_arrays import small_batches

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")

KINDS = ["assign", "access", "hex", "entropy"]
BASE_KINDS = 3
WINDOW = 24
# Bits per character that a random string of each alphabet reaches in a window.
CLASSES = [
    (re.compile(r"[0-9A-F]+|[0-9a-f]+"), 3.0),
    (re.compile(r"[A-Z2-7]+=*"), 3.7),
    (re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9+/_=-]+"), 3.9),
    (re.compile(r"(?=.*[a-z])(?=.*[0-9])[a-z0-9+/_=-]+"), 3.5),
    (re.compile(r"(?=.*[A-Z])(?=.*[0-9])[A-Z0-9+/_=-]+"), 3.5),
    (re.compile(r"(?=.*[a-z])(?=.*[A-Z])[A-Za-z+/_=-]+"), 3.7),
]
# Words that CamelCase names hold although they are short or have no vowel.
_SHORT = "As|At|By|Id|If|In|Is|My|No|Of|On|Or|To|Up|Css|Html|Http|Https|Sql|Str|Xml"
# Long strings that are no secrets: plain numbers, words joined by marks, words and numbers
# joined by marks, CamelCase names, UUIDs and file paths.
ALLOWED = [
    re.compile(r"[0-9]+"),
    re.compile(r"[A-Z]?[a-z]*(?:[-_/=+][A-Z]?[a-z]*)*"),
    re.compile(r"[A-Z]+(?:[-_/=+][A-Z]*)*"),
    re.compile(r"(?:[a-z]*[0-9]*|[0-9]+[a-z]{1,2})(?:[-_/=+](?:[a-z]*[0-9]*|[0-9]+[a-z]{1,2}))*"),
    re.compile(r"(?:[A-Z]*[0-9]*|[0-9]+[A-Z]{1,2})(?:[-_/+](?:[A-Z]*[0-9]*|[0-9]+[A-Z]{1,2}))+"),
    re.compile(
        r"(?:[-_/=+]|(?<![A-Za-z])[a-z]+(?![a-z])|[A-Z]+(?![A-Za-z])"
        rf"|[A-Z]*(?:{_SHORT})(?![a-z])|[A-Z]+(?=[a-z]*[aeiouy]|(?<=[AEIOUY]))[a-z]{{2,}}(?![a-z]))*"
    ),
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"/?(?:[a-z0-9_-]{1,20}/)+[A-Za-z0-9_-]{0,20}"),
]

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = "array<struct<kind: string, start: long, end: long>>"


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy, in bits per character, of any window of the text.

    A text shorter than the window counts as one window.
    """
    window = min(window, len(text))
    if not window:
        return 0.0
    weight = [0.0, 0.0, *(n * log2(n) for n in range(2, window + 1))]
    counts: dict[str, int] = {}
    total, lowest = 0.0, float("inf")
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += weight[n + 1] - weight[n] if n < window else 0.0
        counts[char] = n + 1
        if i >= window - 1:
            lowest = min(lowest, total)
            n = counts[gone := text[i - window + 1]]
            total += weight[n - 1] - weight[n]
            counts[gone] = n - 1
    return log2(window) - lowest / window


def _looks_random(candidate: str) -> bool:
    if any(p.fullmatch(candidate) for p in ALLOWED):
        return False
    return any(p.fullmatch(candidate) and highest_entropy(candidate) >= least for p, least in CLASSES)


def scan(text: str) -> list[tuple[int, int, int]]:
    """Secrets of one text as (start, kind number, end), in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(found)
    starts, reach = [k[0] for k in known], [0, *accumulate((k[2] for k in known), max)]
    for m in CANDIDATE.finditer(text):
        # Of the known spans that begin before the candidate's end, one may reach into it.
        if reach[bisect_left(starts, m.end())] <= m.start() and _looks_random(m[0]):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, its spans in order.

    Positions count code points, and ends are exclusive.  Null and empty texts
    have no secrets.  Rows with equal or null ids stay separate rows.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in scan(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(_SPAN))], ["doc_id", "secrets"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan_batches, f"doc_id long, secrets {SPANS}")


def redact_secrets(documents: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text column by ``mark``; nothing else changes."""

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(lambda t: _without_secrets(t, mark), na_action="ignore")

    return documents.withColumn(text_col, redacted(F.col(text_col)))


def _without_secrets(text: str, mark: str) -> str:
    parts, at = [], 0
    for start, _, end in scan(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
