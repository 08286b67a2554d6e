"""Removal of word passages that a corpus holds more than once, by seeding and extending.

Every window of ``WINDOW_WORDS`` words has an anchor: of the shorter word runs in
it, the one with the least hash.  Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so a text needs few anchors.  Documents are joined on
them.

Where two texts agree on both sides of an anchor as far as its windows reach, one
hash shows that all these windows are repeated.  Everywhere else the anchor is
extended step by step: some words to the left, and the rest of a window to the right.
Each extension is named by a hash, so all partners of a match meet without forming
pairs.  Overlapping matches merge to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.storage import stored
from rfmforge.llm.text_arrays import RunHashes, TextSlice, slices, small_batches, span_hashes, words_of

WINDOW_WORDS = 35
ANCHOR_WORDS = 10
_PLACE = np.uint64((1 << 31) - 1)
_KEY = ["id_key", "text_key"]


class _TextRuns:
    """Hashes of the word runs of a slice, and where the words of each text begin."""

    def __init__(self, part: TextSlice) -> None:
        words = words_of(part)
        self.text = words.text
        self.first = np.searchsorted(words.text, np.arange(len(part)))
        self.hashes = RunHashes(span_hashes(part.data, words.starts, words.ends))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _anchored_windows(runs: _TextRuns) -> tuple[np.ndarray, ...]:
    """Neighbouring windows of one anchor: first start, number, and hashes of the anchor and of all their words."""
    places = np.arange(max(len(runs.text) - ANCHOR_WORDS + 1, 0))
    grams = runs.hashes.between(places, places + ANCHOR_WORDS)
    starts = np.flatnonzero(runs.text[WINDOW_WORDS - 1 :] == runs.text[: 1 - WINDOW_WORDS])
    if not len(starts):
        return starts, starts, grams[:0], grams[:0]
    # Among equal runs the last one is the anchor, in every copy of a window alike.
    ranked = (grams & ~_PLACE) | (_PLACE - places.astype(np.uint64))
    anchor = (_PLACE - (_sliding_least(ranked, WINDOW_WORDS - ANCHOR_WORDS + 1) & _PLACE)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[starts[1:]] != anchor[starts[:-1]]) | (np.diff(starts) > 1)
    counts = np.diff(np.append(np.flatnonzero(new), len(starts)))
    starts = starts[new]
    return starts, counts, grams[anchor[starts]], runs.hashes.between(starts, starts + counts + WINDOW_WORDS - 1)


def _anchors(texts: DataFrame) -> DataFrame:
    """The anchors of all texts with the windows ``at`` to ``at + n - 1`` that each stands for."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            for part in slices(batch.column(2)):
                runs = _TextRuns(part)
                starts, counts, anchors, contents = _anchored_windows(runs)
                text = runs.text[starts]
                columns = [key[part.first_row + text] for key in keys]
                columns += [(starts - runs.first[text]).astype(np.int32), counts.astype(np.int32), anchors.view(np.int64), contents.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*_KEY, "at", "n", "anchor", "content"])

    return texts.mapInArrow(find, "id_key long, text_key long, at int, n int, anchor long, content long")


def _extensions(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each seed extended to whole windows in every way: its ``anchor``, the start ``at`` and the hash ``words``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            for part in slices(batch.column(2)):
                runs = _TextRuns(part)
                held = batch.column(3).slice(part.first_row, len(part))
                at, n, anchor = (held.flatten().field(i).to_numpy() for i in range(3))
                text = np.repeat(np.repeat(np.arange(len(part)), held.value_lengths().to_numpy()), n)
                at = np.repeat(at, n) + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                starts = runs.first[text] + at
                columns = [key[part.first_row + text] for key in keys]
                columns += [at.astype(np.int32), np.repeat(anchor, n), runs.hashes.between(starts, starts + WINDOW_WORDS).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*_KEY, "at", "anchor", "words"])

    places = seeds.groupBy(*_KEY).agg(F.collect_list(F.struct("at", "n", "anchor")).alias("seeds"))
    seeded = texts.join(places, _KEY).select(*_KEY, "text", "seeds")
    return seeded.mapInArrow(extend, "id_key long, text_key long, at int, anchor long, words long")


def _repeated_windows(texts: DataFrame) -> DataFrame:
    """Starts of all windows that occur twice or more, as runs: the text's key, ``at`` and ``n``."""
    anchors = stored(_anchors(texts), "anchors")
    place = [F.first(c).alias(c) for c in (*_KEY, "at", "n")]
    contents = stored(anchors.groupBy("anchor", "content").agg(F.count("*").alias("copies"), *place), "anchor-contents")
    whole = anchors.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    shared = contents.groupBy("anchor").count().where("count > 1").select("anchor")
    extended = stored(_extensions(texts, contents.join(shared, "anchor", "left_semi")), "extensions")
    met = extended.groupBy("anchor", "words").count().where("count > 1").select("anchor", "words")
    matches = extended.join(met, ["anchor", "words"], "left_semi").select(*_KEY, "at", F.lit(1).alias("n"))
    return whole.select(*_KEY, "at", "n").unionByName(matches)


def _without(text: str | None, repeats: list[dict] | None) -> tuple[int, int, str]:
    """Number of words, number of words in repeats, and the other words joined by spaces."""
    words = (text or "").encode().split()
    kept, end = [], 0
    for run in sorted(repeats or [], key=lambda r: r["at"]):
        kept += words[end : max(run["at"], end)]
        end = max(end, run["at"] + run["n"] + WINDOW_WORDS - 1)
    kept += words[end:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the words of any passage of ``WINDOW_WORDS`` words that occurs more than once.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined
    by single spaces.  Words are runs of characters other than space and U+0009 to
    U+000D and are compared as written.  All occurrences go, the first included, also
    when both lie in one text or overlap; passages never cross texts.  Null and empty
    texts have no words.  Rows with equal or null ids stay separate documents, so a
    repeated row of a long text loses all its words.  An empty table gives no rows.
    """
    text = F.col(text_col)
    keys = [F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id_key"), F.xxhash64(text).alias("text_key")]
    texts = documents.select(*keys, text.alias("text"))
    repeats = _repeated_windows(texts).groupBy(*_KEY).agg(F.collect_list(F.struct("at", "n")).alias("repeats"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            cleaned = [_without(*row) for row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*cleaned, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), *keys)
    found = rows.join(repeats, _KEY, "left").select("doc_id", "text", "repeats")
    return found.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
