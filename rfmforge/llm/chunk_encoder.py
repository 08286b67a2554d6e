"""Fast exact tokenization with the tokenizers library.

A text is cut where no token can cross, and the library encodes each distinct
chunk once per worker.  Words repeat so often that most of a text is then
looked up, and the ids equal those of one call over the whole text.  New chunks
can be cut again into pieces, which repeat even where names and numbers do not.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

MAX_REMEMBERED = 300_000
LONGEST_REMEMBERED = 64

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= \S)")
_SPACE_IN_A_RUN = re.compile(r" \s|\s ")


def split_before_spaces(text: str) -> list[str]:
    """Cut before each single space between two visible characters.

    Byte-level patterns join one leading space to a word, so a token never
    crosses such a place.
    """
    if _SPACE_IN_A_RUN.search(text):
        return _BEFORE_SPACE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + part for part in rest]]


def split_at_whitespace(text: str) -> list[bytes]:
    """Cut at ASCII white space, for tokenizers that drop white space."""
    return text.encode("utf-8", "replace").split()


class ChunkEncoder:
    """Encodes texts to packed ids: four little-endian bytes per id.

    ``pieces`` cuts a chunk into words as the tokenizer's model receives them, or
    gives None for a chunk that needs the tokenizer's other steps too.  With
    ``special_tokens``, a text that spells a special token gets its id.
    """

    def __init__(self, tokenizer_json: str, split: Callable[[str], list], pieces: Callable[[bytes], list | None] | None = None, special_tokens: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = not special_tokens
        self._model = self._tokenizer.model
        self._split = split
        self._pieces = pieces
        self._known: dict = {}
        self._known_pieces: dict = {}

    def _learn(self, chunks: set) -> dict:
        if self._pieces is None:
            return self._ask(chunks)
        cut = {c: self._pieces(c) for c in chunks}
        known = self._known_pieces
        learnt = self._ask({c for c, parts in cut.items() if parts is None and c not in known})
        new = {p for parts in cut.values() for p in parts or () if p not in known}
        learnt |= {p: np.array([t.id for t in self._model.tokenize(p.decode())], "<u4").tobytes() for p in new}
        out = {c: b"".join([known[p] if p in known else learnt[p] for p in parts or (c,)]) for c, parts in cut.items()}
        if len(known) + len(learnt) > MAX_REMEMBERED:
            known.clear()
        known.update((p, ids) for p, ids in learnt.items() if len(p) <= LONGEST_REMEMBERED)
        return out

    def _ask(self, chunks: set) -> dict:
        if not chunks:
            return {}
        new = list(chunks)
        texts = [c.decode() if isinstance(c, bytes) else c for c in new]
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return {c: np.array(e.ids, "<u4").tobytes() for c, e in zip(new, encoded, strict=True)}

    def encode(self, text: str) -> bytes:
        chunks = self._split(text)
        known = self._known
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            pass
        learnt = self._learn({c for c in chunks if c not in known})
        if len(known) + len(learnt) > MAX_REMEMBERED:
            learnt |= {c: known[c] for c in chunks if c in known}
            known.clear()
        out = b"".join([known[c] if c in known else learnt[c] for c in chunks])
        known.update((c, ids) for c, ids in learnt.items() if len(c) <= LONGEST_REMEMBERED)
        return out


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_json: str, split: Callable[[str], list], pieces: Callable[[bytes], list | None] | None = None, special_tokens: bool = False) -> ChunkEncoder:
    """The worker's encoder, kept between tasks with what it has learnt."""
    return ChunkEncoder(tokenizer_json, split, pieces, special_tokens)
