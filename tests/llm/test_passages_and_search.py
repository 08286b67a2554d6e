"""Repeated passages, target resampling and lexical search against plain Python.

All texts here are made up for the tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rfmforge.llm import ball_tree, importance_resampling, lexical_search
from rfmforge.llm.repeated_passages import remove_repeated_passages

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# The operators use some of these column names themselves.
SCHEMA = "doc_id long, text string, id_key long, text_key string, rank string, score string, n long, repeats string, position int"


def _story(seed: int, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, vocabulary, words))


def _texts() -> list[str | None]:
    passage = _story(1, 50)
    return [
        None, "", " \n\t ", "One two", "a " * 100, "a b " * 40, "x " * 34, "x " * 35, _story(2, 60), _story(2, 60),
        f"before {passage} after", f"{_story(3, 40)} {passage}", f"{passage} {_story(4, 20)} {passage}",
        " ".join(passage.split()[10:44]), "Ünï CÖDÉ\x85text\n\nline,two\nLINE two " * 3, "k" * 300 + " " + "k" * 70 + " End",
        *(_story(10 + i, 30, 40) for i in range(60)), _story(5, 30_000, 200),
    ]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    return [*enumerate(texts), (8, texts[8]), (8, texts[8])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, 1, "a", "b", "c", 2, "d", 3) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(documents, no_documents, rows):
    split = [(i, BLANK.findall(t or "")) for i, t in rows]
    seen = Counter(tuple(w[j : j + 35]) for _, w in split for j in range(len(w) - 34))
    expected = []
    for i, words in split:
        covered = {j + k for j in range(len(words) - 34) if seen[tuple(words[j : j + 35])] > 1 for k in range(35)}
        expected.append((i, len(words), len(covered), " ".join(w for j, w in enumerate(words) if j not in covered)))
    assert sorted(map(tuple, remove_repeated_passages(documents).collect())) == sorted(expected)
    assert remove_repeated_passages(no_documents).count() == 0


def _features(text: str | None) -> tuple[int, list[int]]:
    words = [w.translate(LOWER) for w in TERM.findall(text or "")]
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(f.encode()) % importance_resampling.BUCKETS for f in features]


def test_resampling_equals_plain_python(spark, documents, no_documents, rows):
    target = [_story(1, 50), None, "CÖDÉ text", _story(20, 30, 40)]
    size = importance_resampling.BUCKETS
    corpus, wanted = (Counter(b for t in texts for b in _features(t)[1]) for texts in ([t for _, t in rows], target))
    total, total_wanted = corpus.total() + size, wanted.total() + size
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * total_wanted))) for b in range(size)]
    expected = []
    for i, text in rows:
        n_words, buckets = _features(text)
        weight = sum(gain[b] for b in buckets) // max(len(buckets), 1)
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([i, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None])
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[5] = rank
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance_resampling.resample(documents, targets).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str(tuple(r)) for r in expected)
    assert importance_resampling.resample(no_documents, targets).count() == 0
    assert importance_resampling.resample(documents, targets.limit(0)).count() == len(rows)


def _ranked(rows: list, queries: dict) -> list[tuple]:
    terms = [(i, Counter(w.translate(LOWER) for w in TERM.findall(t or ""))) for i, t in rows]
    n, length = sum(1 for _, c in terms if c), sum(c.total() for _, c in terms)
    holding = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in queries.items():
        own = {w.translate(LOWER) for w in TERM.findall(text or "")}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in own}
        scores = []
        for i, c in terms:
            spread = 50 + 50 * c.total() * n // length if length else 0
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * spread)) for t in own if t in c), i))
        best = sorted(s for s in scores if s[0] < 0)[: lexical_search.RESULTS]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 20])
def test_search_equals_scoring_every_document(spark, documents, no_documents, rows, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    queries = {0: _story(1, 50), 1: _story(12, 30, 40), 2: None, 3: "code cÖdÉ", 4: "w1 w2 w3 w4 w5 W6", 5: "unseen"}
    items = spark.createDataFrame([*queries.items(), (3, queries[3])], "item_id long, text string")
    found = lexical_search.search(documents, items)
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(rows, queries))
    assert lexical_search.search(no_documents, items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0


def test_ball_tree_finds_the_best_rows():
    rng = np.random.default_rng(3)
    rows, dimensions = 2000, 60
    # Clustered rows: each holds the dimensions of one of six groups.
    terms = np.concatenate([np.sort(rng.choice(10, 6, replace=False)) + 10 * (i % 6) for i in range(rows)])
    values = rng.integers(1, 1000, len(terms))
    weights = rng.integers(1, 50, dimensions)
    queries = ball_tree.SparseQueries(np.repeat(np.arange(6), 5), np.concatenate([np.arange(5) + 10 * i for i in range(6)]), weights)
    best = ball_tree.Best(queries.size, 7)
    tree = ball_tree.BallTree(np.arange(rows), np.arange(0, len(terms) + 1, 6), terms, values, queries)
    tree.search(best)
    dense = np.zeros((rows, dimensions), np.int64)
    dense[np.repeat(np.arange(rows), 6), terms] = values
    for i in range(6):
        scores = dense[:, 10 * i : 10 * i + 5] @ weights[10 * i : 10 * i + 5]
        expected = sorted(zip(-scores, range(rows), strict=True))[:7]
        assert sorted((-s, -r) for s, r in best.heaps[i]) == expected
