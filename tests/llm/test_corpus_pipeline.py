"""The stages of the corpus pipeline on small invented documents."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"word{n}" for n in rng.integers(0, 3000, 100))


@pytest.fixture(scope="module")
def kept(spark):
    """What each stage before the encoding returns, for clean, repeated, odd and rejected documents."""
    texts = {i: _prose(i) for i in range(20)} | {20: _prose(3), 21: _prose(4) + " end", 22: None, 23: "", 24: "too short"}
    # An invented credential.
    texts[25] = _prose(25) + " password=hunter2hunter2"
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    rows += [rows[0], (5, _prose(500), None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        out[name] = docs.collect()
    return out


def test_rejected_documents_go(kept):
    assert {22, 23, 24}.isdisjoint(r["doc_id"] for r in kept["quality rules"])
    assert len(kept["quality rules"]) == 25


def test_one_document_of_each_group_stays(kept):
    ids = [r["doc_id"] for r in kept["near duplicates"]]
    assert len(ids) == 22
    assert len({3, 20} & set(ids)) == len({4, 21} & set(ids)) == 1
    assert ids.count(0) == 1 and ids.count(5) == 2


def test_secrets_are_replaced_and_clean_texts_stay(kept):
    texts = {r["text"] for r in kept["secrets"]}
    assert _prose(25) + " [secret]" in texts
    assert _prose(7) in texts and len(kept["secrets"]) == 22


def test_every_stage_returns_the_columns_of_documents(kept):
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    assert all(list(rows[0].asDict()) == names for rows in kept.values())
