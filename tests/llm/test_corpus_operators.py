"""Corpus operators against plain Python on small invented documents.

All texts, addresses and credentials here are made up for the tests.
"""

import collections
import os
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from rfmforge.llm import byte_bpe, jaccard_join, nearest_vectors, personal_data, quality_model, quality_rules
from rfmforge.llm import repeated_text, secret_scan, source_mixing, token_shards
from rfmforge.llm.chunk_encoder import ChunkEncoder, split_at_whitespace
from rfmforge.llm.storage import new_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n long, node string, data string, epochs int, row string"
COMMON = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions near an old stone bridge "


def _story(seed: int, words: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [f"w{n}" for n in rng.integers(0, 5000, words)]


def _texts() -> list[str | None]:
    story = _story(1, 120)
    near = [*story[:60], "changed", *story[61:]]
    far = [*story[:60], *_story(2, 60)]
    passage = " ".join(_story(3, 120))
    return [
        None, "", "   \n\t ", "One", "one", " ".join(story), " ".join(story), " ".join(near), " ".join(far),
        "Ünï cödé \U0001f600 text", "before " + passage + " after", "other start " + passage, "a" * 1500,
        COMMON * 12, "ab" * 400 + "c", "line one\nline one\nline two\n" + COMMON,
    ]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """One row per text, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", 1, "x", "y", 2, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    rows = df.collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_rule_measurements(documents, no_documents, texts):
    found = _by_id(quality_rules.rule_ledger(documents))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = collections.Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        repeated = {j + k for j in range(len(words) - 4) if windows[tuple(words[j : j + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len(repeated)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert bool(row["failed"] & 1) == (len(words) < 10)
    assert quality_rules.rule_ledger(no_documents).count() == 0


def test_ablation_counts_documents_that_one_rule_rejects(documents):
    ledger = quality_rules.rule_ledger(documents)
    mask = quality_rules.policy_mask("base")
    failed = [r["failed"] & mask for r in ledger.collect()]
    costs = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(ledger, "base").collect()}
    assert costs["few_words"] == (sum(f & 1 for f in failed), failed.count(1))
    assert costs["repeated_windows"] == (sum(f >> 1 & 1 for f in failed), failed.count(2))


def test_mixture_reaches_target_shares(spark, no_documents):
    rows = [(i, "word " * 200, "en" if i % 4 else "de", "s", 1, "x", "y", 2, "z") for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = {"mix_lang": {"en": 1.0, "de": 1.0}}
    mixture = source_mixing.mix_sources(docs, weights)
    used = collections.Counter()
    for row in mixture.select("mix_lang", "mix_tokens", "mix_copies").collect():
        used[row["mix_lang"]] += row["mix_tokens"] * row["mix_copies"]
    assert used["en"] / used.total() == pytest.approx(0.5, abs=0.01)
    assert source_mixing.repeated_documents(mixture).columns == docs.columns
    assert source_mixing.mix_sources(no_documents, weights).count() == 0


def test_mixture_gives_a_shortage_to_siblings_first(spark):
    leaves = [("a", "x", "s", 10.0), ("a", "y", "s", 1000.0), ("b", "x", "s", 1000.0)]
    leaves = spark.createDataFrame(leaves, "mix_domain string, mix_lang string, mix_source string, capacity double")
    total = source_mixing.F.lit(400.0)
    budget = {(r["mix_domain"], r["mix_lang"]): r["budget"] for r in source_mixing.allot(leaves, total, {}).collect()}
    assert budget == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200})


def test_byte_bpe_equals_tiktoken_and_round_trips(documents, texts):
    ranks = {bytes([b]): b for b in range(256)}
    for token in (b" w", b"th", b"the", b" the", b"on", b"\xc3\xbc", b"12", b" w1"):
        ranks[token] = len(ranks)
    ranks = {t: r for t, r in ranks.items() if t not in (b" w1", b" the")}
    expected = tiktoken.Encoding("small", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = byte_bpe.tokenizer_from_ranks(ranks)
    decoded = _by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(documents, tokenizer), tokenizer))
    for i, text in enumerate(texts):
        assert np.frombuffer(decoded[i]["ids"], "<u4").tolist() == expected.encode(text or "", disallowed_special=())
        assert bytes(decoded[i]["decoded"]) == (text or "").encode()


def test_parts_of_a_split_character_share_its_span():
    tokenizer = byte_bpe.tokenizer_from_ranks({bytes([b]): b for b in range(256)})
    ids = np.array(list("aü".encode()), "<u4").tobytes()
    assert byte_bpe.token_spans(ids, tokenizer) == [(0, 1), (1, 2), (1, 2)]


def test_personal_data_by_form_and_by_context(spark):
    lines = [f"Please note member card A7-{i}xk{i} and my mail is user{i}@example.org today" for i in range(3)]
    known = [f"contact number is {10 + i}.0.0.{i} ok" for i in range(40)]
    unseen = ["contact number is QX77-8812 ok", "a batch of QX99-1234 was shipped"]
    other = [None, "", "call +49 (30) 1234567 or 4111 1111 1111 1111", "1.2.3.4.5.6.7.8 and 999.1.1.1", "@@ a@b a@b.c@d.e"]
    rows = list(enumerate([*lines, *known, *unseen, *other]))
    found = _by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))

    def values(i):
        return [(personal_data.KINDS[s["kind"]], rows[i][1][s["start"] : s["end"]]) for s in found[i]["found"]]

    assert ("email", "user1@example.org") in values(1)
    assert values(3) == [("ip", "10.0.0.0")]
    assert values(43) == [("context", "QX77-8812")]
    assert values(44) == values(45) == values(46) == []
    assert values(47) == [("phone", "+49 (30) 1234567"), ("card", "4111 1111 1111 1111")]
    assert values(48) == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert values(49) == [("email", "a@b.c")]


def test_patterns_are_trusted_by_others_only(spark):
    mixed = [("order no", f"known{i}", True) for i in range(45)] + [("order no", f"part{i}", False) for i in range(55)]
    first = [("member id", f"mail{i}", True) for i in range(200)] + [("member id", f"id{i}", False) for i in range(20)]
    second = [("signed by", f"id{i}", False) for i in range(20)] + [("signed by", "new", False)]
    mentions = spark.createDataFrame(mixed + first + second, "pattern string, value string, known boolean")
    assert {r["pattern"] for r in personal_data.trusted_patterns(mentions).collect()} == {"member id", "signed by"}


def test_similar_documents_equal_brute_force(documents, no_documents, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    found = _by_id(jaccard_join.similarity_components(documents))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), smallest[i]) for i, s in sets.items()}
    assert smallest[7] == 5 and smallest[8] == 8
    assert jaccard_join.similarity_components(no_documents).count() == 0


def test_secrets_by_form_and_by_entropy(spark):
    random = "q7Rz2LmX9vKp4TbW8sYh3NcD"
    texts = [None, "", f"key {random} end", 'Api_Key: "abc123" x', "token=ab", "AKIA" + "A1" * 8, "f0" * 12, "/usr/share/some/long/path/to/a/file", "é " + random]
    found = _by_id(secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    kinds = {i: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for i, r in found.items()}
    assert kinds == {
        0: [], 1: [], 2: [("entropy", 4, 28)], 3: [("assign", 0, 16)], 4: [],
        5: [("access", 0, 20)], 6: [("hex", 0, 24)], 7: [], 8: [("entropy", 2, 26)],
    }


def test_secrets_of_a_very_long_text_take_linear_time():
    # Made-up hexadecimal keys and random words; comparing each with all others would take hours.
    rng = np.random.default_rng(5)
    keys = [f"{a:016x}{b:016x}" for a, b in rng.integers(1 << 60, 1 << 62, (100_000, 2))]
    spans = secret_scan.scan(" k9QzX3vT8mWp2LrB7nYcD4hJs6GfE1tV ".join(keys))
    assert [kind for _, kind, _ in spans].count(2) == len(keys)
    assert [kind for _, kind, _ in spans].count(3) == len(keys) - 1


# The secrets are made up for this test.
@pytest.mark.parametrize(
    ("secret", "harmless"),
    [
        ("key-x8k2m9q4w7z1p5v3t6r0b8n2j4h7g1d5", "release-notes-for-version2-of-march-15th-2024"),
        ("X8K2M9Q4W7Z1P5V3T6R0B8N2J4H9", "ORDER-FORM-2024-PART-17-SECTION-B-COPY-3"),
        ("qRzLmXvKpTbWsYhNcDfGjQwZxVkM", "getHttpHeadersOfAllUploadedDocumentsById"),
    ],
)
def test_random_strings_of_every_alphabet_are_secrets(secret, harmless):
    assert secret_scan.scan(f"use {secret} here") == [(4, 3, 4 + len(secret))]
    assert secret_scan.scan(f"use {harmless} here") == []


def test_long_rows_of_marks_are_judged_at_once():
    assert secret_scan.scan("-" * 5000 + "9A") == secret_scan.scan("a-" * 2000 + "9A") == []


def test_window_entropy_equals_direct_computation():
    text = "aabbccddeeffgghh0123456789abcdefXYZ"

    def entropy(part):
        shares = np.array(list(collections.Counter(part).values())) / len(part)
        return float(-(shares * np.log2(shares)).sum())

    for window in (1, 5, 24):
        expected = max(entropy(text[i : i + window]) for i in range(len(text) - window + 1))
        assert secret_scan.highest_entropy(text, window) == pytest.approx(expected)


def test_wavelet_matrix_answers_like_the_plain_sequence():
    ids = np.random.default_rng(5).integers(0, 40, 1000).astype("<u4")
    matrix = token_shards.WaveletMatrix(token_shards.WaveletMatrix.build(ids))
    assert (matrix.ids() == ids).all()
    for at in (0, 63, 64, 65, 999):
        assert matrix.access(at) == ids[at]
    for token in (0, 7, 39, 100):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 300) == ((places >= 100) & (places < 300)).sum()
        assert [matrix.find(token, n) for n in range(len(places))] == places.tolist()
        assert matrix.find(token, len(places)) == -1


def test_token_shards_keep_the_order_of_documents(spark, documents, texts):
    vocabulary = {"[UNK]": 0, "the": 2, "quick": 3, "one": 4}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = new_path(spark, "shards")
    token_shards.write_shards(documents, path, tokenizer.to_str(), end_id=1)
    found = _by_id(token_shards.read_documents(spark, path))
    start = 0
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "").ids) + 1
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, n)
        start += n


@pytest.mark.parametrize("group_spans", [repeated_text.GROUP_SPANS, 0])
def test_repeated_strings_equal_brute_force(documents, no_documents, texts, monkeypatch, group_spans):
    monkeypatch.setattr(repeated_text, "GROUP_SPANS", group_spans)
    size = repeated_text.LEAST_BYTES
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(d[s : s + size] for d in data for s in range(len(d) - size + 1))
    found = _by_id(repeated_text.remove_repeats(documents))
    for i, d in enumerate(data):
        gone = {b for s in range(len(d) - size + 1) if counts[d[s : s + size]] > 1 for b in range(s, s + size)}
        assert bytes(found[i]["kept"]) == bytes(x for b, x in enumerate(d) if b not in gone)
        assert found[i]["n_removed"] == len(gone)
        assert found[i]["n_spans"] == sum(b - 1 not in gone for b in gone)
    assert repeated_text.remove_repeats(no_documents).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 16))
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, x[0].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 3"), 5).collect()
    right = 0
    for query in range(3, 300, 20):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        distance[query] = np.inf
        expected = np.lexsort((np.arange(300), distance))[:5]
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(r["score"] == pytest.approx(distance[r["vec_id"]]) for r in mine)
        right += len(set(expected) & {r["vec_id"] for r in mine})
    assert right >= 0.9 * 75
    assert {r["query_id"] for r in found} == set(range(3, 300, 20))


def test_quality_model_separates_held_out_texts(spark):
    rng = np.random.default_rng(4)
    good, bad = [f"good{i}" for i in range(60)], [f"bad{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choice(good if i % 2 else bad, 40)), i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(1000, 1), (5000, None)], "doc_id long, quality int")
    scores = {i: r["score"] for i, r in _by_id(quality_model.score_documents(docs, quality_model.train(docs, labels))).items()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)) >= 95
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1


def test_chunked_ids_equal_one_call_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        tokenizer_json = f.read()
    # Invented texts with special tokens, apostrophes, control and combining characters.
    texts = ["a<|endoftext|>b it's 'sorry '''s x_1\x1cA-B", "E\u0301a Ab\u00a0c \x00 ok", "ID42,x9 id42;X9 " * 3, " \n"]
    encoder = ChunkEncoder(tokenizer_json, split_at_whitespace, token_shards.ascii_words, special_tokens=True)
    plain = Tokenizer.from_str(tokenizer_json)
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
