"""Quality rules kept in a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps each measurement
and one bit per failed rule, so a new policy, or the question what a rule costs,
is a bitwise operation on the ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A rule's name and the SQL condition under which a document fails it."""

    name: str
    fails: str


# The position of a rule is its bit, so new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("word_length", "word_chars > 25 * n_words or word_chars < 2 * n_words"),
    Rule("repeated_neighbours", "100 * n_same_neighbours > 15 * n_words"),
    Rule("exclamations", "100 * n_exclamations > 20 * n_words"),
)
BASE_RULES = ("few_words", "repeated_windows")

# Versions of the policy: the rules that reject a document.
POLICIES = {
    "base": BASE_RULES,
    "2025-01": (*BASE_RULES, "symbols", "repeated_lines", "capitals", "word_length", "repeated_neighbours", "exclamations"),
}
CURRENT = "2025-01"


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def _hash(value: Column) -> Column:
    return F.xxhash64(value)


def _let(value: Column, body) -> Column:
    """Apply ``body`` to a value that is computed only once."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(hashes: Column) -> Column:
    """Words that lie in a window of words found at least twice, from the words' hashes."""
    rest = [F.slice(hashes, i + 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))) for i in range(WINDOW)]
    windows = F.transform(F.arrays_zip(*[r.alias(f"w{i}") for i, r in enumerate(rest)]), _hash)

    def covered(sorted_windows: Column) -> Column:
        following = F.slice(sorted_windows, 2, F.size(sorted_windows))
        pairs = F.filter(F.zip_with(sorted_windows, following, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))), lambda p: p.isNotNull())
        places = F.sort_array(F.array_distinct(F.flatten(pairs)))
        steps = _let(places, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(keys: Column) -> Column:
        placed = F.transform(keys, lambda key, at: F.struct(key.alias("hash"), at.alias("at")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_let(F.sort_array(placed), covered))

    return _let(windows, count)


def _count_chars(text: str, kept: str) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{kept}]+", ""))


def rule_ledger(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id``, the measurements, and ``failed``, a bit per failed rule.

    A null or empty text has no words, so it fails the rule on few words.  Rows
    with equal or null ids stay separate rows.  Columns named in ``carry`` are passed on.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *carry)
    words = F.filter(F.split("text", _SPACE), lambda w: w != "")
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), _hash)

    def measure(row: Column) -> Column:
        hashes, line_hashes = row["words"], row["lines"]
        same = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.when(a == b, 1).otherwise(0))
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"),
            F.size(line_hashes).cast("long").alias("n_lines"),
            (F.size(line_hashes) - F.size(F.array_distinct(line_hashes))).cast("long").alias("n_dup_lines"),
            _repeat_words(hashes).cast("long").alias("n_repeat_words"),
            F.aggregate(same, F.lit(0), lambda total, x: total + x).cast("long").alias("n_same_neighbours"),
        )

    counted = texts.select(
        "doc_id",
        *carry,
        _let(F.struct(F.transform(words, _hash).alias("words"), lines.alias("lines")), measure).alias("m"),
        F.char_length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        _count_chars("text", "#*$%&|<>").cast("long").alias("n_symbols"),
        _count_chars("text", r"\p{Lu}").cast("long").alias("n_capitals"),
        _count_chars("text", "!").cast("long").alias("n_exclamations"),
    )
    measured = counted.select("doc_id", *carry, "m.*", "word_chars", "n_symbols", "n_capitals", "n_exclamations")
    bits = [F.when(F.expr(rule.fails), 1 << i).otherwise(0) for i, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: str = CURRENT, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(policy_mask(policy)) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``n_failed``, and ``n_only``, the
    documents that would be kept without that rule.

    The ledger is first reduced to a count per distinct combination of bits.
    """
    mask = policy_mask(policy)
    combinations = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).count()
    used = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).alias("bit")) for i, r in enumerate(RULES) if mask >> i & 1])
    rows = combinations.select("failed", "count", F.inline(used))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    only = F.col("failed") == F.col("bit")
    return rows.groupBy("rule").agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"), F.sum(F.when(only, F.col("count")).otherwise(0)).alias("n_only"))
