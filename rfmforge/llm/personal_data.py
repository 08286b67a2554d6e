"""Finding personal data by form and by the company it keeps.

Four patterns find e-mail and IP addresses, card and phone numbers.  What they
find then serves as seeds: the words before a seed are a context pattern, and a
pattern that mostly precedes personal data vouches for unknown identifiers that
follow it elsewhere.  These serve as seeds for their other patterns in the next
of a few rounds, and all identifiers behind trusted patterns are reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "context")
# Possessive parts and the check on what stands before keep long runs linear;
# \G allows a match right after the last one.
_MAIL = r"[A-Za-z0-9._%+-]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    "email": rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = r"(?<![A-Za-z0-9@.+-])(?=[A-Za-z-]*+[0-9])[A-Za-z0-9][A-Za-z0-9-]{6,30}+(?![A-Za-z0-9@-])"
CONTEXT_CHARS = 60
ROUNDS = 3
LEAST_SEEDS = 5
LEAST_TRUST = 0.8


def _matches(text: Column, pattern: str) -> Column:
    """Matches as structs of ``start``, ``end`` and ``value``, in order.

    The pieces between matches and the matches themselves alternate, so their
    lengths give every position.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(
        F.transform(F.split(text, pattern, -1), lambda piece: F.char_length(piece)),
        found,
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
    )
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def place(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.char_length(item["value"])
        grown = F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))))
        return F.struct(end.alias("at"), grown.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    placed = F.aggregate(F.filter(lengths, lambda item: item["value"].isNotNull()), start, place, lambda state: state["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")

    def add(digit: Column, at: Column) -> Column:
        number = digit.cast("int") * (at % 2 + 1)
        return number - F.when(number > 9, 9).otherwise(0)

    return F.aggregate(F.transform(digits, add), F.lit(0), lambda total, n: total + n) % 10 == 0


def _sound(kind: str, value: Column) -> Column:
    size = F.char_length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": size.between(14, 19) & _luhn(value),
        "phone": size.between(10, 15),
    }[kind]


def _spans(text: Column, kind: str) -> Column:
    sound = F.filter(_matches(text, PATTERNS[kind]), lambda m: _sound(kind, m["value"]))
    number = KINDS.index(kind)
    return F.transform(sound, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"], m["value"]))


def _mention(text: Column, span: Column, known: bool) -> Column:
    """An identifier's hash and the hash of the two words before it."""
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
    words = F.regexp_extract(F.lower(before), r"(\S+\s+\S+)\s*$", 1)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(known).alias("known"), F.xxhash64(span["value"]).alias("value"), F.when(words != "", F.xxhash64(words)).alias("pattern"))


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Context patterns that mostly precede personal data.

    ``mentions`` holds ``pattern``, ``value`` and ``known``.  A pattern's trust is
    the mean score of the distinct values it precedes, with one doubtful value
    added.  Known values score 1; an unknown value scores the trust of the best
    other pattern that is already trusted, so no pattern vouches for itself.  A
    pattern needs ``LEAST_SEEDS`` values with a score.
    """
    edges = stored(mentions.where("pattern is not null").groupBy("pattern", "value").agg(F.max("known").alias("known")), "context-edges")
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for step in range(rounds):
        mean = F.sum("score") / (F.count("*") + 1)
        trust = scored.groupBy("pattern").agg(mean.alias("trust"), F.count_if(F.col("score") > 0).alias("seeds"))
        trusted = stored(trust.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("trust") >= LEAST_TRUST)).select("pattern", "trust"), "trusted-patterns")
        if step == rounds - 1:
            break
        vouched = edges.where("not known").join(trusted, "pattern")
        best = vouched.groupBy("value").agg(F.max(F.struct("trust", "pattern")).alias("best"))
        second = vouched.join(best, "value").where("pattern != best.pattern").groupBy("value").agg(F.max("trust").alias("second"))
        other = F.when(F.col("pattern") == F.col("best.pattern"), F.col("second")).otherwise(F.col("best.trust"))
        score = F.when(F.col("known"), 1.0).otherwise(F.coalesce(other, F.lit(0.0)))
        scored = edges.join(best, "value", "left").join(second, "value", "left").select("pattern", "value", score.alias("score"))
    return trusted.select("pattern")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, its spans ``(start, kind, end)`` in order.

    ``kind`` is a position in ``KINDS``.  Positions count code points, and ends are
    exclusive.  Null and empty texts have no personal data.  Rows with equal or
    null ids stay separate rows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    kinds = [_spans(text, kind) for kind in PATTERNS]
    spans = texts.select("doc_id", "text", F.concat(*kinds).alias("base"), _matches(text, IDENTIFIER).alias("others"))
    free = F.filter("others", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    known = F.transform("base", lambda s: _mention(text, s, True))
    unknown = F.transform(free, lambda s: _mention(text, s, False))
    base = F.transform("base", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    rows = stored(spans.select(F.monotonically_increasing_id().alias("row"), "doc_id", base.alias("base"), F.concat(known, unknown).alias("mentions")), "personal-data")

    mentions = rows.select("row", F.inline("mentions"))
    vouched = mentions.where("not known").join(trusted_patterns(mentions), "pattern")
    extra = F.struct("start", F.lit(KINDS.index("context")).alias("kind"), "end")
    more = vouched.groupBy("row").agg(F.collect_list(extra).alias("more"))
    found = F.sort_array(F.concat("base", F.coalesce("more", F.array().cast("array<struct<start: int, kind: int, end: int>>"))))
    return rows.join(more, "row", "left").select("doc_id", found.alias("found"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
