"""Mixing documents so that domains, languages and sources get target weights.

The tokens to select flow down a tree of domains, languages and sources.  A
node that has too little text takes what it can, and its shortage goes to its
siblings in proportion to their weights.  Only when a whole family is short does
the shortage reach the parent's siblings.  A leaf then repeats its documents for
full epochs and takes the rest as a prefix of one more, seeded, epoch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.llm.storage import stored

LEVELS = ("mix_domain", "mix_lang", "mix_source")
BUCKET_DOCUMENTS = 2_000
BYTES_PER_TOKEN = 4
MAX_EPOCHS = 4


def document_form(text_col: str = "text", long_from: int = 2_000) -> Column:
    """The domain of a document by its form: ``long`` from that many bytes on, else ``short``."""
    return F.when(F.octet_length(text_col) >= long_from, "long").otherwise("short")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    given = F.lit(1.0)
    for name, weight in weights.items():
        given = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(given)
    return given


def allot(leaves: DataFrame, total: Column, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Add ``budget``, the tokens that each leaf gets, to leaves with a ``capacity``.

    Among siblings, everyone gets the same tokens per weight, except those that
    run out first.  With siblings in the order in which they run out, that common
    level is the highest value of (tokens left) / (weights left).
    """
    parents = leaves.groupBy().agg(total.alias("budget")).withColumn("root", F.lit(1))
    keys: list[str] = ["root"]
    leaves = leaves.withColumn("root", F.lit(1))
    for level in LEVELS:
        children = leaves.groupBy(*keys, level).agg(F.sum("capacity").alias("room")).withColumn("weight", _weight(level, weights.get(level, {})))
        children = children.join(parents.withColumnRenamed("budget", "of_parent"), keys)
        siblings = Window.partitionBy(*keys)
        order = siblings.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(float("inf")), level)
        taken = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("even", F.when(left > 0, (F.col("of_parent") - taken) / left))
        budget = F.least("room", F.col("weight") * F.greatest(F.max("even").over(siblings), F.lit(0.0)))
        keys = [*keys, level]
        parents = children.select(*keys, F.coalesce(budget, F.lit(0.0)).alias("budget"))
    return leaves.join(parents, keys).drop("root")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
    domain: Column | None = None,
) -> DataFrame:
    """The rows that the mixture uses: each ``document`` and how often (``mix_copies``).

    ``document`` holds all columns of the input.  Beside it stand ``mix_domain``,
    ``mix_lang``, ``mix_source`` and ``mix_tokens``.

    ``weights`` gives relative weights by level (``mix_domain``, ``mix_lang``,
    ``mix_source``) and value; others weigh 1.  ``total_tokens`` defaults to the
    tokens of the input, so the mixture is as large as the corpus unless a limit of
    ``max_epochs`` makes it smaller.  Tokens are estimated from bytes.  A document
    is never cut: a prefix ends before the document that would exceed the budget.
    A null language or source is a group of its own, and documents without text
    are left out.  Repeated rows are drawn one by one.
    """
    tokens = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    marked = documents.where(F.octet_length("text") > 0).select(
        F.struct("*").alias("document"),
        (document_form() if domain is None else domain).alias("mix_domain"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("mix_lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("mix_source"),
        tokens.alias("mix_tokens"),
        place.alias("mix_place"),
    )
    # Fine buckets of the seeded order: sums over them place the end of a prefix
    # without sorting a leaf, and only the bucket that holds it is sorted.
    fine = F.shiftrightunsigned("mix_place", 40)
    slots = marked.groupBy(*LEVELS, fine.alias("slot")).agg(F.sum("mix_tokens").alias("tokens"), F.count("*").alias("n"))
    sized = slots.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.sum("n").alias("n"))
    leaves = stored(sized.withColumn("capacity", F.col("tokens").cast("double") * max_epochs), "mix-leaves")
    total = F.lit(float(total_tokens)) if total_tokens is not None else F.sum("tokens").cast("double")
    plan = allot(leaves, total, weights).withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    plan = plan.withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
    width = F.greatest(F.ceil(F.lit(float(1 << 24)) * BUCKET_DOCUMENTS / F.col("n")), F.lit(1)).alias("width")
    plan = stored(plan.select(*LEVELS, "epochs", "rest", width), "mix-plan")

    def bucket(of: Column) -> Column:
        return F.floor(of / F.col("width"))

    buckets = marked.select(*LEVELS, "mix_tokens", fine.alias("slot")).join(plan, [*LEVELS])
    buckets = buckets.groupBy(*LEVELS, "rest", bucket(F.col("slot")).alias("bucket")).agg(F.sum("mix_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("bucket")) - F.col("tokens")
    ends = buckets.withColumn("before", before).where("before <= rest").groupBy(*LEVELS).agg(F.max_by(F.struct("bucket", "before"), "bucket").alias("last"))
    plan = stored(plan.join(ends, [*LEVELS]).select(*LEVELS, "epochs", "rest", "width", "last.*"), "mix-ends")

    placed = marked.join(plan, [*LEVELS]).withColumn("own_bucket", bucket(fine))
    inner = placed.where("own_bucket != bucket").withColumn("mix_copies", F.col("epochs") + (F.col("own_bucket") < F.col("bucket")).cast("int"))
    upto = F.sum("mix_tokens").over(Window.partitionBy(*LEVELS).orderBy("mix_place").rowsBetween(Window.unboundedPreceding, 0))
    edge = placed.where("own_bucket = bucket").withColumn("upto", F.col("before") + upto)
    edge = edge.withColumn("mix_copies", F.col("epochs") + (F.col("upto") <= F.col("rest")).cast("int")).drop("upto")
    return inner.unionByName(edge).where("mix_copies > 0").select("document", *LEVELS, "mix_tokens", "mix_copies")


def repeated_documents(mixture: DataFrame) -> DataFrame:
    """The documents of a mixture, each as often as it is used."""
    return mixture.select("document", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))).select("document.*")
