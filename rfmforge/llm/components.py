"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.storage import StoredTables


def connected_components(links: DataFrame, passes: int | None = None) -> DataFrame:
    """The smallest vertex reachable from each linked vertex: ``vertex``, ``root``.

    With a number of ``passes`` the search ends early: vertices of one root are then
    connected, but a component may still have several roots.

    ``links`` holds pairs ``a``, ``b`` of longs.  Each pass hangs all neighbours of
    a vertex under the smallest of them, first those above the vertex and then
    those below, until every component is one star.  The minimum is aggregated
    before it is joined back, so a vertex with many neighbours is no hot task.
    """

    def hang(edges: DataFrame, upper: bool) -> DataFrame:
        if upper:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        joined = edges.join(least, "a")
        if upper:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(least.select("a", F.col("root").alias("b")))
        return moved.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    tables = StoredTables(links.sparkSession)
    edges = tables.put(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    for _ in range(passes or 0):
        edges = hang(hang(edges, upper=True), upper=False)
    before = state(edges) if passes is None else (0,)
    while before[0]:
        edges = tables.put(hang(hang(edges, upper=True), upper=False), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("vertex"), F.col("b").alias("root")), F.struct(F.col("b").alias("vertex"), F.col("b").alias("root")))))
    return ends.groupBy("vertex").agg(F.min("root").alias("root"))
