"""Exact Jaccard similarity join of documents by their word windows.

The Jaccard distance is a metric, and the join works on regions of that space.
Two documents within the limit share a window among the first fifth of each
one's windows, in any order that all documents follow.  So every such window
stands for a region, and documents lie in all regions that a partner within the
limit could be in.  With rare windows first, most regions hold one document.

In each other region one document becomes the pivot, and the others' distances to
it are measured.  Those within the limit are linked.  The triangle inequality then
rules out most pairs of the rest, because partners are about equally far from the
pivot.  What remains is divided again by a new pivot, and the last few pairs are
measured directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.components import connected_components
from rfmforge.llm.storage import StoredTables
from rfmforge.llm.text_arrays import mixed, shingles, slices

WINDOW_WORDS = 5
LEAST_SIMILARITY = 80
SKETCH = 256
PIVOT_ROUNDS = 2
BLOCK_ROWS = 1_000
# The most frequent windows, which come last in the common order.  The list only
# saves work: any order gives the same links.
FREQUENT_WINDOWS = 1 << 20
FREQUENT_FROM = 8
_COUNTED_AT_ONCE = 4 << 20
_MISSING = np.zeros(0, np.uint64)


def _sets(part) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's row and its sorted window hashes."""
    values, text = shingles(part, WINDOW_WORDS)
    ends = np.searchsorted(text, np.arange(len(part) + 1))
    return ((row, values[ends[row] : ends[row + 1]]) for row in range(len(part)))


def _node(values: np.ndarray) -> int | None:
    """A 64-bit name of a set of windows; null for an empty one."""
    return int(mixed(values + np.uint64(0x51ED270B)).sum(dtype=np.uint64).astype(np.int64)) if len(values) else None


def _frequent_windows(texts: DataFrame) -> np.ndarray:
    """The windows that many documents share, by descending count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= FREQUENT_FROM
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["window", "n"])

        for batch in batches:
            for part in slices(batch.column(1)):
                held.append(shingles(part, WINDOW_WORDS)[0])
                size += len(held[-1])
                if size >= _COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    found = texts.mapInArrow(count, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "window").limit(FREQUENT_WINDOWS).toArrow()
    return top.column("window").to_numpy().view(np.uint64)


def _describe(texts: DataFrame) -> DataFrame:
    """Per document its set's name and size, a count sketch, and the windows of its regions."""
    frequent = _frequent_windows(texts)
    by_value = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast((frequent[by_value], by_value))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = shared.value

        def first_windows(values: np.ndarray) -> np.ndarray:
            size = len(values) - -(-LEAST_SIMILARITY * len(values) // 100) + 1
            if not len(known):
                return values[:size]
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            often = known[at] == values
            rare = values[~often][:size]
            late = np.argsort(-place[at[often]])[: size - len(rare)]
            return np.concatenate([rare, values[often][late]])

        for batch in batches:
            for part in slices(batch.column(1)):
                rows = []
                for _, values in _sets(part):
                    sketch = np.minimum(np.bincount((values >> np.uint64(56)).astype(np.int64), minlength=SKETCH), 255).astype(np.uint8)
                    rows.append((_node(values), len(values), sketch.tobytes(), first_windows(values).view(np.int64) if len(values) else []))
                nodes, sizes, sketches, regions = zip(*rows, strict=True)
                columns = [batch.column(0).slice(part.first_row, len(part)), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())]
                columns += [pa.array(sketches, pa.binary()), pa.array(regions, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n", "sketch", "regions"])

    return texts.mapInArrow(describe, "doc_id long, node long, n long, sketch binary, regions array<long>")


def _shared_regions(nodes: DataFrame) -> DataFrame:
    """Regions (``region``, ``node``) that hold two documents or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, int] | None = None
        sent = False
        for batch in batches:
            region, node = (batch.column(i).to_numpy() for i in (0, 1))
            if last is not None:
                region, node = np.append(last[0], region), np.append(last[1], node)
            same = region[1:] == region[:-1]
            out = np.zeros(len(region), bool)
            out[1:] |= same
            out[:-1] |= same
            if last is not None and sent:
                out[0] = False
            last, sent = (region[-1], node[-1]), bool(out[-1]) or bool(last is not None and sent and len(region) == 1)
            yield pa.RecordBatch.from_arrays([pa.array(region[out]), pa.array(node[out])], ["region", "node"])

    rows = nodes.select(F.explode("regions").alias("region"), "node")
    return rows.repartition("region").sortWithinPartitions("region").mapInArrow(keep, "region long, node long")


def _different_regions(regions: DataFrame) -> DataFrame:
    """One region of each set of documents; similar texts share many windows, whose regions are the same."""
    content = [F.count("*").alias("size"), *(F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"content_{i}") for i in range(2))]
    chosen = regions.groupBy("region").agg(*content).groupBy("size", "content_0", "content_1").agg(F.min("region").alias("region"))
    return regions.join(chosen.select("region"), "region", "left_semi")


def _distance_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At least how many windows only one of two documents has, from their sketches."""
    return np.abs(a.astype(np.int16) - b.astype(np.int16)).sum(-1, dtype=np.int64)


def _within(difference: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets that differ in so many windows, of so many in all, reach the similarity."""
    return 100 * (sizes - difference) >= LEAST_SIMILARITY * (sizes + difference)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _window_sets(texts: DataFrame, needed: DataFrame, tables: StoredTables) -> DataFrame:
    """The whole sets of the ``needed`` documents (``node``, ``first``): ``node`` and ``windows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                names, sets = zip(*((_node(values), values.tobytes()) for _, values in _sets(part)), strict=True)
                columns = [batch.column(0).slice(part.first_row, len(part)), pa.array(names, pa.int64()), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["first", "node", "windows"])

    chosen = texts.join(needed.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = chosen.mapInArrow(pack, "first long, node long, windows binary").join(needed, ["node", "first"], "left_semi")
    return tables.put(sets.dropDuplicates(["node"]).select("node", "windows"), "window-sets")


def _bounded(pairs: DataFrame, nodes: DataFrame, tables: StoredTables) -> DataFrame:
    """Each pair's least distance by its sketches: ``a``, ``b``, ``low``, and ``open`` where they could be similar."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
                least = np.maximum(_distance_bound(_sketches(batch.column("s_a")), _sketches(batch.column("s_b"))), np.abs(batch.column("n_a").to_numpy() - batch.column("n_b").to_numpy()))
                columns = [batch.column("a"), batch.column("b"), pa.array(2 * least / (sizes + least)), pa.array(_within(least, sizes))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "low", "open"])

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))

    return tables.put(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(bound, "a long, b long, low double, open boolean"), "bounded-pairs")


def _measured(open_pairs: DataFrame, nodes: DataFrame, texts: DataFrame, tables: StoredTables) -> DataFrame:
    """Each pair's distance by its whole sets: ``a``, ``b``, ``low``, ``high`` (both the distance) and ``linked``.

    Only the documents of these pairs are read again for their sets.
    """
    ends = open_pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _window_sets(texts, tables.put(nodes.select("node", "first").join(ends, "node"), "open-documents"), tables)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = zip(batch.column("w_a"), batch.column("w_b"), strict=True)
            sizes, common = [], []
            for a, b in pair:
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                sizes.append(len(a) + len(b))
                common.append(len(np.intersect1d(a, b, assume_unique=True)))
            sizes, common = np.array(sizes, np.int64), np.array(common, np.int64)
            difference = sizes - 2 * common
            columns = [batch.column("a"), batch.column("b"), pa.array(2 * difference / np.maximum(sizes + difference, 1)), pa.array(_within(difference, sizes))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "low", "linked"])

    whole = open_pairs.join(sets.select(F.col("node").alias("a"), F.col("windows").alias("w_a")), "a")
    whole = whole.join(sets.select(F.col("node").alias("b"), F.col("windows").alias("w_b")), "b")
    exact = whole.mapInArrow(compare, "a long, b long, low double, linked boolean").withColumn("high", F.col("low"))
    return tables.put(exact, "measured-pairs")


def _unsettled(regions: DataFrame, links: DataFrame, tables: StoredTables) -> DataFrame:
    """Regions whose documents are not all known to be connected yet, with ``root``."""
    roots = connected_components(links, passes=1).withColumnRenamed("vertex", "node")
    rows = regions.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed_regions = rows.groupBy("region").agg(F.min("root").alias("low_root"), F.max("root").alias("high_root")).where("low_root != high_root")
    return tables.put(rows.join(mixed_regions.select("region"), "region", "left_semi"), "regions")


def _remaining_pairs(regions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of a region that sizes, pivot distances and sketches leave possible.

    A region is dealt in blocks, and every two blocks meet in one group.
    """
    counted = regions.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = regions.join(nodes.select("node", "n", "sketch"), "node").join(counted, "region").withColumn("block", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("*", other).withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))

    def possible(table: pa.Table) -> pa.Table:
        node, root, n, low, high, block = (table.column(c).to_numpy() for c in ("node", "root", "n", "low", "high", "block"))
        sketch = _sketches(table.column("sketch").combine_chunks())
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        firsts, seconds = [_MISSING.view(np.int64)], [_MISSING.view(np.int64)]
        limit = 1 - LEAST_SIMILARITY / 100 + 1e-9
        for i in np.flatnonzero(block == left):
            fits = (root != root[i]) & (100 * np.minimum(n, n[i]) >= LEAST_SIMILARITY * np.maximum(n, n[i]))
            fits &= (low - high[i] <= limit) & (low[i] - high <= limit)
            fits &= node > node[i] if left == right else block == right
            at = np.flatnonzero(fits)
            at = at[_within(_distance_bound(sketch[at], sketch[i]), n[at] + n[i])]
            firsts.append(np.minimum(node[at], node[i]))
            seconds.append(np.maximum(node[at], node[i]))
        return pa.table({"a": np.concatenate(firsts), "b": np.concatenate(seconds)})

    return dealt.groupBy("region", "left", "right").applyInArrow(possible, "a long, b long").distinct()


def similarity_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that a chain of similar texts connects: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when their sets of five-word windows, with A to Z in
    lower case, have a Jaccard similarity of 0.8 or more.  A shorter text is one
    window.  ``component_id`` is the smallest id in the group.  Null texts and texts
    without words are linked with nothing, and neither are rows with a null id,
    whose ``component_id`` is null.  Repeated rows stay separate rows of one group.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tables = StoredTables(documents.sparkSession)
    described = tables.put(_describe(texts), "described")
    usable = described.where("doc_id is not null and node is not null")
    first = usable.groupBy("node").agg(F.min("doc_id").alias("first"))
    nodes = usable.join(first, "node").where("doc_id = first").dropDuplicates(["node"])
    nodes = tables.put(nodes.select("node", "first", "n", "sketch", "regions"), "nodes")
    described = tables.put(described.select("doc_id", "n", "node"), "described")

    shared = tables.put(_shared_regions(nodes), "shared-windows")
    nodes = tables.put(nodes.drop("regions"), "nodes")
    regions = tables.put(_different_regions(shared), "regions")
    tables.drop("shared-windows")
    links = None
    for _ in range(PIVOT_ROUNDS):
        pivots = regions.groupBy("region").agg(F.min("node").alias("pivot"))
        placed = regions.select("region", "node", *[c for c in regions.columns if c == "root"]).join(pivots, "region").where("node != pivot")
        pairs = placed.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
        bounded = _bounded(pairs, nodes, tables)
        exact = _measured(bounded.where("open").select("a", "b"), nodes, texts, tables)
        near = exact.where("linked").select("a", "b")
        links = tables.put(near if links is None else links.unionByName(near), "links")
        far = bounded.where("not open").select("a", "b", "low", F.lit(1.0).alias("high"))
        bounds = exact.select("a", "b", "low", "high").unionByName(far).withColumnsRenamed({"a": "pivot", "b": "node"})
        regions = _unsettled(placed.join(bounds, ["pivot", "node"]).select("region", "node", "low", "high"), links, tables)
    tables.drop("bounded-pairs", "window-sets")
    rest = _measured(tables.put(_remaining_pairs(regions, nodes), "remaining-pairs"), nodes, texts, tables)
    links = tables.put(links.unionByName(rest.where("linked").select("a", "b")), "links")
    tables.drop("remaining-pairs", "regions", "window-sets", "open-documents", "measured-pairs")

    roots = connected_components(links).withColumnRenamed("vertex", "node")
    grouped = nodes.select("node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = tables.put(grouped.join(smallest, "root").select("node", "component_id"), "labels")
    tables.drop("nodes", "links")
    joined = described.join(labels, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
