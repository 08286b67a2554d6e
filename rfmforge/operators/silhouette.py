"""Exact and probe-sampled Euclidean silhouettes, for many labellings at once.

The silhouette needs every probe row's mean distance to each cluster.
Rows are hashed into blocks of about ``block`` points per labelling; each
probe block is paired with each target block by an equi-join on
``(group, probe block, target block)`` -- a replicated block join, so no
key is hot and no row pair is ever emitted.  A NumPy kernel turns one
block pair into per-probe distance sums by target cluster, which a hash
aggregate adds up.  With ``probes`` set, a seeded hash sample of at most
that many probe rows per labelling is scored against all rows.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmforge.operators.kmeans import hash_unit
from rfmforge.operators.metrics import Z, assigned
from rfmforge.operators.ranking import global_positions, join_small, spread

BLOCK = 512
# Distance sums that a task holds before it passes them on.
ROWS_AT_ONCE = 1 << 16


def _pair_kernel(group: list[str]):
    """Distance sums of each pair of blocks; a task holds those of a few pairs at a time."""
    from rfmforge.operators.kernels import distance_sums

    def rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = column.offsets.to_numpy()
        return column.flatten().flatten().to_numpy().reshape(-1, 4), offsets - offsets[0]

    def joined(batch: pa.RecordBatch, ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
        pair, probe, label, other, total, count = (np.concatenate(v) for v in zip(*found, strict=True))
        columns = [batch.column(g).take(pa.array(pair)) for g in group] + [ids.take(pa.array(probe))]
        columns += [pa.array(label.astype("int32")), pa.array(other.astype("int32")), pa.array(total), pa.array(count.astype("int64"))]
        return pa.RecordBatch.from_arrays(columns, [*group, "customer_id", "label", "tlabel", "dsum", "cnt"])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (probes, p_at), (targets, t_at) = rows(batch.column("pblk")), rows(batch.column("tblk"))
            ids, found, size = batch.column("pids").flatten(), [], 0
            for i in range(batch.num_rows):
                p, t = probes[p_at[i]:p_at[i + 1]], targets[t_at[i]:t_at[i + 1]]
                labels, sums, counts = distance_sums(p[:, :3], t[:, :3], t[:, 3])
                n_p, n_l = sums.shape
                found.append((np.full(sums.size, i), np.repeat(np.arange(p_at[i], p_at[i + 1]), n_l), np.repeat(p[:, 3], n_l),
                              np.tile(labels, n_p), sums.reshape(-1), np.tile(counts, n_p)))
                size += sums.size
                if size >= ROWS_AT_ONCE:
                    yield joined(batch, ids, found)
                    found, size = [], 0
            if found:
                yield joined(batch, ids, found)

    return fn


def silhouette_of(points: DataFrame, group: list[str], label: str = "label", probes: int | None = None,
                  seed: int = 7, block: int = BLOCK) -> DataFrame:
    """Silhouette per group; ``estimated`` tells whether probes were sampled.

    Returns ``group + [assigned, clusters, silhouette, estimated]``.  NULL
    with fewer than 3 assigned rows, fewer than 2 clusters, or when every
    assigned row is its own cluster.
    """
    universe = points.select(*group).distinct()
    a = assigned(points, label).select(*group, "customer_id", *Z, F.col(label).cast("int").alias("label"))
    stats = a.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.countDistinct("label").alias("_k"))
    a = join_small(a, stats, group)
    a = a.withColumn("_nb", F.ceil(F.col("_n") / block).cast("int"))
    vec = F.array(*[F.col(z) for z in Z], F.col("label").cast("double"))

    if probes is None:
        pr = a.withColumn("_est", F.lit(False))
    else:
        pool = a.where((F.col("_n") <= probes) |
                       (hash_unit(seed, F.col("customer_id")) < F.lit(1.25 * probes) / F.col("_n")))
        pool = pool.withColumn("_u", hash_unit(seed, F.col("customer_id")))
        ranked = global_positions(pool, [F.asc("_u"), F.asc("customer_id")], "_pos", group)
        pr = ranked.where(F.col("_pos") <= probes).drop("_u", "_pos").withColumn("_est", F.col("_n") > probes)
    pstats = pr.groupBy(*group).agg(F.count(F.lit(1)).alias("_np"))
    pr = join_small(pr, pstats, group).withColumn("_npb", F.ceil(F.col("_np") / block).cast("int"))

    pblocks = pr.withColumn("_pb", F.pmod(F.xxhash64(F.lit(seed + 1), "customer_id"), F.col("_npb"))).groupBy(
        *group, "_pb", "_nb").agg(F.collect_list(vec).alias("_p"), F.collect_list("customer_id").alias("_ids"))
    pblocks = pblocks.withColumn("_tb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).drop("_nb")
    tblocks = a.withColumn("_tb", F.pmod(F.xxhash64(F.lit(seed + 2), "customer_id"), F.col("_nb"))).groupBy(
        *group, "_tb").agg(F.collect_list(vec).alias("_t"))
    pairs = pblocks.join(tblocks, group + ["_tb"])

    gfields = [points.schema[g] for g in group]
    schema = T.StructType(gfields + [
        T.StructField("customer_id", T.StringType()), T.StructField("label", T.IntegerType()),
        T.StructField("tlabel", T.IntegerType()), T.StructField("dsum", T.DoubleType()),
        T.StructField("cnt", T.LongType())])
    pairs = spread(pairs, group + ["_pb", "_tb"], per_core=2)
    sums = pairs.select(*group, F.col("_p").alias("pblk"), F.col("_ids").alias("pids"),
                        F.col("_t").alias("tblk")).mapInArrow(_pair_kernel(group), schema)
    tot = sums.groupBy(*group, "customer_id", "label", "tlabel").agg(F.sum("dsum").alias("dsum"),
                                                                     F.sum("cnt").alias("cnt"))
    per = tot.groupBy(*group, "customer_id").agg(
        F.max(F.when(F.col("tlabel") == F.col("label"), F.col("dsum"))).alias("_own"),
        F.max(F.when(F.col("tlabel") == F.col("label"), F.col("cnt"))).alias("_oc"),
        F.min(F.when(F.col("tlabel") != F.col("label"), F.col("dsum") / F.col("cnt"))).alias("_b"),
    )
    a_ = F.col("_own") / (F.col("_oc") - 1)
    s = (F.when(F.col("_oc") <= 1, F.lit(0.0))
         .when(F.greatest(a_, F.col("_b")) == 0, F.lit(0.0))
         .otherwise((F.col("_b") - a_) / F.greatest(a_, F.col("_b"))))
    sil = per.groupBy(*group).agg(F.avg(s).alias("_s"))
    est = pr.groupBy(*group).agg(F.max("_est").alias("estimated"))
    out = universe.join(stats, group, "left").join(sil, group, "left").join(est, group, "left")
    valid = (F.col("_n") >= 3) & (F.col("_k") >= 2) & (F.col("_k") < F.col("_n"))
    return out.select(
        *group,
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("assigned"),
        F.coalesce(F.col("_k"), F.lit(0)).cast("bigint").alias("clusters"),
        F.when(valid, F.col("_s")).alias("silhouette"),
        F.coalesce(F.col("estimated"), F.lit(False)).alias("estimated"),
    )


def _labellings_kernel(group: list[str]):
    """Adds up, for each probe block, the distances to every cluster of every labelling."""

    def close(current: dict, probes: np.ndarray, ks: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        rows, first = [], 0
        for i, k in enumerate(ks):
            own = probes[:, 3 + i].astype(int)
            size, total = counts[first:first + k], sums[:, first:first + k]
            mine = total[np.arange(len(own)), own] / np.maximum(size[own] - 1, 1)
            others = np.where(size > 0, total / np.maximum(size, 1), np.inf)
            others[np.arange(len(own)), own] = np.inf
            nearest = others.min(axis=1)
            scale = np.maximum(mine, nearest)
            s = np.where((size[own] > 1) & (scale > 0) & np.isfinite(nearest), (nearest - mine) / np.where(scale > 0, scale, 1), 0.0)
            rows.append((int(k), float(s.sum()), len(own), int(np.count_nonzero(size))))
            first += k
        return pd.DataFrame(rows, columns=["k", "s", "n", "clusters"]).assign(**current)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = state = None
        for pdf in batches:
            for r in pdf.to_dict("records"):
                here = ({g: r[g] for g in group}, r["_pb"])
                if here != at:
                    if state is not None:
                        yield close(at[0], *state)
                    ks = np.asarray(r["_ks"], dtype=int)
                    probes = np.stack(r["_p"])
                    at, state = here, (probes, ks, np.zeros((len(probes), ks.sum())), np.zeros(ks.sum()))
                probes, ks, sums, counts = state
                target = np.stack(r["_t"])
                member = np.zeros((len(target), ks.sum()))
                columns = target[:, 3:].astype(int) + np.cumsum(ks) - ks
                member[np.arange(len(target))[:, None], columns] = 1.0
                distance = np.sqrt(sum((probes[:, j, None] - target[None, :, j]) ** 2 for j in range(3)))
                sums += distance @ member
                counts += member.sum(axis=0)
        if state is not None:
            yield close(at[0], *state)

    return fn


def silhouettes_by_k(points: DataFrame, labels: DataFrame, group: list[str], key: list[str], block: int = BLOCK) -> DataFrame:
    """Silhouette of a labelling for each k, with every distance computed once for all of them.

    ``labels``: ``group + key + [k, cluster_id]`` with ids from 0 to k - 1.  Returns
    ``group + [k, silhouette]``, with the rules of :func:`silhouette_of`.  Point blocks
    meet in pairs, and a task takes one pair at a time, so groups may be of any size.
    """
    wide = labels.groupBy(*group, *key).agg(F.array_sort(F.collect_list(F.struct("k", "cluster_id"))).alias("_l"))
    vector = F.concat(F.array(*[F.col(z) for z in Z]), F.transform("_l", lambda x: x["cluster_id"].cast("double")))
    sizes = points.groupBy(*group).agg(F.ceil(F.count("*") / block).alias("_nb"))
    rows = join_small(points.select(*group, *key, *Z).join(wide, group + key), sizes, group)
    number = F.pmod(F.xxhash64(*key), F.col("_nb"))
    blocks = rows.groupBy(*group, number.alias("_b")).agg(
        F.collect_list(vector).alias("_v"), F.first(F.transform("_l", lambda x: x["k"])).alias("_ks"), F.first("_nb").alias("_nb"))
    blocks = blocks.checkpoint(eager=True)
    probes = blocks.select(*group, F.col("_b").alias("_pb"), F.col("_v").alias("_p"), "_ks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_nb") - 1)).alias("_b"))
    pairs = probes.join(blocks.select(*group, "_b", F.col("_v").alias("_t")), group + ["_b"])
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("s", T.DoubleType()), T.StructField("n", T.LongType()),
                           T.StructField("clusters", T.LongType()), *[points.schema[g] for g in group]])
    found = spread(pairs, group + ["_pb"], per_core=2).sortWithinPartitions(*group, "_pb").select(
        *group, "_pb", "_ks", "_p", "_t").mapInPandas(_labellings_kernel(group), schema)
    total = found.groupBy(*group, "k").agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("clusters").alias("clusters"))
    return total.select(*group, "k", F.when((F.col("n") >= 3) & (F.col("clusters") >= 2) & (F.col("clusters") < F.col("n")), F.col("s") / F.col("n")).alias("silhouette"))


def stored_points(customers: DataFrame) -> DataFrame:
    from rfmforge.operators.metrics import _stored_points

    return _stored_points(customers)


def silhouette(customers: DataFrame) -> DataFrame:
    """Exact silhouette of each snapshot's stored labelling in standardized space."""
    return silhouette_of(stored_points(customers), ["dataset_id"]).drop("estimated")


def approx_silhouette(customers: DataFrame, probes: int = 10_000) -> DataFrame:
    """Silhouette from at most ``probes`` sampled probe rows against all rows."""
    return silhouette_of(stored_points(customers), ["dataset_id"], probes=probes).select(
        "dataset_id", "silhouette", "estimated")
