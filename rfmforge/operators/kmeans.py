"""Batched k-means: every (group, k, restart) run advances in the same pass.

A per-dataset loop of MLlib fits would launch thousands of tiny jobs, and
collecting a dataset into one task breaks when one dataset is huge.  Groups
of bounded size are therefore fitted inside one task each, all runs of a
group together.  For larger groups each Lloyd step is one distributed job
for *all* runs that still move: every task assigns its points and returns
sums per (group, run, cluster), which a hash aggregate adds up.  Only these
sums, a few rows per run, reach the driver, which holds the centroids.  When
the centroids hardly move any more, a bounded number of points near the edges
of clusters joins them, and the last steps need no more passes over the rest.

Initial centroids are distinct points with the smallest seeded hash (a
bounded hash-sampled pool per run), empty clusters are re-seeded with the
farthest point of the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmforge.operators.ranking import join_small, spread

UNIT = float(1 << 53)
# Groups of at most this many points (about 12 MB of features) are fitted
# inside a single task; larger groups use the distributed Lloyd loop, where
# each step's work is large enough to amortise the job overhead.
LOCAL_LIMIT = 500_000
# Points near the edges of clusters that the driver holds at once, for all runs together.
NEAR_POINTS = 1 << 20
# Distances by which points are counted that could change sides if the centroids moved so far.
REACHES = 0.5 ** np.arange(3, 20)
# Above this many groups the nested centroid table is shuffle-joined, not broadcast.
BROADCAST_GROUPS = 20_000


def hash_unit(seed: int, *cols: Column) -> Column:
    """A reproducible pseudo-uniform value in [0, 1) from a seed and key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)).cast("double") / F.lit(UNIT)


def _d2(point: list[Column], cent: Column, features: list[str]) -> Column:
    return sum((point[i] - cent[f"c{i}"]) ** 2 for i in range(len(features)))


def _nest(cents: DataFrame, group: list[str], n_feat: int) -> DataFrame:
    per_run = cents.groupBy(*group, "run").agg(
        F.collect_list(F.struct("cluster_id", *[F.col(f"c{i}") for i in range(n_feat)])).alias("cents"))
    return per_run.groupBy(*group).agg(F.collect_list(F.struct("run", "cents")).alias("_runs"))


def assign(points: DataFrame, cents: DataFrame, group: list[str], features: list[str],
           broadcast: bool | None = None) -> DataFrame:
    """Nearest centroid of every run for every point: adds ``run, cluster_id, d2``."""
    nested = _nest(cents, group, len(features))
    if broadcast is None:
        j = join_small(points, nested, group)
    elif broadcast:
        j = points.join(F.broadcast(nested), group)
    else:
        j = points.join(nested, group)
    p = [F.col(f) for f in features]

    def best(r):
        scored = F.transform(r["cents"], lambda c: F.struct(_d2(p, c, features).alias("d2"), c["cluster_id"].alias("cid")))
        return F.struct(r["run"].alias("run"), F.array_min(scored).alias("b"))

    out = j.select(*points.columns, F.explode(F.transform("_runs", best)).alias("_a"))
    return out.select(*points.columns, F.col("_a.run").alias("run"), F.col("_a.b.cid").alias("cluster_id"),
                      F.col("_a.b.d2").alias("d2"))


def runs_literal(runs: list[tuple[int, int]]) -> Column:
    """The ``(k, restart)`` grid as an array literal of ``struct(run, k, restart)``."""
    return F.array(*[F.struct(F.lit(i).alias("run"), F.lit(k).alias("k"), F.lit(r).alias("restart"))
                     for i, (k, r) in enumerate(runs)])


def initial_centroids(points: DataFrame, group: list[str], key: list[str], features: list[str],
                      runs: Column, seed: int, pool: int = 4096) -> DataFrame:
    """k distinct points per run with the smallest seeded hash.

    Only a hash-sampled pool of about ``pool`` points per run is shuffled;
    for groups up to ``pool`` rows every point is a candidate.
    """
    n = points.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    pj = join_small(points, n, group)
    c = pj.withColumn("_r", F.explode(runs)).select("*", "_r.run", "_r.k", "_r.restart").drop("_r")
    c = c.where(F.col("_n") >= F.col("k"))
    u = hash_unit(seed, F.col("restart"), *[F.col(x) for x in key])
    c = c.withColumn("_u", u).where(F.col("_u") < F.least(F.lit(1.0), F.lit(float(pool)) / F.col("_n")))
    c = c.groupBy(*group, "run", "k", *features).agg(F.min("_u").alias("_u"))
    w = Window.partitionBy(*group, "run").orderBy("_u", *features)
    c = c.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col("k"))
    return c.select(*group, "run", "k", (F.col("_rn") - 1).cast("int").alias("cluster_id"),
                    *[F.col(f).alias(f"c{i}") for i, f in enumerate(features)])


def _nearest(x: list[np.ndarray], c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest centre, its squared distance, and how far all centres may move before that can change."""
    lab = np.zeros(len(x[0]), np.int64)
    own, second = np.full((2, len(lab)), np.inf)
    for at, centre in enumerate(c):
        d2 = sum((v - centre[j]) ** 2 for j, v in enumerate(x))
        lab[d2 < own] = at
        second = np.minimum(second, np.maximum(own, d2))
        own = np.minimum(own, d2)
    return lab, own, (np.sqrt(second) - np.sqrt(own)) / 2


def _step_fn(cents: dict[tuple[int, int], np.ndarray], n_feat: int, reach: dict[tuple[int, int], float] | None = None):
    """Assigns points to the nearest centroid of each run; sums per ``(_g, run, cluster_id)`` and the farthest point.

    With ``reach``, returns per ``(_g, run)`` the sums of the points that keep their centroid
    while none moves farther than that, and the other points themselves.
    """

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {at: np.zeros((len(c), n_feat + 2)) for at, c in cents.items()}
        far = {at: np.full((len(c), n_feat + 1), -1.0) for at, c in cents.items()}
        within = {at: np.zeros((len(c), len(REACHES))) for at, c in cents.items()}
        near: dict[tuple[int, int], list[np.ndarray]] = {at: [] for at in cents}
        for batch in batches:
            groups, *values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for g in np.unique(groups):
                x = [v[groups == g] for v in values]
                for at in (at for at in cents if at[0] == g):
                    c = cents[at]
                    lab, own, free = _nearest(x, c)
                    close = np.flatnonzero(free <= REACHES[0])
                    places = len(REACHES) - np.searchsorted(REACHES[::-1], free[close]) - 1
                    within[at] += np.bincount(lab[close] * len(REACHES) + places, minlength=within[at].size).reshape(within[at].shape)
                    most = int(own.argmax())
                    if own[most] > far[at][lab[most], 0]:
                        far[at][lab[most]] = [own[most], *(v[most] for v in x)]
                    kept = x
                    if reach:
                        stays = free > reach[at]
                        near[at].append(np.stack([v[~stays] for v in x], axis=1))
                        lab, own, kept = lab[stays], own[stays], [v[stays] for v in x]
                    for j, weights in enumerate([None, own, *kept]):
                        sums[at][:, j] += np.bincount(lab, weights, len(c))
        if reach:
            rows = [(*at, np.hstack([sums[at], within[at]]).ravel().tolist(), np.concatenate(near[at]).tobytes()) for at in cents if near[at]]
        else:
            rows = [(*at, j, *sums[at][j], *within[at][j], far[at][j].tolist()) for at in cents for j in np.flatnonzero(sums[at][:, 0])]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*rows)], [f"v{i}" for i in range(len(rows[0]))])

    return fn


def _renamed(kernel, names: list[str]):
    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernel(batches):
            yield batch.rename_columns(names)

    return renamed


def _step(points: DataFrame, cents: dict[tuple[int, int], np.ndarray], n_feat: int) -> list:
    names = ["n", "sse", *[f"s{i}" for i in range(n_feat)], *[f"w{i}" for i in range(len(REACHES))]]
    schema = "_g long, run long, cluster_id long, " + ", ".join(f"{n} double" for n in names) + ", far array<double>"
    kernel = _renamed(_step_fn(cents, n_feat), ["_g", "run", "cluster_id", *names, "far"])
    return points.mapInArrow(kernel, schema).groupBy("_g", "run", "cluster_id").agg(
        *[F.sum(n).alias(n) for n in names], F.max("far").alias("far")).collect()


def _steps_near_edges(points: DataFrame, cents: dict[tuple[int, int], np.ndarray], reach: dict[tuple[int, int], float],
                      n_feat: int, tol: float) -> dict[tuple[int, int], tuple[np.ndarray, float | None, np.ndarray]]:
    """Many steps of each run from one pass over the points.

    While no centroid leaves its ``reach``, only the points near an edge between two
    clusters can change sides, so the steps need these and the sums of the others.
    Returns the centroids, the inertia of a run that has come to rest, and the counts by
    :data:`REACHES` around the centroids of the pass.
    """
    kernel = _renamed(_step_fn(cents, n_feat, reach), ["_g", "run", "sums", "near"])
    parts: dict[tuple[int, int], list] = {at: [] for at in cents}
    for r in points.mapInArrow(kernel, "_g long, run long, sums array<double>, near binary").collect():
        parts[r["_g"], r["run"]].append(r)
    found = {}
    for at, start in cents.items():
        sums = np.sum([r["sums"] for r in parts[at]], axis=0).reshape(len(start), -1)
        near = np.concatenate([np.frombuffer(r["near"]).reshape(-1, n_feat) for r in parts[at]]).T
        total, within = sums[:, 2:2 + n_feat], sums[:, 2 + n_feat:].sum(axis=0)
        c, inertia = start, None
        while inertia is None and np.sqrt(((c - start) ** 2).sum(axis=1)).max() < reach[at]:
            lab, own, _ = _nearest(list(near), c)
            counts = sums[:, 0] + np.bincount(lab, minlength=len(c))
            if not counts.all():
                break
            new = np.stack([(total[:, j] + np.bincount(lab, v, len(c))) / counts for j, v in enumerate(near)], axis=1)
            if ((new - c) ** 2).sum(axis=1).max() <= tol * tol:
                # Squared distances of the settled points, moved from the first centroids to these.
                shift = c - start
                from_start = total - sums[:, :1] * start
                inertia = float(own.sum() + sums[:, 1].sum() - 2 * (shift * from_start).sum() + (sums[:, :1] * shift ** 2).sum())
            c = new
        found[at] = c, inertia, within
    return found


def _reach(within: np.ndarray, moved: float, limit: int) -> float:
    """How far centroids may move until more than ``limit`` points can change sides; 0 if that is too near to be of use.

    ``within`` counts the points by :data:`REACHES` before the centroids ``moved``.
    """
    fits = np.flatnonzero(np.cumsum(within[::-1])[::-1] <= limit)
    widest = REACHES[fits[0]] if len(fits) else 0.0
    return widest - moved if 2 * moved < widest else 0.0


def lloyd(points: DataFrame, cents: dict[tuple[int, int], np.ndarray], tol: float = 1e-10, near_points: int = NEAR_POINTS
          ) -> tuple[dict[tuple[int, int], np.ndarray], dict[tuple[int, int], float]]:
    """Iterate assignment and mean steps until no centroid moves more than ``tol``.

    ``points`` has the group number ``_g`` and the features; ``cents`` the starting
    centroids by ``(_g, run)``.  Each step is one job over the points, for the runs that
    have not come to rest.  Once centroids move little, one job serves many steps (see
    :func:`_steps_near_edges`).  Returns the final centroids and the inertia of each run.
    """
    n_feat = len(points.columns) - 1
    cents, inertia = dict(cents), {}
    moving, reach = dict(cents), dict.fromkeys(cents, 0.0)

    def settle(at: tuple[int, int], new: np.ndarray, rest: bool, within: np.ndarray) -> None:
        moved = float(np.sqrt(((new - moving[at]) ** 2).sum(axis=1)).max())
        reach[at] = _reach(within, moved, near_points // len(cents))
        cents[at] = moving[at] = new
        if rest:
            del moving[at]

    while moving:
        # Runs that are ready for many steps at once wait for the others, to share a pass.
        quick = {at: c for at, c in moving.items() if not reach[at]}
        if not quick:
            for at, (new, value, within) in _steps_near_edges(points, moving, reach, n_feat, tol).items():
                if value is not None:
                    inertia[at] = value
                # A run that made no step has an empty cluster, which a whole step fills.
                settle(at, new, value is not None, within if new is not moving[at] else np.full(len(REACHES), np.inf))
            continue
        rows: dict[tuple[int, int], list] = {at: [] for at in quick}
        for r in _step(points, quick, n_feat):
            rows[r["_g"], r["run"]].append(r)
        for at, found in rows.items():
            new = moving[at].copy()
            for r in found:
                new[r["cluster_id"]] = [r[f"s{i}"] / r["n"] for i in range(n_feat)]
            inertia[at] = sum(r["sse"] for r in found)
            rest = ((new - moving[at]) ** 2).sum(axis=1).max() <= tol * tol
            empty = sorted(set(range(len(new))) - {r["cluster_id"] for r in found})
            far = max(r["far"] for r in found)
            if empty and far[0] > tol * tol:
                new[empty[0]], rest = far[1:], False
            settle(at, new, rest, np.array([sum(r[f"w{i}"] for r in found) for i in range(len(REACHES))]))
    return cents, inertia


def _local_fit_fn(group: list[str], key: list[str], features: list[str], runs: list[tuple[int, int]]):
    from rfmforge.operators.kernels import best_runs

    def fn(table: pa.Table) -> pa.Table:
        x = np.column_stack([table.column(f).to_numpy() for f in features])
        n = len(x)
        best = best_runs(x, {r: table.column(f"_u{r}").to_numpy() for r in {r for _, r in runs}}, runs)
        inertia, labels, d2 = zip(*best.values(), strict=True) if best else ([], [np.zeros(0)], [np.zeros(0)])
        out = table.select(group + key).take(pa.array(np.tile(np.arange(n), len(best)), pa.int64()))
        for name, values, kind in (("k", np.repeat(list(best), n), "int32"), ("cluster_id", np.concatenate(labels), "int32"),
                                   ("d2", np.concatenate(d2), "float64"), ("inertia", np.repeat(inertia, n), "float64")):
            out = out.append_column(name, pa.array(values.astype(kind)))
        return out

    return fn


def fit(points: DataFrame, group: list[str], key: list[str], features: list[str],
        runs: list[tuple[int, int]], seed: int = 42,
        local_limit: int = LOCAL_LIMIT) -> tuple[DataFrame, DataFrame]:
    """Fit every ``(k, restart)`` of ``runs`` for every group.

    Groups of at most ``local_limit`` points are fitted inside one task each
    (NumPy, all runs of the group together); larger groups use the
    distributed Lloyd loop.  Both paths start from the same seeded choice
    of distinct points.  Returns ``(labels, centroids)`` for the best
    restart per ``(group, k)`` by inertia (ties: lower restart): ``labels``
    has ``group + key + [k, cluster_id, d2, inertia]``; ``centroids`` has
    ``group + [k, cluster_id, size, c0.., inertia]``, each the mean of its
    members.
    """
    pts = points.select(*group, *key, *[F.col(f).cast("double").alias(f) for f in features]).checkpoint(eager=True)
    sizes = pts.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    large = sizes.where(F.col("_n") > local_limit).select(*group)
    n_large = large.count()

    restarts = sorted({r for _, r in runs})
    local_pts = pts.join(F.broadcast(large), group, "left_anti") if n_large else pts
    local_pts = local_pts.withColumns(
        {f"_u{r}": hash_unit(seed, F.lit(r), *[F.col(x) for x in key]) for r in restarts})
    schema = T.StructType(
        [pts.schema[c] for c in group + key]
        + [T.StructField("k", T.IntegerType()), T.StructField("cluster_id", T.IntegerType()),
           T.StructField("d2", T.DoubleType()), T.StructField("inertia", T.DoubleType())])
    labels = spread(local_pts, group).groupBy(*group).applyInArrow(_local_fit_fn(group, key, features, runs), schema)

    if n_large:
        big_pts = pts.join(F.broadcast(large), group, "left_semi")
        number = large.withColumn("_g", F.row_number().over(Window.orderBy(*group)).cast("long")).checkpoint(eager=True)
        starts = initial_centroids(big_pts, group, key, features, runs_literal(runs), seed).join(F.broadcast(number), group)
        cents: dict[tuple[int, int], list] = {}
        for r in starts.orderBy("_g", "run", "cluster_id").collect():
            cents.setdefault((r["_g"], r["run"]), []).append([r[f"c{i}"] for i in range(len(features))])
        # Every step reads these points again, so they are kept in few partitions.
        tasks = 2 * points.sparkSession.sparkContext.defaultParallelism
        moving = big_pts.join(F.broadcast(number), group).select("_g", *features).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        fitted, inertia = lloyd(moving, {at: np.array(c) for at, c in cents.items()})
        moving.unpersist()
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for (g, run), value in inertia.items():
            k, restart = runs[run]
            best[g, k] = min(best.get((g, k), (np.inf, 0, 0)), (value, restart, run))
        rows = [(g, run, k, value, j, *map(float, c)) for (g, k), (value, _, run) in best.items() for j, c in enumerate(fitted[g, run])]
        schema_of = "_g long, run int, k int, inertia double, cluster_id int, " + ", ".join(f"c{i} double" for i in range(len(features)))
        chosen = points.sparkSession.createDataFrame(rows, schema_of).join(number, "_g").drop("_g").checkpoint(eager=True)
        big_labels = assign(big_pts, chosen, group, features, True).join(
            F.broadcast(chosen.select(*group, "run", "k", "inertia").distinct()), group + ["run"]).select(
            *group, *key, "k", "cluster_id", "d2", "inertia")
        labels = labels.unionByName(big_labels)

    labels = labels.checkpoint(eager=True)
    j = labels.join(pts, group + key)
    centroids = j.groupBy(*group, "k", "cluster_id").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f"c{i}") for i, f in enumerate(features)],
        F.first("inertia").alias("inertia"))
    return labels, centroids


def chord_elbow(curve: DataFrame, group: list[str], x: str = "k", y: str = "inertia") -> DataFrame:
    """Elbow per group: the first point farthest from the chord between the curve's ends.

    NULL with fewer than three points.  The curve is tiny (one row per k),
    so its windows are bounded.
    """
    w = Window.partitionBy(*group)
    c = curve.withColumns({
        "_x0": F.min_by(F.col(y), F.col(x)).over(w), "_k0": F.min(x).over(w),
        "_x1": F.max_by(F.col(y), F.col(x)).over(w), "_k1": F.max(x).over(w), "_np": F.count(F.lit(1)).over(w),
    })
    dx = F.col("_k1") - F.col("_k0")
    dy = F.col("_x1") - F.col("_x0")
    dist = F.try_divide(F.abs(dy * (F.col(x) - F.col("_k0")) - dx * (F.col(y) - F.col("_x0"))),
                        F.sqrt(dx * dx + dy * dy))
    c = c.withColumn("_dist", dist)
    el = c.groupBy(*group).agg(F.first("_np").alias("_np"),
                               F.min_by(F.col(x), F.struct(-F.col("_dist"), F.col(x))).alias("_elbow"))
    return el.select(*group, F.when(F.col("_np") >= 3, F.col("_elbow")).alias("elbow_k"))
