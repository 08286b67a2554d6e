"""Clustering results checked against their defining laws and brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rfmforge.operators import kernels, silhouette
from rfmforge.operators import kmeans as km
from rfmforge.operators.kernels import lloyd, lloyd_runs
from rfmforge.operators.metrics import adjusted_rand_of
from rfmforge.operators.silhouette import silhouette_of, silhouettes_by_k, stored_points
from rfmforge.operators.standardize import standardize
from rfmforge.sources.tables import read_table

Z = ["z_recency", "z_frequency", "z_monetary"]


@pytest.fixture(scope="module")
def points(spark, sf01):
    return standardize(read_table(spark, sf01, "customer_segments")).checkpoint(eager=True)


def _check_converged(labels: "pd.DataFrame", pts: "pd.DataFrame", k: int) -> None:
    j = labels.merge(pts, on=["dataset_id", "customer_id"])
    for ds, g in j.groupby("dataset_id"):
        x = g[Z].to_numpy()
        lab = g["cluster_id"].to_numpy()
        present = np.unique(lab)
        cents = np.stack([x[lab == c].mean(axis=0) for c in present])
        d2 = ((x[:, None, :] - cents[None]) ** 2).sum(axis=2)
        own = d2[np.arange(len(x)), np.searchsorted(present, lab)]
        assert (own <= d2.min(axis=1) + 1e-9).all(), ds
        if len(np.unique(x, axis=0)) >= k:
            assert len(present) == k, ds
        inertia = g["inertia"].iloc[0]
        assert abs(own.sum() - inertia) <= 1e-6 * max(1.0, inertia), ds


def test_kmeans_local_path_is_converged(points):
    labels, _ = km.fit(points, ["dataset_id"], ["customer_id"], Z, [(4, r) for r in range(3)], 42)
    _check_converged(labels.toPandas(), points.toPandas(), 4)


def test_kmeans_distributed_path_is_converged(spark, points):
    few = points.where(F.col("dataset_id") <= 20)
    labels, _ = km.fit(few, ["dataset_id"], ["customer_id"], Z, [(3, r) for r in range(2)], 42, local_limit=0)
    local, _ = km.fit(few, ["dataset_id"], ["customer_id"], Z, [(3, r) for r in range(2)], 42)
    _check_converged(labels.toPandas(), few.toPandas(), 3)
    a = labels.select("dataset_id", "customer_id", F.col("cluster_id").alias("a"))
    b = local.select("dataset_id", "customer_id", F.col("cluster_id").alias("b"))
    ari = adjusted_rand_of(a.join(b, ["dataset_id", "customer_id"]), ["dataset_id"], "a", "b").toPandas()
    assert (ari["ari"] > 0.999).all()


def test_kmeans_steps_of_a_large_group_return_only_sums(spark):
    # Invented points around three centres; every step may pass on one row per cluster and task, not per point.
    pts = spark.range(30_000, numPartitions=4).selectExpr("0L as _g", "(id % 3) * 10 + rand(1) as a", "(id % 3) * 5 + rand(2) as b")
    pts = pts.checkpoint(eager=True)
    starts = {(0, 0): np.array([[0.0, 0], [1, 1], [2, 2]]), (0, 1): np.array([[0.0, 0], [10, 5], [20, 10]])}
    assert len(km._step(pts, starts, 2)) <= 6
    centres, inertia = km.lloyd(pts, starts)
    x = np.array(pts.select("a", "b").collect())
    for at, c in centres.items():
        d2 = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
        own = np.stack([x[d2.argmin(axis=1) == j].mean(axis=0) for j in range(3)])
        assert np.allclose(own, c, atol=1e-8) and np.isclose(inertia[at], d2.min(axis=1).sum())


def test_last_kmeans_steps_of_a_large_group_share_passes(spark, monkeypatch):
    # Made-up points without clear clusters, whose centroids move slowly to their places.
    pts = spark.range(10_000, numPartitions=2).selectExpr("0L as _g", "rand(1) * 3 as a", "rand(2) as b").checkpoint(eager=True)
    starts = {(0, run): np.array([[0.1 * i, 0.1 * run] for i in range(4)]) for run in range(1)}
    passes, found = [], []
    for name in ("_step", "_steps_near_edges"):
        monkeypatch.setattr(km, name, lambda *args, job=getattr(km, name): passes.append(1) or job(*args))
    for near_points in (0, 4_000):
        passes.append(0)
        found.append((*km.lloyd(pts, starts, near_points=near_points), passes[::-1].index(0)))
    for centres, inertia, n in found[1:]:
        assert n < 0.7 * found[0][2]
        for at in starts:
            assert np.allclose(centres[at], found[0][0][at], atol=1e-8) and np.isclose(inertia[at], found[0][1][at])


def test_runs_that_advance_together_end_as_they_do_alone():
    x = np.random.default_rng(3).normal(size=(200, 3)).round(1)
    starts = [x[:k] + r for k in (2, 3, 7) for r in (0, 5)]
    together = lloyd_runs(x, starts)
    for start, (labels, d2, centres) in zip(starts, together):
        alone = lloyd_runs(x, [start])[0]
        assert (labels == alone[0]).all() and (d2 == alone[1]).all() and (centres == alone[2]).all()


def test_kmeans_goes_on_until_no_label_changes():
    x = np.arange(4000.0)[:, None]
    labels, _, _ = lloyd(x, x[:30])
    means = np.stack([x[labels == j].mean(axis=0) for j in range(30)])
    assert (((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == labels).all()


def _naive_ward(x, k):
    clusters = [[i] for i in range(len(x))]
    while len(clusters) > k:
        best = None
        for a in range(len(clusters)):
            for b in range(a + 1, len(clusters)):
                na, nb = len(clusters[a]), len(clusters[b])
                c = na * nb / (na + nb) * ((x[clusters[a]].mean(0) - x[clusters[b]].mean(0)) ** 2).sum()
                if best is None or c < best[0]:
                    best = (c, a, b)
        _, a, b = best
        clusters[a] += clusters[b]
        del clusters[b]
    return clusters


def test_kept_merge_costs_give_the_same_ward_tree(monkeypatch):
    rng = np.random.default_rng(4)
    x = np.unique(rng.normal(size=(80, 3)).round(1), axis=0)
    weights = rng.integers(1, 4, len(x)).astype(float)
    steps = []
    monkeypatch.setattr(kernels, "KEPT_COSTS", 0)
    steps.append(kernels.ward_tree(x, weights))
    monkeypatch.setattr(kernels, "KEPT_COSTS", 500)
    steps.append(kernels.ward_tree(x, weights))
    assert all((a == b).all() for a, b in zip(*steps, strict=True))


def _brute_dbscan(x, ids, eps, ms):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= ms
    seen = np.zeros(len(x), bool)
    comps = []
    for i in np.flatnonzero(core):
        if seen[i]:
            continue
        stack, mem = [i], []
        seen[i] = True
        while stack:
            u = stack.pop()
            mem.append(u)
            for v in np.flatnonzero(nb[u] & core & ~seen):
                seen[v] = True
                stack.append(v)
        comps.append(mem)
    comps.sort(key=lambda m: min(ids[m]))
    lab = -np.ones(len(x), int)
    for c, m in enumerate(comps):
        lab[m] = c
    for i in np.flatnonzero(~core):
        cs = [lab[j] for j in np.flatnonzero(nb[i] & core)]
        if cs:
            lab[i] = min(cs)
    return lab


def _brute_silhouette(x, lab):
    n, ks = len(x), np.unique(lab)
    if n < 3 or len(ks) < 2 or len(ks) == n:
        return None
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(n):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in ks if k != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_exact_and_sampled(spark, sf01):
    pts = stored_points(read_table(spark, sf01, "customer_segments")).checkpoint(eager=True)
    exact = {r["dataset_id"]: r["silhouette"] for r in silhouette_of(pts, ["dataset_id"]).collect()}
    for ds, g in pts.toPandas().groupby("dataset_id"):
        g = g[g.label.notna() & (g.label != -1)]
        want = _brute_silhouette(g[Z].to_numpy(), g.label.to_numpy())
        got = exact[ds]
        assert (want is None and got is None) or abs(want - got) < 1e-9, ds
    sampled = {r["dataset_id"]: (r["silhouette"], r["estimated"])
               for r in silhouette_of(pts, ["dataset_id"], probes=60).collect()}
    for ds, (s, est) in sampled.items():
        if exact[ds] is None:
            assert s is None
        elif not est:
            assert abs(s - exact[ds]) < 1e-9
        else:
            assert abs(s - exact[ds]) < 0.1


@pytest.mark.parametrize("block", [7, 512])
def test_silhouettes_of_all_k_equal_those_of_single_labellings(points, block):
    labels, _ = km.fit(points, ["dataset_id"], ["customer_id"], Z, [(k, 0) for k in (2, 3, 5)], 1)
    single = silhouette_of(labels.join(points, ["dataset_id", "customer_id"]).withColumnRenamed("cluster_id", "label"), ["dataset_id", "k"])
    expected = {(r["dataset_id"], r["k"]): r["silhouette"] for r in single.collect()}
    found = {(r["dataset_id"], r["k"]): r["silhouette"] for r in silhouettes_by_k(points, labels, ["dataset_id"], ["customer_id"], block).collect()}
    assert found == {key: value if value is None else pytest.approx(value) for key, value in expected.items()}


def test_mixtures_of_all_k_together_equal_single_ones():
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(m, 0.3, (30, 3)) for m in (0, 2, 5)])
    starts = [(rng.integers(0, k, len(x)), k) for k in (2, 3, 5)]
    together = kernels.gmm_em_runs(x, starts)
    assert all((labels == kernels.gmm_em(x, *start)).all() for labels, start in zip(together, starts))


def test_silhouette_passes_on_few_distances_at_a_time(monkeypatch):
    monkeypatch.setattr(silhouette, "ROWS_AT_ONCE", 50)
    rng = np.random.default_rng(6)
    blocks = [[[*p, i % 2] for i, p in enumerate(rng.normal(size=(10, 3)).tolist())] for _ in range(20)]
    ids = [[f"C{b}-{i}" for i in range(10)] for b in range(20)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array(blocks), pa.array(ids), pa.array(blocks)], ["g", "pblk", "pids", "tblk"])
    parts = list(silhouette._pair_kernel(["g"])(iter([batch])))
    assert max(p.num_rows for p in parts) < 70
    rows = [r for p in parts for r in p.to_pylist()]
    assert len(rows) == 400 and all(r["customer_id"].startswith(f"C{r['g']}-") and r["cnt"] == 5 for r in rows)
    x = np.array(blocks[3])
    own = np.sqrt(((x[2, :3] - x[::2, :3]) ** 2).sum(axis=1)).sum()
    assert np.isclose(next(r["dsum"] for r in rows if r["customer_id"] == "C3-2" and r["tlabel"] == 0), own)
