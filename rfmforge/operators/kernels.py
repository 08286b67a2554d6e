"""Small NumPy kernels that run inside Spark tasks on bounded inputs.

Spark partitions and shuffles the work; each call sees one bounded group
(a dataset below a size limit, a block of points, or a set of weighted
clusters) and returns plain arrays.
"""

from __future__ import annotations

import numpy as np

# Up to this many points, a Ward tree keeps the cost of every merge (8 MB).
KEPT_COSTS = 500


def distinct_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``x`` (sorted) and each row's index among them."""
    uniq, inverse = np.unique(x, axis=0, return_inverse=True)
    return uniq, inverse.reshape(-1)


def start_order(u: np.ndarray, distinct: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Distinct points by their smallest hash value ``u`` (ties by coordinates); the first k start a run of k clusters."""
    uniq, inverse = distinct
    best = np.full(len(uniq), np.inf)
    np.minimum.at(best, inverse, u)
    return uniq[np.lexsort(tuple(uniq[:, j] for j in range(uniq.shape[1] - 1, -1, -1)) + (best,))]


def nearest_centres(columns: np.ndarray, c: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest centre, for every run and point; ties go to the lowest index.

    ``columns`` has one row per feature.  ``c`` holds the centres of each run, of which the
    first ``sizes`` count; runs are ordered by descending size.
    """
    small = np.int8 if sizes[0] < 128 else np.int64
    shape = len(c), columns.shape[1]
    lab, last = np.zeros(shape, small), np.empty(shape, small)
    best, d2, away = np.full(shape, np.inf), np.empty(shape), np.empty(shape)
    centres = np.ascontiguousarray(c.transpose(1, 2, 0))[..., None]
    for at, runs in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()):
        for j, column in enumerate(columns):
            part = away[:runs] if j else d2[:runs]
            np.subtract(column, centres[at, j, :runs], out=part)
            part *= part
            if j:
                d2[:runs] += part
        # Places only grow, so the largest one that came nearer is the nearest.
        np.multiply(d2[:runs] < best[:runs], small(at), out=last[:runs])
        np.maximum(lab[:runs], last[:runs], out=lab[:runs])
        np.minimum(best[:runs], d2[:runs], out=best[:runs])
    return lab.astype(np.int64), best


def lloyd(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One run of :func:`lloyd_runs`."""
    return lloyd_runs(x, [centers])[0]


def lloyd_runs(x: np.ndarray, starts: list[np.ndarray], at_once: int = 1 << 20
               ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lloyd iterations from several starts to their fixed points: labels stop changing.

    Returns ``(labels, d2, centers)`` of each run; ties go to the lowest cluster index
    and an empty cluster is re-seeded with the point farthest from its centre.  Every
    step lowers the inertia, so only rounding can bring back an earlier labelling; that
    ends the iterations too.  Runs advance together, as many as ``at_once`` distances
    allow, because small groups have too few points to keep NumPy busy with one.
    """
    width = max(map(len, starts))
    together = max(1, at_once // (len(x) * width))
    found = []
    for first in range(0, len(starts), together):
        found += _advance(x, starts[first:first + together], width)
    return found


def _advance(x: np.ndarray, starts: list[np.ndarray], width: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    n = len(x)
    sizes = np.array([len(start) for start in starts])
    runs = np.argsort(-sizes, kind="stable")
    sizes = sizes[runs]
    c = np.zeros((len(starts), width, x.shape[1]))
    for i, run in enumerate(runs):
        c[i, :sizes[i]] = starts[run]
    columns = np.ascontiguousarray(x.T)
    repeated = np.tile(columns, len(starts))
    # A labelling is known again by a random combination of its labels.
    mix = np.random.default_rng(n).integers(1 << 62, size=n) | 1
    seen = np.zeros((0, len(starts)), dtype=np.int64)
    found: list = [None] * len(starts)
    while True:
        lab, own = nearest_centres(columns, c, sizes)
        marks = lab @ mix
        rest = (seen == marks).any(axis=0)
        if rest.any():
            for i in np.flatnonzero(rest):
                found[runs[i]] = lab[i], own[i], c[i, :sizes[i]]
            go = ~rest
            runs, sizes, c, lab, own, seen, marks = runs[go], sizes[go], c[go], lab[go], own[go], seen[:, go], marks[go]
            if not len(runs):
                return found
        seen = np.concatenate([seen, marks[None]])
        place = (lab + np.arange(len(runs))[:, None] * width).ravel()
        counts = np.bincount(place, minlength=len(runs) * width).reshape(-1, width)
        filled = counts > 0
        new = c.copy()
        for j in range(x.shape[1]):
            sums = np.bincount(place, repeated[j, :len(place)], len(runs) * width).reshape(-1, width)
            np.divide(sums, counts, out=new[:, :, j], where=filled)
        for i, at in np.argwhere(~filled & (np.arange(width) < sizes[:, None])):
            far = int(own[i].argmax())
            if own[i, far] > 0:
                new[i, at] = x[far]
                own[i, far] = 0.0
        c = new


def best_runs(x: np.ndarray, u: dict[int, np.ndarray], runs: list[tuple[int, int]]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """The k-means of lowest inertia among the restarts of each k: ``(inertia, labels, d2)`` by k.

    ``runs`` holds ``(k, restart)`` and ``u`` each restart's hash values; ties go to the lower restart.
    """
    fitted = [(k, restart) for k, restart in runs if k <= len(x)]
    best: dict[int, tuple[float, int, np.ndarray, np.ndarray]] = {}
    if fitted:
        distinct = distinct_points(x)
        order = {r: start_order(u[r], distinct) for r in {r for _, r in fitted}}
        for (k, restart), (lab, d2, _) in zip(fitted, lloyd_runs(x, [order[r][:k] for k, r in fitted]), strict=True):
            inertia = float(d2.sum())
            if k not in best or (inertia, restart) < best[k][:2]:
                best[k] = (inertia, restart, lab, d2)
    return {k: (inertia, lab, d2) for k, (inertia, _, lab, d2) in sorted(best.items())}


def distance_sums(px: np.ndarray, tx: np.ndarray, tlab: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per probe point, the sum of Euclidean distances to the target points of each label.

    Returns ``(labels, sums, counts)`` with ``sums`` of shape
    ``(len(px), len(labels))``.
    """
    labels, codes = np.unique(tlab, return_inverse=True)
    d = np.sqrt(((px[:, None, :] - tx[None, :, :]) ** 2).sum(axis=2))
    onehot = np.zeros((len(tx), len(labels)))
    onehot[np.arange(len(tx)), codes.reshape(-1)] = 1.0
    return labels, d @ onehot, onehot.sum(axis=0)


def cheapest_merges(x: np.ndarray, xw: np.ndarray, y: np.ndarray, yw: np.ndarray, own: np.ndarray,
                    rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """For each weighted point of ``x``, the lowest Ward cost of a merge with one of ``y``, and its index.

    ``own`` is the point's own index in ``y``, or -1; ties go to the lowest index.
    """
    cost, at = np.empty(len(x)), np.empty(len(x), dtype=int)
    for i in range(0, len(x), rows):
        part, w = x[i:i + rows], xw[i:i + rows, None]
        d2 = np.zeros((len(part), len(y)))
        for j in range(x.shape[1]):
            d2 += (part[:, j, None] - y[None, :, j]) ** 2
        d2 *= w * yw / (w + yw)
        known = np.flatnonzero(own[i:i + rows] >= 0)
        d2[known, own[i:i + rows][known]] = np.inf
        at[i:i + rows] = d2.argmin(axis=1)
        cost[i:i + rows] = d2[np.arange(len(part)), at[i:i + rows]]
    return cost, at


def ward_tree(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ward agglomeration of weighted points by the nearest-neighbour chain.

    Returns merges ``(a, b, cost)`` over cluster indices, where new clusters
    get indices ``m, m + 1, ...``.  The cost of merging a and b is
    ``n_a n_b / (n_a + n_b) * |c_a - c_b|^2``; chains prefer the previous
    element on ties, so equal costs never loop.
    """
    m = len(points)
    # Clusters that were merged, or do not exist yet, are infinitely far away.
    cent = np.full((points.shape[1], 2 * m), np.inf)
    size = np.ones(2 * m)
    cent[:, :m] = points.T
    size[:m] = weights
    active = np.zeros(2 * m, dtype=bool)
    active[:m] = True
    merges_a, merges_b, costs = [], [], []
    nxt = m
    chain: list[int] = []

    def costs_of(i: int) -> np.ndarray:
        d2 = np.zeros(nxt)
        for column in cent:
            away = column[:nxt] - column[i]
            away *= away
            d2 += away
        others = size[:nxt]
        d = size[i] * others / (size[i] + others) * d2
        d[i] = np.inf
        return d

    # Few clusters have room for all their costs, which then are computed only once.
    kept = np.full((2 * m, 2 * m), np.inf) if m <= KEPT_COSTS else None
    if kept is not None:
        d2 = sum((column[:m] - column[:m, None]) ** 2 for column in cent)
        kept[:m, :m] = weights[:, None] * weights / (weights[:, None] + weights) * d2
        np.fill_diagonal(kept, np.inf)

    def nearest(i: int, prev: int | None) -> tuple[int, float]:
        d = costs_of(i) if kept is None else kept[i]
        j = int(d.argmin())
        if prev is not None and d[prev] <= d[j]:
            return prev, float(d[prev])
        return j, float(d[j])

    remaining = m
    while remaining > 1:
        if not chain:
            chain.append(int(active.argmax()))
        i = chain[-1]
        prev = chain[-2] if len(chain) > 1 else None
        j, cost = nearest(i, prev)
        if j == prev:
            chain.pop()
            chain.pop()
            n = size[i] + size[j]
            cent[:, nxt] = (size[i] * cent[:, i] + size[j] * cent[:, j]) / n
            cent[:, [i, j]] = np.inf
            size[nxt] = n
            active[i] = active[j] = False
            active[nxt] = True
            merges_a.append(i)
            merges_b.append(j)
            costs.append(cost)
            nxt += 1
            if kept is not None:
                kept[:, [i, j]] = np.inf
                kept[nxt - 1, :nxt] = kept[:nxt, nxt - 1] = costs_of(nxt - 1)
            remaining -= 1
        else:
            chain.append(j)
    return np.array(merges_a, dtype=int), np.array(merges_b, dtype=int), np.array(costs)


def cut_tree(m: int, a: np.ndarray, b: np.ndarray, cost: np.ndarray, k: int) -> np.ndarray:
    """Leaf labels after applying the ``m - k`` cheapest merges (a valid order for Ward)."""
    parent = np.arange(2 * m)
    merged = np.argsort(cost, kind="stable")[: max(0, m - k)]
    parent[a[merged]] = parent[b[merged]] = m + merged
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent[:m]
        parent = above


def gmm_em(x: np.ndarray, labels0: np.ndarray, k: int, max_iter: int = 100, tol: float = 1e-3,
           reg: float = 1e-6) -> np.ndarray:
    """One run of :func:`gmm_em_runs`."""
    return gmm_em_runs(x, [(labels0, k)], max_iter, tol, reg)[0]


def gmm_em_runs(x: np.ndarray, starts: list[tuple[np.ndarray, int]], max_iter: int = 100, tol: float = 1e-3,
                reg: float = 1e-6, at_once: int = 1 << 20) -> list[np.ndarray]:
    """Full-covariance Gaussian mixtures by EM, each from ``(hard labels, k)``; returns hard labels.

    Runs advance together, as many as ``at_once`` densities allow, until each one's mean
    log-likelihood changes by less than ``tol``.
    """
    width = max(k for _, k in starts)
    together = max(1, at_once // (len(x) * width))
    found = []
    for first in range(0, len(starts), together):
        found += _mixtures(x, starts[first:first + together], width, max_iter, tol, reg)
    return found


def _mixtures(x: np.ndarray, starts: list[tuple[np.ndarray, int]], width: int, max_iter: int, tol: float,
              reg: float) -> list[np.ndarray]:
    n, d = x.shape
    runs = np.arange(len(starts))
    # Places after the last component of a run have no density anywhere.
    used = np.arange(width) < np.array([k for _, k in starts])[:, None]
    resp = np.zeros((len(starts), width, n))
    for i, (labels, _) in enumerate(starts):
        resp[i, labels, np.arange(n)] = 1.0
    prev = np.full(len(starts), -np.inf)
    found: list = [None] * len(starts)
    # Means, covariances and densities all are products with the points and their squares.
    squares = (x[:, :, None] * x[:, None]).reshape(n, d * d)
    moments = np.concatenate([np.ones((n, 1)), x, squares], axis=1)
    for step in range(max_iter):
        total, first, second = np.split((resp.reshape(-1, n) @ moments).reshape(len(runs), width, -1), [1, d + 1], axis=2)
        nk = total + 10 * np.finfo(float).eps
        mean = first / nk
        cross = first[..., None] * mean[:, :, None]
        cov = second.reshape(cross.shape) - cross - cross.swapaxes(2, 3) + total[..., None] * mean[..., None] * mean[:, :, None]
        cov = cov / nk[..., None] + reg * np.eye(d)
        log_det = 2 * np.log(np.diagonal(np.linalg.cholesky(cov), axis1=2, axis2=3)).sum(axis=2)
        inverse = np.linalg.inv(cov)
        slope = (inverse @ mean[..., None])[..., 0]
        scale = np.log(nk[..., 0] / n) - 0.5 * (d * np.log(2 * np.pi) + log_det + (slope * mean).sum(axis=2))
        factors = np.concatenate([scale[..., None], slope, -0.5 * inverse.reshape(len(runs), width, -1)], axis=2)
        log_prob = (factors.reshape(-1, moments.shape[1]) @ moments.T).reshape(len(runs), width, n)
        log_prob[~used[runs]] = -np.inf
        top = log_prob.max(axis=1, keepdims=True)
        resp = np.exp(log_prob - top)
        total = resp.sum(axis=1, keepdims=True)
        resp /= total
        lower = (top + np.log(total)).mean(axis=(1, 2))
        done = (np.abs(lower - prev) < tol) | (step == max_iter - 1)
        for i in np.flatnonzero(done):
            found[runs[i]] = log_prob[i].argmax(axis=0)
        runs, resp, prev = runs[~done], resp[~done], lower[~done]
        if not len(runs):
            break
    return found


def dbscan_local(x: np.ndarray, ids: np.ndarray, settings: list[tuple[float, int]]
                 ) -> list[tuple[np.ndarray, np.ndarray]]:
    """DBSCAN of one bounded group for each ``(eps, min_samples)``: ``(labels, is_core)``.

    Distances are computed exactly as the distributed path does (squared
    differences summed in feature order, compared with ``eps * eps``), so
    both paths give the same labels.  Clusters are numbered by their
    smallest core id; a border point joins its lowest-numbered core
    neighbour's cluster.
    """
    n = len(x)
    d2 = np.zeros((n, n))
    for j in range(x.shape[1]):
        d2 = d2 + (x[:, None, j] - x[None, :, j]) ** 2
    # The smallest integers that hold n, because large groups compare many of them.
    place = np.empty(n, np.min_scalar_type(-n - 1))
    place[np.argsort(ids, kind="stable")] = np.arange(n)
    nowhere = place.dtype.type(n)
    near = {eps: d2 <= eps * eps for eps, _ in settings}
    out = []
    for eps, ms in settings:
        core = near[eps].sum(axis=1) >= ms
        reached = near[eps][:, core]
        # The lowest place among the core points that each point reaches, passed on until it stays.
        lowest = np.where(core, place, nowhere)
        while True:
            new = np.where(reached, lowest[core], nowhere).min(axis=1, initial=nowhere)
            if np.array_equal(new[core], lowest[core]):
                break
            lowest = new
        firsts = np.unique(new[core])
        out.append((np.where(new < n, np.searchsorted(firsts, new), -1), core))
    return out
