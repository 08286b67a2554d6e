"""Cluster quality metrics for labelled points, for many labellings at once.

Inputs are long tables ``group + [customer_id, z_recency, z_frequency,
z_monetary, label]`` where ``group`` identifies one labelling (for example
``dataset_id`` or ``dataset_id, candidate``).  Noise (label -1 or NULL) is
excluded where the metric says so.  Every metric is a few aggregates per
cluster and per group; only the silhouette (see
:mod:`rfmforge.operators.silhouette`) needs distances between rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.operators.ranking import join_small
from rfmforge.operators.snapshot import SNAPSHOT_SQL, snapshot_rows

Z = ["z_recency", "z_frequency", "z_monetary"]


def assigned(points: DataFrame, label: str = "label") -> DataFrame:
    return points.where(F.col(label).isNotNull() & (F.col(label) != -1))


def cluster_usability_of(points: DataFrame, group: list[str], label: str = "label",
                         min_ratio: float = 0.02) -> DataFrame:
    """Coverage, tiny-cluster ratio, cluster count and guardrails per group."""
    sizes = points.groupBy(*group, label).agg(F.count(F.lit(1)).alias("_c"))
    noise = F.col(label).isNull() | (F.col(label) == -1)
    per = sizes.withColumn("_noise", noise)
    tot = per.groupBy(*group).agg(F.sum("_c").alias("_n"))
    per = per.join(tot, group)
    tiny_limit = F.greatest(F.lit(2), F.ceil(F.lit(min_ratio) * F.col("_n")))
    out = per.groupBy(*group).agg(
        F.first("_n").alias("_n"),
        F.coalesce(F.sum(F.when(~F.col("_noise"), F.col("_c"))), F.lit(0)).alias("_assigned"),
        F.coalesce(F.sum(F.when(~F.col("_noise") & (F.col("_c") < tiny_limit), F.col("_c"))), F.lit(0)).alias("_tiny"),
        F.count_if(~F.col("_noise")).alias("n_clusters"),
    )
    out = out.select(
        *group,
        (F.col("_assigned") / F.col("_n")).alias("coverage"),
        F.when(F.col("_assigned") == 0, F.lit(1.0)).otherwise(F.col("_tiny") / F.col("_n")).alias("tiny_ratio"),
        F.col("n_clusters").cast("bigint"),
    )
    return out.withColumn(
        "guardrails_ok",
        (F.col("coverage") >= 0.70) & (F.col("tiny_ratio") <= 0.20) & (F.col("n_clusters") >= 2),
    )


def _cluster_stats(points: DataFrame, group: list[str], label: str) -> DataFrame:
    a = assigned(points, label)
    aggs = [F.count(F.lit(1)).alias("_nj")]
    for z in Z:
        aggs += [F.avg(z).alias(f"_c_{z}"), F.var_pop(z).alias(f"_v_{z}")]
    return a.groupBy(*group, label).agg(*aggs)


def calinski_harabasz_of(points: DataFrame, group: list[str], label: str = "label") -> DataFrame:
    """Calinski-Harabasz index per group; 1 when within-SS is 0; NULL if n < 3 or k < 2."""
    cs = _cluster_stats(points, group, label)
    w = Window.partitionBy(*group)
    n = F.sum("_nj").over(w)
    cs = cs.withColumn("_n", n).withColumns({
        f"_g_{z}": F.sum(F.col("_nj") * F.col(f"_c_{z}")).over(w) / F.col("_n") for z in Z
    })
    between = sum(F.col("_nj") * (F.col(f"_c_{z}") - F.col(f"_g_{z}")) ** 2 for z in Z)
    within = sum(F.col("_nj") * F.col(f"_v_{z}") for z in Z)
    g = cs.groupBy(*group).agg(
        F.first("_n").alias("_n"), F.count(F.lit(1)).alias("_k"),
        F.sum(between).alias("_b"), F.sum(within).alias("_w"),
    )
    ch = (F.when((F.col("_n") < 3) | (F.col("_k") < 2), F.lit(None).cast("double"))
          .when(F.col("_w") == 0, F.lit(1.0))
          .otherwise((F.col("_b") / (F.col("_k") - 1)) / (F.col("_w") / (F.col("_n") - F.col("_k")))))
    universe = points.select(*group).distinct()
    return universe.join(g.select(*group, ch.alias("ch")), group, "left")


def davies_bouldin_of(points: DataFrame, group: list[str], label: str = "label") -> DataFrame:
    """Davies-Bouldin index per group; NULL if fewer than 3 rows or 2 clusters."""
    a = assigned(points, label)
    spread = sum(F.col(f"_v_{z}") for z in Z).alias("_v")
    cs = _cluster_stats(points, group, label).select(*group, label, "_nj", spread, *[f"_c_{z}" for z in Z])
    j = join_small(a, cs, group + [label])
    # Identical points have a variance of exactly 0, but their mean can be rounded.
    dist = F.when(F.col("_v") == 0, 0.0).otherwise(F.sqrt(sum((F.col(z) - F.col(f"_c_{z}")) ** 2 for z in Z)))
    s = j.groupBy(*group, label).agg(F.avg(dist).alias("_s"), F.first("_nj").alias("_nj"),
                                      *[F.first(f"_c_{z}").alias(f"_c_{z}") for z in Z])
    o = s.select(*group, F.col(label).alias("_lj"), F.col("_s").alias("_sj"),
                 *[F.col(f"_c_{z}").alias(f"_d_{z}") for z in Z])
    pairs = s.join(o, group).where(F.col(label) != F.col("_lj"))
    dij = F.sqrt(sum((F.col(f"_c_{z}") - F.col(f"_d_{z}")) ** 2 for z in Z))
    ratio = F.when(dij == 0, F.lit(0.0)).otherwise((F.col("_s") + F.col("_sj")) / dij)
    per_i = pairs.groupBy(*group, label).agg(F.max(ratio).alias("_r"), F.first("_s").alias("_s"),
                                              F.first("_nj").alias("_nj"))
    g = s.groupBy(*group).agg(F.sum("_nj").alias("_n"), F.count(F.lit(1)).alias("_k"), F.max("_s").alias("_smax"))
    r = per_i.groupBy(*group).agg(F.avg("_r").alias("_db"))
    out = points.select(*group).distinct().join(g, group, "left").join(r, group, "left")
    db = (F.when((F.col("_n") < 3) | (F.col("_k") < 2), F.lit(None).cast("double"))
          .when(F.col("_smax") == 0, F.lit(0.0))
          .otherwise(F.col("_db")))
    return out.select(*group, db.alias("db"))


def _pairs_of(c):
    return c * (c - 1) / 2.0


def adjusted_rand_of(pairs: DataFrame, group: list[str], a: str = "a", b: str = "b") -> DataFrame:
    """Adjusted Rand index of two labellings per group from a contingency table.

    ``-1`` is an ordinary label.  Pair counts are kept in double precision.
    Perfect agreement (including fewer than two rows) gives 1.
    """
    return adjusted_rand_of_counts(label_counts(pairs, group, a, b), group, a, b)


def label_counts(pairs: DataFrame, group: list[str], a: str, b: str) -> DataFrame:
    """The contingency table of two labellings per group: ``group + [a, b, _nij]``."""
    return pairs.groupBy(*group, a, b).agg(F.count(F.lit(1)).cast("double").alias("_nij"))


def adjusted_rand_of_counts(ct: DataFrame, group: list[str], a: str, b: str) -> DataFrame:
    """:func:`adjusted_rand_of` from the table of :func:`label_counts`."""
    idx = ct.groupBy(*group).agg(F.sum(_pairs_of(F.col("_nij"))).alias("_idx"), F.sum("_nij").alias("_n"))
    sa = ct.groupBy(*group, a).agg(F.sum("_nij").alias("_x")).groupBy(*group).agg(F.sum(_pairs_of(F.col("_x"))).alias("_sa"))
    sb = ct.groupBy(*group, b).agg(F.sum("_nij").alias("_x")).groupBy(*group).agg(F.sum(_pairs_of(F.col("_x"))).alias("_sb"))
    t = idx.join(sa, group).join(sb, group)
    expected = F.when(F.col("_n") < 2, F.lit(0.0)).otherwise(F.col("_sa") * F.col("_sb") / _pairs_of(F.col("_n")))
    mx = (F.col("_sa") + F.col("_sb")) / 2.0
    ari = F.when(mx - expected == 0, F.lit(1.0)).otherwise((F.col("_idx") - expected) / (mx - expected))
    return t.select(*group, F.col("_n").cast("bigint").alias("compared"), ari.alias("ari"))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Winning revision per customer: latest time, then larger cluster id, then larger label."""
    r = revisions.groupBy("dataset_id", "customer_id").agg(
        F.max(F.struct("revised_at", "cluster_id", "segment_label")).alias("_r"))
    return r.select("dataset_id", "customer_id", F.col("_r.cluster_id").alias("cluster_id"),
                    F.col("_r.segment_label").alias("segment_label"), F.col("_r.revised_at").alias("revised_at"))


def adjusted_rand(customers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Agreement of each dataset's stored labels with its latest revised labels."""
    s = snapshot_rows(customers, "cluster_id").select("dataset_id", "customer_id",
                                                      F.coalesce("cluster_id", F.lit(-1)).alias("a"))
    r = latest_revisions(revisions).select("dataset_id", "customer_id", F.col("cluster_id").alias("b"))
    return adjusted_rand_of(s.join(r, ["dataset_id", "customer_id"]), ["dataset_id"])


def _stored_points(customers: DataFrame) -> DataFrame:
    from rfmforge.operators.standardize import standardize

    z = standardize(customers)
    lab = snapshot_rows(customers, "cluster_id").select("dataset_id", "customer_id", F.col("cluster_id").alias("label"))
    return z.join(lab, ["dataset_id", "customer_id"])


def cluster_usability(customers: DataFrame) -> DataFrame:
    lab = snapshot_rows(customers, "cluster_id").select("dataset_id", F.col("cluster_id").alias("label"))
    return cluster_usability_of(lab, ["dataset_id"])


def calinski_harabasz(customers: DataFrame) -> DataFrame:
    return calinski_harabasz_of(_stored_points(customers), ["dataset_id"])


def davies_bouldin(customers: DataFrame) -> DataFrame:
    return davies_bouldin_of(_stored_points(customers), ["dataset_id"])


CLUSTER_USABILITY_SQL = SNAPSHOT_SQL + """
, n AS (SELECT dataset_id, count(*) AS n FROM snap GROUP BY ALL),
c AS (SELECT dataset_id, cluster_id, count(*) AS c FROM snap WHERE cluster_id IS NOT NULL AND cluster_id <> -1 GROUP BY ALL),
u AS (SELECT n.dataset_id, n.n, coalesce(sum(c.c), 0) AS a,
        coalesce(sum(c.c) FILTER (WHERE c.c < greatest(2, ceil(0.02 * n.n))), 0) AS t, count(c.cluster_id) AS k
      FROM n LEFT JOIN c USING (dataset_id) GROUP BY ALL)
SELECT dataset_id, a / n AS coverage, CASE WHEN a = 0 THEN 1.0 ELSE t / n END AS tiny_ratio, k AS n_clusters,
  (a / n >= 0.70 AND (CASE WHEN a = 0 THEN 1.0 ELSE t / n END) <= 0.20 AND k >= 2) AS guardrails_ok
FROM u
"""

LATEST_REVISIONS_SQL = """
rev AS (SELECT dataset_id, customer_id, cluster_id, segment_label FROM label_revisions
        QUALIFY row_number() OVER (PARTITION BY dataset_id, customer_id
                                   ORDER BY revised_at DESC, cluster_id DESC, segment_label DESC) = 1)
"""

ADJUSTED_RAND_SQL = SNAPSHOT_SQL + ", " + LATEST_REVISIONS_SQL + """
, p AS (SELECT s.dataset_id, coalesce(s.cluster_id, -1) AS a, r.cluster_id AS b FROM snap s
        JOIN rev r USING (dataset_id, customer_id)),
ct AS (SELECT dataset_id, a, b, count(*)::DOUBLE AS nij FROM p GROUP BY ALL),
ta AS (SELECT dataset_id, sum(x * (x - 1) / 2) AS sa FROM (SELECT dataset_id, a, sum(nij) AS x FROM ct GROUP BY ALL) GROUP BY ALL),
tb AS (SELECT dataset_id, sum(x * (x - 1) / 2) AS sb FROM (SELECT dataset_id, b, sum(nij) AS x FROM ct GROUP BY ALL) GROUP BY ALL),
ti AS (SELECT dataset_id, sum(nij * (nij - 1) / 2) AS idx, sum(nij) AS n FROM ct GROUP BY ALL),
t AS (SELECT *, CASE WHEN n < 2 THEN 0.0 ELSE sa * sb / (n * (n - 1) / 2) END AS e, (sa + sb) / 2 AS mx
      FROM ti JOIN ta USING (dataset_id) JOIN tb USING (dataset_id))
SELECT dataset_id, CAST(n AS BIGINT) AS compared, CASE WHEN mx - e = 0 THEN 1.0 ELSE (idx - e) / (mx - e) END AS ari FROM t
"""

_Z_LABELLED_SQL = """
, st AS (SELECT dataset_id, avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf,
    stddev_pop(frequency) AS sf, avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM snap GROUP BY ALL),
z AS (SELECT dataset_id, customer_id, cluster_id AS label,
  CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS x,
  CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS y,
  CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS w
  FROM snap JOIN st USING (dataset_id)),
a AS (SELECT * FROM z WHERE label IS NOT NULL AND label <> -1),
cs AS (SELECT dataset_id, label, count(*) AS nj, avg(x) AS cx, avg(y) AS cy, avg(w) AS cw FROM a GROUP BY ALL)
"""

CALINSKI_HARABASZ_SQL = SNAPSHOT_SQL + _Z_LABELLED_SQL + """
, g AS (SELECT dataset_id, avg(x) AS gx, avg(y) AS gy, avg(w) AS gw, count(*) AS n FROM a GROUP BY ALL),
bw AS (SELECT cs.dataset_id, any_value(g.n) AS n, count(*) AS k,
         sum(nj * ((cx - gx) ^ 2 + (cy - gy) ^ 2 + (cw - gw) ^ 2)) AS b FROM cs JOIN g USING (dataset_id) GROUP BY ALL),
ww AS (SELECT a.dataset_id, sum((x - cx) ^ 2 + (y - cy) ^ 2 + (w - cw) ^ 2) AS wss FROM a JOIN cs USING (dataset_id, label)
       GROUP BY ALL),
d AS (SELECT DISTINCT dataset_id FROM snap)
SELECT d.dataset_id, CASE WHEN n IS NULL OR n < 3 OR k < 2 THEN NULL WHEN wss = 0 THEN 1.0
  ELSE (b / (k - 1)) / (wss / (n - k)) END AS ch
FROM d LEFT JOIN bw USING (dataset_id) LEFT JOIN ww USING (dataset_id)
"""

DAVIES_BOULDIN_SQL = SNAPSHOT_SQL + _Z_LABELLED_SQL + """
, s AS (SELECT a.dataset_id, a.label, avg(sqrt((x - cx) ^ 2 + (y - cy) ^ 2 + (w - cw) ^ 2)) AS s, any_value(cx) AS cx,
          any_value(cy) AS cy, any_value(cw) AS cw, any_value(nj) AS nj FROM a JOIN cs USING (dataset_id, label) GROUP BY ALL),
r AS (SELECT i.dataset_id, i.label, max(CASE WHEN sqrt((i.cx - j.cx) ^ 2 + (i.cy - j.cy) ^ 2 + (i.cw - j.cw) ^ 2) = 0 THEN 0.0
        ELSE (i.s + j.s) / sqrt((i.cx - j.cx) ^ 2 + (i.cy - j.cy) ^ 2 + (i.cw - j.cw) ^ 2) END) AS r
      FROM s i JOIN s j ON i.dataset_id = j.dataset_id AND i.label <> j.label GROUP BY ALL),
g AS (SELECT dataset_id, sum(nj) AS n, count(*) AS k, max(s) AS smax FROM s GROUP BY ALL),
rr AS (SELECT dataset_id, avg(r) AS db FROM r GROUP BY ALL),
d AS (SELECT DISTINCT dataset_id FROM snap)
SELECT d.dataset_id, CASE WHEN n IS NULL OR n < 3 OR k < 2 THEN NULL WHEN smax = 0 THEN 0.0 ELSE db END AS db
FROM d LEFT JOIN g USING (dataset_id) LEFT JOIN rr USING (dataset_id)
"""
