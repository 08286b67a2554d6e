"""The four-tier model: train it on stored customers, save it, score with it.

A saved model is a small table: four centroids in original units plus the
population scaler (mean and std per feature) repeated on each row.
Scoring broadcasts the (bounded) set of saved models as an array literal
and finds each customer's nearest centroid with ``array_min`` over
``struct(distance, cluster_id)`` -- no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.operators import kmeans as km
from rfmforge.operators.naming import tier_names_from_means
from rfmforge.operators.snapshot import SNAPSHOT_SQL, snapshot_rows
from rfmforge.operators.standardize import FEATURES, feature_stats, zscore

MODEL_COLUMNS = ["cluster_id", "segment_label", "recency", "frequency", "monetary", "size",
                 "mean_recency", "std_recency", "mean_frequency", "std_frequency", "mean_monetary", "std_monetary"]
MAX_MODEL_ROWS = 100_000


def train_tier_model(customers: DataFrame, restarts: int = 20, seed: int = 42) -> DataFrame:
    """k = 4 over all stored customers; centroids in original units and tier names."""
    s = snapshot_rows(customers, *FEATURES).select("dataset_id", "customer_id", *FEATURES).withColumn("_all", F.lit(0))
    stats = feature_stats(s, ["_all"])
    z = s.join(F.broadcast(stats), "_all").select(
        "_all", "dataset_id", "customer_id", *FEATURES,
        *[zscore(f, f"mean_{f}", f"std_{f}").alias(f"z_{f}") for f in FEATURES])
    labels, _ = km.fit(z, ["_all"], ["dataset_id", "customer_id"], [f"z_{f}" for f in FEATURES],
                       [(4, r) for r in range(restarts)], seed)
    j = labels.join(z, ["_all", "dataset_id", "customer_id"])
    cents = j.groupBy("_all", "cluster_id").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f) for f in FEATURES])
    means = cents.select("_all", "cluster_id", *[F.col(f).alias(f"mean_{f}") for f in FEATURES])
    names = tier_names_from_means(means, ["_all"]).select("_all", "cluster_id", F.col("tier").alias("segment_label"))
    out = cents.join(names, ["_all", "cluster_id"], "left").join(F.broadcast(stats), "_all")
    return out.select(*MODEL_COLUMNS)


def _model_literal(models: DataFrame) -> F.Column:
    rows = models.select("model_id", "cluster_id", "segment_label", *FEATURES,
                         *[f"{p}_{f}" for f in FEATURES for p in ("mean", "std")]).distinct() \
        .limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError("too many saved model rows to score in one pass")
    by_model: dict[int, list] = {}
    for r in rows:
        by_model.setdefault(r["model_id"], []).append(r)
    structs = []
    for mid, rs in sorted(by_model.items()):
        sc = rs[0]
        cents = []
        for r in sorted(rs, key=lambda x: x["cluster_id"]):
            zc = []
            for f in FEATURES:
                std = sc[f"std_{f}"]
                zc.append(0.0 if std == 0 else (r[f] - sc[f"mean_{f}"]) / std)
            cents.append(F.struct(F.lit(int(r["cluster_id"])).alias("cluster_id"),
                                  F.lit(r["segment_label"]).alias("segment_label"),
                                  *[F.lit(float(v)).alias(f"z{i}") for i, v in enumerate(zc)]))
        structs.append(F.struct(
            F.lit(int(mid)).cast("bigint").alias("model_id"),
            *[F.lit(float(sc[f"mean_{f}"])).alias(f"mean_{f}") for f in FEATURES],
            *[F.lit(float(sc[f"std_{f}"])).alias(f"std_{f}") for f in FEATURES],
            F.array(*cents).alias("cents")))
    return F.array(*structs)


def score_with_model(customers: DataFrame, models: DataFrame) -> DataFrame:
    """Nearest saved centroid (scaled Euclidean) for every customer and model."""
    return score_rows(snapshot_rows(customers, *FEATURES), models)


def score_rows(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score rows holding ``dataset_id, customer_id, recency, frequency, monetary``."""
    s = rows.select("dataset_id", "customer_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    lit = _model_literal(models)
    e = s.select("dataset_id", "customer_id", *FEATURES, F.explode(lit).alias("m"))
    zs = [F.when(F.col(f"m.std_{f}") == 0, F.lit(0.0)).otherwise(
        (F.col(f) - F.col(f"m.mean_{f}")) / F.col(f"m.std_{f}")) for f in FEATURES]
    best = F.array_min(F.transform("m.cents", lambda c: F.struct(
        sum((zs[i] - c[f"z{i}"]) ** 2 for i in range(len(FEATURES))).alias("d2"),
        c["cluster_id"].alias("cluster_id"), c["segment_label"].alias("segment_label"))))
    return e.select(F.col("m.model_id").alias("model_id"), "dataset_id", "customer_id", best.alias("_b")).select(
        "model_id", "dataset_id", "customer_id", F.col("_b.cluster_id").alias("cluster_id"),
        F.col("_b.segment_label").alias("segment_label"), F.sqrt("_b.d2").alias("distance"))


SCORE_WITH_MODEL_SQL = SNAPSHOT_SQL + """
, m AS (SELECT DISTINCT * FROM model_centroids),
d AS (SELECT m.model_id, s.dataset_id, s.customer_id, m.cluster_id, m.segment_label,
   (CASE WHEN m.std_recency = 0 THEN 0.0 ELSE (s.recency - m.mean_recency) / m.std_recency END
    - CASE WHEN m.std_recency = 0 THEN 0.0 ELSE (m.recency - m.mean_recency) / m.std_recency END) ^ 2
 + (CASE WHEN m.std_frequency = 0 THEN 0.0 ELSE (s.frequency - m.mean_frequency) / m.std_frequency END
    - CASE WHEN m.std_frequency = 0 THEN 0.0 ELSE (m.frequency - m.mean_frequency) / m.std_frequency END) ^ 2
 + (CASE WHEN m.std_monetary = 0 THEN 0.0 ELSE (s.monetary - m.mean_monetary) / m.std_monetary END
    - CASE WHEN m.std_monetary = 0 THEN 0.0 ELSE (m.monetary - m.mean_monetary) / m.std_monetary END) ^ 2 AS d2
 FROM snap s CROSS JOIN m)
SELECT model_id, dataset_id, customer_id, arg_min(cluster_id, (d2, cluster_id)) AS cluster_id,
  arg_min(segment_label, (d2, cluster_id)) AS segment_label, sqrt(min(d2)) AS distance
FROM d GROUP BY ALL
"""
