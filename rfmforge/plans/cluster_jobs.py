"""Clustering jobs: fits over every stored snapshot at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators import kmeans as km
from rfmforge.operators.standardize import standardize as standardize_snapshots
from rfmforge.sources.tables import read_table

Z = ["z_recency", "z_frequency", "z_monetary"]


def kmeans_snapshots(customers: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """k-means of each snapshot's standardized customers, best restart by inertia."""
    z = standardize_snapshots(customers)
    labels, _ = km.fit(z, ["dataset_id"], ["customer_id"], Z, [(k, r) for r in range(restarts)], seed)
    return labels.select("dataset_id", "customer_id", "cluster_id", "inertia")


def kmeans(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return kmeans_snapshots(read_table(spark, root, "customer_segments"), k)


def elbow_curve(spark: SparkSession, root: str, max_k: int = 10, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Best-of-restarts inertia for k = 1..min(max_k, n) per snapshot, with the chord elbow.

    At k = 1 the inertia is the total sum of squares, whatever the start.
    """
    z = standardize_snapshots(read_table(spark, root, "customer_segments"))
    runs = [(1, 0), *((k, r) for k in range(2, max_k + 1) for r in range(restarts))]
    _, cents = km.fit(z, ["dataset_id"], ["customer_id"], Z, runs, seed)
    curve = cents.groupBy("dataset_id", "k").agg(F.first("inertia").alias("inertia")).checkpoint(eager=True)
    return curve.join(km.chord_elbow(curve, ["dataset_id"]), "dataset_id").select(
        "dataset_id", "k", "inertia", "elbow_k")


def auto_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """k chosen per snapshot by silhouette over k = 2..10, with method and diagnostics."""
    from rfmforge.operators.auto_k import auto_kmeans as choose

    z = standardize_snapshots(read_table(spark, root, "customer_segments"))
    labels, diag = choose(z, ["dataset_id"])
    return labels.join(diag.select("dataset_id", "k", "method", "silhouette", "elbow_k"), "dataset_id").select(
        "dataset_id", "customer_id", "cluster_id", "k", "method", "silhouette", "elbow_k")


def gmm(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Full-covariance Gaussian mixture labels of each snapshot's standardized customers."""
    from rfmforge.operators.gmm import gmm as fit_gmm

    z = standardize_snapshots(read_table(spark, root, "customer_segments"))
    return fit_gmm(z, ["dataset_id"], Z, [k], seed).select("dataset_id", "customer_id", "cluster_id")


def ward(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Ward-linkage clusters of each snapshot's standardized customers, cut at k."""
    from rfmforge.operators.ward import ward as fit_ward

    z = standardize_snapshots(read_table(spark, root, "customer_segments"))
    return fit_ward(z, ["dataset_id"], Z, [k]).select("dataset_id", "customer_id", "cluster_id")


def dbscan(spark: SparkSession, root: str, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """Density clusters of each snapshot's standardized customers; noise is -1."""
    from rfmforge.operators.dbscan import dbscan as fit_dbscan

    z = standardize_snapshots(read_table(spark, root, "customer_segments"))
    return fit_dbscan(z, ["dataset_id"], Z, eps, min_samples)
