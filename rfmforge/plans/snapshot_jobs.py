"""Jobs over stored snapshots that read or write versions of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators import labellings, stored, tier_model
from rfmforge.operators.ranking import spread
from rfmforge.sources.run_log import append_runs, log_path as shared_log
from rfmforge.sources.snapshots import commit_version, job_folder, read_latest
from rfmforge.sources.tables import read_table


def tenant_scope(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    ws = read_table(spark, root, "workspaces")
    if user_id is None:
        first = ws.orderBy("id").select("user_id").limit(1).collect()
        user_id = first[0]["user_id"] if first else -1
    return stored.tenant_scope(read_table(spark, root, "customer_segments"), read_table(spark, root, "datasets"),
                               ws, user_id)


def scan_snapshot(spark: SparkSession, root: str, dataset_id: int | None = None) -> DataFrame:
    cs = read_table(spark, root, "customer_segments")
    if dataset_id is None:
        dataset_id = cs.agg(F.min("dataset_id")).first()[0]
    return stored.scan_snapshot(cs, dataset_id)


def relabel_customers(spark: SparkSession, root: str, table_dir: str | None = None,
                      log_path: str | None = None) -> DataFrame:
    """Apply the latest label revisions as a new committed version and log it."""
    out = stored.relabel_customers(read_table(spark, root, "customer_segments"),
                                   read_table(spark, root, "label_revisions"))
    table_dir = table_dir or job_folder(spark, root, "customer_segments_versions")
    commit_version(spark, out, table_dir, "relabel")
    latest = read_latest(spark, table_dir)
    state = F.sum(F.xxhash64("id", "cluster_id", "segment_label").cast("decimal(38,0)"))
    runs = latest.where("revised").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"), state.alias("_state")).select(
        "dataset_id", F.lit("relabel").alias("model_name"),
        F.to_json(F.struct(F.col("_n").alias("relabelled"))).alias("parameters"),
        F.lit(None).cast("double").alias("silhouette_score"), F.concat(F.lit("relabel:"), "_state").alias("replay_key"))
    append_runs(runs, log_path or shared_log(spark, root))
    return latest


def purge_snapshots(spark: SparkSession, root: str, dataset_ids: list[int] | None = None,
                    workspace_ids: list[int] | None = None, table_dir: str | None = None) -> DataFrame:
    """Remove the customers and model runs of purged datasets as new committed versions."""
    dataset_ids = [3] if dataset_ids is None else dataset_ids
    workspace_ids = [2] if workspace_ids is None else workspace_ids
    ds = read_table(spark, root, "datasets")
    kept = stored.purge_snapshots(read_table(spark, root, "customer_segments"), ds, dataset_ids, workspace_ids)
    gone = stored.purged_datasets(ds, dataset_ids, workspace_ids)
    runs = read_table(spark, root, "model_runs").join(gone, "dataset_id", "left_anti")
    base = table_dir or job_folder(spark, root, "purge")
    commit_version(spark, kept, f"{base}/customer_segments", "purge")
    commit_version(spark, runs, f"{base}/model_runs", "purge")
    return read_latest(spark, f"{base}/customer_segments")


def latest_model_run(spark: SparkSession, root: str) -> DataFrame:
    return stored.latest_model_run(read_table(spark, root, "model_runs"))


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    return stored.snapshot_history(read_table(spark, root, "datasets"), read_table(spark, root, "customer_segments"))


def export_cluster_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Counts per named segment, also written as one JSON folder per dataset."""
    counts = stored.export_cluster_counts(read_table(spark, root, "customer_segments"),
                                          read_table(spark, root, "segment_names"))
    # Tasks put their files in place themselves; one by one, the driver would take long for many datasets.
    (spread(counts, ["dataset_id"]).write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy("dataset_id").json(out_dir or job_folder(spark, root, "cluster_counts_json")))
    return counts


def score_with_model(spark: SparkSession, root: str) -> DataFrame:
    return tier_model.score_with_model(read_table(spark, root, "customer_segments"),
                                       read_table(spark, root, "model_centroids"))


def train_tier_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the four-tier model; returns the saved table."""
    model = tier_model.train_tier_model(read_table(spark, root, "customer_segments"))
    path = out_dir or job_folder(spark, root, "tier_model")
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_labelings(spark: SparkSession, root: str) -> DataFrame:
    return labellings.score_labelings(read_table(spark, root, "customer_segments"),
                                      read_table(spark, root, "label_revisions"))


def recommend_model(spark: SparkSession, root: str) -> DataFrame:
    return labellings.recommend_model(read_table(spark, root, "customer_segments"),
                                      read_table(spark, root, "label_revisions"))
