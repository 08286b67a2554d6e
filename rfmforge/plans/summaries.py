"""Bundled reports: the executive summary, dashboard refresh and model-run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators import reports, scoring
from rfmforge.operators.silhouette import silhouette_of, stored_points
from rfmforge.operators.snapshot import snapshot_rows
from rfmforge.operators.stored import tenant_scope
from rfmforge.plans.cluster_jobs import kmeans_snapshots
from rfmforge.sources.run_log import all_runs, append_runs, fingerprint, log_path as shared_log
from rfmforge.sources.snapshots import commit_groups, job_folder, read_latest
from rfmforge.sources.tables import read_table


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot: KPIs, segments with campaigns, cohorts, findings and actions.

    Each nested list is bounded by the segments (or findings, actions) of a
    single dataset.
    """
    cs = read_table(spark, root, "customer_segments")
    kpis = reports.dataset_kpis(cs)
    seg = reports.segment_summary(cs).join(reports.segment_campaigns(cs), ["dataset_id", "segment_label"])
    segs = seg.groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("revenue").alias("revenue"), "segment_label", "customers", "revenue_pct", "avg_spend", "avg_recency",
        "avg_frequency", "campaign", "client_campaign"))).alias("_s"))
    segs = segs.select("dataset_id", F.reverse("_s").alias("segment_details"))
    cohorts = reports.cohort_metrics(cs).select("dataset_id", F.struct(
        "at_risk_count", "at_risk_revenue", "at_risk_avg_recency", "dormant_count", "dormant_pct",
        "champion_count", "champion_avg_spend", "champion_freq_lift", "potential_count").alias("cohorts"))
    kf = reports.key_findings(cs)
    findings = kf.groupBy("dataset_id").agg(F.first("focus").alias("focus"), F.collect_list(F.struct(
        "kind", "segment_label", "value", "customers")).alias("findings"))
    acts = reports.recommended_actions(cs).groupBy("dataset_id").agg(
        F.array_sort(F.collect_list(F.struct("priority", "action", "audience"))).alias("actions"))
    return (kpis.join(segs, "dataset_id", "left").join(cohorts, "dataset_id", "left")
            .join(findings, "dataset_id", "left").join(acts, "dataset_id", "left"))


def analytics_dashboard(spark: SparkSession, root: str, user_id: int | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Refresh every dashboard table for every snapshot (optionally one user's) in one job.

    Each table is a committed version sorted by dataset, in which the refreshed
    snapshots replace their earlier rows.  The returned frame lists the rows
    written per table and dataset.
    """
    cs = read_table(spark, root, "customer_segments")
    if user_id is not None:
        cs = tenant_scope(cs, read_table(spark, root, "datasets"), read_table(spark, root, "workspaces"), user_id)
    cs = cs.checkpoint(eager=True)
    out = out_dir or job_folder(spark, root, "dashboard")
    tables = {
        "segment_counts": reports.segment_counts(cs),
        "spend_by_segment": reports.spend_by_segment(cs),
        "recency_value_series": reports.recency_value_series(cs),
        "season_pivot": reports.season_pivot(cs),
        "rfm_heatmap": scoring.rfm_heatmap(cs),
    }
    refreshed = cs.select("dataset_id").distinct().checkpoint(eager=True)
    counts = None
    for name, df in tables.items():
        commit_groups(spark, df, refreshed, f"{out}/{name}", "dashboard")
        c = read_latest(spark, f"{out}/{name}").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "dataset_id", "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def model_run_log(spark: SparkSession, root: str, k: int = 4, log_path: str | None = None) -> DataFrame:
    """Refit k-means to every stored snapshot, log each fit, and return the whole run log.

    The log holds the stored history and what all jobs logged since.  A snapshot that has
    not changed since it was fitted is logged once.
    """
    log = log_path or shared_log(spark, root)
    customers = read_table(spark, root, "customer_segments")
    labels = kmeans_snapshots(customers, k).withColumnRenamed("cluster_id", "label").checkpoint(eager=True)
    points = stored_points(customers).drop("label").join(labels, ["dataset_id", "customer_id"])
    state = fingerprint(snapshot_rows(customers), "dataset_id", "customer_id", "recency", "frequency", "monetary")
    fits = silhouette_of(points, ["dataset_id"]).join(state, "dataset_id")
    append_runs(fits.select("dataset_id", F.lit("kmeans").alias("model_name"), F.lit(f"k={k};selection=fixed").alias("parameters"),
                            F.col("silhouette").alias("silhouette_score"), F.concat(F.lit(f"kmeans:{k}:"), "fingerprint").alias("replay_key")), log)
    return all_runs(spark, root, log)
