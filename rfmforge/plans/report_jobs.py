"""Report jobs over the stored customer snapshots.

Each job takes a Spark session and the folder holding the stored tables
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmforge.operators import cleaning, metrics, migration, naming, reports, rfm as rfm_ops, scoring, silhouette as sil
from rfmforge.operators import snapshot, standardize as std
from rfmforge.sources.snapshots import job_folder
from rfmforge.sources.tables import read_table


def _cs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_segments")


def _pr(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_rows")


def clean_transactions(spark: SparkSession, root: str, failures: str | None = None) -> DataFrame:
    """Canonical transactions; datasets without a valid line are listed at ``failures``, with the reason."""
    raw = _pr(spark, root)
    failed = cleaning.failures_of(cleaning.validation_report(raw))
    failed.write.mode("overwrite").parquet(failures or job_folder(spark, root, "failed_datasets"))
    return cleaning.clean_transactions(raw)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.validation_report(_pr(spark, root))


def transaction_features(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    return cleaning.transaction_features(_pr(spark, root), as_of)


def rfm(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    return rfm_ops.rfm(cleaning.clean_transactions(_pr(spark, root)), as_of)


def modal_season(spark: SparkSession, root: str) -> DataFrame:
    return rfm_ops.modal_season(cleaning.clean_transactions(_pr(spark, root)))


def cohort_members(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.cohort_members(_cs(spark, root))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.cluster_profile(_cs(spark, root))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_counts(_cs(spark, root))


def spend_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.spend_by_segment(_cs(spark, root))


def recency_value_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.recency_value_series(_cs(spark, root))


def season_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.season_pivot(_cs(spark, root))


def rfm_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rfm_heatmap(_cs(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_summary(_cs(spark, root))


def dataset_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.dataset_kpis(_cs(spark, root))


def cohort_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_metrics(_cs(spark, root))


def segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_metrics(_cs(spark, root))


def cluster_brief(spark: SparkSession, root: str) -> DataFrame:
    return reports.cluster_brief(_cs(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return scoring.profile_columns(_cs(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rfm_scores(_cs(spark, root))


def rfm_quantile_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rfm_quantile_scores(_cs(spark, root))


def archetype_names(spark: SparkSession, root: str) -> DataFrame:
    return naming.archetype_names(_cs(spark, root))


def tier_names(spark: SparkSession, root: str) -> DataFrame:
    return naming.tier_names(_cs(spark, root))


def top_segments(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return reports.top_segments(_cs(spark, root), n)


def segment_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_campaigns(_cs(spark, root))


def strategy_playbook(spark: SparkSession, root: str) -> DataFrame:
    return reports.strategy_playbook(_cs(spark, root))


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    return reports.key_findings(_cs(spark, root))


def recommended_actions(spark: SparkSession, root: str) -> DataFrame:
    return reports.recommended_actions(_cs(spark, root))


def attach_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.attach_segments(_cs(spark, root), read_table(spark, root, "segment_names"))


def search_customers(spark: SparkSession, root: str, query: str = "c000000001",
                     columns: tuple[str, ...] = ("customer_id", "segment_label", "season")) -> DataFrame:
    return reports.search_customers(_cs(spark, root), query, columns)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return std.standardize(_cs(spark, root))


def cluster_usability(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cluster_usability(_cs(spark, root))


def calinski_harabasz(spark: SparkSession, root: str) -> DataFrame:
    return metrics.calinski_harabasz(_cs(spark, root))


def davies_bouldin(spark: SparkSession, root: str) -> DataFrame:
    return metrics.davies_bouldin(_cs(spark, root))


def adjusted_rand(spark: SparkSession, root: str) -> DataFrame:
    return metrics.adjusted_rand(_cs(spark, root), read_table(spark, root, "label_revisions"))


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    return sil.silhouette(_cs(spark, root))


def approx_silhouette(spark: SparkSession, root: str, probes: int = 10_000) -> DataFrame:
    return sil.approx_silhouette(_cs(spark, root), probes)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return migration.segment_migration(_cs(spark, root), read_table(spark, root, "datasets"))
