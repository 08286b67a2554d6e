"""Scheduled refresh of auto-sync sheet sources.

Eligible sources are active, auto-sync ``google_sheets`` sources.  For each,
the newest landed extract (latest upload, then larger id) that holds raw
rows is re-segmented exactly as an upload.  All sources are refreshed in
one job; a source whose extract has no valid line yields nothing and is
reported, without stopping the others.  A table of attempts records the
extract each source was refreshed from, so a rerun with no new extract
changes nothing; refreshed sources get a new ``last_synced_at`` in a new
committed version of the sources table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators import cleaning, rfm as rfm_ops
from rfmforge.operators.cleaning import LINE_KEY
from rfmforge.operators.ranking import join_small
from rfmforge.plans.segmentation import segment_customers
from rfmforge.sources.run_log import fingerprint
from rfmforge.sources.snapshots import append, commit_version, job_folder, path_exists, read_partitioned
from rfmforge.sources.snapshots import write_partitioned
from rfmforge.sources.tables import read_table

REFRESH_COLUMNS = ["source_id", "dataset_id", "customer_id", "recency", "frequency", "monetary", "season",
                   "cluster_id", "segment_label"]


def newest_extracts(sources: DataFrame, datasets: DataFrame, raw: DataFrame) -> DataFrame:
    eligible = sources.where((F.col("source_type") == "google_sheets") & F.col("is_active")
                             & F.col("auto_sync_enabled")).select(F.col("id").alias("source_id"))
    with_rows = raw.select("dataset_id").distinct()
    d = datasets.select(F.col("id").alias("dataset_id"), "source_id", "uploaded_at").join(
        with_rows, "dataset_id", "left_semi").join(eligible, "source_id", "left_semi")
    return d.groupBy("source_id").agg(F.max(F.struct("uploaded_at", "dataset_id")).alias("_n")).select(
        "source_id", F.col("_n.dataset_id").alias("dataset_id"))


def refresh_sheet_sources(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00",
                          out_dir: str | None = None) -> DataFrame:
    """Segment the newest extract of every eligible source, and return those snapshots.

    Only extracts that differ from what a source was last refreshed from are segmented.
    """
    out = out_dir or job_folder(spark, root, "refresh_sheet_sources")
    sources = read_table(spark, root, "data_sources")
    raw = read_table(spark, root, "purchase_rows")
    picks = newest_extracts(sources, read_table(spark, root, "datasets"), raw)
    lines = join_small(raw, picks.select("dataset_id"), ["dataset_id"], "left_semi")
    state = fingerprint(lines.dropDuplicates(LINE_KEY), "dataset_id", *raw.columns)
    picks = picks.join(state, "dataset_id").withColumn("as_of", F.lit(as_of)).checkpoint(eager=True)
    key = ["source_id", "dataset_id", "fingerprint", "as_of"]
    tried = spark.read.parquet(f"{out}/attempts") if path_exists(spark, f"{out}/attempts") else None
    todo = (picks.join(tried, key, "left_anti") if tried else picks).checkpoint(eager=True)
    if not todo.isEmpty():
        clean = cleaning.clean_transactions(join_small(raw, todo.select("dataset_id"), ["dataset_id"], "left_semi"))
        seg, _ = segment_customers(rfm_ops.rfm(clean, as_of))
        seg = join_small(seg, todo, ["dataset_id"]).checkpoint(eager=True)
        write_partitioned(seg, f"{out}/snapshots", "source_id")
        error = F.when(F.col("_done").isNull(), F.lit("no_valid_rows")).alias("error")
        made = seg.select("source_id").distinct().withColumn("_done", F.lit(True))
        attempts = todo.join(made, "source_id", "left").select(*key, error, F.localtimestamp().alias("at")).checkpoint(eager=True)
        synced = attempts.unionByName(tried) if tried else attempts
        synced = synced.where("error is null").groupBy(F.col("source_id").alias("id")).agg(F.max("at").alias("_at"))
        updated = sources.join(synced, "id", "left").withColumn("last_synced_at", F.coalesce("_at", "last_synced_at"))
        commit_version(spark, updated.select(*sources.columns), f"{out}/data_sources", "refresh")
        append(attempts, f"{out}/attempts")
    if not path_exists(spark, f"{out}/snapshots"):
        return spark.createDataFrame([], "source_id bigint, dataset_id bigint, customer_id string, recency bigint, "
                                         "frequency bigint, monetary double, season string, cluster_id int, "
                                         "segment_label string")
    return read_partitioned(spark, f"{out}/snapshots", "source_id").join(picks, key, "left_semi").select(*REFRESH_COLUMNS)
