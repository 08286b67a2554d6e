"""Jobs over stored snapshots that fit, compare or bundle."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmforge.operators.standardize import standardize
from rfmforge.operators.stored import latest_model_run
from rfmforge.plans import cluster_jobs, refresh, summaries
from rfmforge.sources.tables import read_table

Z = ["z_recency", "z_frequency", "z_monetary"]


@pytest.fixture()
def small_store(spark, sf01, scratch):
    """Two stored snapshots, and a made-up comparison run that recommends Ward for one of them."""
    customers = read_table(spark, sf01, "customer_segments")
    ids = [r[0] for r in customers.groupBy("dataset_id").count().where("count > 20").orderBy("count", "dataset_id").limit(2).collect()]
    customers.where(F.col("dataset_id").isin(ids)).write.parquet(os.path.join(scratch, "customer_segments.parquet"))
    run = {"winner": {"model": "agglomerative", "params": {"k": 3}}, "recommend": True}
    runs = read_table(spark, sf01, "model_runs").limit(1).withColumns({"model_name": F.lit("optimizer_v1"), "dataset_id": F.lit(ids[0]).cast("long"), "parameters": F.lit(json.dumps(run))})
    runs.write.parquet(os.path.join(scratch, "model_runs.parquet"))
    return scratch, ids


def test_elbow_curve_starts_at_the_total_sum_of_squares(spark, small_store):
    root, ids = small_store
    curve = cluster_jobs.elbow_curve(spark, root, max_k=4, restarts=3).toPandas()
    points = standardize(read_table(spark, root, "customer_segments")).toPandas()
    assert sorted(curve["dataset_id"].unique()) == sorted(ids)
    for dataset, rows in curve.groupby("dataset_id"):
        rows = rows.sort_values("k")
        x = points.loc[points["dataset_id"] == dataset, Z].to_numpy()
        assert rows["k"].tolist() == [1, 2, 3, 4]
        assert rows["inertia"].iloc[0] == pytest.approx(((x - x.mean(0)) ** 2).sum())
        assert (np.diff(rows["inertia"]) <= 1e-9).all()


def test_refresh_returns_the_extracts_of_its_own_tables(spark, sf01, scratch):
    small = sf01.removesuffix("sf0.01") + "sf0.001"
    first = sorted(refresh.refresh_sheet_sources(spark, sf01).collect())
    assert refresh.refresh_sheet_sources(spark, small).count() == 0
    assert sorted(refresh.refresh_sheet_sources(spark, sf01).collect()) == first and first
    # The same store, then with other tables: only the chosen extracts come back.
    refresh.refresh_sheet_sources(spark, sf01, out_dir=scratch)
    attempts = spark.read.parquet(f"{scratch}/attempts").count()
    assert sorted(refresh.refresh_sheet_sources(spark, sf01, out_dir=scratch).collect()) == first
    assert spark.read.parquet(f"{scratch}/attempts").count() == attempts
    assert refresh.refresh_sheet_sources(spark, small, out_dir=scratch).count() == 0


def test_executive_summary_can_be_stored(spark, small_store):
    root, ids = small_store
    path = os.path.join(root, "summary")
    summaries.executive_summary(spark, root).write.parquet(path)
    stored = spark.read.parquet(path)
    assert sorted(r[0] for r in stored.select("dataset_id").collect()) == sorted(ids)
    assert stored.where("size(segment_details) = 0 or segment_details is null").isEmpty()
