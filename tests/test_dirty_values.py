"""Single odd values must not stop a job or pass as valid.  All values are made up for the tests."""

import json
from rfmforge.functions.parsing import parse_sale_date, plain_decimal, plain_integer
from rfmforge.operators.metrics import davies_bouldin_of
from rfmforge.operators.stored import latest_model_run
from rfmforge.plans.summaries import executive_summary


def test_line_breaks_after_a_number_or_date_are_invalid(spark):
    values = ["5", "5\n", "5\u0085", "5 ", "2024-01-02", "2024-01-02\n", "2024-01-02\u0085"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", plain_decimal("v").alias("d"), plain_integer("v").alias("i"), parse_sale_date("v").alias("t")).collect()
    assert [r["v"] for r in rows if r["d"] is not None] == ["5"]
    assert [r["v"] for r in rows if r["i"] is not None] == ["5"]
    assert [r["v"] for r in rows if r["t"] is not None] == ["2024-01-02"]


def test_model_run_parameters_that_are_not_plain_json(spark):
    parameters = ['{"gain": 0.5}', '{"gain": "much"}', '{"gain": 0.5} tail', '{"gain": 0.5}, {}', "", None]
    rows = [(i, i, "optimizer_v1", p, None) for i, p in enumerate(parameters)]
    runs = spark.createDataFrame(rows, "id long, dataset_id long, model_name string, parameters string, silhouette_score double")
    found = {r["dataset_id"]: (r["parse_ok"], r["gain"]) for r in latest_model_run(runs.selectExpr("*", "timestamp_ntz'2024-01-01' AS created_at")).collect()}
    assert found == {0: (True, 0.5), 1: (True, None), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_clusters_of_identical_points_have_an_index_of_exactly_zero(spark):
    rows = [("d", 0.1, 0.7, 1 / 3, 0)] * 7 + [("d", 0.3, 0.9, 2 / 3, 1)] * 7
    points = spark.createDataFrame(rows, "dataset_id string, z_recency double, z_frequency double, z_monetary double, label int")
    assert davies_bouldin_of(points, ["dataset_id"]).first()["db"] == 0


def test_executive_summary_has_a_row_per_snapshot(spark, sf01):
    summary = executive_summary(spark, sf01).collect()
    snapshots = spark.read.parquet(f"{sf01}/customer_segments.parquet").select("dataset_id").distinct().count()
    assert len(summary) == snapshots
    assert all(len(r["segment_details"]) > 0 for r in summary if r["segments"])
