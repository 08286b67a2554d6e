"""Churn risk: learnt from the past alone, defined for every customer, and better than chance."""
from pyspark.sql import functions as F

from rfmforge.operators import churn

CUT = "2024-10-01 00:00:00"


def sales(spark, rows):
    typed = spark.createDataFrame(rows, "workspace_id long, customer_id string, day string, amount double")
    return typed.withColumn("transaction_date", F.to_timestamp_ntz("day"))


def test_history_before_and_after_a_cut(spark):
    rows = [(1, "a", "2024-05-01", 10.0), (1, "a", "2024-08-01", 5.0), (1, "b", "2024-06-01", 7.0), (1, "b", "2024-11-01", 9.0)]
    found = {(r.customer_id, r.cut): r for r in churn.purchase_histories(sales(spark, rows), CUT, 90, cuts=1).collect()}
    assert found["a", 0].recency == 61 and found["a", 0].frequency == 2 and found["a", 0].monetary == 15.0
    assert found["b", 0].frequency == 1, "lines after the reporting date are not read"
    assert found["a", 1].frequency == 1 and found["a", 1].gone == 0
    assert found["b", 1].frequency == 1 and found["b", 1].gone == 1
