"""Movement of customers between segments from one stored snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.operators.snapshot import snapshot_rows

ABSENT = "(none)"


def consecutive_snapshots(members: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each snapshot of a source with the one before it: ``source_id, previous_dataset_id, dataset_id``.

    Snapshots follow their upload time, then their id; datasets without stored
    customers are no snapshots, and neither are those without a source.
    """
    stored = datasets.where("source_id is not null").join(members, F.col("id") == F.col("dataset_id"), "left_semi")
    order = Window.partitionBy("source_id").orderBy("uploaded_at", "id")
    pairs = stored.select("source_id", F.lag("id").over(order).alias("previous_dataset_id"), F.col("id").alias("dataset_id"))
    return pairs.where("previous_dataset_id is not null")


def segment_migration(customers: DataFrame, datasets: DataFrame) -> DataFrame:
    """Customers and revenue of every move between two segments of consecutive snapshots.

    A customer missing from one of the two snapshots, or without a label there,
    counts under ``(none)``; absent customers have no revenue.  Every snapshot row
    is used at most twice, as the earlier and as the later side, and both sides
    meet in one aggregate per customer instead of a full outer join.
    """
    rows = snapshot_rows(customers, "segment_label", "monetary")
    pairs = consecutive_snapshots(rows.select("dataset_id"), datasets)

    def side(key: str, before: bool) -> DataFrame:
        sides = pairs.select("source_id", "previous_dataset_id", F.col("dataset_id").alias("later_id"), F.col(key).alias("side_id"))
        joined = rows.join(sides, F.col("dataset_id") == F.col("side_id"))
        return joined.select("source_id", "previous_dataset_id", F.col("later_id").alias("dataset_id"), "customer_id",
                             "segment_label", "monetary", F.lit(before).alias("before"))

    both = side("previous_dataset_id", True).unionByName(side("dataset_id", False))
    keys = ["source_id", "previous_dataset_id", "dataset_id"]

    def of(before: bool, column: str):
        return F.max(F.when(F.col("before") == before, F.col(column)))

    moves = both.groupBy(*keys, "customer_id").agg(
        F.coalesce(of(True, "segment_label"), F.lit(ABSENT)).alias("from_segment"),
        F.coalesce(of(False, "segment_label"), F.lit(ABSENT)).alias("to_segment"),
        F.coalesce(of(True, "monetary"), F.lit(0.0)).alias("spent_before"),
        F.coalesce(of(False, "monetary"), F.lit(0.0)).alias("spent_after"))
    return moves.groupBy(*keys, "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spent_before").alias("revenue_before"),
        F.sum("spent_after").alias("revenue_after"))


SEGMENT_MIGRATION_SQL = """
WITH s AS (
  SELECT dataset_id, customer_id, segment_label, monetary FROM customer_segments
  QUALIFY row_number() OVER (PARTITION BY dataset_id, customer_id ORDER BY id) = 1),
p AS (
  SELECT source_id, id AS dataset_id, lag(id) OVER (PARTITION BY source_id ORDER BY uploaded_at, id) AS previous_dataset_id
  FROM datasets WHERE source_id IS NOT NULL AND id IN (SELECT dataset_id FROM s)),
m AS (
  SELECT p.source_id, p.previous_dataset_id, p.dataset_id, s.segment_label AS a, NULL AS b, s.monetary AS x, 0 AS y, s.customer_id
  FROM p JOIN s ON s.dataset_id = p.previous_dataset_id
  UNION ALL
  SELECT p.source_id, p.previous_dataset_id, p.dataset_id, NULL, s.segment_label, 0, s.monetary, s.customer_id
  FROM p JOIN s ON s.dataset_id = p.dataset_id WHERE p.previous_dataset_id IS NOT NULL),
c AS (
  SELECT source_id, previous_dataset_id, dataset_id, customer_id, coalesce(max(a), '(none)') AS from_segment,
         coalesce(max(b), '(none)') AS to_segment, coalesce(sum(x), 0) AS x, coalesce(sum(y), 0) AS y
  FROM m GROUP BY ALL)
SELECT source_id, previous_dataset_id, dataset_id, from_segment, to_segment, count(*) AS customers,
       sum(x) AS revenue_before, sum(y) AS revenue_after
FROM c GROUP BY ALL
"""
