"""Z-scoring of recency, frequency and monetary value within each dataset.

Statistics are one partial/final hash aggregate per dataset (population
standard deviation); they are joined back to the rows, broadcast when the
number of datasets is small.  A constant feature scores 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.operators.ranking import join_small
from rfmforge.operators.snapshot import SNAPSHOT_SQL, snapshot_rows

FEATURES = ["recency", "frequency", "monetary"]


def feature_stats(points: DataFrame, group: list[str], features: list[str] = FEATURES) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.stddev_pop(f).alias(f"std_{f}")]
    return points.groupBy(*group).agg(*aggs)


def zscore(c: str, mean: str, std: str) -> F.Column:
    return F.when(F.col(std) == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(mean)) / F.col(std))


def standardize_points(points: DataFrame, group: list[str], features: list[str] = FEATURES,
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``z_<feature>`` columns scored within each group."""
    stats = feature_stats(points, group, features)
    j = join_small(points, stats, group)
    cols = [F.col(c) for c in points.columns] if keep is None else [F.col(c) for c in keep]
    return j.select(*cols, *[zscore(f, f"mean_{f}", f"std_{f}").alias(f"z_{f}") for f in features])


def standardize(customers: DataFrame) -> DataFrame:
    """Snapshot rows with z-scored R, F and M per dataset."""
    s = snapshot_rows(customers, *FEATURES).select("dataset_id", "customer_id", *FEATURES)
    z = standardize_points(s, ["dataset_id"], keep=["dataset_id", "customer_id"])
    return z.select("dataset_id", "customer_id", "z_recency", "z_frequency", "z_monetary")


STANDARDIZE_SQL = SNAPSHOT_SQL + """
, st AS (SELECT dataset_id, avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf,
    stddev_pop(frequency) AS sf, avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM snap GROUP BY ALL)
SELECT dataset_id, customer_id,
  CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS z_recency,
  CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS z_frequency,
  CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS z_monetary
FROM snap JOIN st USING (dataset_id)
"""

STANDARDIZED_POINTS_SQL = "WITH z AS (" + STANDARDIZE_SQL + ")"
