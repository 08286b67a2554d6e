"""Stored customer snapshots and the cohorts defined over them.

A retried insert may have stored a customer twice under a new row id; the
snapshot keeps one row per ``(dataset_id, customer_id)``, the smallest id.
That is a hash aggregate of ``min(struct(id, ...))`` -- partial
aggregation makes it a map-side combine, with no sort and no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["id", "dataset_id", "customer_id", "recency", "frequency", "monetary",
                    "cluster_id", "segment_label", "season"]


def snapshot_rows(customers: DataFrame, *cols: str) -> DataFrame:
    """One row per ``(dataset_id, customer_id)``, keeping the smallest id.

    Naming ``cols`` keeps only those columns (besides the keys), so the scan
    reads no more than the caller uses.
    """
    if cols:
        customers = customers.select("id", "dataset_id", "customer_id", *[c for c in cols if c not in (
            "id", "dataset_id", "customer_id")])
    rest = [c for c in customers.columns if c not in ("dataset_id", "customer_id", "id")]
    agg = customers.groupBy("dataset_id", "customer_id").agg(
        F.min(F.struct("id", *rest)).alias("_r")
    )
    return agg.select("_r.id", "dataset_id", "customer_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def is_noise(c: str = "cluster_id") -> F.Column:
    return F.col(c).isNull() | (F.col(c) == -1)


def label_matches(pattern: str, c: str = "segment_label") -> F.Column:
    """Case-insensitive regular-expression test that is False for NULL labels."""
    return F.coalesce(F.col(c).rlike(f"(?i){pattern}"), F.lit(False))


# Cohort definitions: label patterns (case-insensitive substrings) and the
# dormancy threshold in days.
AT_RISK_PATTERN = "risk|lost"
CHAMPION_PATTERN = "champion"
POTENTIAL_PATTERN = "potential|loyalist"
DORMANT_DAYS = 90


def cohort_flags(snap: DataFrame, dormant_days: int = DORMANT_DAYS) -> DataFrame:
    return snap.withColumns({
        "at_risk": label_matches(AT_RISK_PATTERN),
        "champion": label_matches(CHAMPION_PATTERN),
        "potential": label_matches(POTENTIAL_PATTERN),
        "dormant": F.coalesce(F.col("recency") > dormant_days, F.lit(False)),
    })


def cohort_members(customers: DataFrame, dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """One row per customer and cohort it belongs to; cohorts may overlap."""
    f = cohort_flags(snapshot_rows(customers, "recency", "monetary", "segment_label"), dormant_days)
    cohorts = F.filter(
        F.array(
            F.when(F.col("at_risk"), F.lit("at_risk")),
            F.when(F.col("champion"), F.lit("champion")),
            F.when(F.col("potential"), F.lit("potential")),
            F.when(F.col("dormant"), F.lit("dormant")),
        ),
        lambda x: x.isNotNull(),
    )
    return f.select(
        "dataset_id", "customer_id", F.explode(cohorts).alias("cohort"), "recency", "monetary", "segment_label"
    )


SNAPSHOT_SQL = """
WITH snap AS (
  SELECT * FROM customer_segments QUALIFY row_number() OVER (PARTITION BY dataset_id, customer_id ORDER BY id) = 1
)
"""

COHORT_MEMBERS_SQL = SNAPSHOT_SQL + """
SELECT dataset_id, customer_id, 'at_risk' AS cohort, recency, monetary, segment_label FROM snap
  WHERE regexp_matches(segment_label, 'risk|lost', 'i')
UNION ALL SELECT dataset_id, customer_id, 'champion', recency, monetary, segment_label FROM snap
  WHERE regexp_matches(segment_label, 'champion', 'i')
UNION ALL SELECT dataset_id, customer_id, 'potential', recency, monetary, segment_label FROM snap
  WHERE regexp_matches(segment_label, 'potential|loyalist', 'i')
UNION ALL SELECT dataset_id, customer_id, 'dormant', recency, monetary, segment_label FROM snap
  WHERE recency > 90
"""
