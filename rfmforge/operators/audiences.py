"""Campaign lists: every current customer of a workspace on exactly one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.operators.metrics import LATEST_REVISIONS_SQL
from rfmforge.operators.ranking import join_small
from rfmforge.operators.reports import segment_campaigns
from rfmforge.operators.snapshot import snapshot_rows
from rfmforge.operators.stored import relabel_customers


def campaign_audiences(customers: DataFrame, revisions: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each customer of a workspace with the campaign of its current segment.

    A customer's current row comes from the workspace's newest snapshot that holds it,
    with the latest relabelling.  A segment's campaign follows from its name and from
    the means of all its rows in that snapshot; customers without a label get the
    standard campaign.  Snapshots of unknown datasets are left out.
    """
    relabelled = relabel_customers(customers, revisions)
    campaigns = segment_campaigns(relabelled).select("dataset_id", "segment_label", "campaign")
    rows = snapshot_rows(relabelled, "recency", "monetary", "segment_label")
    known = join_small(rows, datasets.select(F.col("id").alias("dataset_id"), "workspace_id", "uploaded_at"), ["dataset_id"])
    newest = F.max_by(F.struct("dataset_id", "segment_label", "recency", "monetary"), F.struct("uploaded_at", "dataset_id"))
    current = known.groupBy("workspace_id", "customer_id").agg(newest.alias("_c")).select("workspace_id", "customer_id", "_c.*")
    return current.join(campaigns, ["dataset_id", "segment_label"], "left").select(
        "workspace_id", "customer_id", "dataset_id", "segment_label", F.coalesce("campaign", F.lit("standard")).alias("campaign"), "recency", "monetary")


CAMPAIGN_AUDIENCES_SQL = "WITH " + LATEST_REVISIONS_SQL + """
, s AS (
  SELECT c.dataset_id, c.customer_id, c.recency, c.frequency, c.monetary,
         CASE WHEN r.cluster_id IS NOT NULL THEN r.segment_label ELSE c.segment_label END AS segment_label
  FROM customer_segments c LEFT JOIN rev r USING (dataset_id, customer_id)
  QUALIFY row_number() OVER (PARTITION BY c.dataset_id, c.customer_id ORDER BY c.id) = 1),
m AS (SELECT dataset_id, segment_label, avg(recency) AS r, avg(monetary) AS m, avg(frequency) AS f FROM s GROUP BY ALL),
c AS (
  SELECT dataset_id, segment_label, CASE
    WHEN segment_label IS NULL THEN 'standard'
    WHEN segment_label ILIKE '%champion%' THEN 'vip'
    WHEN segment_label ILIKE '%loyal%' THEN 'membership'
    WHEN regexp_matches(segment_label, 'potential|promising', 'i') THEN 'nurture'
    WHEN regexp_matches(segment_label, 'risk|lost|attention', 'i') THEN 'win_back'
    WHEN r > 120 THEN 'reactivation' WHEN m > 1000 THEN 'premium_retention' WHEN f > 5 THEN 'loyalty_ladder'
    ELSE 'standard' END AS campaign
  FROM m)
SELECT d.workspace_id, s.customer_id, s.dataset_id, s.segment_label, c.campaign, s.recency, s.monetary
FROM s JOIN datasets d ON d.id = s.dataset_id
JOIN c ON c.dataset_id = s.dataset_id AND c.segment_label IS NOT DISTINCT FROM s.segment_label
QUALIFY row_number() OVER (PARTITION BY d.workspace_id, s.customer_id ORDER BY d.uploaded_at DESC, d.id DESC) = 1
"""
