"""Segment, cluster and cohort reports over stored customer snapshots.

Every report aggregates all datasets in one job.  Windows only ever run
over already-aggregated rows (a handful of segments or clusters per
dataset), never over customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.functions.rules import client_campaign, playbook_columns, segment_campaign, PLAYBOOK_TEXT
from rfmforge.operators.snapshot import SNAPSHOT_SQL, cohort_flags, is_noise, snapshot_rows


def cluster_profile(customers: DataFrame) -> DataFrame:
    """Size and mean R, F, M of each non-noise cluster."""
    s = snapshot_rows(customers, "recency", "frequency", "monetary", "cluster_id").where(~is_noise())
    return s.groupBy("dataset_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
    )


def _labelled(customers: DataFrame, *cols: str) -> DataFrame:
    return snapshot_rows(customers, "segment_label", *cols).where(F.col("segment_label").isNotNull())


def segment_counts(customers: DataFrame) -> DataFrame:
    """Customers per segment, their share of labelled customers and a rank."""
    c = _labelled(customers).groupBy("dataset_id", "segment_label").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("dataset_id")
    rank_w = Window.partitionBy("dataset_id").orderBy(F.desc("customers"), F.asc("segment_label"))
    return c.select(
        "dataset_id", "segment_label", "customers",
        (F.col("customers") / F.sum("customers").over(w)).alias("share"),
        F.row_number().over(rank_w).cast("int").alias("rank"),
    )


def spend_by_segment(customers: DataFrame) -> DataFrame:
    return _labelled(customers, "monetary").groupBy("dataset_id", "segment_label").agg(
        F.avg("monetary").alias("avg_monetary"))


def recency_value_series(customers: DataFrame) -> DataFrame:
    """Scatter points of every labelled customer; long form, no cap."""
    return _labelled(customers, "recency", "monetary").select("dataset_id", "segment_label", "customer_id", "recency",
                                                              "monetary")


def season_pivot(customers: DataFrame) -> DataFrame:
    """Season by segment customer counts, zero-filled over each dataset's grid."""
    s = snapshot_rows(customers, "season", "segment_label").where(
        F.col("season").isNotNull() & F.col("segment_label").isNotNull())
    counts = s.groupBy("dataset_id", "season", "segment_label").agg(F.count(F.lit(1)).alias("customers"))
    seasons = counts.select("dataset_id", "season").distinct()
    labels = counts.select("dataset_id", "segment_label").distinct()
    grid = seasons.join(labels, "dataset_id")
    return grid.join(counts, ["dataset_id", "season", "segment_label"], "left").select(
        "dataset_id", "season", "segment_label", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )


def segment_summary(customers: DataFrame) -> DataFrame:
    """Size, revenue, share of revenue and mean figures per segment (unrounded)."""
    s = snapshot_rows(customers, "recency", "frequency", "monetary", "segment_label")
    per = s.groupBy("dataset_id", "segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("revenue"),
        F.avg("monetary").alias("avg_spend"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
    )
    total = F.sum("revenue").over(Window.partitionBy("dataset_id"))
    per = per.withColumn("_total", total)
    return per.where(F.col("segment_label").isNotNull()).select(
        "dataset_id", "segment_label", "customers", "revenue",
        F.when(F.col("_total") > 0, 100.0 * F.col("revenue") / F.col("_total")).otherwise(F.lit(0.0)).alias("revenue_pct"),
        "avg_spend", "avg_recency", "avg_frequency",
    )


def dataset_kpis(customers: DataFrame) -> DataFrame:
    """Headline figures per dataset, including the unweighted mean of segment means."""
    s = snapshot_rows(customers, "monetary", "segment_label")
    per = s.groupBy("dataset_id", "segment_label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monetary").alias("rev"), F.avg("monetary").alias("seg_mean")
    )
    return per.groupBy("dataset_id").agg(
        F.sum("n").alias("customers"),
        F.sum("rev").alias("revenue"),
        (F.sum("rev") / F.sum("n")).alias("avg_customer_value"),
        F.count("segment_label").alias("segments"),
        F.avg(F.when(F.col("segment_label").isNotNull(), F.col("seg_mean"))).alias("mean_of_segment_means"),
    )


def cohort_metrics(customers: DataFrame) -> DataFrame:
    """Cohort sizes and figures per dataset in one pass."""
    f = cohort_flags(snapshot_rows(customers, "recency", "frequency", "monetary", "segment_label"))
    agg = f.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("at_risk").alias("at_risk_count"),
        F.coalesce(F.sum(F.when(F.col("at_risk"), F.col("monetary"))), F.lit(0.0)).alias("at_risk_revenue"),
        F.avg(F.when(F.col("at_risk"), F.col("recency"))).alias("at_risk_avg_recency"),
        F.count_if("dormant").alias("dormant_count"),
        F.count_if("champion").alias("champion_count"),
        F.avg(F.when(F.col("champion"), F.col("monetary"))).alias("champion_avg_spend"),
        F.avg(F.when(F.col("champion"), F.col("frequency"))).alias("_champ_freq"),
        F.avg("frequency").alias("_all_freq"),
        F.count_if("potential").alias("potential_count"),
    )
    return agg.select(
        "dataset_id", "customers", "at_risk_count", "at_risk_revenue", "at_risk_avg_recency", "dormant_count",
        (100.0 * F.col("dormant_count") / F.col("customers")).alias("dormant_pct"),
        "champion_count", "champion_avg_spend",
        F.try_divide(F.col("_champ_freq"), F.col("_all_freq")).alias("champion_freq_lift"),
        "potential_count",
    )


SEGMENT_METRIC_NAMES = ["customers", "revenue", "avg_spend", "avg_recency", "avg_frequency"]


def segment_metrics(customers: DataFrame) -> DataFrame:
    """The per-segment figures as long-form ``(metric, value)`` rows."""
    s = segment_summary(customers).select(
        "dataset_id", "segment_label", *[F.col(m).cast("double").alias(m) for m in SEGMENT_METRIC_NAMES]
    )
    return s.unpivot(["dataset_id", "segment_label"], SEGMENT_METRIC_NAMES, "metric", "value")


def cluster_brief(customers: DataFrame) -> DataFrame:
    """Per cluster id (noise reported like any cluster): modal label, size, means, modal season."""
    s = snapshot_rows(customers, "recency", "frequency", "monetary", "cluster_id", "segment_label", "season").where(
        F.col("cluster_id").isNotNull())
    return s.groupBy("dataset_id", "cluster_id").agg(
        F.mode("segment_label", True).alias("label"),
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
        F.coalesce(F.mode("season", True), F.lit("Unknown")).alias("season"),
    )


def top_segments(customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue segments of each dataset, in order."""
    s = segment_summary(customers)
    w = Window.partitionBy("dataset_id").orderBy(F.desc("revenue"), F.asc("segment_label"))
    return (
        s.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("dataset_id", "position", "segment_label", "revenue", "revenue_pct", "customers")
    )


def segment_campaigns(customers: DataFrame, recency_days: float = 120, monetary: float = 1000,
                      frequency: float = 5) -> DataFrame:
    s = segment_summary(customers)
    return s.select(
        "dataset_id", "segment_label",
        segment_campaign(recency_days, monetary, frequency).alias("campaign"),
        client_campaign().alias("client_campaign"),
    )


def strategy_playbook(customers: DataFrame, recency_days: float = 120, monetary: float = 1000,
                      frequency: float = 5) -> DataFrame:
    """Rule-based urgency, campaign and season focus per cluster."""
    b = cluster_brief(customers).withColumns(playbook_columns(recency_days, monetary, frequency))
    offers = F.create_map(*[x for k, (o, _) in PLAYBOOK_TEXT.items() for x in (F.lit(k), F.lit(o))])
    channels = F.create_map(*[x for k, (_, ch) in PLAYBOOK_TEXT.items() for x in (F.lit(k), F.lit(ch))])
    return b.select(
        "dataset_id", "cluster_id", "label", "urgency", "campaign",
        F.when(F.col("campaign") == "seasonal_activation", F.col("season")).alias("season_focus"),
        offers[F.col("campaign")].alias("offer"),
        channels[F.col("campaign")].alias("channels"),
    )


def key_findings(customers: DataFrame) -> DataFrame:
    """Headline focus and up to four findings per dataset."""
    top = top_segments(customers, 1).select(
        "dataset_id", F.col("segment_label").alias("top_label"), F.col("revenue_pct").alias("top_pct"),
        F.col("customers").alias("top_customers"),
    )
    cm = cohort_metrics(customers).join(top, "dataset_id", "left")
    null_s = F.lit(None).cast("string")
    findings = F.array(
        F.when(F.col("top_label").isNotNull(), F.struct(
            F.lit("top_segment").alias("kind"), F.col("top_label").alias("segment_label"),
            F.col("top_pct").alias("value"), F.col("top_customers").alias("customers"))),
        F.when(F.col("at_risk_count") > 0, F.struct(
            F.lit("at_risk_revenue").alias("kind"), null_s.alias("segment_label"),
            F.col("at_risk_revenue").alias("value"), F.col("at_risk_count").alias("customers"))),
        F.when(F.col("dormant_count") > 0, F.struct(
            F.lit("dormant_share").alias("kind"), null_s.alias("segment_label"),
            F.col("dormant_pct").alias("value"), F.col("dormant_count").alias("customers"))),
        F.when(F.col("champion_count") > 0, F.struct(
            F.lit("champion_frequency_lift").alias("kind"), null_s.alias("segment_label"),
            F.col("champion_freq_lift").alias("value"), F.col("champion_count").alias("customers"))),
    )
    present = F.filter(findings, lambda x: x.isNotNull())
    none_row = F.array(F.struct(
        F.lit("none").alias("kind"), null_s.alias("segment_label"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("bigint").alias("customers")))
    rows = F.when(F.size(present) > 0, present).otherwise(none_row)
    focus = F.when(F.col("at_risk_count") > 0, F.lit("at_risk_recovery")).otherwise(F.lit("champion_retention"))
    return cm.select("dataset_id", F.inline(rows), focus.alias("focus"))


def recommended_actions(customers: DataFrame) -> DataFrame:
    """Prioritised actions with audience sizes per dataset."""
    cm = cohort_metrics(customers)
    a = F.filter(
        F.array(
            F.when(F.col("at_risk_count") > 0, F.struct(F.lit("win_back").alias("action"), F.lit(1).alias("priority"),
                                                        F.col("at_risk_count").alias("audience"))),
            F.when(F.col("champion_count") > 0, F.struct(F.lit("reward_champions").alias("action"),
                                                         F.lit(2).alias("priority"),
                                                         F.col("champion_count").alias("audience"))),
            F.when(F.col("dormant_count") > 0, F.struct(F.lit("reengage_dormant").alias("action"),
                                                        F.lit(3).alias("priority"),
                                                        F.col("dormant_count").alias("audience"))),
        ),
        lambda x: x.isNotNull(),
    )
    potentials = F.array(F.struct(F.lit("convert_potentials").alias("action"), (F.size(a) + 1).alias("priority"),
                                  F.col("potential_count").alias("audience")))
    full = F.when((F.size(a) < 2) & (F.col("potential_count") > 0), F.concat(a, potentials)).otherwise(a)
    return cm.select("dataset_id", F.inline(full)).select(
        "dataset_id", "action", F.col("priority").cast("int"), F.col("audience").cast("bigint"))


DEFAULT_CAMPAIGN = "General engagement"


def attach_segments(customers: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Segment name and campaign by cluster id, with defaults on a miss.

    The segment map has one row per cluster id, so it is small by
    construction and joins as a broadcast.
    """
    m = F.broadcast(segment_map.select("cluster_id", F.col("segment_label").alias("_ml"), F.col("campaign").alias("_mc")))
    j = customers.select("id", "dataset_id", "customer_id", "cluster_id").join(m, "cluster_id", "left")
    return j.select(
        "id", "dataset_id", "customer_id", "cluster_id",
        F.when(F.col("cluster_id").isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce("_ml", F.concat(F.lit("Segment "), F.col("cluster_id").cast("string")))).alias("map_label"),
        F.coalesce("_mc", F.lit(DEFAULT_CAMPAIGN)).alias("campaign"),
    )


def search_customers(customers: DataFrame, query: str = "c000000001",
                     columns: tuple[str, ...] = ("customer_id", "segment_label", "season")) -> DataFrame:
    """Case-insensitive substring match on any chosen column, ranked by spend.

    The rank is a global order; :func:`rfmforge.operators.ranking.global_positions`
    numbers it without funnelling all matches through one task.
    """
    from rfmforge.operators.ranking import global_positions

    q = query.lower()
    cond = None
    for c in columns:
        t = F.coalesce(F.lower(F.col(c).cast("string")).contains(q), F.lit(False))
        cond = t if cond is None else (cond | t)
    hits = customers.where(cond).select("id", "dataset_id", "customer_id", "monetary", "segment_label", "season")
    return global_positions(hits, [F.desc("monetary"), F.asc("id")], "rank")


CLUSTER_PROFILE_SQL = SNAPSHOT_SQL + """
SELECT dataset_id, cluster_id, count(*) AS customers, avg(recency) AS mean_recency,
  avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
FROM snap WHERE cluster_id IS NOT NULL AND cluster_id <> -1 GROUP BY ALL
"""

SEGMENT_COUNTS_SQL = SNAPSHOT_SQL + """
, c AS (SELECT dataset_id, segment_label, count(*) AS customers FROM snap WHERE segment_label IS NOT NULL GROUP BY ALL)
SELECT dataset_id, segment_label, customers,
  customers / sum(customers) OVER (PARTITION BY dataset_id) AS share,
  CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY customers DESC, segment_label) AS INTEGER) AS rank
FROM c
"""

SPEND_BY_SEGMENT_SQL = SNAPSHOT_SQL + """
SELECT dataset_id, segment_label, avg(monetary) AS avg_monetary FROM snap WHERE segment_label IS NOT NULL GROUP BY ALL
"""

RECENCY_VALUE_SERIES_SQL = SNAPSHOT_SQL + """
SELECT dataset_id, segment_label, customer_id, recency, monetary FROM snap WHERE segment_label IS NOT NULL
"""

SEASON_PIVOT_SQL = SNAPSHOT_SQL + """
, r AS (SELECT * FROM snap WHERE season IS NOT NULL AND segment_label IS NOT NULL),
g AS (SELECT DISTINCT a.dataset_id, a.season, b.segment_label FROM r a JOIN r b USING (dataset_id))
SELECT g.dataset_id, g.season, g.segment_label, count(r.id) AS customers
FROM g LEFT JOIN r ON g.dataset_id = r.dataset_id AND g.season = r.season AND g.segment_label = r.segment_label
GROUP BY ALL
"""

SEGMENT_SUMMARY_SQL = SNAPSHOT_SQL + """
, t AS (SELECT dataset_id, sum(monetary) AS total FROM snap GROUP BY ALL),
s AS (SELECT dataset_id, segment_label, count(*) AS customers, sum(monetary) AS revenue, avg(monetary) AS avg_spend,
        avg(recency) AS avg_recency, avg(frequency) AS avg_frequency FROM snap WHERE segment_label IS NOT NULL GROUP BY ALL)
SELECT s.dataset_id, segment_label, customers, revenue,
  CASE WHEN total > 0 THEN 100.0 * revenue / total ELSE 0.0 END AS revenue_pct, avg_spend, avg_recency, avg_frequency
FROM s JOIN t USING (dataset_id)
"""

DATASET_KPIS_SQL = SNAPSHOT_SQL + """
, seg AS (SELECT dataset_id, segment_label, avg(monetary) AS m FROM snap WHERE segment_label IS NOT NULL GROUP BY ALL),
k AS (SELECT dataset_id, count(*) AS customers, sum(monetary) AS revenue, avg(monetary) AS avg_customer_value,
        count(DISTINCT segment_label) AS segments FROM snap GROUP BY ALL)
SELECT k.*, (SELECT avg(m) FROM seg WHERE seg.dataset_id = k.dataset_id) AS mean_of_segment_means FROM k
"""

COHORT_METRICS_SQL = SNAPSHOT_SQL + """
, f AS (SELECT *, coalesce(regexp_matches(segment_label, 'risk|lost', 'i'), false) AS r,
          coalesce(regexp_matches(segment_label, 'champion', 'i'), false) AS c,
          coalesce(regexp_matches(segment_label, 'potential|loyalist', 'i'), false) AS p,
          coalesce(recency > 90, false) AS d FROM snap)
SELECT dataset_id, count(*) AS customers,
  count(*) FILTER (WHERE r) AS at_risk_count, coalesce(sum(monetary) FILTER (WHERE r), 0.0) AS at_risk_revenue,
  avg(recency) FILTER (WHERE r) AS at_risk_avg_recency,
  count(*) FILTER (WHERE d) AS dormant_count, 100.0 * count(*) FILTER (WHERE d) / count(*) AS dormant_pct,
  count(*) FILTER (WHERE c) AS champion_count, avg(monetary) FILTER (WHERE c) AS champion_avg_spend,
  (avg(frequency) FILTER (WHERE c)) / avg(frequency) AS champion_freq_lift,
  count(*) FILTER (WHERE p) AS potential_count
FROM f GROUP BY ALL
"""

SEGMENT_METRICS_SQL = """
WITH s AS (""" + SEGMENT_SUMMARY_SQL + """)
SELECT dataset_id, segment_label, metric, value FROM (
  SELECT dataset_id, segment_label, CAST(customers AS DOUBLE) AS customers, revenue, avg_spend, avg_recency, avg_frequency FROM s
) UNPIVOT (value FOR metric IN (customers, revenue, avg_spend, avg_recency, avg_frequency))
"""

CLUSTER_BRIEF_SQL = SNAPSHOT_SQL + """
, l AS (SELECT dataset_id, cluster_id, arg_min(segment_label, (-n, segment_label)) AS label FROM
          (SELECT dataset_id, cluster_id, segment_label, count(*) AS n FROM snap
           WHERE cluster_id IS NOT NULL AND segment_label IS NOT NULL GROUP BY ALL) GROUP BY ALL),
se AS (SELECT dataset_id, cluster_id, arg_min(season, (-n, season)) AS season FROM
          (SELECT dataset_id, cluster_id, season, count(*) AS n FROM snap
           WHERE cluster_id IS NOT NULL AND season IS NOT NULL GROUP BY ALL) GROUP BY ALL),
b AS (SELECT dataset_id, cluster_id, count(*) AS customers, avg(recency) AS mean_recency,
        avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary FROM snap WHERE cluster_id IS NOT NULL GROUP BY ALL)
SELECT b.dataset_id, b.cluster_id, l.label, customers, mean_recency, mean_frequency, mean_monetary,
  coalesce(se.season, 'Unknown') AS season
FROM b LEFT JOIN l USING (dataset_id, cluster_id) LEFT JOIN se USING (dataset_id, cluster_id)
"""

TOP_SEGMENTS_SQL = """
WITH s AS (""" + SEGMENT_SUMMARY_SQL + """)
SELECT * FROM (SELECT dataset_id,
  CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY revenue DESC, segment_label) AS INTEGER) AS position,
  segment_label, revenue, revenue_pct, customers FROM s) WHERE position <= 3
"""

SEGMENT_CAMPAIGNS_SQL = """
WITH s AS (""" + SEGMENT_SUMMARY_SQL + """)
SELECT dataset_id, segment_label,
  CASE WHEN regexp_matches(segment_label, 'champion', 'i') THEN 'vip'
       WHEN regexp_matches(segment_label, 'loyal', 'i') THEN 'membership'
       WHEN regexp_matches(segment_label, 'potential|promising', 'i') THEN 'nurture'
       WHEN regexp_matches(segment_label, 'risk|lost|attention', 'i') THEN 'win_back'
       WHEN avg_recency > 120 THEN 'reactivation'
       WHEN avg_spend > 1000 THEN 'premium_retention'
       WHEN avg_frequency > 5 THEN 'loyalty_ladder' ELSE 'standard' END AS campaign,
  CASE WHEN regexp_matches(segment_label, 'champion|vip', 'i') THEN 'vip'
       WHEN regexp_matches(segment_label, 'loyal', 'i') THEN 'loyalty'
       WHEN regexp_matches(segment_label, 'risk|lost', 'i') THEN 'win_back'
       WHEN regexp_matches(segment_label, 'potential|new', 'i') THEN 'nurture' ELSE 'standard' END AS client_campaign
FROM s
"""

KEY_FINDINGS_SQL = """
WITH s AS (""" + SEGMENT_SUMMARY_SQL + """),
cm AS (""" + COHORT_METRICS_SQL + """),
top AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY revenue DESC, segment_label) = 1),
f AS (
  SELECT dataset_id, 'top_segment' AS kind, segment_label, revenue_pct AS value, customers FROM top
  UNION ALL SELECT dataset_id, 'at_risk_revenue', NULL, at_risk_revenue, at_risk_count FROM cm WHERE at_risk_count > 0
  UNION ALL SELECT dataset_id, 'dormant_share', NULL, dormant_pct, dormant_count FROM cm WHERE dormant_count > 0
  UNION ALL SELECT dataset_id, 'champion_frequency_lift', NULL, champion_freq_lift, champion_count FROM cm
    WHERE champion_count > 0
),
g AS (SELECT * FROM f UNION ALL SELECT dataset_id, 'none', NULL, NULL, NULL FROM cm
      WHERE dataset_id NOT IN (SELECT dataset_id FROM f))
SELECT g.dataset_id, kind, segment_label, value, g.customers,
  CASE WHEN cm.at_risk_count > 0 THEN 'at_risk_recovery' ELSE 'champion_retention' END AS focus
FROM g JOIN cm USING (dataset_id)
"""

RECOMMENDED_ACTIONS_SQL = """
WITH cm AS (""" + COHORT_METRICS_SQL + """),
a AS (
  SELECT dataset_id, 'win_back' AS action, 1 AS priority, at_risk_count AS audience FROM cm WHERE at_risk_count > 0
  UNION ALL SELECT dataset_id, 'reward_champions', 2, champion_count FROM cm WHERE champion_count > 0
  UNION ALL SELECT dataset_id, 'reengage_dormant', 3, dormant_count FROM cm WHERE dormant_count > 0
),
n AS (SELECT cm.dataset_id, count(a.action) AS k, any_value(cm.potential_count) AS pc
      FROM cm LEFT JOIN a USING (dataset_id) GROUP BY ALL)
SELECT dataset_id, action, CAST(priority AS INTEGER) AS priority, audience FROM a
UNION ALL SELECT dataset_id, 'convert_potentials', CAST(k + 1 AS INTEGER), pc FROM n WHERE k < 2 AND pc > 0
"""

ATTACH_SEGMENTS_SQL = """
SELECT c.id, c.dataset_id, c.customer_id, c.cluster_id,
  CASE WHEN c.cluster_id IS NULL THEN NULL ELSE coalesce(m.segment_label, 'Segment ' || CAST(c.cluster_id AS VARCHAR)) END
    AS map_label,
  coalesce(m.campaign, 'General engagement') AS campaign
FROM customer_segments c LEFT JOIN segment_names m ON c.cluster_id = m.cluster_id
"""

SEARCH_CUSTOMERS_SQL = """
SELECT id, dataset_id, customer_id, monetary, segment_label, season,
  row_number() OVER (ORDER BY monetary DESC, id) AS rank
FROM customer_segments
WHERE coalesce(contains(lower(customer_id), 'c000000001'), false)
   OR coalesce(contains(lower(segment_label), 'c000000001'), false)
   OR coalesce(contains(lower(season), 'c000000001'), false)
"""

STRATEGY_PLAYBOOK_SQL = """
WITH b AS (""" + CLUSTER_BRIEF_SQL + """),
r AS (SELECT *, CASE WHEN mean_recency > 120 THEN 'win_back' WHEN mean_monetary > 1000 THEN 'vip'
                     WHEN mean_frequency > 5 THEN 'value_ladder' ELSE 'seasonal_activation' END AS campaign,
                CASE WHEN mean_recency > 120 THEN 'HIGH' WHEN mean_monetary > 1000 THEN 'LOW' ELSE 'MEDIUM' END AS urgency
      FROM b)
SELECT dataset_id, cluster_id, label, urgency, campaign,
  CASE WHEN campaign = 'seasonal_activation' THEN season END AS season_focus
FROM r
"""
