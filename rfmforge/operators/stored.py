"""Operations on the stored snapshot tables: scoping, scans, relabels, purges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.operators.metrics import LATEST_REVISIONS_SQL, latest_revisions
from rfmforge.operators.snapshot import SNAPSHOT_COLUMNS, SNAPSHOT_SQL, snapshot_rows


def tenant_scope(customers: DataFrame, datasets: DataFrame, workspaces: DataFrame, user_id: int) -> DataFrame:
    """Customer rows of datasets in workspaces owned by ``user_id``.

    The owned-dataset list is small for one user and joins as a semi join.
    """
    owned_ws = workspaces.where(F.col("user_id") == user_id).select(F.col("id").alias("workspace_id"))
    owned = datasets.join(owned_ws, "workspace_id", "left_semi").select(F.col("id").alias("dataset_id"))
    return customers.join(owned, "dataset_id", "left_semi").select(*SNAPSHOT_COLUMNS)


def scan_snapshot(customers: DataFrame, dataset_id: int) -> DataFrame:
    """One dataset's customers projected to R, F, M and labels; none is an error."""
    out = customers.where(F.col("dataset_id") == dataset_id).select(
        "id", "customer_id", "recency", "frequency", "monetary", "cluster_id", "segment_label")
    if out.limit(1).count() == 0:
        raise LookupError(f"dataset {dataset_id} has no stored customers")
    return out


def relabel_customers(customers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every stored row with the winning revision of its customer applied."""
    r = latest_revisions(revisions).select(
        "dataset_id", "customer_id", F.col("cluster_id").alias("_rc"), F.col("segment_label").alias("_rl"))
    j = customers.join(r, ["dataset_id", "customer_id"], "left")
    hit = F.col("_rc").isNotNull()
    return j.select(
        "id", "dataset_id", "customer_id", "recency", "frequency", "monetary",
        F.when(hit, F.col("_rc")).otherwise(F.col("cluster_id")).alias("cluster_id"),
        F.when(hit, F.col("_rl")).otherwise(F.col("segment_label")).alias("segment_label"),
        "season", hit.alias("revised"),
    )


def purge_snapshots(customers: DataFrame, datasets: DataFrame, dataset_ids: list[int],
                    workspace_ids: list[int]) -> DataFrame:
    """Rows of datasets that are neither listed nor in a listed workspace."""
    purged = purged_datasets(datasets, dataset_ids, workspace_ids)
    return customers.join(purged, "dataset_id", "left_anti").select(*SNAPSHOT_COLUMNS)


def purged_datasets(datasets: DataFrame, dataset_ids: list[int], workspace_ids: list[int]) -> DataFrame:
    spark = datasets.sparkSession
    listed = spark.createDataFrame([(int(i),) for i in dataset_ids], "dataset_id bigint")
    by_ws = datasets.where(F.col("workspace_id").isin([int(w) for w in workspace_ids])).select(
        F.col("id").alias("dataset_id"))
    return listed.unionByName(by_ws).distinct()


def latest_model_run(runs: DataFrame, model_name: str = "optimizer_v1") -> DataFrame:
    """Newest comparison result per dataset with its JSON parameters parsed."""
    r = runs.where(F.col("model_name") == model_name)
    best = r.groupBy("dataset_id").agg(F.max(F.struct("created_at", "id")).alias("_b")).select(
        "dataset_id", F.col("_b.id").alias("id"))
    j = r.join(best, ["dataset_id", "id"])
    p = F.col("parameters")
    # The parser ignores what follows a value; as an item of a list, the text must be one value alone.
    alone = F.try_parse_json(F.concat(F.lit("["), p, F.lit("]")))
    ok = F.try_variant_get(alone, "$[0]", "variant").isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    return j.select(
        "dataset_id", F.col("id").alias("run_id"), "created_at", "silhouette_score",
        F.when(ok, F.get_json_object(p, "$.winner.model")).alias("winner_model"),
        F.when(ok, F.get_json_object(p, "$.winner.composite_score").try_cast("double")).alias("winner_score"),
        F.when(ok, F.get_json_object(p, "$.baseline_score").try_cast("double")).alias("baseline_score"),
        F.when(ok, F.get_json_object(p, "$.gain").try_cast("double")).alias("gain"),
        F.when(ok, F.get_json_object(p, "$.recommend").try_cast("boolean")).alias("recommend"),
        F.when(ok, F.get_json_object(p, "$.reason")).alias("reason"),
        ok.alias("parse_ok"),
    )


def snapshot_history(datasets: DataFrame, customers: DataFrame) -> DataFrame:
    """Each workspace's datasets, newest first, with customers per stored segment."""
    s = snapshot_rows(customers, "segment_label").where(F.col("segment_label").isNotNull())
    counts = s.groupBy("dataset_id", "segment_label").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("workspace_id").orderBy(F.desc("uploaded_at"), F.desc("id"))
    d = datasets.select(F.col("id").alias("dataset_id"), "workspace_id", "uploaded_at", "ingestion_type",
                        F.row_number().over(w).cast("int").alias("newest_rank"))
    j = d.join(counts, "dataset_id", "left")
    return j.select("workspace_id", "dataset_id", "uploaded_at", "ingestion_type", "newest_rank", "segment_label",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def export_cluster_counts(customers: DataFrame, segment_map: DataFrame, max_segments: int = 10_000) -> DataFrame:
    """Customers of every named segment per dataset, empty segments as 0.

    The segment map is a small dimension (one row per cluster id); it is
    read once and expanded per dataset as an array literal.
    """
    rows = segment_map.select("cluster_id", "segment_label").limit(max_segments + 1).collect()
    if len(rows) > max_segments:
        raise ValueError("segment map is larger than a dimension table should be")
    s = snapshot_rows(customers, "cluster_id")
    counts = s.groupBy("dataset_id", "cluster_id").agg(F.count(F.lit(1)).alias("_c"))
    names = F.array(*[F.struct(F.lit(r["cluster_id"]).cast("int").alias("cluster_id"),
                               F.lit(r["segment_label"]).alias("segment_label")) for r in rows])
    grid = s.select("dataset_id").distinct().select("dataset_id", F.inline(names))
    return grid.join(counts, ["dataset_id", "cluster_id"], "left").select(
        "dataset_id", "cluster_id", "segment_label", F.coalesce("_c", F.lit(0)).cast("bigint").alias("customers"))


TENANT_SCOPE_SQL = """
SELECT c.* FROM customer_segments c JOIN datasets d ON c.dataset_id = d.id
WHERE d.workspace_id IN (SELECT id FROM workspaces
                         WHERE user_id = (SELECT user_id FROM workspaces ORDER BY id LIMIT 1))
"""

SCAN_SNAPSHOT_SQL = """
SELECT id, customer_id, recency, frequency, monetary, cluster_id, segment_label FROM customer_segments
WHERE dataset_id = (SELECT min(dataset_id) FROM customer_segments)
"""

RELABEL_CUSTOMERS_SQL = "WITH " + LATEST_REVISIONS_SQL + """
SELECT c.id, c.dataset_id, c.customer_id, c.recency, c.frequency, c.monetary,
  CASE WHEN r.cluster_id IS NOT NULL THEN r.cluster_id ELSE c.cluster_id END AS cluster_id,
  CASE WHEN r.cluster_id IS NOT NULL THEN r.segment_label ELSE c.segment_label END AS segment_label,
  c.season, r.cluster_id IS NOT NULL AS revised
FROM customer_segments c LEFT JOIN rev r USING (dataset_id, customer_id)
"""

PURGE_SNAPSHOTS_SQL = """
SELECT * FROM customer_segments
WHERE dataset_id NOT IN (SELECT 3 UNION SELECT id FROM datasets WHERE workspace_id IN (2))
"""

LATEST_MODEL_RUN_SQL = """
WITH r AS (SELECT * FROM model_runs WHERE model_name = 'optimizer_v1'
           QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY created_at DESC, id DESC) = 1),
p AS (SELECT *, coalesce(json_valid(parameters), false) AS ok FROM r)
SELECT dataset_id, id AS run_id, created_at, silhouette_score,
  CASE WHEN ok THEN json_extract_string(parameters, '$.winner.model') END AS winner_model,
  CASE WHEN ok THEN CAST(json_extract(parameters, '$.winner.composite_score') AS DOUBLE) END AS winner_score,
  CASE WHEN ok THEN CAST(json_extract(parameters, '$.baseline_score') AS DOUBLE) END AS baseline_score,
  CASE WHEN ok THEN CAST(json_extract(parameters, '$.gain') AS DOUBLE) END AS gain,
  CASE WHEN ok THEN CAST(json_extract(parameters, '$.recommend') AS BOOLEAN) END AS recommend,
  CASE WHEN ok THEN json_extract_string(parameters, '$.reason') END AS reason,
  ok AS parse_ok
FROM p
"""

SNAPSHOT_HISTORY_SQL = SNAPSHOT_SQL + """
, c AS (SELECT dataset_id, segment_label, count(*) AS customers FROM snap WHERE segment_label IS NOT NULL GROUP BY ALL),
d AS (SELECT id AS dataset_id, workspace_id, uploaded_at, ingestion_type,
        CAST(row_number() OVER (PARTITION BY workspace_id ORDER BY uploaded_at DESC, id DESC) AS INTEGER) AS newest_rank
      FROM datasets)
SELECT workspace_id, d.dataset_id, uploaded_at, ingestion_type, newest_rank, segment_label,
  coalesce(customers, 0) AS customers
FROM d LEFT JOIN c USING (dataset_id)
"""

EXPORT_CLUSTER_COUNTS_SQL = SNAPSHOT_SQL + """
, d AS (SELECT DISTINCT dataset_id FROM snap),
c AS (SELECT dataset_id, cluster_id, count(*) AS n FROM snap GROUP BY ALL)
SELECT d.dataset_id, m.cluster_id, m.segment_label, coalesce(c.n, 0) AS customers
FROM d CROSS JOIN segment_names m LEFT JOIN c ON c.dataset_id = d.dataset_id AND c.cluster_id = m.cluster_id
"""
