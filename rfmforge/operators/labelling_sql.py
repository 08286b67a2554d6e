"""DuckDB reference queries for the silhouette and labelling scores.

They restate the metric definitions over a CTE ``lp(dataset_id, labelling,
customer_id, x, y, w, label)`` of standardized, labelled snapshot points,
with the silhouette computed by an explicit pairwise self-join.  They serve
as exact references for the distributed implementations.
"""

from __future__ import annotations

from rfmforge.operators.metrics import LATEST_REVISIONS_SQL
from rfmforge.operators.snapshot import SNAPSHOT_SQL

_POINTS = SNAPSHOT_SQL + """
, st AS (SELECT dataset_id, avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf,
    stddev_pop(frequency) AS sf, avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM snap GROUP BY ALL),
z AS (SELECT dataset_id, customer_id, cluster_id,
  CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS x,
  CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS y,
  CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS w
  FROM snap JOIN st USING (dataset_id))
"""

_METRICS = """
, a AS (SELECT * FROM lp WHERE label IS NOT NULL AND label <> -1),
cnt AS (SELECT dataset_id, labelling, count(*) AS n, count(DISTINCT label) AS k FROM a GROUP BY ALL),
pd AS (SELECT i.dataset_id, i.labelling, i.customer_id, i.label, j.label AS tl,
         sum(sqrt((i.x - j.x) ^ 2 + (i.y - j.y) ^ 2 + (i.w - j.w) ^ 2)) AS ds, count(*) AS c
       FROM a i JOIN a j ON i.dataset_id = j.dataset_id AND i.labelling = j.labelling GROUP BY ALL),
per AS (SELECT dataset_id, labelling, customer_id, max(CASE WHEN tl = label THEN ds END) AS own,
          max(CASE WHEN tl = label THEN c END) AS oc, min(CASE WHEN tl <> label THEN ds / c END) AS b
        FROM pd GROUP BY ALL),
sv AS (SELECT dataset_id, labelling, avg(CASE WHEN oc <= 1 THEN 0.0 WHEN greatest(own / (oc - 1), b) = 0 THEN 0.0
          ELSE (b - own / (oc - 1)) / greatest(own / (oc - 1), b) END) AS s FROM per GROUP BY ALL),
cs AS (SELECT dataset_id, labelling, label, count(*) AS nj, avg(x) AS cx, avg(y) AS cy, avg(w) AS cw FROM a GROUP BY ALL),
g AS (SELECT dataset_id, labelling, avg(x) AS gx, avg(y) AS gy, avg(w) AS gw FROM a GROUP BY ALL),
bss AS (SELECT dataset_id, labelling, sum(nj * ((cx - gx) ^ 2 + (cy - gy) ^ 2 + (cw - gw) ^ 2)) AS b
        FROM cs JOIN g USING (dataset_id, labelling) GROUP BY ALL),
wss AS (SELECT dataset_id, labelling, sum((x - cx) ^ 2 + (y - cy) ^ 2 + (w - cw) ^ 2) AS wv
        FROM a JOIN cs USING (dataset_id, labelling, label) GROUP BY ALL),
sd AS (SELECT dataset_id, labelling, label, avg(sqrt((x - cx) ^ 2 + (y - cy) ^ 2 + (w - cw) ^ 2)) AS s,
         any_value(cx) AS cx, any_value(cy) AS cy, any_value(cw) AS cw
       FROM a JOIN cs USING (dataset_id, labelling, label) GROUP BY ALL),
dbr AS (SELECT i.dataset_id, i.labelling, i.label, max(CASE WHEN sqrt((i.cx - j.cx) ^ 2 + (i.cy - j.cy) ^ 2
          + (i.cw - j.cw) ^ 2) = 0 THEN 0.0 ELSE (i.s + j.s) / sqrt((i.cx - j.cx) ^ 2 + (i.cy - j.cy) ^ 2
          + (i.cw - j.cw) ^ 2) END) AS r
        FROM sd i JOIN sd j ON i.dataset_id = j.dataset_id AND i.labelling = j.labelling AND i.label <> j.label
        GROUP BY ALL),
dbv AS (SELECT dataset_id, labelling, avg(r) AS db FROM dbr GROUP BY ALL),
smax AS (SELECT dataset_id, labelling, max(s) AS m FROM sd GROUP BY ALL),
all_n AS (SELECT dataset_id, labelling, count(*) AS n_all, count(*) FILTER (WHERE label IS NOT NULL AND label <> -1) AS n_as
          FROM lp GROUP BY ALL),
sizes AS (SELECT dataset_id, labelling, label, count(*) AS c FROM a GROUP BY ALL),
us AS (SELECT u.dataset_id, u.labelling, n_as / n_all AS coverage,
         CASE WHEN n_as = 0 THEN 1.0 ELSE coalesce((SELECT sum(c) FROM sizes s WHERE s.dataset_id = u.dataset_id
           AND s.labelling = u.labelling AND s.c < greatest(2, ceil(0.02 * n_all))), 0) / n_all END AS tiny_ratio,
         (SELECT count(*) FROM sizes s WHERE s.dataset_id = u.dataset_id AND s.labelling = u.labelling) AS n_clusters
       FROM all_n u),
m AS (SELECT u.dataset_id, u.labelling,
  CASE WHEN cnt.n >= 3 AND cnt.k >= 2 AND cnt.k < cnt.n THEN sv.s END AS sil,
  CASE WHEN cnt.n IS NULL OR cnt.n < 3 OR cnt.k < 2 THEN NULL WHEN wss.wv = 0 THEN 1.0
       ELSE (bss.b / (cnt.k - 1)) / (wss.wv / (cnt.n - cnt.k)) END AS ch,
  CASE WHEN cnt.n IS NULL OR cnt.n < 3 OR cnt.k < 2 THEN NULL WHEN smax.m = 0 THEN 0.0 ELSE dbv.db END AS db,
  u.coverage, u.tiny_ratio, u.n_clusters,
  (u.coverage >= 0.70 AND u.tiny_ratio <= 0.20 AND u.n_clusters >= 2) AS guardrails_ok
  FROM us u LEFT JOIN cnt USING (dataset_id, labelling) LEFT JOIN sv USING (dataset_id, labelling)
  LEFT JOIN bss USING (dataset_id, labelling) LEFT JOIN wss USING (dataset_id, labelling)
  LEFT JOIN dbv USING (dataset_id, labelling) LEFT JOIN smax USING (dataset_id, labelling))
"""

SILHOUETTE_SQL = _POINTS + """
, lp AS (SELECT dataset_id, 'stored' AS labelling, customer_id, x, y, w, cluster_id AS label FROM z)
""" + _METRICS + """
SELECT u.dataset_id, coalesce(cnt.n, 0) AS assigned, coalesce(cnt.k, 0) AS clusters, m.sil AS silhouette
FROM (SELECT DISTINCT dataset_id FROM lp) u LEFT JOIN cnt USING (dataset_id) LEFT JOIN m USING (dataset_id)
"""

SCORE_LABELINGS_SQL = _POINTS + ", " + LATEST_REVISIONS_SQL + """
, lp AS (SELECT dataset_id, 'stored' AS labelling, customer_id, x, y, w, cluster_id AS label FROM z
         UNION ALL
         SELECT z.dataset_id, 'revised', z.customer_id, x, y, w, coalesce(r.cluster_id, z.cluster_id)
         FROM z LEFT JOIN rev r USING (dataset_id, customer_id))
""" + _METRICS + """
, refs AS (SELECT dataset_id, coalesce(max(ch), 1.0) AS ch_ref, coalesce(quantile_cont(db, 0.75), 2.0) AS db_ref
           FROM m GROUP BY ALL),
q AS (SELECT m.*, least(greatest(
    coalesce(0.45 * (sil + 1) / 2, 0.0)
  + coalesce(0.30 * least(1.0, ch / greatest(ch_ref, 1.0)), 0.0)
  + CASE WHEN db IS NULL OR db = 0 THEN 0.0 ELSE 0.25 * (1 - least(1.0, db / greatest(db_ref, 1e-6))) END, 0.0), 1.0)
  AS quality FROM m JOIN refs USING (dataset_id))
SELECT dataset_id, labelling, sil, ch, db, coverage, tiny_ratio, guardrails_ok, quality,
  0.60 * quality + 0.25 * (CASE WHEN labelling = 'stored' THEN 0.8 ELSE 0.0 END)
  + 0.15 * least(greatest(coverage - tiny_ratio, 0.0), 1.0) AS score
FROM q
"""

RECOMMEND_MODEL_SQL = "WITH sc AS (" + SCORE_LABELINGS_SQL + """)
, w AS (SELECT * FROM sc QUALIFY row_number() OVER (PARTITION BY dataset_id
          ORDER BY guardrails_ok DESC, score DESC, (labelling = 'stored') DESC) = 1),
b AS (SELECT dataset_id, score AS baseline_score FROM sc WHERE labelling = 'stored')
SELECT w.dataset_id, labelling AS winner, score AS winner_score, baseline_score, score - baseline_score AS gain,
  (labelling <> 'stored' AND guardrails_ok AND score - baseline_score >= 0.02) AS recommend,
  CASE WHEN labelling = 'stored' THEN 'winner_is_baseline'
       WHEN labelling <> 'stored' AND guardrails_ok AND score - baseline_score >= 0.02 THEN 'score_and_guardrails_passed'
       ELSE 'threshold_or_guardrails_not_met' END AS reason
FROM w JOIN b USING (dataset_id)
"""
