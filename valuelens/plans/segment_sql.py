"""Reference SQL (DuckDB dialect) for the feature-scaling and segment jobs."""

from valuelens.plans.snapshot_sql import SCORED_CTE

# Customers with complete measures, scaled to 0-1 over all of them.
SCALED_CTE = SCORED_CTE + """,
complete AS (SELECT * FROM scored WHERE R IS NOT NULL AND F IS NOT NULL AND M IS NOT NULL),
bounds AS (SELECT min(R) AS rlo, max(R) AS rhi, min(F) AS flo, max(F) AS fhi, min(M) AS mlo, max(M) AS mhi
           FROM complete),
scaled AS (
  SELECT c.*,
    CASE WHEN rhi = rlo THEN 0.5 ELSE (R - rlo)::DOUBLE / (rhi - rlo) END AS r_norm,
    CASE WHEN fhi = flo THEN 0.5 ELSE (F - flo) / (fhi - flo) END AS f_norm,
    CASE WHEN mhi = mlo THEN 0.5 ELSE (M - mlo) / (mhi - mlo) END AS m_norm
  FROM complete c, bounds
)"""

# Published centres named by value rank, and every scaled customer's nearest centre.
SEGMENT_CTE = SCALED_CTE + """,
ranked_centres AS (
  SELECT cluster_id, r_norm, f_norm, m_norm, (1 - r_norm) + f_norm + m_norm AS rank_score,
         row_number() OVER (ORDER BY (1 - r_norm) + f_norm + m_norm DESC, cluster_id) AS rn
  FROM segment_centroids
),
named_centres AS (
  SELECT *, ['high_value', 'core', 'general', 'at_risk'][rn] AS segment FROM ranked_centres
),
distances AS (
  SELECT s.user_id, c.cluster_id, c.segment,
         (s.r_norm - c.r_norm) * (s.r_norm - c.r_norm) + (s.f_norm - c.f_norm) * (s.f_norm - c.f_norm)
           + (s.m_norm - c.m_norm) * (s.m_norm - c.m_norm) AS d
  FROM scaled s CROSS JOIN named_centres c
),
nearest AS (
  SELECT user_id, cluster_id AS cluster_label, segment, d AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d, cluster_id) AS rn FROM distances
  ) WHERE rn = 1
),
seg AS (
  SELECT s.user_id, s.gender, s.age, s.R, s.F, s.M, n.cluster_label::INTEGER AS cluster_label, n.segment,
         s.R_score, s.F_score, s.M_score, s.rfm_total_score, s.customer_value_level, s.is_repeat_customer
  FROM scaled s JOIN nearest n USING (user_id)
  WHERE s.R >= 0 AND s.F >= 0 AND s.M >= 0
)"""

RFM_FEATURE_VECTORS_SQL = "WITH " + SCALED_CTE + """
SELECT user_id, [R::DOUBLE, F, M] AS features FROM complete"""

RFM_STANDARD_SCALED_SQL = "WITH " + SCALED_CTE + """,
moments AS (SELECT avg(R) AS rm, stddev_samp(R) AS rs, avg(F) AS fm_, stddev_samp(F) AS fs,
                   avg(M) AS mm, stddev_samp(M) AS ms FROM complete)
SELECT user_id,
  CASE WHEN rs IS NULL OR rs = 0 THEN 0.0 ELSE (R - rm) / rs END AS r_std,
  CASE WHEN fs IS NULL OR fs = 0 THEN 0.0 ELSE (F - fm_) / fs END AS f_std,
  CASE WHEN ms IS NULL OR ms = 0 THEN 0.0 ELSE (M - mm) / ms END AS m_std
FROM complete, moments"""

RFM_MINMAX_SCALED_SQL = "WITH " + SCALED_CTE + "\nSELECT user_id, r_norm, f_norm, m_norm FROM scaled"

ASSIGN_SEGMENTS_GIVEN_CENTROIDS_SQL = "WITH " + SEGMENT_CTE + """
SELECT user_id, cluster_label::INTEGER AS cluster_label, distance FROM nearest"""

NAME_SEGMENTS_BY_RANK_SQL = """
SELECT cluster_id, (1 - r_norm) + f_norm + m_norm AS rank_score,
       ['high_value', 'core', 'general', 'at_risk'][
         row_number() OVER (ORDER BY (1 - r_norm) + f_norm + m_norm DESC, cluster_id)] AS segment
FROM segment_centroids"""

SEGMENT_TABLE_GIVEN_CENTROIDS_SQL = "WITH " + SEGMENT_CTE + "\nSELECT * FROM seg"

NAME_SEGMENTS_BY_ID_SQL = "WITH " + SEGMENT_CTE + """
SELECT user_id, cluster_label,
       CASE cluster_label WHEN 0 THEN 'high_value' WHEN 1 THEN 'general' WHEN 2 THEN 'core' ELSE 'at_risk' END
         AS segment
FROM seg"""

SEGMENT_SILHOUETTE_SQL = "WITH " + SEGMENT_CTE + """,
pts AS (SELECT s.user_id, s.r_norm, s.f_norm, s.m_norm, n.cluster_label FROM scaled s JOIN nearest n USING (user_id)),
sizes AS (SELECT cluster_label, count(*) AS n FROM pts GROUP BY cluster_label),
pair_means AS (
  SELECT a.user_id, a.cluster_label AS own, b.cluster_label AS other,
         sum((a.r_norm - b.r_norm) * (a.r_norm - b.r_norm) + (a.f_norm - b.f_norm) * (a.f_norm - b.f_norm)
             + (a.m_norm - b.m_norm) * (a.m_norm - b.m_norm)) AS total
  FROM pts a JOIN pts b ON a.user_id <> b.user_id
  GROUP BY a.user_id, a.cluster_label, b.cluster_label
),
per_point AS (
  SELECT p.user_id, p.cluster_label, so.n AS own_n,
         (SELECT pm.total / (so.n - 1) FROM pair_means pm WHERE pm.user_id = p.user_id AND pm.other = p.cluster_label) AS a,
         (SELECT min(pm.total / sz.n) FROM pair_means pm JOIN sizes sz ON sz.cluster_label = pm.other
          WHERE pm.user_id = p.user_id AND pm.other <> p.cluster_label) AS b
  FROM pts p JOIN sizes so ON so.cluster_label = p.cluster_label
),
s AS (
  SELECT CASE WHEN own_n <= 1 THEN 0.0 WHEN greatest(coalesce(a, 0), b) = 0 THEN 0.0
              ELSE (b - coalesce(a, 0)) / greatest(coalesce(a, 0), b) END AS s
  FROM per_point
)
SELECT (SELECT count(*) FROM pts)::BIGINT AS points, (SELECT count(*) FROM sizes)::INTEGER AS clusters,
       CASE WHEN (SELECT count(*) FROM sizes) >= 2 THEN (SELECT avg(s) FROM s) END AS silhouette"""
