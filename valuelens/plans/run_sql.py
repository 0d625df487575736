"""Reference SQL (DuckDB dialect) for the export round trip and the catalog tables."""

from valuelens.plans import payment_sql, report_sql
from valuelens.plans.segment_sql import SEGMENT_CTE

SEGMENT_CATALOG_TABLE_SQL = "WITH " + SEGMENT_CTE + "\nSELECT * FROM seg"

SEGMENT_CSV_EXPORT_ROUNDTRIP_SQL = "WITH " + SEGMENT_CTE + """
SELECT seg.user_id, seg.gender, seg.age, seg.R, seg.F, seg.M, seg.cluster_label,
       coalesce(ds.display_name, seg.segment) AS segment, seg.R_score, seg.F_score, seg.M_score,
       seg.rfm_total_score, coalesce(dt.display_name, seg.customer_value_level) AS customer_value_level,
       seg.is_repeat_customer
FROM seg
LEFT JOIN display_labels ds ON ds.kind = 'segment' AND ds.code = seg.segment
LEFT JOIN display_labels dt ON dt.kind = 'tier' AND dt.code = seg.customer_value_level"""

CUSTOMER_PROFILE_TABLE_SQL = "WITH " + SEGMENT_CTE + f""",
flags AS ({report_sql.CHURN_RISK_FLAGS_SQL}),
trends AS ({payment_sql.VALUE_TREND_CLASSES_SQL}),
paid AS (
  SELECT user_id, nullif(lower(trim(channel, ' ')), '') AS channel
  FROM (SELECT DISTINCT ON (pay_id) * FROM payment_log) WHERE status = 'success'
),
totals AS (SELECT user_id, count(*) AS n FROM paid GROUP BY user_id),
channels AS (
  SELECT user_id, channel FROM paid WHERE channel IS NOT NULL GROUP BY user_id, channel
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, channel) = 1
)
SELECT seg.user_id, seg.gender, seg.age, seg.R, seg.F, seg.M, seg.segment, seg.customer_value_level,
       seg.is_repeat_customer, flags.risk, flags.alert, trends.trend, coalesce(totals.n, 0) AS payments,
       channels.channel AS main_channel
FROM seg JOIN flags USING (user_id) LEFT JOIN trends USING (user_id)
LEFT JOIN totals USING (user_id) LEFT JOIN channels USING (user_id)"""
