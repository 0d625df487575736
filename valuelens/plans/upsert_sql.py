"""Reference SQL (DuckDB dialect) for the current-customer table and its scores."""

from valuelens.plans.payment_sql import CENTS, DISTINCT_PAYMENTS_CTE
from valuelens.plans.snapshot_sql import scored_cte

# Latest row per trimmed customer id.
CURRENT_CTE = """
keyed AS (
  SELECT NULLIF(trim(user_id, ' ' || chr(9)), '') AS k, * EXCLUDE (user_id) FROM subscriber_snapshot
),
current_rows AS (
  SELECT k AS user_id, gender, age, last_pay_time, pay_num, pay_times, extract_ts, remark FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY extract_ts DESC NULLS LAST, pay_times DESC NULLS LAST,
                                 pay_num DESC NULLS LAST, last_pay_time NULLS LAST, remark NULLS LAST,
                                 gender NULLS LAST, age NULLS LAST) AS rn
    FROM keyed WHERE k IS NOT NULL
  ) WHERE rn = 1
)"""

SNAPSHOT_UPSERT_LATEST_SQL = "WITH " + CURRENT_CTE + "\nSELECT * FROM current_rows"

INCREMENTAL_RESCORE_AFTER_UPSERT_SQL = "WITH " + CURRENT_CTE + "," + scored_cte("current_rows") + "\nSELECT * FROM scored"

CUSTOMER_HISTORY_FROM_EXTRACTS_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + f""",
keyed AS (
  SELECT NULLIF(trim(user_id, ' ' || chr(9)), '') AS k, * EXCLUDE (user_id) FROM subscriber_snapshot
),
known AS (
  SELECT * FROM keyed WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k, extract_ts ORDER BY pay_times DESC NULLS LAST, pay_num DESC NULLS LAST,
                             last_pay_time NULLS LAST, remark NULLS LAST, gender NULLS LAST, age NULLS LAST) = 1
),
rows AS (SELECT *, row(gender, age, last_pay_time, pay_num, pay_times, remark) AS v FROM known),
marked AS (
  SELECT *, lag(v) OVER w IS NOT DISTINCT FROM v AND lag(extract_ts) OVER w IS NOT NULL AS same
  FROM rows WINDOW w AS (PARTITION BY k ORDER BY extract_ts)
),
versions AS (
  SELECT *, lead(extract_ts) OVER (PARTITION BY k ORDER BY extract_ts) AS valid_to FROM marked WHERE NOT same
)
SELECT k AS user_id, extract_ts AS valid_from, valid_to, gender, age, last_pay_time, pay_num, pay_times, remark,
       count(pay_id) AS payments, coalesce(sum({CENTS}), 0)::DOUBLE / 100 AS amount_sum
FROM versions LEFT JOIN pays ON status = 'success' AND amount > 0 AND pays.user_id = k AND logged_ts >= extract_ts
  AND (valid_to IS NULL OR logged_ts < valid_to)
GROUP BY ALL"""
