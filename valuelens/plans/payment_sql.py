"""Reference SQL (DuckDB dialect) for the payment-log jobs."""

from valuelens.plans.snapshot_sql import CLEAN_CTE, SCORED_CTE

# One row per pay_id (re-deliveries are identical rows).
DISTINCT_PAYMENTS_CTE = """
pays AS (SELECT DISTINCT ON (pay_id) * FROM payment_log)"""

CENTS = "round(amount * 100)::BIGINT"
_CHANNEL = "coalesce(lower(trim(channel, ' ' || chr(9))), 'unknown')"

CUSTOMER_SNAPSHOT_FROM_PAYMENTS_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + f"""
SELECT user_id, max(pay_ts)::DATE AS last_pay_date, sum({CENTS})::DOUBLE / 100 AS pay_num,
       count(*)::BIGINT AS pay_times
FROM pays WHERE status = 'success' AND user_id IS NOT NULL AND amount > 0 GROUP BY user_id"""


def half_up_2(expr: str) -> str:
    return f"round(CAST(CAST(({expr})::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"


RFM_SCORING_FROM_PAYMENTS_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + f""",
snap AS (
  SELECT user_id, max(pay_ts)::DATE AS d, sum({CENTS})::DOUBLE / 100 AS pay_num, count(*) AS pay_times
  FROM pays WHERE status = 'success' AND user_id IS NOT NULL AND amount > 0 GROUP BY user_id
),
m AS (
  SELECT *, date_diff('day', d, DATE '2016-07-20')::INTEGER AS R,
         (CASE WHEN date_diff('day', DATE '2016-06-01', d) + 1 <= 30 THEN 1
               ELSE ceil((date_diff('day', DATE '2016-06-01', d) + 1) / 30.0) END)::BIGINT AS months
  FROM snap
),
fm AS (
  SELECT user_id, R, {half_up_2('pay_times / months')} AS F, {half_up_2('pay_num / months')} AS M,
         (CASE WHEN pay_times >= 2 THEN 1 ELSE 0 END)::INTEGER AS is_repeat_customer
  FROM m
),
sc AS (
  SELECT *,
    (CASE WHEN R <= 7 THEN 5 WHEN R <= 15 THEN 4 WHEN R <= 30 THEN 3 WHEN R <= 60 THEN 2 ELSE 1 END)::INTEGER AS R_score,
    (CASE WHEN F >= 5 THEN 5 WHEN F >= 3 THEN 4 WHEN F >= 2 THEN 3 WHEN F >= 1 THEN 2 ELSE 1 END)::INTEGER AS F_score,
    (CASE WHEN M >= 1000 THEN 5 WHEN M >= 500 THEN 4 WHEN M >= 200 THEN 3 WHEN M >= 50 THEN 2 ELSE 1 END)::INTEGER AS M_score
  FROM fm
)
SELECT user_id, R, F, M, R_score, F_score, M_score, (R_score + F_score + M_score)::INTEGER AS rfm_total_score,
       CASE WHEN R_score + F_score + M_score >= 12 THEN 'high' WHEN R_score + F_score + M_score >= 9 THEN 'medium'
            WHEN R_score + F_score + M_score >= 6 THEN 'general' ELSE 'low' END AS customer_value_level,
       is_repeat_customer
FROM sc"""

PAYMENT_DUPLICATE_REPORT_SQL = """
SELECT pay_id, count(*)::BIGINT AS copies FROM payment_log GROUP BY pay_id HAVING count(*) > 1"""

DAILY_PAYMENT_TOTALS_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + f"""
SELECT pay_ts::DATE AS pay_date, {_CHANNEL} AS channel, count(*)::BIGINT AS payments,
       coalesce(sum({CENTS}), 0)::DOUBLE / 100 AS amount_sum, count(DISTINCT user_id)::BIGINT AS payers
FROM pays WHERE status = 'success' GROUP BY 1, 2"""

LATE_PAYMENT_QUARANTINE_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + """
SELECT *, date_diff('microsecond', pay_ts, logged_ts) / 3600000000.0 AS lag_hours
FROM pays WHERE date_diff('microsecond', pay_ts, logged_ts) > 48 * 3600000000"""

TOP_PAYERS_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + f""",
totals AS (
  SELECT user_id, sum({CENTS}) AS cents, count(*)::BIGINT AS payments
  FROM pays WHERE status = 'success' AND user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id
)
SELECT row_number() OVER (ORDER BY cents DESC, user_id)::INTEGER AS rank, user_id, cents::DOUBLE / 100 AS total,
       payments
FROM totals ORDER BY cents DESC, user_id LIMIT 20"""

PAYMENT_ORPHANS_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + """
SELECT user_id, count(*)::BIGINT AS payments, min(pay_ts) AS first_pay_ts, max(pay_ts) AS last_pay_ts
FROM pays
WHERE user_id IS NULL OR user_id NOT IN (SELECT trim(user_id, ' ') FROM subscriber_snapshot WHERE user_id IS NOT NULL)
GROUP BY user_id"""

PAYMENT_SNAPSHOT_RECONCILIATION_SQL = "WITH " + CLEAN_CTE + "," + DISTINCT_PAYMENTS_CTE + f""",
logt AS (
  SELECT user_id, sum({CENTS}) AS cents, count(*)::BIGINT AS n
  FROM pays WHERE status = 'success' AND user_id IS NOT NULL AND amount > 0 GROUP BY user_id
)
SELECT c.user_id, c.pay_num AS snapshot_pay_num, l.cents::DOUBLE / 100 AS log_pay_num,
       (l.cents - round(c.pay_num * 100)::BIGINT)::DOUBLE / 100 AS amount_diff,
       c.pay_times AS snapshot_pay_times, l.n AS log_pay_times, (l.n - c.pay_times)::BIGINT AS times_diff
FROM clean c JOIN logt l USING (user_id)"""

CHANNEL_MIX_BY_TIER_SQL = "WITH " + SCORED_CTE + "," + DISTINCT_PAYMENTS_CTE + f"""
SELECT s.customer_value_level, {_CHANNEL} AS channel, count(*)::BIGINT AS payments,
       sum({CENTS})::DOUBLE / 100 AS amount_sum, count(DISTINCT p.user_id)::BIGINT AS customers
FROM pays p JOIN scored s USING (user_id)
WHERE p.status = 'success' AND p.amount IS NOT NULL
GROUP BY 1, 2"""

PAYMENT_LOG_QUALITY_AUDIT_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + """
SELECT (SELECT count(*) FROM payment_log)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_payments,
       ((SELECT count(*) FROM payment_log) - count(*))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_user,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amount,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS null_status,
       count(*) FILTER (WHERE date_diff('microsecond', pay_ts, logged_ts) > 48 * 3600000000)::BIGINT AS late_48h,
       count(*) FILTER (WHERE logged_ts < pay_ts)::BIGINT AS clock_ahead,
       count(*) FILTER (WHERE channel IS NULL
                        OR channel NOT IN ('app', 'autopay', 'bank', 'web', 'counter', 'agent'))::BIGINT AS odd_channel
FROM pays"""

VALUE_TREND_CLASSES_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + f""",
per_user AS (
  SELECT user_id,
         coalesce(sum({CENTS}) FILTER (WHERE pay_ts < TIMESTAMP '2016-06-26'), 0) AS early,
         coalesce(sum({CENTS}) FILTER (WHERE pay_ts >= TIMESTAMP '2016-06-26'), 0) AS late
  FROM pays
  WHERE status = 'success' AND user_id IS NOT NULL AND amount IS NOT NULL
    AND pay_ts >= TIMESTAMP '2016-06-01' AND pay_ts < TIMESTAMP '2016-07-21'
  GROUP BY user_id
)
SELECT user_id, early::DOUBLE / 100 AS early_spend, late::DOUBLE / 100 AS late_spend,
       CASE WHEN late >= 50000 AND late >= early THEN 'golden'
            WHEN early > 0 AND late * 10 <= early * 7 THEN 'declining' ELSE 'steady' END AS trend
FROM per_user"""

APPROX_HEAVY_PAYERS_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + """,
counts AS (SELECT user_id, count(*) AS n FROM pays WHERE status = 'success' AND user_id IS NOT NULL GROUP BY user_id),
total AS (SELECT sum(n) AS t FROM counts)
SELECT user_id, n::DOUBLE AS payments_est, n / t AS share FROM counts, total WHERE n * 100 >= t"""


SPEND_CONCENTRATION_SQL = "WITH " + DISTINCT_PAYMENTS_CTE + f""",
totals AS (
  SELECT user_id, sum({CENTS})::BIGINT AS cents FROM pays WHERE status = 'success' AND user_id IS NOT NULL AND amount > 0 GROUP BY user_id
),
ranked AS (SELECT cents, row_number() OVER (ORDER BY cents DESC) AS r, count(*) OVER () AS n, sum(cents) OVER () AS total FROM totals)
SELECT p::INTEGER AS top_pct, count(*) AS customers, sum(cents)::DOUBLE / 100 AS spend, 100 * sum(cents)::DOUBLE / any_value(total) AS share_pct,
       min(cents)::DOUBLE / 100 AS least_spend
FROM range(1, 101) t(p) JOIN ranked ON r <= (p * n + 99) // 100
GROUP BY p"""
