"""Reference SQL (DuckDB dialect) for the jobs on payments over time."""

from valuelens.plans.payment_sql import CENTS, DISTINCT_PAYMENTS_CTE, half_up_2

_COUNTED = "status = 'success' AND user_id IS NOT NULL AND amount > 0"
_PAID = "WITH " + DISTINCT_PAYMENTS_CTE + f""",
paid AS (SELECT *, pay_ts::DATE AS d FROM pays WHERE {_COUNTED})"""

VALUE_TIER_HISTORY_SQL = _PAID + f""",
weeks AS (SELECT DATE '2016-06-08' + 7 * i::INTEGER AS as_of FROM range(7) t(i)),
totals AS (
  SELECT as_of, user_id, max(d) AS d, sum({CENTS})::DOUBLE / 100 AS amount, count(*) AS times
  FROM weeks JOIN paid ON d <= as_of GROUP BY ALL
),
measured AS (
  SELECT as_of, user_id, date_diff('day', d, as_of)::INTEGER AS R, amount, times,
         greatest(1, ceil((date_diff('day', DATE '2016-06-01', d) + 1) / 30.0))::BIGINT AS months
  FROM totals
),
rates AS (SELECT as_of, user_id, R, {half_up_2('times / months')} AS F, {half_up_2('amount / months')} AS M FROM measured),
scored AS (
  SELECT *, (CASE WHEN R <= 7 THEN 5 WHEN R <= 15 THEN 4 WHEN R <= 30 THEN 3 WHEN R <= 60 THEN 2 ELSE 1 END
    + CASE WHEN F >= 5 THEN 5 WHEN F >= 3 THEN 4 WHEN F >= 2 THEN 3 WHEN F >= 1 THEN 2 ELSE 1 END
    + CASE WHEN M >= 1000 THEN 5 WHEN M >= 500 THEN 4 WHEN M >= 200 THEN 3 WHEN M >= 50 THEN 2 ELSE 1 END)::INTEGER
    AS rfm_total_score
  FROM rates
),
tiers AS (
  SELECT *, CASE WHEN rfm_total_score >= 12 THEN 3 WHEN rfm_total_score >= 9 THEN 2 WHEN rfm_total_score >= 6 THEN 1 ELSE 0 END AS t
  FROM scored
)
SELECT a.as_of, a.user_id, a.R, a.F, a.M, a.rfm_total_score,
       ['low', 'general', 'medium', 'high'][a.t + 1] AS customer_value_level,
       ['low', 'general', 'medium', 'high'][b.t + 1] AS previous_level,
       CASE WHEN b.t IS NULL THEN 'new' WHEN a.t > b.t THEN 'up' WHEN a.t < b.t THEN 'down' ELSE 'same' END AS change
FROM tiers a LEFT JOIN tiers b ON a.user_id = b.user_id AND b.as_of = a.as_of - 7"""

_SILENCES = _PAID + """,
days AS (SELECT DISTINCT user_id, d FROM paid WHERE d <= DATE '2016-07-20'),
steps AS (SELECT user_id, d, lead(d) OVER (PARTITION BY user_id ORDER BY d) AS back FROM days),
silences AS (
  SELECT user_id, d AS silent_since, back AS returned_on,
         date_diff('day', d, coalesce(back, DATE '2016-07-20'))::INTEGER AS silent_days
  FROM steps WHERE date_diff('day', d, coalesce(back, DATE '2016-07-20')) > 30
)"""

CUSTOMER_SILENCES_SQL = _SILENCES + """
SELECT * FROM silences"""

CUSTOMER_SURVIVAL_CURVE_SQL = _SILENCES + """,
firsts AS (SELECT user_id, min(d) AS first FROM days GROUP BY user_id),
quiet AS (SELECT user_id, min(silent_since) AS since FROM silences GROUP BY user_id),
ends AS (
  SELECT since IS NOT NULL AS fell,
         coalesce(date_diff('day', first, since) + 31, date_diff('day', first, DATE '2016-07-20'))::INTEGER AS day
  FROM firsts LEFT JOIN quiet USING (user_id)
),
per_day AS (SELECT day, count(*) FILTER (fell) AS silent, count(*) FILTER (NOT fell) AS censored FROM ends GROUP BY day),
risk AS (SELECT a.*, (SELECT count(*) FROM ends e WHERE e.day >= a.day) AS at_risk FROM per_day a)
SELECT day, at_risk, silent, censored,
       (SELECT product(1 - b.silent / b.at_risk) FROM risk b WHERE b.day <= a.day) AS survival
FROM risk a"""

WEEKLY_COHORT_RETENTION_SQL = _PAID + """,
weeks AS (SELECT DISTINCT user_id, date_trunc('week', d)::DATE AS w FROM paid),
cohorts AS (SELECT user_id, min(w) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS customers FROM cohorts GROUP BY cohort_week),
later AS (
  SELECT cohort_week, customers, unnest(range(0, date_diff('day', cohort_week, (SELECT max(w) FROM weeks)) // 7 + 1))::INTEGER AS weeks_later
  FROM sizes
),
seen AS (
  SELECT cohort_week, (date_diff('day', cohort_week, w) // 7)::INTEGER AS weeks_later, count(*) AS active
  FROM weeks JOIN cohorts USING (user_id) GROUP BY ALL
)
SELECT cohort_week, weeks_later, customers, coalesce(active, 0) AS active,
       100 * coalesce(active, 0) / customers AS retention_pct
FROM later LEFT JOIN seen USING (cohort_week, weeks_later)"""

PAYMENT_BURSTS_SQL = _PAID + f""",
marked AS (
  SELECT *, CASE WHEN pay_ts - lag(pay_ts) OVER w < INTERVAL 24 HOUR THEN 0 ELSE 1 END AS opens
  FROM paid WINDOW w AS (PARTITION BY user_id ORDER BY pay_ts, pay_id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY pay_ts, pay_id) AS burst FROM marked)
SELECT user_id, min(pay_ts) AS started_at, max(pay_ts) AS ended_at, count(*) AS payments, sum({CENTS})::DOUBLE / 100 AS amount_sum
FROM numbered GROUP BY user_id, burst"""
