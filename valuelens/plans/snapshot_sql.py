"""Reference SQL (DuckDB dialect) for the snapshot jobs.

Each constant states, in plain SQL over the input tables, what the job of the
same name returns; the tests run both and compare. Shared steps are CTE
fragments, so a constant reads top to bottom as one query.
"""

def trimmed_cte(source: str = "subscriber_snapshot") -> str:
    """Trimmed text fields: spaces and tabs removed, empty text as null."""
    return f"""
snap AS (
  SELECT NULLIF(trim(user_id, ' ' || chr(9)), '') AS user_id, gender, age,
         NULLIF(trim(last_pay_time, ' ' || chr(9)), '') AS last_pay_time,
         pay_num, pay_times
  FROM {source}
)"""


TRIMMED_CTE = trimmed_cte()

PAY_DATE_EXPR = r"try_strptime(regexp_extract(last_pay_time, '^(\d{4}/\d{1,2}/\d{1,2})', 1), '%Y/%m/%d')::DATE"

ROW_FILTERS = """user_id IS NOT NULL AND last_pay_time IS NOT NULL AND gender IN (1, 2)
    AND age BETWEEN 15 AND 80 AND pay_num > 0 AND pay_times > 0"""

SURVIVOR_ORDER = "pay_date DESC NULLS LAST, pay_num DESC, pay_times DESC, age, gender, last_pay_time"

def clean_cte(source: str = "subscriber_snapshot") -> str:
    """The cleaned snapshot as CTE ``clean`` (with ``dedup`` before the caps)."""
    return trimmed_cte(source) + f""",
passing AS (
  SELECT user_id, gender, age, last_pay_time, pay_num, pay_times, {PAY_DATE_EXPR} AS pay_date
  FROM snap WHERE {ROW_FILTERS}
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {SURVIVOR_ORDER}) AS rn FROM passing
  ) WHERE rn = 1
),
clean AS (SELECT * FROM dedup WHERE pay_num < 100000 AND pay_times < 100)"""


CLEAN_CTE = clean_cte()


def half_up_2(expr: str) -> str:
    """Round a double half up to 2 decimals from its shortest decimal text."""
    return f"round(CAST(CAST(({expr})::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"


def scoring_ctes(rows: str) -> str:
    """CTEs measuring and scoring every row of CTE ``rows`` (which has pay_date, pay_num, pay_times).

    ``fm`` holds the measures, ``scores`` the three scores, ``tiered`` all columns
    plus total and tier, and ``scored`` the scored-customer columns.
    """
    return f""",
measured AS (
  SELECT *, date_diff('day', pay_date, DATE '2016-07-20')::INTEGER AS R,
         (date_diff('day', DATE '2016-06-01', pay_date) + 1)::INTEGER AS consume_days
  FROM {rows}
),
monthly AS (
  SELECT *, (CASE WHEN consume_days <= 30 THEN 1 ELSE ceil(consume_days / 30.0) END)::BIGINT AS consume_months
  FROM measured
),
fm AS (
  SELECT *, {half_up_2('pay_times / consume_months')} AS F, {half_up_2('pay_num / consume_months')} AS M,
         (CASE WHEN pay_times >= 2 THEN 1 ELSE 0 END)::INTEGER AS is_repeat_customer
  FROM monthly
),
scores AS (
  SELECT *,
    (CASE WHEN R <= 7 THEN 5 WHEN R <= 15 THEN 4 WHEN R <= 30 THEN 3 WHEN R <= 60 THEN 2 ELSE 1 END)::INTEGER AS R_score,
    (CASE WHEN F >= 5 THEN 5 WHEN F >= 3 THEN 4 WHEN F >= 2 THEN 3 WHEN F >= 1 THEN 2 ELSE 1 END)::INTEGER AS F_score,
    (CASE WHEN M >= 1000 THEN 5 WHEN M >= 500 THEN 4 WHEN M >= 200 THEN 3 WHEN M >= 50 THEN 2 ELSE 1 END)::INTEGER AS M_score
  FROM fm
),
tiered AS (
  SELECT *, (R_score + F_score + M_score)::INTEGER AS rfm_total_score,
         CASE WHEN R_score + F_score + M_score >= 12 THEN 'high' WHEN R_score + F_score + M_score >= 9 THEN 'medium'
              WHEN R_score + F_score + M_score >= 6 THEN 'general' ELSE 'low' END AS customer_value_level
  FROM scores
),
scored AS (
  SELECT user_id, gender, age, R, F, M, R_score, F_score, M_score, rfm_total_score, customer_value_level,
         is_repeat_customer
  FROM tiered
)"""


def scored_cte(source: str = "subscriber_snapshot") -> str:
    """Scored customers as CTE ``scored`` (measures in ``fm``)."""
    return clean_cte(source) + scoring_ctes("clean")


SCORED_CTE = scored_cte()

SIX = "user_id, gender, age, last_pay_time, pay_num, pay_times"

SNAPSHOT_QUALITY_AUDIT_SQL = "WITH " + TRIMMED_CTE + """
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS bad_id,
       count(*) FILTER (WHERE last_pay_time IS NULL)::BIGINT AS null_date,
       count(*) FILTER (WHERE pay_num IS NULL OR pay_num <= 0)::BIGINT AS bad_amount,
       count(*) FILTER (WHERE pay_times IS NULL OR pay_times <= 0)::BIGINT AS bad_count
FROM snap"""

FILTER_REQUIRED_FIELDS_SQL = "WITH " + TRIMMED_CTE + f"""
SELECT {SIX} FROM snap WHERE user_id IS NOT NULL AND last_pay_time IS NOT NULL"""

FILTER_DEMOGRAPHICS_SQL = f"""
SELECT {SIX} FROM subscriber_snapshot WHERE gender IN (1, 2) AND age BETWEEN 15 AND 80"""

FILTER_POSITIVE_SPEND_SQL = f"""
SELECT {SIX} FROM subscriber_snapshot WHERE pay_num > 0 AND pay_times > 0"""

FILTER_SPEND_OUTLIERS_SQL = f"""
SELECT {SIX} FROM subscriber_snapshot WHERE pay_num < 100000 AND pay_times < 100"""

DEDUP_CUSTOMERS_SQL = "WITH " + CLEAN_CTE + f"\nSELECT {SIX} FROM dedup"

CLEAN_SNAPSHOT_SQL = "WITH " + CLEAN_CTE + f"\nSELECT {SIX} FROM clean"

CLEANING_SUMMARY_SQL = "WITH " + CLEAN_CTE + """,
counts AS (SELECT (SELECT count(*) FROM subscriber_snapshot) AS raw_rows, (SELECT count(*) FROM clean) AS kept_rows)
SELECT raw_rows::BIGINT AS raw_rows, (raw_rows - kept_rows)::BIGINT AS removed_rows, kept_rows::BIGINT AS kept_rows,
       CASE WHEN raw_rows = 0 THEN NULL
            ELSE ((20000 * kept_rows::HUGEINT + raw_rows) // (2 * raw_rows))::DOUBLE / 100 END AS kept_pct
FROM counts"""

DUPLICATE_CUSTOMER_IDS_SQL = """
WITH keyed AS (SELECT NULLIF(trim(user_id, ' ' || chr(9)), '') AS k, * FROM subscriber_snapshot)
SELECT k AS user_id, count(*)::BIGINT AS rows,
       count(DISTINCT (user_id, gender, age, last_pay_time, pay_num, pay_times, extract_ts, remark))::BIGINT
         AS distinct_rows,
       max(extract_ts) AS latest_extract_ts
FROM keyed WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1"""

SNAPSHOT_REJECTS_WITH_REASON_SQL = "WITH " + TRIMMED_CTE + f""",
reasoned AS (
  SELECT {SIX}, {PAY_DATE_EXPR} AS pay_date,
    CASE WHEN user_id IS NULL THEN 'missing_id' WHEN last_pay_time IS NULL THEN 'missing_date'
         WHEN gender IS NULL OR gender NOT IN (1, 2) THEN 'bad_gender'
         WHEN age IS NULL OR age NOT BETWEEN 15 AND 80 THEN 'bad_age'
         WHEN pay_num IS NULL OR NOT pay_num > 0 THEN 'bad_amount'
         WHEN pay_times IS NULL OR NOT pay_times > 0 THEN 'bad_count' END AS reason
  FROM snap
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {SURVIVOR_ORDER}) AS rn
  FROM reasoned WHERE reason IS NULL
)
SELECT {SIX}, reason FROM reasoned WHERE reason IS NOT NULL
UNION ALL
SELECT {SIX}, CASE WHEN rn > 1 THEN 'duplicate' ELSE 'over_cap' END AS reason
FROM ranked WHERE rn > 1 OR NOT (pay_num < 100000 AND pay_times < 100)"""

PARSE_LAST_PAY_DATE_SQL = "WITH " + CLEAN_CTE + "\nSELECT user_id, last_pay_time, pay_date FROM clean"

UNPARSEABLE_PAY_DATES_SQL = "WITH " + CLEAN_CTE + "\nSELECT user_id, last_pay_time FROM clean WHERE pay_date IS NULL"

RFM_MEASURES_SQL = "WITH " + SCORED_CTE + """
SELECT user_id, R, consume_days, consume_months, F, M, is_repeat_customer FROM fm"""

RFM_SCORED_CUSTOMERS_SQL = "WITH " + SCORED_CTE + "\nSELECT * FROM scored"

REPEAT_RATE_CLEANED_SQL = "WITH " + SCORED_CTE + """
SELECT count(*) FILTER (WHERE is_repeat_customer = 1)::BIGINT AS repeat_customers,
       count(*)::BIGINT AS cleaned_customers,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         ((20000 * (count(*) FILTER (WHERE is_repeat_customer = 1))::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
       END AS repeat_pct
FROM scored"""

RFM_SCORE_MATRIX_SQL = "WITH " + SCORED_CTE + """
SELECT R_score, F_score, M_score, count(*)::BIGINT AS n, any_value(rfm_total_score) AS rfm_total_score,
       any_value(customer_value_level) AS customer_value_level
FROM scored GROUP BY R_score, F_score, M_score"""

# Every valid row scored on its own (row filters and caps, no de-duplication),
# then the earliest and latest extract per customer, ties by the survivor order.
VALUE_TIER_MIGRATION_SQL = "WITH " + f"""
valid AS (
  SELECT * FROM (
    SELECT NULLIF(trim(user_id, ' ' || chr(9)), '') AS user_id, gender, age,
           NULLIF(trim(last_pay_time, ' ' || chr(9)), '') AS last_pay_time, pay_num, pay_times, extract_ts
    FROM subscriber_snapshot
  ) t
  WHERE {ROW_FILTERS} AND pay_num < 100000 AND pay_times < 100
),
dated AS (SELECT *, {PAY_DATE_EXPR} AS pay_date FROM valid)""" + scoring_ctes("dated") + f""",
ranked AS (
  SELECT user_id, extract_ts, customer_value_level,
         row_number() OVER (PARTITION BY user_id ORDER BY extract_ts, {SURVIVOR_ORDER}) AS first_rn,
         row_number() OVER (PARTITION BY user_id ORDER BY extract_ts DESC, {SURVIVOR_ORDER}) AS last_rn
  FROM tiered
),
moves AS (
  SELECT f.customer_value_level AS from_tier, l.customer_value_level AS to_tier
  FROM ranked f JOIN ranked l ON f.user_id = l.user_id AND f.first_rn = 1 AND l.last_rn = 1
  WHERE f.extract_ts < l.extract_ts
)
SELECT from_tier, to_tier, count(*)::BIGINT AS customers FROM moves GROUP BY from_tier, to_tier"""
