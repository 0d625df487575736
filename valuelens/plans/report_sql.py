"""Reference SQL (DuckDB dialect) for the report jobs over the segment table."""

from valuelens.plans.segment_sql import SEGMENT_CTE


def _over_seg(select: str, ctes: str = "") -> str:
    """``select`` over the segment table ``seg``, after optional extra CTEs."""
    return "WITH " + SEGMENT_CTE + (",\n" + ctes if ctes else "") + "\n" + select


def _pct(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to 2 decimals, exactly."""
    return f"CASE WHEN {whole} = 0 THEN NULL ELSE ((20000 * ({part})::HUGEINT + {whole}) // (2 * {whole}))::DOUBLE / 100 END"


def _mean_cents(col: str) -> str:
    """Mean of a money column, exact in cents, rounded half up to cents."""
    return (f"CASE WHEN count(*) = 0 THEN NULL ELSE ((2 * sum(round({col} * 100)::BIGINT)::HUGEINT + count(*))"
            f" // (2 * count(*)))::DOUBLE / 100 END")


KPI_SUMMARY_SQL = _over_seg(f"""
SELECT count(*)::BIGINT AS customers,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((20 * sum(age)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 10 END
         AS avg_age,
       {_pct('sum(is_repeat_customer)', 'count(*)')} AS repeat_pct,
       {_mean_cents('M')} AS avg_m
FROM seg""")

GENDER_SHARE_SQL = _over_seg(f"""
SELECT {_pct('count(*) FILTER (WHERE gender = 1)', 'count(*)')} AS male_pct,
       {_pct('count(*) FILTER (WHERE gender = 2)', 'count(*)')} AS female_pct
FROM seg""")

HIGH_TIER_AVG_SPEND_SQL = _over_seg(f"""
SELECT count(*)::BIGINT AS high_customers, {_mean_cents('M')} AS avg_m
FROM seg WHERE customer_value_level = 'high'""")

TIER_DISTRIBUTION_SQL = _over_seg(f"""
SELECT customer_value_level, count(*)::BIGINT AS n,
       {_pct('count(*)', '(SELECT count(*) FROM seg)')} AS pct
FROM seg GROUP BY customer_value_level""")

SEGMENT_DISTRIBUTION_SQL = _over_seg("""
SELECT segment, count(*)::BIGINT AS n FROM seg GROUP BY segment""")

REPEAT_DISTRIBUTION_SQL = _over_seg(f"""
SELECT CASE WHEN is_repeat_customer = 1 THEN 'repeat' ELSE 'one_time' END AS label, count(*)::BIGINT AS n,
       {_pct('count(*)', '(SELECT count(*) FROM seg)')} AS pct
FROM seg GROUP BY 1""")

AGE_HISTOGRAM_SQL = _over_seg(ctes="""st AS (
  SELECT CASE WHEN min(age) = max(age) THEN 2 * min(age) - 1 ELSE 2 * min(age) END AS lo2,
         CASE WHEN min(age) = max(age) THEN 2 * max(age) + 1 ELSE 2 * max(age) END AS hi2,
         avg(age) AS mean_age, count(*) AS n
  FROM seg
),
binned AS (
  SELECT least(((2 * age - lo2) * 15) // (hi2 - lo2), 14) AS bin, count(*) AS n FROM seg, st GROUP BY 1
)""", select="""
SELECT b.bin::INTEGER AS bin, lo2 / 2.0 + b.bin * ((hi2 - lo2) / 2.0 / 15) AS lo,
       lo2 / 2.0 + (b.bin + 1) * ((hi2 - lo2) / 2.0 / 15) AS hi,
       coalesce(binned.n, 0)::BIGINT AS n, mean_age
FROM range(15) b(bin) CROSS JOIN st LEFT JOIN binned USING (bin)
WHERE st.n > 0""")

GENDER_DISTRIBUTION_SQL = _over_seg("""
SELECT CASE gender WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS label, count(*)::BIGINT AS n
FROM seg WHERE gender IN (1, 2) GROUP BY 1""")

TIER_AVG_SPEND_SQL = _over_seg(f"""
SELECT customer_value_level, {_mean_cents('M')} AS avg_m, count(*)::BIGINT AS n
FROM seg GROUP BY customer_value_level""")

CLUSTER_SIZES_SQL = _over_seg("""
SELECT cluster_label, 'cluster_' || cluster_label AS name, count(*)::BIGINT AS n FROM seg GROUP BY cluster_label""")

TIER_PROFILE_SQL = _over_seg("""
SELECT customer_value_level, count(*)::BIGINT AS n, avg(M) AS avg_m, 100 * avg(is_repeat_customer) AS repeat_pct,
       avg(age) AS avg_age
FROM seg WHERE customer_value_level IN ('high', 'medium', 'general') GROUP BY customer_value_level""")

TIER_PROFILE_NORMALIZED_SQL = _over_seg(ctes="""prof AS (
  SELECT customer_value_level, avg(M) AS avg_m, 100 * avg(is_repeat_customer) AS repeat_pct, avg(age) AS avg_age
  FROM seg WHERE customer_value_level IN ('high', 'medium', 'general') GROUP BY customer_value_level
)""", select="""
SELECT customer_value_level,
       CASE WHEN max(avg_m) OVER () = 0 THEN NULL ELSE avg_m / max(avg_m) OVER () END AS m_norm,
       CASE WHEN max(repeat_pct) OVER () = 0 THEN NULL ELSE repeat_pct / max(repeat_pct) OVER () END AS repeat_norm,
       CASE WHEN max(avg_age) OVER () = 0 THEN NULL ELSE avg_age / max(avg_age) OVER () END AS age_norm
FROM prof""")

SEGMENT_PREVIEW_SQL = _over_seg("SELECT * FROM seg ORDER BY user_id LIMIT 5")

_RISK = "CASE WHEN R > 60 THEN 'high' WHEN R > 30 THEN 'medium' ELSE 'low' END"

CHURN_RISK_FLAGS_SQL = _over_seg(f"""
SELECT user_id, R, M_score, {_RISK} AS risk, ({_RISK} <> 'low' AND M_score >= 4) AS alert FROM seg""")

CHURN_RISK_PROFILE_SQL = _over_seg(f"""
SELECT {_RISK} AS risk, count(*) FILTER (WHERE {_RISK} <> 'low' AND M_score >= 4)::BIGINT AS alerts,
       count(*)::BIGINT AS n, count(*) * 100.0 / (SELECT count(*) FROM seg) AS pct,
       avg(R) AS avg_r, avg(F) AS avg_f, avg(M) AS avg_m, avg(age) AS avg_age,
       100 * avg(is_repeat_customer) AS repeat_pct
FROM seg GROUP BY 1""")

SEGMENT_PROFILE_SQL = _over_seg("""
SELECT segment, count(*)::BIGINT AS n, count(*) * 100.0 / (SELECT count(*) FROM seg) AS pct,
       avg(R) AS avg_r, avg(F) AS avg_f, avg(M) AS avg_m, avg(age) AS avg_age,
       100 * avg(is_repeat_customer) AS repeat_pct
FROM seg GROUP BY segment""")

CHURN_RULE_VS_LABELS_SQL = _over_seg(f"""
SELECT {_RISK} AS risk, l.churned, count(*)::BIGINT AS n
FROM seg JOIN churn_labels l USING (user_id) GROUP BY 1, 2""")

SEGMENT_TIER_CROSSTAB_SQL = _over_seg("""
SELECT segment, customer_value_level, count(*)::BIGINT AS n,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY segment) AS pct_of_segment
FROM seg GROUP BY segment, customer_value_level""")

TIER_GENDER_CUBE_SQL = _over_seg("""
SELECT customer_value_level, CASE gender WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender,
       count(*)::BIGINT AS n
FROM seg GROUP BY CUBE (customer_value_level, 2)""")


def _churn_rate(dimension: str) -> str:
    return _over_seg(f"""
SELECT {dimension}, count(*)::BIGINT AS labelled, count(*) FILTER (WHERE l.churned = 1)::BIGINT AS churned,
       {_pct('count(*) FILTER (WHERE l.churned = 1)', 'count(*)')} AS churn_pct
FROM seg JOIN churn_labels l USING (user_id) GROUP BY {dimension}""")


CHURN_RATE_BY_TIER_SQL = _churn_rate("customer_value_level")

CHURN_RATE_BY_SEGMENT_SQL = _churn_rate("segment")
