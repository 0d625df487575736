"""RFM measures, fixed-cut scores and value tiers.

Every step is a projection, so measuring and scoring a cleaned snapshot adds
no shuffle: Catalyst collapses the chain into one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.config import RfmRules
from valuelens.functions.dates import parse_pay_date
from valuelens.functions.money import pct_half_up
from valuelens.functions.ordering import asc, desc, first_row
from valuelens.functions.scoring import (active_months_sql, consume_days_sql, expr, per_month_sql, recency_sql,
                                         repeat_flag_sql, score_at_least_sql, score_at_most_sql, value_tier_sql)
from valuelens.operators.cleaning import (SNAPSHOT_COLUMNS, has_positive_spend, has_required,
                                          has_valid_demographics, survivor_order, trim_text_fields,
                                          within_caps)

SCORED_COLUMNS = ["user_id", "gender", "age", "R", "F", "M", "R_score", "F_score", "M_score",
                  "rfm_total_score", "customer_value_level", "is_repeat_customer"]
MEASURE_COLUMNS = ["user_id", "R", "consume_days", "consume_months", "F", "M", "is_repeat_customer"]


def with_pay_date(df: DataFrame, text_col: str = "last_pay_time", out_col: str = "pay_date") -> DataFrame:
    """Add the parsed last-payment date (null when the text is not a real date).

    A frame that already carries ``out_col`` (the cleaned snapshot parses it
    once, before de-duplication) is returned unchanged.
    """
    if out_col in df.columns:
        return df
    return df.withColumn(out_col, parse_pay_date(text_col, df.schema[text_col].dataType))


def measure_exprs(rules: RfmRules = RfmRules(), date_col: str = "pay_date") -> dict[str, Column]:
    """R, consume_days, consume_months, F, M and is_repeat_customer as expressions.

    Expects ``pay_num`` (amount), ``pay_times`` (count) and a date column.
    Months run from the window start to the customer's own last payment.
    """
    d = f"`{date_col}`"
    days = consume_days_sql(d, rules.window_start)
    months = active_months_sql(days, rules.month_days)
    return {
        "R": expr(recency_sql(d, rules.cutoff)),
        "consume_days": expr(days),
        "consume_months": expr(months),
        "F": expr(per_month_sql("`pay_times`", months)),
        "M": expr(per_month_sql("`pay_num`", months)),
        "is_repeat_customer": expr(repeat_flag_sql("`pay_times`", rules.repeat_min_times)),
    }


def score_exprs(rules: RfmRules = RfmRules(), r: str = "`R`", f: str = "`F`", m: str = "`M`") -> dict[str, Column]:
    """The three 1-5 scores, their total and the value tier code, over SQL text of R, F and M."""
    rs = score_at_most_sql(r, rules.recency_cuts)
    fs = score_at_least_sql(f, rules.frequency_cuts)
    ms = score_at_least_sql(m, rules.monetary_cuts)
    total = f"({rs} + {fs} + {ms})"
    return {"R_score": expr(rs), "F_score": expr(fs), "M_score": expr(ms), "rfm_total_score": expr(total),
            "customer_value_level": expr(value_tier_sql(total, rules.tier_cuts, rules.tier_codes))}


def with_measures(df: DataFrame, rules: RfmRules = RfmRules(), date_col: str = "pay_date") -> DataFrame:
    """Add the RFM measures (see ``measure_exprs``)."""
    return df.withColumns(measure_exprs(rules, date_col))


def with_scores(df: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """Add the scores and value tier of existing R, F, M columns."""
    return df.withColumns(score_exprs(rules))


def rfm_measures(clean: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """Measures of each cleaned customer (null R, F, M for unparseable dates)."""
    exprs = measure_exprs(rules)
    return with_pay_date(clean).select("user_id", *[exprs[c].alias(c) for c in MEASURE_COLUMNS[1:]])


def score_customers(clean: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """The scored-customer table: measures, scores and value tier per cleaned customer."""
    measures = measure_exprs(rules)
    measured = with_pay_date(clean).select("user_id", "gender", "age", *[measures[c].alias(c) for c in
                                                                      ("R", "F", "M", "is_repeat_customer")])
    scores = score_exprs(rules)
    cols = [scores[c].alias(c) if c in scores else F.col(c) for c in SCORED_COLUMNS]
    return measured.select(*cols)


def repeat_rate(scored: DataFrame) -> DataFrame:
    """Repeat customers and their share of all scored (cleaned) customers."""
    agg = scored.agg(F.count_if(F.col("is_repeat_customer") == 1).alias("repeat_customers"),
                     F.count(F.lit(1)).alias("cleaned_customers"))
    return agg.withColumn("repeat_pct", pct_half_up(F.col("repeat_customers"), F.col("cleaned_customers")))


def score_matrix(scored: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """Customers per occurring (R_score, F_score, M_score), with total and tier."""
    counts = scored.groupBy("R_score", "F_score", "M_score").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("rfm_total_score", F.col("R_score") + F.col("F_score") + F.col("M_score"))
    return counts.withColumn("customer_value_level",
                             expr(value_tier_sql("`rfm_total_score`", rules.tier_cuts, rules.tier_codes)))


def tier_migration(raw: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """How customers moved between tiers from their earliest to their latest extract.

    Every valid raw row is scored on its own; one map-side-combined aggregate picks
    each customer's earliest and latest extract (ties within one extract resolved by
    the cleaning survivor order).
    """
    t = trim_text_fields(raw).filter(has_required() & has_valid_demographics(rules)
                                     & has_positive_spend() & within_caps(rules))
    t = with_pay_date(t).withColumn("_pay_date", F.col("pay_date"))
    scored = with_scores(with_measures(t, rules), rules).select(*SNAPSHOT_COLUMNS, "_pay_date", "extract_ts",
                                                                "customer_value_level")
    cols = ["extract_ts", "customer_value_level"]
    moved = (scored.groupBy("user_id")
             .agg(first_row([asc("extract_ts")] + survivor_order(), cols).alias("first"),
                  first_row([desc("extract_ts", "ts")] + survivor_order(), cols).alias("last"))
             .filter("user_id IS NOT NULL AND first.extract_ts < last.extract_ts")
             .select(F.col("first.customer_value_level").alias("from_tier"),
                     F.col("last.customer_value_level").alias("to_tier")))
    return moved.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("customers"))
