"""KPIs, distributions and profiles over the segment table.

Each report is one grouped aggregate; shares are computed over the grouped
rows (a handful per report), so no report moves customer rows more than once.
Means and shares that are reported rounded are computed exactly from integer
sums (money in whole cents) and rounded half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.config import ChurnRules
from valuelens.functions.money import half_up_ratio, pct_half_up, to_cents

# Report labels of the repeat flag and of gender codes.
REPEAT_LABELS = {1: "repeat", 0: "one_time"}
GENDER_LABELS = {1: "male", 2: "female"}


def _n() -> Column:
    return F.count(F.lit(1))


def mean_yuan_half_up(amount: Column, n: Column) -> Column:
    """Exact mean of an amount (summed in cents), rounded half up to whole cents."""
    return half_up_ratio(F.sum(to_cents(amount)), n, 0) / F.lit(100.0)


def gender_label(col: Column) -> Column:
    expr = None
    for code, name in GENDER_LABELS.items():
        expr = F.when(col == code, F.lit(name)) if expr is None else expr.when(col == code, F.lit(name))
    return expr


def repeat_label(col: Column) -> Column:
    return F.when(col == 1, F.lit(REPEAT_LABELS[1])).otherwise(F.lit(REPEAT_LABELS[0]))


def _share_of_all(n: Column) -> Column:
    """Sum of n over all grouped rows; the window holds one row per group, not per customer."""
    return F.sum(n).over(Window.partitionBy())


def kpi_summary(seg: DataFrame) -> DataFrame:
    """Customers, mean age (1 decimal), repeat share (%) and mean monthly spend."""
    n = _n()
    return seg.agg(n.alias("customers"),
                   half_up_ratio(F.sum("age"), n, 1).alias("avg_age"),
                   pct_half_up(F.sum("is_repeat_customer"), n).alias("repeat_pct"),
                   mean_yuan_half_up(F.col("M"), n).alias("avg_m"))


def gender_share(seg: DataFrame) -> DataFrame:
    """Male and female percentages of all segment rows (0 for an absent gender)."""
    n = _n()
    return seg.agg(pct_half_up(F.count_if(F.col("gender") == 1), n).alias("male_pct"),
                   pct_half_up(F.count_if(F.col("gender") == 2), n).alias("female_pct"))


def tier_avg_spend_single(seg: DataFrame, tier: str = "high") -> DataFrame:
    """Customers of one value tier and their mean monthly spend (2 decimals)."""
    rows = seg.filter(F.col("customer_value_level") == tier)
    n = _n()
    return rows.agg(n.alias("high_customers"), mean_yuan_half_up(F.col("M"), n).alias("avg_m"))


def distribution(seg: DataFrame, label: Column, name: str, with_pct: bool = True) -> DataFrame:
    """Rows per label, with the share of all rows (percent, 2 decimals)."""
    counts = seg.groupBy(label.alias(name)).agg(_n().alias("n"))
    if not with_pct:
        return counts
    return counts.withColumn("pct", pct_half_up(F.col("n"), _share_of_all(F.col("n"))))


def tier_distribution(seg: DataFrame) -> DataFrame:
    return distribution(seg, F.col("customer_value_level"), "customer_value_level")


def segment_distribution(seg: DataFrame) -> DataFrame:
    return distribution(seg, F.col("segment"), "segment", with_pct=False)


def repeat_distribution(seg: DataFrame) -> DataFrame:
    return distribution(seg, repeat_label(F.col("is_repeat_customer")), "label")


def gender_distribution(seg: DataFrame) -> DataFrame:
    return distribution(seg.filter(F.col("gender").isin(*GENDER_LABELS)), gender_label(F.col("gender")),
                        "label", with_pct=False)


def tier_avg_spend(seg: DataFrame) -> DataFrame:
    """Mean monthly spend (2 decimals) and customers per value tier."""
    n = _n()
    return seg.groupBy("customer_value_level").agg(mean_yuan_half_up(F.col("M"), n).alias("avg_m"),
                                                   n.alias("n"))


def cluster_sizes(seg: DataFrame, prefix: str = "cluster_") -> DataFrame:
    """Customers per numeric cluster id, with a display name made from the id."""
    return (seg.groupBy("cluster_label").agg(_n().alias("n"))
            .select("cluster_label", F.concat(F.lit(prefix), F.col("cluster_label").cast("string")).alias("name"),
                    "n"))


def age_histogram(spark: SparkSession, seg: DataFrame, bins: int = 15) -> DataFrame:
    """Customers in equal-width age bins between the youngest and oldest, with the mean age.

    Bin edges follow the observed range (widened by 0.5 each way when it is a
    single age); the last bin includes the maximum. Bin numbers are computed
    on doubled integer ages, so the edges are exact.
    """
    stats = seg.agg(F.struct(F.min("age").alias("lo"), F.max("age").alias("hi"),
                             F.avg("age").alias("mean"), _n().alias("n")).alias("s")).scalar()
    with_stats = seg.withColumn("_s", stats)
    lo2 = F.when(F.col("_s.lo") == F.col("_s.hi"), F.col("_s.lo") * 2 - 1).otherwise(F.col("_s.lo") * 2)
    hi2 = F.when(F.col("_s.lo") == F.col("_s.hi"), F.col("_s.hi") * 2 + 1).otherwise(F.col("_s.hi") * 2)
    b = F.least(F.call_function("div", (F.col("age") * 2 - lo2) * bins, hi2 - lo2), F.lit(bins - 1))
    counts = with_stats.groupBy(b.cast("int").alias("bin")).agg(_n().alias("n"))
    lo0 = (lo2 / 2.0)
    width = (hi2 - lo2) / 2.0 / bins
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .withColumn("_s", stats).filter(F.col("_s.n") > 0))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (lo0 + F.col("bin") * width).alias("lo"), (lo0 + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n"), F.col("_s.mean").alias("mean_age")))


def tier_profile(seg: DataFrame, tiers: Sequence[str] = ("high", "medium", "general")) -> DataFrame:
    """Mean monthly spend, repeat share (%) and mean age per tier (unrounded)."""
    return (seg.filter(F.col("customer_value_level").isin(*tiers))
            .groupBy("customer_value_level")
            .agg(_n().alias("n"), F.avg("M").alias("avg_m"),
                 (F.avg("is_repeat_customer") * 100).alias("repeat_pct"), F.avg("age").alias("avg_age")))


def tier_profile_normalized(profile: DataFrame) -> DataFrame:
    """Each profile metric divided by its maximum over the tiers (null when that is 0)."""
    def norm(c: str) -> Column:
        top = F.max(c).over(Window.partitionBy())
        return F.when(top == 0, F.lit(None).cast("double")).otherwise(F.col(c) / top)
    return profile.select("customer_value_level", norm("avg_m").alias("m_norm"),
                          norm("repeat_pct").alias("repeat_norm"), norm("avg_age").alias("age_norm"))


def preview(seg: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in customer-id order (a top-k, not a full sort)."""
    return seg.orderBy("user_id").limit(n)


def churn_risk(seg: DataFrame, rules: ChurnRules = ChurnRules()) -> DataFrame:
    """Risk level from recency and an alert for at-risk high spenders."""
    risk = (F.when(F.col("R") > rules.high_after_days, F.lit("high"))
            .when(F.col("R") > rules.medium_after_days, F.lit("medium")).otherwise(F.lit("low")))
    out = seg.withColumn("risk", risk)
    return out.withColumn("alert", ((F.col("risk") != "low") & (F.col("M_score") >= rules.alert_min_m_score))
                          .eqNullSafe(True))


def churn_risk_flags(seg: DataFrame, rules: ChurnRules = ChurnRules()) -> DataFrame:
    return churn_risk(seg, rules).select("user_id", "R", "M_score", "risk", "alert")


def _profile_aggs() -> list[Column]:
    return [F.avg("R").alias("avg_r"), F.avg("F").alias("avg_f"), F.avg("M").alias("avg_m"),
            F.avg("age").alias("avg_age"), (F.avg("is_repeat_customer") * 100).alias("repeat_pct")]


def churn_risk_profile(seg: DataFrame, rules: ChurnRules = ChurnRules()) -> DataFrame:
    """Per risk level: alerts, customers, share (%) and mean measures."""
    g = churn_risk(seg, rules).groupBy("risk").agg(F.count_if("alert").alias("alerts"), _n().alias("n"),
                                                   *_profile_aggs())
    return g.select("risk", "alerts", "n", (F.col("n") * 100.0 / _share_of_all(F.col("n"))).alias("pct"),
                    "avg_r", "avg_f", "avg_m", "avg_age", "repeat_pct")


def segment_profile(seg: DataFrame) -> DataFrame:
    """Per named segment: customers, share (%) and mean measures."""
    g = seg.groupBy("segment").agg(_n().alias("n"), *_profile_aggs())
    return g.select("segment", "n", (F.col("n") * 100.0 / _share_of_all(F.col("n"))).alias("pct"),
                    "avg_r", "avg_f", "avg_m", "avg_age", "repeat_pct")


def churn_rule_vs_labels(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers per (rule-based risk, observed churn) among labelled customers."""
    return (flags.join(labels.select("user_id", "churned"), "user_id")
            .groupBy("risk", "churned").agg(_n().alias("n")))


def segment_tier_crosstab(seg: DataFrame) -> DataFrame:
    """Customers per (segment, value tier) and their share of the segment (%)."""
    g = seg.groupBy("segment", "customer_value_level").agg(_n().alias("n"))
    return g.withColumn("pct_of_segment", F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("segment")))


def tier_gender_cube(seg: DataFrame) -> DataFrame:
    """Customers by tier and gender with every subtotal and the grand total (null = all)."""
    labelled = seg.select("customer_value_level", gender_label(F.col("gender")).alias("gender"))
    return labelled.cube("customer_value_level", "gender").agg(_n().alias("n"))


def churn_rate_by(seg: DataFrame, labels: DataFrame, dimension: str) -> DataFrame:
    """Observed churn per value of ``dimension`` among labelled segment customers.

    ``labelled`` and ``churned`` count customers; ``churn_pct`` is the share
    that churned (percent, 2 decimals, half up). Shows whether tiers or
    segments separate customers who later left.
    """
    joined = seg.select("user_id", dimension).join(labels.select("user_id", "churned"), "user_id")
    g = joined.groupBy(dimension).agg(_n().alias("labelled"), F.count_if(F.col("churned") == 1).alias("churned"))
    return g.withColumn("churn_pct", pct_half_up(F.col("churned"), F.col("labelled")))
