"""Report jobs over the segment table built from the published centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuelens.operators import reports
from valuelens.plans.segment_jobs import segment_table_given_centroids
from valuelens.sources.tables import churn_labels


def _seg(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_table_given_centroids(spark, data_dir)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean age, repeat share and mean monthly spend."""
    return reports.kpi_summary(_seg(spark, data_dir))


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female percentages."""
    return reports.gender_share(_seg(spark, data_dir))


def high_tier_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the high value tier and their mean monthly spend."""
    return reports.tier_avg_spend_single(_seg(spark, data_dir), "high")


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per value tier."""
    return reports.tier_distribution(_seg(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per named segment."""
    return reports.segment_distribution(_seg(spark, data_dir))


def repeat_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat and one-time customers with their shares."""
    return reports.repeat_distribution(_seg(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen equal-width age bins with the mean age."""
    return reports.age_histogram(spark, _seg(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female customers."""
    return reports.gender_distribution(_seg(spark, data_dir))


def tier_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly spend per value tier."""
    return reports.tier_avg_spend(_seg(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per numeric cluster id."""
    return reports.cluster_sizes(_seg(spark, data_dir))


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend, repeat share and mean age of the high, medium and general tiers."""
    return reports.tier_profile(_seg(spark, data_dir))


def tier_profile_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier profile divided by each metric's maximum, for a radar chart."""
    return reports.tier_profile_normalized(reports.tier_profile(_seg(spark, data_dir)))


def segment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five segment rows by customer id."""
    return reports.preview(_seg(spark, data_dir), 5)


def churn_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based churn risk and high-spender alert per segmented customer."""
    return reports.churn_risk_flags(_seg(spark, data_dir))


def churn_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, share and mean measures per churn-risk level."""
    return reports.churn_risk_profile(_seg(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, share and mean measures per named segment."""
    return reports.segment_profile(_seg(spark, data_dir))


def churn_rule_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based risk against observed churn labels."""
    flags = reports.churn_risk_flags(_seg(spark, data_dir))
    return reports.churn_rule_vs_labels(flags, churn_labels(spark, data_dir))


def segment_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment and value tier."""
    return reports.segment_tier_crosstab(_seg(spark, data_dir))


def tier_gender_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by tier and gender with all subtotals."""
    return reports.tier_gender_cube(_seg(spark, data_dir))


def churn_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per value tier among labelled customers."""
    return reports.churn_rate_by(_seg(spark, data_dir), churn_labels(spark, data_dir), "customer_value_level")


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per named segment among labelled customers."""
    return reports.churn_rate_by(_seg(spark, data_dir), churn_labels(spark, data_dir), "segment")
