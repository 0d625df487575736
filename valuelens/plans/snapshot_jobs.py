"""Jobs over the customer snapshot: audit, cleaning, rejects, RFM measures and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import RfmRules
from valuelens.operators import cleaning, rfm
from valuelens.operators.features import complete_measures
from valuelens.operators.identity import linked_ids
from valuelens.operators.payments import distinct_payments
from valuelens.sources.tables import payment_log, snapshot
from valuelens.sources.workspace import new_dir

RULES = RfmRules()


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row count and overlapping counts of missing ids, dates and bad amounts/counts."""
    return cleaning.quality_audit(snapshot(spark, data_dir))


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with a customer id and a last-payment text (trimmed)."""
    return cleaning.filter_required_fields(snapshot(spark, data_dir))


def filter_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with gender 1 or 2 and age 15 to 80."""
    return cleaning.filter_demographics(snapshot(spark, data_dir), RULES)


def filter_positive_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with a positive amount and payment count."""
    return cleaning.filter_positive_spend(snapshot(spark, data_dir))


def filter_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows under the amount and payment-count caps."""
    return cleaning.filter_spend_outliers(snapshot(spark, data_dir), RULES)


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer among rows passing the row filters, before the caps."""
    return cleaning.dedup_customers(snapshot(spark, data_dir), RULES)


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned snapshot, one row per customer, six columns."""
    return cleaning.clean_customers(snapshot(spark, data_dir), RULES)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and kept by cleaning, and the share kept."""
    raw = snapshot(spark, data_dir)
    return cleaning.cleaning_summary(raw, cleaning.clean_customers(raw, RULES))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids held by more than one snapshot row."""
    return cleaning.duplicate_customer_ids(snapshot(spark, data_dir))


def snapshot_rejects_with_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every snapshot row that cleaning drops to a new quarantine table, with the first rule it fails; read it back."""
    table = new_dir(spark, "snapshot_quarantine")
    cleaning.rejects_with_reason(snapshot(spark, data_dir), RULES).write.parquet(table)
    return spark.read.parquet(table)


def clean_with_pay_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned snapshot with its parsed last-payment date."""
    return cleaning.clean_customers(snapshot(spark, data_dir), RULES, keep_pay_date=True)


def parse_last_pay_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned customer's last-payment text and the date read from it."""
    return clean_with_pay_date(spark, data_dir).select("user_id", "last_pay_time", "pay_date")


def unparseable_pay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers whose last-payment text is not a date."""
    return parse_last_pay_date(spark, data_dir).filter(F.col("pay_date").isNull()).select("user_id", "last_pay_time")


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, active months, monthly frequency and spend, repeat flag per cleaned customer."""
    return rfm.rfm_measures(clean_with_pay_date(spark, data_dir), RULES)


def rfm_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores, total and value tier per cleaned customer."""
    return rfm.score_customers(clean_with_pay_date(spark, data_dir), RULES)


def repeat_rate_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat customers and their share of all cleaned customers."""
    return rfm.repeat_rate(rfm_scored_customers(spark, data_dir))


def rfm_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (R, F, M) score combination."""
    return rfm.score_matrix(rfm_scored_customers(spark, data_dir), RULES)


def value_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (earliest-extract tier, latest-extract tier)."""
    return rfm.tier_migration(snapshot(spark, data_dir), RULES)


# Quantiles reported for reviewing the fixed score cuts.
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_rfm_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of R, F and M over scored customers with complete measures.

    ``percentile_approx`` merges bounded-size sketches from every task, so the
    cost does not grow with skew; rank error is about 1/accuracy of the rows.
    """
    scored = complete_measures(rfm_scored_customers(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = scored.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c) for c in ("R", "F", "M")])
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("R").alias("r_q"), F.col("F").alias("f_q"),
                                            F.col("M").alias("m_q"))))


def linked_customer_ids(spark: SparkSession, data_dir: str, extract_records: DataFrame) -> DataFrame:
    """Customers whose id is spelled in several ways in the snapshot, the extract files' records or the payment log."""
    payments = distinct_payments(payment_log(spark, data_dir).select("pay_id", "user_id"))
    return linked_ids({"snapshot_rows": snapshot(spark, data_dir), "csv_rows": extract_records, "payments": payments})
