"""Jobs over the payment log (and its reconciliation with the snapshot)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuelens.config import PaymentRules, RfmRules
from valuelens.operators import payer_sketches, payments, rfm
from valuelens.plans.snapshot_jobs import clean_snapshot, rfm_scored_customers
from valuelens.sources.tables import payment_log, snapshot
from valuelens.sources.workspace import new_dir

PAYMENTS = PaymentRules()
RULES = RfmRules()


def customer_snapshot_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last payment date, exact total and count per paying customer."""
    return payments.customer_snapshot(payment_log(spark, data_dir), PAYMENTS)


def rfm_scoring_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM measures, scores and tiers computed directly from the payment log."""
    snap = customer_snapshot_from_payments(spark, data_dir).withColumnRenamed("last_pay_date", "pay_date")
    scored = rfm.with_scores(rfm.with_measures(snap, RULES), RULES)
    return scored.select("user_id", "R", "F", "M", "R_score", "F_score", "M_score", "rfm_total_score",
                         "customer_value_level", "is_repeat_customer")


def payment_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids delivered more than once."""
    return payments.duplicate_report(payment_log(spark, data_dir))


def daily_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful payments per day and channel."""
    return payments.daily_totals(payment_log(spark, data_dir), PAYMENTS)


def late_payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments logged more than 48 hours after they happened."""
    return payments.late_payments(payment_log(spark, data_dir), PAYMENTS)


def top_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers with the largest successful totals."""
    return payments.top_payers(payment_log(spark, data_dir), 20, PAYMENTS)


def payment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose customer is null or unknown to the snapshot."""
    return payments.orphan_payments(payment_log(spark, data_dir), snapshot(spark, data_dir))


def payment_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned snapshot totals against payment-log totals."""
    totals = payments.customer_totals(payment_log(spark, data_dir), PAYMENTS)
    return payments.snapshot_reconciliation(clean_snapshot(spark, data_dir), totals)


def channel_mix_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful payments per value tier and channel."""
    return payments.channel_mix(payment_log(spark, data_dir), rfm_scored_customers(spark, data_dir), PAYMENTS)


def payment_log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, re-deliveries, missing values, late arrivals and odd channel codes."""
    return payments.quality_audit(payment_log(spark, data_dir), PAYMENTS)


def value_trend_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """golden / declining / steady customers from spend in two equal periods."""
    return payments.value_trend(payment_log(spark, data_dir), PAYMENTS)


def approx_distinct_payers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct payers per day."""
    return payments.approx_daily_payers(payment_log(spark, data_dir), 0.01, PAYMENTS)


def approx_heavy_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers making at least one percent of successful payments."""
    return payments.heavy_payers(payment_log(spark, data_dir), 0.01, PAYMENTS)


def approx_active_payers(spark: SparkSession, data_dir: str, sketches_dir: str | None = None) -> DataFrame:
    """Estimated payers of the last 7 and 30 days for every date, from daily sketches that are stored for other ranges."""
    sketches_dir = sketches_dir or new_dir(spark, "daily_payers")
    payer_sketches.daily_sketches(payment_log(spark, data_dir), PAYMENTS).write.parquet(sketches_dir)
    return payer_sketches.rolling_payers(spark.read.parquet(sketches_dir), [7, 30])


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of all spend the top 1 to 100 percent of paying customers bring."""
    return payments.spend_concentration(payments.customer_totals(payment_log(spark, data_dir), PAYMENTS))
