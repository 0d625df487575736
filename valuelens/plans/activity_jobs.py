"""Jobs on how customers' payments go on over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from valuelens.config import RfmRules
from valuelens.operators import activity
from valuelens.sources.tables import payment_log

RULES = RfmRules()
#: The ends of the seven weeks up to the cut-off.
WEEK_ENDS = [RULES.cutoff - dt.timedelta(weeks=w) for w in range(6, -1, -1)]


def value_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paying customer's measures and tier at the end of each week, and whether the tier rose or fell."""
    return activity.value_history(payment_log(spark, data_dir), WEEK_ENDS)


def customer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time that a customer paid nothing for more than 30 days, and when they came back."""
    return activity.silences(activity.silence_state(payment_log(spark, data_dir), RULES.cutoff), RULES.cutoff)


def customer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated share of customers still paying so many days after their first payment."""
    return activity.survival_curve(activity.silence_state(payment_log(spark, data_dir), RULES.cutoff), RULES.cutoff)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first paid in a week, the share that pays in each later week."""
    return activity.cohort_retention(payment_log(spark, data_dir))


def payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' payments in bursts that lie at least 24 hours apart."""
    return activity.payment_bursts(payment_log(spark, data_dir))
