"""When customers pay, pause and come back.

A customer may make a third of all payments, so payments are first combined
in every task to one entry per customer and day (or other span). What is then
gathered per customer grows with the calendar, not with the payments.

``silence_state`` and ``burst_parts`` take a stream as well as a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.config import PaymentRules, RfmRules
from valuelens.functions.dates import day_of, micros_between
from valuelens.functions.money import cents_to_yuan, to_cents
from valuelens.operators import rfm
from valuelens.operators.payments import MICROS_PER_HOUR, counted, distinct_payments


def value_history(log: DataFrame, as_of: list[dt.date], payments: PaymentRules = PaymentRules(),
                  rules: RfmRules = RfmRules()) -> DataFrame:
    """Each customer's measures, score and tier as of each date, and how the tier moved since the date before.

    ``as_of`` is in ascending order. A customer has a row from the first date by
    which they have paid; payments count by when they happened, however late they were logged.
    """
    dates = F.array(*(F.lit(d) for d in as_of))
    # The first date that counts a payment; payments after the last date are left out.
    step = F.size(F.filter(dates, lambda d: d < F.col("day")))
    paid = distinct_payments(log.filter(counted(payments)).select("pay_id", "user_id", "pay_ts", "amount"))
    steps = (paid.withColumn("day", day_of("pay_ts")).filter(F.col("day") <= as_of[-1])
             .groupBy("user_id", step.alias("step"))
             .agg(F.max("day").alias("day"), F.sum(to_cents("amount")).alias("cents"), F.count(F.lit(1)).alias("times")))
    by_step = Window.partitionBy("user_id").orderBy("step")
    # Totals stay as they are until the customer's next step with payments.
    last = F.coalesce(F.lead("step").over(by_step), F.lit(len(as_of))) - 1
    totals = steps.select("user_id", F.max("day").over(by_step).alias("pay_date"),
                          cents_to_yuan(F.sum("cents").over(by_step)).alias("pay_num"),
                          F.sum("times").over(by_step).alias("pay_times"), F.sequence("step", last).alias("steps"))
    totals = totals.withColumn("step", F.explode("steps")).withColumn("as_of", dates[F.col("step")])
    measured = rfm.with_measures(totals, rules).withColumn("R", F.datediff("as_of", "pay_date"))
    scored = rfm.with_scores(measured, rules).withColumn("previous_level", F.lag("customer_value_level").over(by_step))
    best_first = F.array(*map(F.lit, rules.tier_codes))
    rank, before = (F.array_position(best_first, F.col(c)) for c in ("customer_value_level", "previous_level"))
    change = (F.when(F.col("previous_level").isNull(), "new").when(rank < before, "up").when(rank > before, "down")
              .otherwise("same"))
    return scored.select("as_of", "user_id", "R", "F", "M", "rfm_total_score", "customer_value_level", "previous_level",
                         change.alias("change"))


def silence_state(log: DataFrame, until: dt.date, after_days: int = 30, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Per customer: first and last payment date, and the pauses of more than ``after_days`` between payment dates.

    Only payments up to ``until`` count. The dates are a set, so re-deliveries
    and the order of arrival don't matter.
    """
    paid = log.filter(counted(rules)).select("user_id", day_of("pay_ts").alias("day")).filter(F.col("day") <= until)
    days = paid.groupBy("user_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
    steps = F.transform("days", lambda day, i: F.struct(day.alias("silent_since"),
                                                        F.try_element_at("days", i + 2).alias("returned_on")))
    return days.select("user_id", F.element_at("days", 1).alias("first_paid"), F.element_at("days", -1).alias("last_paid"),
                       F.filter(steps, lambda s: F.datediff(s["returned_on"], s["silent_since"]) > after_days).alias("pauses"))


def silences(state: DataFrame, as_of: dt.date, after_days: int = 30) -> DataFrame:
    """One row per silence: the pauses, and customers who have not been back for more than ``after_days`` by ``as_of``."""
    still = F.when(F.datediff(F.lit(as_of), "last_paid") > after_days,
                   F.array(F.struct(F.col("last_paid").alias("silent_since"), F.lit(None).cast("date").alias("returned_on"))))
    every = state.select("user_id", F.inline(F.concat("pauses", F.coalesce(still, F.filter("pauses", lambda p: F.lit(False))))))
    return every.withColumn("silent_days", F.datediff(F.coalesce("returned_on", F.lit(as_of)), "silent_since"))


def survival_curve(state: DataFrame, as_of: dt.date, after_days: int = 30) -> DataFrame:
    """Kaplan-Meier estimate of how long customers keep paying, from ``silence_state``.

    Days count from a customer's first payment. Customers fall silent once they
    have not paid for more than ``after_days``, even if they return; those who never did are
    censored on ``as_of``: they leave the customers at risk without lowering the curve.
    """
    quiet = F.datediff(F.lit(as_of), "last_paid") > after_days
    since = F.coalesce(F.try_element_at("pauses", F.lit(1))["silent_since"], F.when(quiet, F.col("last_paid")))
    silent_on = F.datediff(since, "first_paid") + after_days + 1
    left = state.select(F.coalesce(silent_on, F.datediff(F.lit(as_of), "first_paid")).alias("day"), since.isNotNull().alias("silent"))
    days = left.groupBy("day").agg(F.count_if("silent").alias("silent"), F.count_if(~F.col("silent")).alias("censored"))
    by_day = Window.orderBy("day")  # one row for each day
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("at_risk", F.sum(F.col("silent") + F.col("censored")).over(later))
    return days.select("day", "at_risk", "silent", "censored",
                       F.product(1 - F.col("silent") / F.col("at_risk")).over(by_day).alias("survival"))


def cohort_retention(log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Share of the customers who first paid in one week that pay in each later week, weeks without any of them included."""
    week = F.trunc("pay_ts", "week")
    weeks = log.filter(counted(rules)).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is a row for each two weeks at most.
    cohorts = counts.withColumn("last", F.max("week").over(Window.partitionBy())).groupBy("cohort_week", "last").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("active_in"))
    later = F.sequence(F.lit(0), F.floor(F.datediff("last", "cohort_week") / 7).cast("int"))
    rows = cohorts.select("cohort_week", "active_in", F.explode(later).alias("weeks_later"))
    rows = rows.select("cohort_week", "weeks_later", F.col("active_in")[F.col("cohort_week")].alias("customers"),
                       F.coalesce(F.try_element_at("active_in", F.date_add("cohort_week", F.col("weeks_later") * 7)),
                                  F.lit(0)).alias("active"))
    return rows.withColumn("retention_pct", 100 * F.col("active") / F.col("customers"))


def burst_parts(payments: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Distinct, counted ``payments`` in spans of ``gap_hours`` per customer: any two in one span belong to one burst."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    span = F.floor(micros_between(epoch, F.col("pay_ts")) / F.lit(gap_hours * MICROS_PER_HOUR))
    return payments.groupBy("user_id", span.alias("span")).agg(
        F.min("pay_ts").alias("started_at"), F.max("pay_ts").alias("ended_at"), F.count(F.lit(1)).alias("payments"),
        F.sum(to_cents("amount")).alias("cents"))


def join_bursts(parts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Whole bursts from their parts: runs of payments, each less than ``gap_hours`` after the one before.

    Several parts may cover the same time, as when payments arrive late.
    """
    in_order = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(micros_between(before, F.col("started_at")) >= gap_hours * MICROS_PER_HOUR, F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("burst", F.sum("opens").over(in_order))
    return (numbered.groupBy("user_id", "burst")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("payments").alias("payments"), cents_to_yuan(F.sum("cents")).alias("amount_sum")).drop("burst"))


def payment_bursts(log: DataFrame, gap_hours: int = 24, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Each customer's payments in bursts that lie at least ``gap_hours`` apart."""
    paid = distinct_payments(log.filter(counted(rules)).select("pay_id", "user_id", "pay_ts", "amount"))
    return join_bursts(burst_parts(paid, gap_hours), gap_hours)
