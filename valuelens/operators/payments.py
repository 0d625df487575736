"""Payment-log operators.

The log re-delivers payments (same ``pay_id``, identical row), so every
measure first reduces it to distinct payments. Filters are applied before
that reduction, so they push into the Parquet scan and shrink the shuffle.
Per-customer work is pre-aggregated per customer before any join: one
account may hold a large share of all payments, and a pre-aggregated
customer is one row however many payments it made.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.config import PaymentRules
from valuelens.functions.dates import day_of, micros_between
from valuelens.functions.money import cents_to_yuan, to_cents
from valuelens.functions.text import normalize_code
from valuelens.operators.ranking import with_rank

PAYMENT_COLUMNS = ["pay_id", "user_id", "pay_ts", "logged_ts", "amount", "channel", "status"]
MICROS_PER_HOUR = 3_600_000_000


def distinct_payments(log: DataFrame) -> DataFrame:
    """One row per ``pay_id``.

    The billing log re-delivers a payment as an identical row, so whole-row
    de-duplication of the selected columns (which must include ``pay_id``)
    gives one row per payment. It runs as a hash aggregate combined in every
    task before the shuffle, cheaper than keeping the first row per key.
    """
    return log.distinct()


def successful(log: DataFrame, rules: PaymentRules = PaymentRules()) -> Column:
    return F.col("status") == rules.success_status


def counted(rules: PaymentRules = PaymentRules()) -> Column:
    """Payments that count towards a customer's value: successful, with a customer and a positive amount."""
    return (F.col("status") == rules.success_status) & F.col("user_id").isNotNull() & (F.col("amount") > 0)


def lag_micros() -> Column:
    return micros_between("pay_ts", "logged_ts")


def is_late(rules: PaymentRules = PaymentRules()) -> Column:
    """Logged more than the allowed hours after it happened (exact, in microseconds)."""
    return lag_micros() > F.lit(rules.late_after_hours * MICROS_PER_HOUR)


def customer_totals(log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Snapshot-shaped rows per customer: last payment time, exact total, payment count."""
    return (distinct_payments(log.filter(counted(rules)).select("pay_id", "user_id", "pay_ts", "amount"))
            .groupBy("user_id")
            .agg(F.max("pay_ts").alias("last_pay_ts"),
                 cents_to_yuan(F.sum(to_cents("amount"))).alias("pay_num"),
                 F.count(F.lit(1)).alias("pay_times")))


def customer_snapshot(log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """``user_id``, ``last_pay_date``, ``pay_num``, ``pay_times`` per paying customer."""
    return customer_totals(log, rules).select("user_id", day_of("last_pay_ts").alias("last_pay_date"),
                                              "pay_num", "pay_times")


def duplicate_report(log: DataFrame) -> DataFrame:
    """Payment ids delivered more than once, with the number of copies."""
    return (log.groupBy("pay_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def daily_totals(log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Successful payments per (date, normalized channel): count, exact amount, distinct payers."""
    paid = distinct_payments(log.filter(successful(log, rules))
                             .select("pay_id", "user_id", "pay_ts", "amount", "channel"))
    return daily_totals_of(paid, rules)


def daily_totals_of(paid: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Daily channel totals of payments that are already distinct and successful."""
    keyed = paid.select(day_of("pay_ts").alias("pay_date"), normalize_code("channel", rules.unknown_channel).alias("channel"),
                        "user_id", to_cents("amount").alias("_cents"))
    return (keyed.groupBy("pay_date", "channel")
            .agg(F.count(F.lit(1)).alias("payments"),
                 cents_to_yuan(F.coalesce(F.sum("_cents"), F.lit(0))).alias("amount_sum"),
                 F.count_distinct("user_id").alias("payers")))


def late_payments(log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Distinct payments logged too late, with the lag in hours."""
    late = distinct_payments(log.filter(is_late(rules)))
    return late.select(*PAYMENT_COLUMNS, (lag_micros() / F.lit(float(MICROS_PER_HOUR))).alias("lag_hours"))


def top_payers(log: DataFrame, n: int = 20, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """The ``n`` customers with the largest successful totals (ties by smaller id).

    Totals are one row per customer; the top ``n`` is a bounded top-k per task
    merged on one task, never a global sort of all customers.
    """
    paid = log.filter(successful(log, rules) & F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    totals = (distinct_payments(paid.select("pay_id", "user_id", "amount"))
              .groupBy("user_id").agg(F.sum(to_cents("amount")).alias("_cents"),
                                      F.count(F.lit(1)).alias("payments")))
    top = totals.orderBy(F.col("_cents").desc(), F.col("user_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("_cents").desc(), F.col("user_id").asc()))
    return top.select(rank.alias("rank"), "user_id", cents_to_yuan("_cents").alias("total"), "payments")


def spend_concentration(totals: DataFrame) -> DataFrame:
    """What the top 1 to 100 percent of customers bring, from ``customer_totals``.

    ``customers`` is the percentage of all, rounded up; ``share_pct`` is their part of all
    spend and ``least_spend`` what it takes to belong to them.
    """
    ranked = with_rank(totals.select(to_cents("pay_num").alias("cents")), F.desc("cents"))
    everyone = ranked.agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("total")).filter("n > 0")
    n = everyone.select("n").scalar()
    # The first percentage that includes a customer.
    first_pct = (F.call_function("div", (F.col("rank") - 1) * 100, n) + 1).cast("int")
    steps = ranked.groupBy(first_pct.alias("top_pct")).agg(F.sum("cents").alias("cents"), F.min("cents").alias("least"))
    rows = everyone.withColumn("top_pct", F.explode(F.sequence(F.lit(1), F.lit(100)))).join(steps, "top_pct", "left")
    upto = Window.orderBy("top_pct")  # 100 rows
    spend = F.sum("cents").over(upto)
    return rows.select("top_pct", F.call_function("div", F.col("top_pct") * F.col("n") + 99, F.lit(100)).alias("customers"),
                       cents_to_yuan(spend).alias("spend"), (100 * spend / F.col("total")).alias("share_pct"),
                       cents_to_yuan(F.min("least").over(upto)).alias("least_spend"))


def orphan_payments(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Payments whose customer is null or absent from the snapshot, per orphan id.

    Payments are pre-aggregated per customer first, so the anti-join sees one
    row per customer and a very active account cannot skew it.
    """
    per_user = (distinct_payments(log.select("pay_id", "user_id", "pay_ts"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("payments"),
                                        F.min("pay_ts").alias("first_pay_ts"),
                                        F.max("pay_ts").alias("last_pay_ts")))
    known = snapshot.select(F.btrim(F.col("user_id"), F.lit(" ")).alias("user_id")).filter(
        F.col("user_id").isNotNull()).distinct()
    return per_user.join(known, "user_id", "left_anti")


def snapshot_reconciliation(clean: DataFrame, log_totals: DataFrame) -> DataFrame:
    """Cleaned snapshot totals next to payment-log totals, with exact differences."""
    s = clean.select("user_id", F.col("pay_num").alias("snapshot_pay_num"),
                     F.col("pay_times").alias("snapshot_pay_times"))
    t = log_totals.select("user_id", F.col("pay_num").alias("log_pay_num"), F.col("pay_times").alias("log_pay_times"))
    j = s.join(t, "user_id")
    return j.select("user_id", "snapshot_pay_num", "log_pay_num",
                    cents_to_yuan(to_cents("log_pay_num") - to_cents("snapshot_pay_num")).alias("amount_diff"),
                    "snapshot_pay_times", "log_pay_times",
                    (F.col("log_pay_times") - F.col("snapshot_pay_times")).alias("times_diff"))


def channel_mix(log: DataFrame, scored: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Successful payments and amounts per (value tier, channel), with distinct customers."""
    paid = log.filter(successful(log, rules) & F.col("amount").isNotNull() & F.col("user_id").isNotNull())
    per_user = (distinct_payments(paid.select("pay_id", "user_id", "amount", "channel"))
                .groupBy("user_id", normalize_code("channel", rules.unknown_channel).alias("channel"))
                .agg(F.count(F.lit(1)).alias("_n"), F.sum(to_cents("amount")).alias("_cents")))
    tiers = scored.select("user_id", "customer_value_level")
    return (per_user.join(tiers, "user_id")
            .groupBy("customer_value_level", "channel")
            .agg(F.sum("_n").alias("payments"), cents_to_yuan(F.sum("_cents")).alias("amount_sum"),
                 F.count(F.lit(1)).alias("customers")))


def main_channel(log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Per customer: successful ``payments`` and the ``main_channel`` of most of them.

    Channels are compared without surrounding spaces and in lower case; ties go to the first
    by code point. Payments without a channel count only towards ``payments``.
    """
    channel = F.nullif(F.lower(F.btrim("channel")), F.lit(""))
    paid = log.filter(successful(log, rules) & F.col("user_id").isNotNull()).select("pay_id", "user_id", "channel")
    per_channel = (distinct_payments(paid).groupBy("user_id", channel.alias("channel"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    most_used = F.min(F.when(F.col("channel").isNotNull(), F.struct((-F.col("_n")).alias("rank"), "channel")))
    return (per_channel.groupBy("user_id").agg(F.sum("_n").alias("payments"), most_used.alias("_top"))
            .select("user_id", "payments", F.col("_top.channel").alias("main_channel")))


def quality_audit(log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Row, re-delivery, missing-value, lateness and channel-code counts of the log."""
    # Copies are identical rows, so grouping whole rows gives one group per pay_id with its copy count.
    per_id = log.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return per_id.agg(
        F.sum("_copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_payments"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(is_late(rules)).alias("late_48h"),
        F.count_if(F.col("logged_ts") < F.col("pay_ts")).alias("clock_ahead"),
        F.count_if(~F.coalesce(F.col("channel").isin(*rules.channels), F.lit(False))).alias("odd_channel"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
               ("total_rows", "distinct_payments", "duplicate_rows", "null_user", "null_amount", "null_status",
                "late_48h", "clock_ahead", "odd_channel")])


def value_trend(log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """golden / declining / steady per customer from spend in two equal periods.

    Sums are exact cents and the decline test is an integer comparison
    (late * 10 <= early * 7), so no class flips on floating-point noise.
    """
    start, split, end = (F.lit(d).cast("timestamp_ntz") for d in (rules.early_start, rules.late_start, rules.late_end))
    paid = log.filter(successful(log, rules) & F.col("user_id").isNotNull() & F.col("amount").isNotNull()
                      & (F.col("pay_ts") >= start) & (F.col("pay_ts") < end))
    cents = to_cents("amount")
    per_user = (distinct_payments(paid.select("pay_id", "user_id", "pay_ts", "amount"))
                .groupBy("user_id")
                .agg(F.coalesce(F.sum(F.when(F.col("pay_ts") < split, cents)), F.lit(0)).alias("_early"),
                     F.coalesce(F.sum(F.when(F.col("pay_ts") >= split, cents)), F.lit(0)).alias("_late")))
    num, den = rules.declining_ratio
    golden_min = int(round(rules.golden_min_spend * 100))
    trend = (F.when((F.col("_late") >= golden_min) & (F.col("_late") >= F.col("_early")), F.lit("golden"))
             .when((F.col("_early") > 0) & (F.col("_late") * den <= F.col("_early") * num), F.lit("declining"))
             .otherwise(F.lit("steady")))
    return per_user.select("user_id", cents_to_yuan("_early").alias("early_spend"),
                           cents_to_yuan("_late").alias("late_spend"), trend.alias("trend"))


def approx_daily_payers(log: DataFrame, rsd: float = 0.01, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Estimated distinct payers per day (HyperLogLog++, relative standard deviation ``rsd``).

    Each task builds a fixed-size sketch per day, so the estimate costs the
    same whether one customer or millions paid that day.
    """
    paid = log.filter(successful(log, rules) & F.col("user_id").isNotNull()).select(
        day_of("pay_ts").alias("pay_date"), "user_id")
    return paid.groupBy("pay_date").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("payers_est"))


def heavy_payers(log: DataFrame, min_share: float = 0.01, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Customers with at least ``min_share`` of all successful distinct payments.

    Counts per customer are combined map-side, so a dominant account costs one
    row per task; the counts are exact, which is within any error bound a
    sketch would give. N comes from the same per-customer counts.
    """
    paid = log.filter(successful(log, rules) & F.col("user_id").isNotNull()).select("pay_id", "user_id")
    counts = distinct_payments(paid).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    share = Fraction(str(min_share))
    return (counts.withColumn("_total", total)
            .filter(F.col("_n") * share.denominator >= F.col("_total") * share.numerator)
            .select("user_id", F.col("_n").cast("double").alias("payments_est"),
                    (F.col("_n") / F.col("_total")).alias("share")))
