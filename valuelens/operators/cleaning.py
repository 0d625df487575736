"""Snapshot audit, row filters, one-row-per-customer selection and rejects.

Cleaning order matters: required fields, demographics and positive spend are
checked row by row, then one row per customer is kept, and only then are the
outlier caps applied -- so a customer whose chosen row is over a cap drops out
even if another of their rows was acceptable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.config import RfmRules
from valuelens.functions.dates import parse_pay_date
from valuelens.functions.expand import repeat_rows
from valuelens.functions.money import pct_half_up
from valuelens.functions.ordering import asc, desc, pick_one_per_key
from valuelens.functions.text import trim_to_null

# The six snapshot columns the analysis uses, in their order.
SNAPSHOT_COLUMNS = ["user_id", "gender", "age", "last_pay_time", "pay_num", "pay_times"]


def trim_text_fields(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim ``user_id`` and ``last_pay_time`` as a whitespace-trimming CSV reader would.

    ``columns`` selects and orders the output (default: all input columns).
    """
    trimmed = {"user_id", "last_pay_time"}
    return df.select(*[trim_to_null(c).alias(c) if c in trimmed else F.col(c) for c in (columns or df.columns)])


# Row predicates. A filter drops rows whose predicate is null, so a null field
# fails each check; the plain comparisons also push down into the Parquet scan.

def has_required() -> Column:
    return F.col("user_id").isNotNull() & F.col("last_pay_time").isNotNull()


def has_valid_demographics(rules: RfmRules) -> Column:
    return F.col("gender").isin(*rules.genders) & F.col("age").between(rules.min_age, rules.max_age)


def has_positive_spend() -> Column:
    return (F.col("pay_num") > 0) & (F.col("pay_times") > 0)


def within_caps(rules: RfmRules) -> Column:
    return (F.col("pay_num") < rules.max_amount) & (F.col("pay_times") < rules.max_times)


def quality_audit(raw: DataFrame) -> DataFrame:
    """One row of overlapping defect counters over every raw row (copies included)."""
    t = trim_text_fields(raw)
    return t.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("user_id").isNull()).alias("bad_id"),
        F.count_if(F.col("last_pay_time").isNull()).alias("null_date"),
        F.count_if(F.coalesce(F.col("pay_num") <= 0, F.lit(True))).alias("bad_amount"),
        F.count_if(F.coalesce(F.col("pay_times") <= 0, F.lit(True))).alias("bad_count"),
    )


def filter_required_fields(raw: DataFrame) -> DataFrame:
    """Rows with a customer id and a last-payment text (after trimming)."""
    return trim_text_fields(raw, SNAPSHOT_COLUMNS).filter(has_required())


def filter_demographics(raw: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """Rows with a known gender and an age in range; values as stored."""
    return raw.filter(has_valid_demographics(rules)).select(*SNAPSHOT_COLUMNS)


def filter_positive_spend(raw: DataFrame) -> DataFrame:
    """Rows whose amount and payment count are both positive; values as stored."""
    return raw.filter(has_positive_spend()).select(*SNAPSHOT_COLUMNS)


def filter_spend_outliers(raw: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """Rows strictly under both outlier caps; values as stored."""
    return raw.filter(within_caps(rules)).select(*SNAPSHOT_COLUMNS)


def survivor_order():
    """Which row of a customer is kept: latest parsed date (unparseable last),
    greatest amount, greatest count, smallest age, smallest gender, smallest text."""
    return [desc("_pay_date", "date"), desc("pay_num"), desc("pay_times"),
            asc("age"), asc("gender"), asc("last_pay_time", "str")]


def dedup_customers(raw: DataFrame, rules: RfmRules = RfmRules(), keep_pay_date: bool = False) -> DataFrame:
    """One row per customer among rows passing the row filters, before outlier caps.

    With ``keep_pay_date`` the parsed last-payment date comes along as
    ``pay_date``: it is parsed once per row before the aggregate, and later
    steps reuse it instead of re-parsing the text.
    """
    t = trim_text_fields(raw, SNAPSHOT_COLUMNS)
    rows = t.select(*SNAPSHOT_COLUMNS, parse_pay_date("last_pay_time").alias("_pay_date")).filter(
        has_required() & has_valid_demographics(rules) & has_positive_spend())
    out = pick_one_per_key(rows, ["user_id"], survivor_order(), SNAPSHOT_COLUMNS + ["_pay_date"])
    if keep_pay_date:
        return out.withColumnRenamed("_pay_date", "pay_date")
    return out.select(*SNAPSHOT_COLUMNS)


def clean_customers(raw: DataFrame, rules: RfmRules = RfmRules(), keep_pay_date: bool = False) -> DataFrame:
    """The cleaned snapshot: row filters, one row per customer, then outlier caps.

    ``keep_pay_date`` adds the parsed last-payment date as ``pay_date``.
    """
    cols = SNAPSHOT_COLUMNS + (["pay_date"] if keep_pay_date else [])
    return dedup_customers(raw, rules, keep_pay_date=True).filter(within_caps(rules)).select(*cols)


def cleaning_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows removed and kept by cleaning, and the share kept (percent, 2 decimals)."""
    kept = clean.agg(F.count(F.lit(1))).scalar()
    return (raw.agg(F.count(F.lit(1)).alias("raw_rows"))
            .withColumn("kept_rows", kept)
            .select("raw_rows",
                    (F.col("raw_rows") - F.col("kept_rows")).alias("removed_rows"),
                    "kept_rows",
                    pct_half_up(F.col("kept_rows"), F.col("raw_rows")).alias("kept_pct")))


def duplicate_customer_ids(raw: DataFrame) -> DataFrame:
    """Customer ids held by two or more raw rows, with how many rows and distinct rows.

    Rows are first collapsed to distinct full rows (a map-side-combined
    aggregate), so a customer with millions of copies costs one row per task.
    """
    keyed = raw.withColumn("_key", trim_to_null("user_id")).filter(F.col("_key").isNotNull())
    per_row = keyed.groupBy("_key", *raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(F.col("_key").alias("user_id"))
            .agg(F.sum("_n").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("extract_ts").alias("latest_extract_ts"))
            .filter(F.col("rows") > 1))


# Reasons a raw row does not reach the cleaned snapshot, in the order checked.
REJECT_REASONS = ("missing_id", "missing_date", "bad_gender", "bad_age",
                  "bad_amount", "bad_count", "duplicate", "over_cap")


def rejects_with_reason(raw: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """Every raw row that cleaning does not keep, with the first rule it fails.

    Rows passing the row filters are counted per identical row. The customer's
    chosen row takes one copy off (and is ``over_cap`` if a cap drops it); what is
    left are ``duplicate`` rows. Counts are summed, not joined, and re-expanded in
    pieces spread over tasks, so no customer's rows are gathered into one task.
    """
    t = trim_text_fields(raw, SNAPSHOT_COLUMNS)
    reason = (F.when(F.col("user_id").isNull(), "missing_id")
              .when(F.col("last_pay_time").isNull(), "missing_date")
              .when(~F.col("gender").isin(*rules.genders).eqNullSafe(True), "bad_gender")
              .when(~F.col("age").between(rules.min_age, rules.max_age).eqNullSafe(True), "bad_age")
              .when(~(F.col("pay_num") > 0).eqNullSafe(True), "bad_amount")
              .when(~(F.col("pay_times") > 0).eqNullSafe(True), "bad_count"))
    t = t.withColumn("reason", reason)
    failed = t.filter(F.col("reason").isNotNull())

    passing = t.filter(F.col("reason").isNull()).drop("reason")
    groups = passing.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    chosen = pick_one_per_key(groups.withColumn("_pay_date", parse_pay_date("last_pay_time")),
                              ["user_id"], survivor_order(), SNAPSHOT_COLUMNS)
    counts = groups.unionByName(chosen.select(*SNAPSHOT_COLUMNS, F.lit(-1).cast("long").alias("_copies")))
    counted = (counts.groupBy(*SNAPSHOT_COLUMNS).agg(F.sum("_copies").alias("_n")).filter("_n > 0")
               .select(*SNAPSHOT_COLUMNS, F.lit("duplicate").alias("reason"), "_n"))
    over_cap = (chosen.filter(~F.coalesce(within_caps(rules), F.lit(False)))
                .select(*SNAPSHOT_COLUMNS, F.lit("over_cap").alias("reason")))
    expanded = repeat_rows(counted, "_n").unionByName(over_cap)
    return failed.unionByName(expanded)
