"""Every version of each customer's row, with the time for which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.config import PaymentRules
from valuelens.functions.money import cents_to_yuan, to_cents
from valuelens.functions.ordering import pick_one_per_key
from valuelens.operators.payments import counted, distinct_payments
from valuelens.operators.upsert import CHANGE_SCHEMA, SNAPSHOT_ALL_COLUMNS, keyed, latest_order
from valuelens.sources.workspace import path_exists

VALUES = [c for c in SNAPSHOT_ALL_COLUMNS if c not in ("user_id", "extract_ts")]


def one_per_extract(rows: DataFrame) -> DataFrame:
    """The row that counts for each customer and extract time; ties go as in the current-customer table."""
    return pick_one_per_key(rows, ["user_id", "extract_ts"], latest_order()[1:], SNAPSHOT_ALL_COLUMNS)


def versions(rows: DataFrame) -> DataFrame:
    """Customers' versions from their rows in all extracts: ``user_id, valid_from, valid_to`` and the other columns.

    A version starts where a value changes and holds until the next (``valid_to`` is null for the
    current one). Rows without an extract time say nothing about when they held and are left out.
    """
    in_time = Window.partitionBy("user_id").orderBy("extract_ts")  # as many rows as extracts
    row = F.struct(*VALUES)
    known = one_per_extract(rows.filter(F.col("extract_ts").isNotNull())).withColumn("before", F.lag(row).over(in_time))
    changed = known.filter(F.col("before").isNull() | ~row.eqNullSafe(F.col("before")))
    return changed.select("user_id", F.col("extract_ts").alias("valid_from"), F.lead("extract_ts").over(in_time).alias("valid_to"), *VALUES)


class CustomerHistory:
    """A table of customers' versions under ``root``, extended as extracts arrive, in any order.

    Each batch appends its rows, one per customer and extract; versions are worked out when they are read. So a
    late extract takes its place between earlier ones, and a batch that is added twice changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/extract_rows"

    def extend(self, extracts: DataFrame, batch_id: int) -> None:
        rows = one_per_extract(keyed(extracts)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("append").parquet(self.dir)

    def _rows(self) -> DataFrame:
        if not path_exists(self.spark, self.dir):
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        self.spark.catalog.refreshByPath(self.dir)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(self.dir)

    def versions(self) -> DataFrame:
        return versions(self._rows())

    def as_known_at(self, time: dt.datetime) -> DataFrame:
        """The version of every customer that held at ``time``."""
        at = F.lit(time).cast("timestamp_ntz")
        held = versions(self._rows().filter(F.col("extract_ts") <= at))
        return held.filter(F.col("valid_to").isNull()).drop("valid_to")


def with_payments(history: DataFrame, log: DataFrame, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """``history`` with the number and exact sum of the payments logged while each version held.

    Payments meet one row per customer, with the start times of the customer's versions: they
    are never multiplied by versions. The join splits customers with very many payments over tasks.
    """
    starts = history.groupBy("user_id").agg(F.collect_list("valid_from").alias("starts"))
    paid = distinct_payments(log.filter(counted(rules)).select("pay_id", "user_id", "logged_ts", "amount"))
    held = F.array_max(F.filter("starts", lambda s: s <= F.col("logged_ts")))  # null before the first version
    totals = (paid.join(starts, "user_id").groupBy("user_id", held.alias("valid_from"))
              .agg(F.count(F.lit(1)).alias("payments"), F.sum(to_cents("amount")).alias("cents")))
    return history.join(totals, ["user_id", "valid_from"], "left").select(
        *history.columns, F.coalesce("payments", F.lit(0)).alias("payments"),
        cents_to_yuan(F.coalesce("cents", F.lit(0))).alias("amount_sum"))
