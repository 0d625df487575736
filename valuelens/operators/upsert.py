"""Current-customer table: merge snapshot extracts so each customer keeps their latest row.

The table is an append-only change log: each merge appends, per customer,
the best row of its batch (a map-side-combined aggregate), and the current
table is the best row per customer over the whole log. "Best" is a total
order on row content -- newest extract, then more payments, then a larger
amount, then the smaller text -- so the result does not depend on batch
order or split, re-running a batch changes nothing, and an older extract
arriving late never replaces a newer row. Nothing is rewritten or deleted;
``compact`` writes a consolidated copy when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.ordering import asc, desc, pick_one_per_key
from valuelens.functions.text import trim_to_null
from valuelens.sources.workspace import path_exists

SNAPSHOT_ALL_COLUMNS = ["user_id", "gender", "age", "last_pay_time", "pay_num", "pay_times", "extract_ts", "remark"]
CHANGE_SCHEMA = ("user_id STRING, gender INT, age INT, last_pay_time STRING, pay_num DOUBLE, pay_times INT, "
                 "extract_ts TIMESTAMP_NTZ, remark STRING, batch_id BIGINT")


def latest_order():
    """Newest extract first; ties: more payments, larger amount, smaller date text, smaller remark,
    then smaller gender and age -- nulls last at every step, so a known value beats a missing one."""
    return [desc("extract_ts", "ts"), desc("pay_times"), desc("pay_num"),
            asc("last_pay_time", "str"), asc("remark", "str"), asc("gender"), asc("age")]


def keyed(rows: DataFrame) -> DataFrame:
    """Extract rows keyed by the trimmed customer id; rows without an id are dropped."""
    return (rows.select(*SNAPSHOT_ALL_COLUMNS).withColumn("user_id", trim_to_null("user_id"))
            .filter(F.col("user_id").isNotNull()))


def latest_per_customer(rows: DataFrame) -> DataFrame:
    """The latest row of each customer among ``rows`` (already keyed)."""
    return pick_one_per_key(rows, ["user_id"], latest_order(), SNAPSHOT_ALL_COLUMNS)


class CustomerTable:
    """A current-customer table stored as an append-only change log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/changes"

    def changes(self, upto: int | None = None) -> DataFrame:
        """The log, optionally only batches up to ``upto``.

        Each read names the batches it covers. Two reads of one path are
        otherwise indistinguishable to the planner, which may then share one
        scan between a read before and a read after a merge.
        """
        if not path_exists(self.spark, self.log_dir):
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        # The log grows between reads in one session; drop any cached listing of it.
        self.spark.catalog.refreshByPath(self.log_dir)
        log = self.spark.read.schema(CHANGE_SCHEMA).parquet(self.log_dir)
        return log if upto is None else log.filter(F.col("batch_id") <= upto)

    def current(self, upto: int | None = None) -> DataFrame:
        """One row per customer: the latest row merged so far (or up to batch ``upto``)."""
        return latest_per_customer(self.changes(upto).drop("batch_id"))

    def current_for(self, keys: DataFrame, upto: int | None = None) -> DataFrame:
        """Current rows of the customers in ``keys`` only (the log is filtered before aggregating)."""
        return latest_per_customer(self.changes(upto).drop("batch_id").join(keys, "user_id", "left_semi"))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's latest row per customer to the log (partition ``batch_id``)."""
        winners = latest_per_customer(keyed(batch)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        winners.write.mode("append").partitionBy("batch_id").parquet(self.log_dir)

    def compact(self, target_root: str) -> "CustomerTable":
        """Write the current rows as the single batch of a new table under ``target_root``."""
        table = CustomerTable(self.spark, target_root)
        (self.current().withColumn("batch_id", F.lit(0).cast("long"))
         .write.mode("errorifexists").partitionBy("batch_id").parquet(table.log_dir))
        return table


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose current row differs between two versions of the current-customer table."""
    cols = SNAPSHOT_ALL_COLUMNS
    return after.select(*cols).subtract(before.select(*cols)).select("user_id").distinct()
