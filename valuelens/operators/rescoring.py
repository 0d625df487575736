"""Scored-customer table kept current as extracts are merged, rescoring only changed customers.

Like the current-customer table it is an append-only log: each batch appends
rescored rows for the customers whose current row changed, plus a removal
marker for those whose new row no longer passes cleaning. The current scores
are the newest entry per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import RfmRules
from valuelens.functions.ordering import desc, pick_one_per_key
from valuelens.operators.cleaning import SNAPSHOT_COLUMNS, clean_customers
from valuelens.operators.rfm import SCORED_COLUMNS, score_customers
from valuelens.sources.workspace import path_exists

SCORE_LOG_FIELDS = [("user_id", "STRING"), ("gender", "INT"), ("age", "INT"), ("R", "INT"), ("F", "DOUBLE"),
                    ("M", "DOUBLE"), ("R_score", "INT"), ("F_score", "INT"), ("M_score", "INT"),
                    ("rfm_total_score", "INT"), ("customer_value_level", "STRING"), ("is_repeat_customer", "INT"),
                    ("removed", "BOOLEAN"), ("batch_id", "BIGINT")]
SCORE_LOG_SCHEMA = ", ".join(f"{n} {t}" for n, t in SCORE_LOG_FIELDS)


def rescore(current_rows: DataFrame, keys: DataFrame, rules: RfmRules = RfmRules()) -> DataFrame:
    """Scores of the changed customers, with a removal marker for those that no longer qualify."""
    rows = current_rows.join(keys, "user_id", "left_semi").select(*SNAPSHOT_COLUMNS)
    scored = score_customers(clean_customers(rows, rules, keep_pay_date=True), rules)
    removed = keys.join(scored.select("user_id"), "user_id", "left_anti")
    removed = removed.select("user_id", *[F.lit(None).alias(c) for c in SCORED_COLUMNS[1:]])
    both = scored.withColumn("removed", F.lit(False)).unionByName(
        removed.withColumn("removed", F.lit(True)), allowMissingColumns=True)
    return both


class ScoreLog:
    """Append-only log of rescored customers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/scores"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .select(*[F.col(n).cast(t).alias(n) for n, t in SCORE_LOG_FIELDS])
         .write.mode("append").parquet(self.dir))

    def current(self) -> DataFrame:
        """Current scores: the newest entry per customer, removed customers left out."""
        if not path_exists(self.spark, self.dir):
            return self.spark.createDataFrame([], SCORE_LOG_SCHEMA).drop("removed", "batch_id")
        self.spark.catalog.refreshByPath(self.dir)
        log = self.spark.read.schema(SCORE_LOG_SCHEMA).parquet(self.dir)
        latest = pick_one_per_key(log, ["user_id"], [desc("batch_id")], [*SCORED_COLUMNS[1:], "removed"])
        return latest.filter(~F.col("removed")).select(*SCORED_COLUMNS)
