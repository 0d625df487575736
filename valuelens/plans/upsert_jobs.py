"""Jobs that maintain the current-customer table and its scores across extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import RfmRules
from valuelens.operators.history import CustomerHistory, with_payments
from valuelens.operators.rescoring import ScoreLog, rescore
from valuelens.operators.upsert import CustomerTable, changed_keys, keyed
from valuelens.sources.tables import payment_log, snapshot
from valuelens.sources.workspace import new_dir

RULES = RfmRules()


def snapshot_upsert_latest(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the snapshot's extracts into a current-customer table; return the current rows."""
    table = CustomerTable(spark, table_root or new_dir(spark, "current_customers"))
    table.merge(snapshot(spark, data_dir), 0)
    return table.current()


def extract_days(raw: DataFrame) -> list:
    """The days on which extracts ran, in order (one entry per day, a short list)."""
    return [r[0] for r in raw.select(F.to_date("extract_ts").alias("d")).distinct().orderBy("d").collect()]


def apply_extract(table: CustomerTable, scores: ScoreLog, batch: DataFrame, batch_id: int,
                  rules: RfmRules = RULES) -> None:
    """Merge one extract and rescore only the customers whose current row changed.

    Batch ids must increase from one call to the next.
    """
    candidates = keyed(batch).select("user_id").distinct()
    before = table.current_for(candidates, upto=batch_id - 1)
    table.merge(batch, batch_id)
    after = table.current_for(candidates, upto=batch_id)
    scores.append(rescore(after, changed_keys(before, after), rules), batch_id)


def incremental_rescore_after_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the snapshot extract by extract, rescoring changed customers each time; return the scores."""
    root = root or new_dir(spark, "incremental_scores")
    table, scores = CustomerTable(spark, f"{root}/current"), ScoreLog(spark, root)
    raw = snapshot(spark, data_dir)
    for batch_id, day in enumerate(extract_days(raw)):
        apply_extract(table, scores, raw.filter(F.to_date("extract_ts") == F.lit(day)), batch_id)
    return scores.current()


def customer_history_from_extracts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each customer's row with the time for which it held and the payments logged under it."""
    table = CustomerHistory(spark, root or new_dir(spark, "customer_history"))
    table.extend(snapshot(spark, data_dir), 0)
    return with_payments(table.versions(), payment_log(spark, data_dir))
