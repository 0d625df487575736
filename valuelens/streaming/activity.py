"""Silences and bursts of payments, kept current while the payment log streams in.

Nothing is dropped for lateness: a payment that arrives late corrects what was
reported before. Both results equal those of a batch run over the same log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valuelens.config import PaymentRules
from valuelens.operators import activity
from valuelens.operators.payments import counted
from valuelens.sources.workspace import path_exists
from valuelens.streaming.payments import PaymentLedger, payment_stream, run_stream

STATE_SCHEMA = ("user_id STRING, first_paid DATE, last_paid DATE, "
                "pauses ARRAY<STRUCT<silent_since: DATE, returned_on: DATE>>, batch_id BIGINT")
PARTS_SCHEMA = ("user_id STRING, span BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, payments BIGINT, cents BIGINT, "
                "batch_id BIGINT")


def start_silence_alerts(spark: SparkSession, source_dir: str, alerts_dir: str, checkpoint_dir: str, until: dt.date,
                         after_days: int = 30, max_files_per_trigger: int | None = None, once: bool = True,
                         rules: PaymentRules = PaymentRules()) -> StreamingQuery:
    """Keep the pauses of every customer at ``alerts_dir``; read them with :func:`silence_alerts`.

    The stream's state is each customer's set of payment dates. Whenever it grows, the
    customer's row is written anew, so a late payment ends, splits or removes
    a silence that was reported earlier.
    """
    def append(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(alerts_dir)

    state = activity.silence_state(payment_stream(spark, source_dir, max_files_per_trigger), until, after_days, rules)
    return run_stream(state.writeStream.outputMode("update").foreachBatch(append), checkpoint_dir, once)


def silence_alerts(spark: SparkSession, alerts_dir: str, as_of: dt.date, after_days: int = 30) -> DataFrame:
    """All silences known so far, seen from ``as_of``: customers fall silent by paying nothing, without a new batch."""
    if not path_exists(spark, alerts_dir):
        return activity.silences(spark.createDataFrame([], STATE_SCHEMA), as_of, after_days)
    spark.catalog.refreshByPath(alerts_dir)
    rows = spark.read.schema(STATE_SCHEMA).parquet(alerts_dir)
    # A batch replayed after a failure writes equal rows again.
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct("last_paid", "pauses"), "batch_id").alias("state"))
    return activity.silences(latest.select("user_id", "state.*"), as_of, after_days)


def start_bursts(spark: SparkSession, source_dir: str, bursts_dir: str, checkpoint_dir: str, gap_hours: int = 24,
                 max_files_per_trigger: int | None = None, once: bool = True,
                 rules: PaymentRules = PaymentRules()) -> StreamingQuery:
    """Keep parts of bursts at ``bursts_dir``; read whole bursts with :func:`bursts`.

    A ledger there makes each payment count once, however often it is delivered.
    """
    ledger = PaymentLedger(spark, f"{bursts_dir}/accepted")

    def update(batch: DataFrame, batch_id: int) -> None:
        def append_parts(new: DataFrame) -> None:
            (activity.burst_parts(new, gap_hours).withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("append").parquet(f"{bursts_dir}/parts"))

        ledger.accept(batch.filter(counted(rules)), batch_id, use=append_parts)

    writer = payment_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(update)
    return run_stream(writer, checkpoint_dir, once)


def bursts(spark: SparkSession, bursts_dir: str, gap_hours: int = 24) -> DataFrame:
    """All bursts of the payments read so far."""
    parts_dir = f"{bursts_dir}/parts"
    if not path_exists(spark, parts_dir):
        return activity.join_bursts(spark.createDataFrame([], PARTS_SCHEMA), gap_hours)
    spark.catalog.refreshByPath(parts_dir)
    # A batch replayed after a failure writes equal parts again.
    return activity.join_bursts(spark.read.schema(PARTS_SCHEMA).parquet(parts_dir).distinct(), gap_hours)
