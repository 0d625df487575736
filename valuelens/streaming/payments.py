"""Streaming jobs over the payment log.

* ``start_ingest``: a deduplicated payments table (one row per ``pay_id``),
  kept as a ledger partitioned by log date; see ``PaymentLedger``.
* ``start_customer_state``: running per-customer totals; each micro-batch
  appends the change of every customer it touched, and the state is their sum.
* ``start_daily_totals``: daily channel totals by event time. Payments logged
  more than the allowed hours after they happened go to a quarantine sink; a
  watermark on event time releases a day's state once no on-time payment can
  reach it any more.

Event time for watermarks is the payment time read as UTC wall-clock time,
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valuelens.config import PaymentRules
from valuelens.functions.dates import day_of, micros_between
from valuelens.functions.money import cents_to_yuan, to_cents
from valuelens.functions.ordering import desc, pick_one_per_key
from valuelens.functions.text import normalize_code
from valuelens.operators.payments import PAYMENT_COLUMNS, distinct_payments, is_late
from valuelens.sources.workspace import path_exists

PAYMENT_SCHEMA = ("pay_id BIGINT, user_id STRING, pay_ts TIMESTAMP_NTZ, logged_ts TIMESTAMP_NTZ, amount DOUBLE, "
                  "channel STRING, status STRING")


def event_time(ts: str) -> Column:
    """A TIMESTAMP_NTZ column as a TIMESTAMP with the same wall-clock reading in UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, F.col(ts)))


def payment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The payment files arriving under ``source_dir`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(PAYMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_stream(writer, checkpoint_dir: str, once: bool) -> StreamingQuery:
    """Start the stream; with ``once`` it stops when it has read all that is there."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


LEDGER_SCHEMA = PAYMENT_SCHEMA + ", batch_id BIGINT, logged_date DATE"


class PaymentLedger:
    """Payments accepted so far, stored under ``root`` partitioned by the date they were logged.

    Each micro-batch is first deduplicated on its own (a map-side-combined
    aggregate, so a payment delivered a million times costs one row per
    task), then anti-joined against the ledger rows of earlier batches on the
    log dates the batch touches: copies of a payment share its log time, and a
    log read in order touches one or two dates at a time. Nothing is held in streaming state, and a
    batch replayed after a failure sees exactly the history it saw the first
    time, so it accepts the same payments again; re-written copies are
    dropped on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dir = root.rstrip("/")

    def history(self, before_batch: int) -> DataFrame | None:
        if not path_exists(self.spark, self.dir):
            return None
        self.spark.catalog.refreshByPath(self.dir)
        return (self.spark.read.schema(LEDGER_SCHEMA).parquet(self.dir)
                .filter(F.col("batch_id") < before_batch))

    def accept(self, batch: DataFrame, batch_id: int, use=None) -> None:
        """Record the batch's new payments, after ``use(new)`` if given (e.g. to update totals).

        The deduplicated batch and the new payments are cached for the
        micro-batch, so its files are read once.
        """
        fresh = distinct_payments(batch.select(*PAYMENT_COLUMNS)).withColumn("logged_date", day_of("logged_ts")).persist()
        new = None
        try:
            new = self._unseen(fresh, batch_id).persist()
            if use is not None:
                use(new)
            self.record(new, batch_id)
        finally:
            if new is not None:
                new.unpersist()
            fresh.unpersist()

    def _unseen(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        seen = self.history(batch_id)
        if seen is None:
            return fresh
        # The days one micro-batch covers: a short list, used to prune the ledger's partitions.
        days = [r[0] for r in fresh.select("logged_date").distinct().collect()]
        on_days = F.col("logged_date").isin([d for d in days if d is not None])
        if None in days:
            on_days = on_days | F.col("logged_date").isNull()
        return fresh.join(seen.filter(on_days).select("pay_id"), "pay_id", "left_anti")

    def record(self, payments: DataFrame, batch_id: int) -> None:
        """Append accepted payments; small shares of a date are written together, and a large date by several tasks."""
        (payments.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .select(*[F.col(c) for c in [*PAYMENT_COLUMNS, "batch_id", "logged_date"]]).hint("rebalance", "logged_date")
         .write.mode("append").partitionBy("logged_date").parquet(self.dir))

    def payments(self) -> DataFrame:
        """Every accepted payment once."""
        seen = self.history(2 ** 62)
        if seen is None:
            return self.spark.createDataFrame([], PAYMENT_SCHEMA)
        return distinct_payments(seen.select(*PAYMENT_COLUMNS))


def start_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Write each payment once into the payments table at ``sink_dir``; re-deliveries are dropped.

    Nothing is dropped for lateness, status, amount or a missing customer.
    """
    ledger = PaymentLedger(spark, sink_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ledger.accept(batch, batch_id)

    writer = payment_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(ingest)
    return run_stream(writer, checkpoint_dir, once)


def ingested_payments(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The payments table written by ``start_ingest``."""
    return PaymentLedger(spark, sink_dir).payments()


STATE_SCHEMA = "user_id STRING, last_pay_ts TIMESTAMP_NTZ, cents BIGINT, pay_times BIGINT, batch_id BIGINT"


def start_customer_state(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, once: bool = True,
                         rules: PaymentRules = PaymentRules()) -> StreamingQuery:
    """Keep last payment time, exact total and count per customer across micro-batches and restarts.

    Payments are successful, with a customer and a positive amount; a
    re-delivered payment counts once however far apart the copies arrive
    (a ledger of accepted payments lives under ``state_dir``). Each batch
    appends one row per customer it changed; the state is their sum.
    """
    ledger = PaymentLedger(spark, f"{state_dir}/accepted")

    def update(batch: DataFrame, batch_id: int) -> None:
        def append_changes(new: DataFrame) -> None:
            (new.groupBy("user_id")
             .agg(F.max("pay_ts").alias("last_pay_ts"), F.sum(to_cents("amount")).alias("cents"),
                  F.count(F.lit(1)).alias("pay_times"))
             .withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("append").parquet(f"{state_dir}/changes"))

        paid = batch.filter((F.col("status") == rules.success_status) & F.col("user_id").isNotNull()
                            & (F.col("amount") > 0))
        ledger.accept(paid, batch_id, use=append_changes)

    writer = payment_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(update)
    return run_stream(writer, checkpoint_dir, once)


def customer_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-customer state: last payment time, exact total and count."""
    changes_dir = f"{state_dir}/changes"
    if not path_exists(spark, changes_dir):
        return spark.createDataFrame([], "user_id STRING, last_pay_ts TIMESTAMP_NTZ, pay_num DOUBLE, pay_times BIGINT")
    spark.catalog.refreshByPath(changes_dir)
    # A batch replayed after a failure appends the same rows again; count each (customer, batch) once.
    changes = spark.read.schema(STATE_SCHEMA).parquet(changes_dir).distinct()
    return (changes.groupBy("user_id")
            .agg(F.max("last_pay_ts").alias("last_pay_ts"), cents_to_yuan(F.sum("cents")).alias("pay_num"),
                 F.sum("pay_times").alias("pay_times")))


PARTIAL_SCHEMA = ("event_date DATE, pay_date DATE, channel STRING, user_id STRING, payments BIGINT, cents BIGINT, batch_id BIGINT")


def start_daily_totals(spark: SparkSession, source_dir: str, totals_dir: str, quarantine_dir: str,
                       checkpoint_root: str, max_files_per_trigger: int | None = None, once: bool = True,
                       slack_hours: int = 24, rules: PaymentRules = PaymentRules()) -> list[StreamingQuery]:
    """Daily channel totals of on-time successful payments, and a quarantine of late ones.

    Lateness is decided per payment (logged more than ``late_after_hours``
    after it happened), never by arrival order. The watermark follows the
    earlier of payment and log time, so a device whose clock runs ahead cannot
    push it forward. It trails by the allowed lateness plus ``slack_hours``, so no
    on-time payment is behind it when the log arrives in logged order; state
    per (day, channel, customer) is released once the day is behind it.
    Exact distinct payers come from that per-customer state.
    """
    stream = payment_stream(spark, source_dir, max_files_per_trigger)
    quarantine = PaymentLedger(spark, quarantine_dir)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        quarantine.accept(batch.filter(is_late(rules)), batch_id)

    q_late = run_stream(stream.writeStream.foreachBatch(set_aside), f"{checkpoint_root}/quarantine", once)

    on_time = (stream.filter(~is_late(rules) & (F.col("status") == rules.success_status))
               .withColumn("_event", F.least(event_time("pay_ts"), event_time("logged_ts")))
               .withWatermark("_event", f"{rules.late_after_hours + slack_hours} hours")
               .dropDuplicates(["pay_id", "_event"]))
    event_date = day_of(F.least("pay_ts", "logged_ts"))
    partials = (on_time.groupBy(F.window("_event", "1 day"), event_date.alias("event_date"), day_of("pay_ts").alias("pay_date"),
                                normalize_code("channel", rules.unknown_channel).alias("channel"), "user_id")
                .agg(F.count(F.lit(1)).alias("payments"), F.sum(to_cents("amount")).alias("cents")))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.drop("window").withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(totals_dir))

    q_totals = run_stream(partials.writeStream.outputMode("update").foreachBatch(append_changes),
                    f"{checkpoint_root}/totals", once)
    return [q_late, q_totals]


def daily_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Daily channel totals from the newest state of each (event day, pay day, channel, customer)."""
    cols = "pay_date DATE, channel STRING, payments BIGINT, amount_sum DOUBLE, payers BIGINT"
    if not path_exists(spark, totals_dir):
        return spark.createDataFrame([], cols)
    spark.catalog.refreshByPath(totals_dir)
    changes = spark.read.schema(PARTIAL_SCHEMA).parquet(totals_dir)
    # A null customer is a group of its own; keep it apart from real ids while picking.
    keyed = changes.withColumn("_uid_null", F.col("user_id").isNull())
    latest = pick_one_per_key(keyed.withColumn("_uid", F.coalesce("user_id", F.lit(""))),
                              ["event_date", "pay_date", "channel", "_uid_null", "_uid"], [desc("batch_id")],
                              ["user_id", "payments", "cents"])
    # A payment logged before its pay time may fall on an earlier event day than others of that pay day.
    customers = latest.groupBy("pay_date", "channel", "user_id").agg(F.sum("payments").alias("payments"),
                                                                     F.sum("cents").alias("cents"))
    return (customers.groupBy("pay_date", "channel")
            .agg(F.sum("payments").alias("payments"), cents_to_yuan(F.coalesce(F.sum("cents"), F.lit(0))).alias("amount_sum"),
                 F.count("user_id").alias("payers")))


def quarantined_payments(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Late payments set aside by ``start_daily_totals``, with their lag in hours."""
    df = PaymentLedger(spark, quarantine_dir).payments()
    return df.select(*PAYMENT_COLUMNS, (micros_between("pay_ts", "logged_ts") / F.lit(3.6e9)).alias("lag_hours"))
