"""Streaming jobs read arriving files and survive a stop and restart without loss or double counting."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from valuelens.operators import payments
from valuelens.streaming import payments as pstream
from valuelens.streaming import snapshots as sstream

LOG_SCHEMA = pstream.PAYMENT_SCHEMA


def _payments(n_days=10):
    rows, pid = [], 0
    base = dt.datetime(2016, 6, 1, 8)
    for day in range(n_days):
        for k in range(6):
            pid += 1
            ts = base + dt.timedelta(days=day, hours=k)
            lag = dt.timedelta(hours=60) if k == 5 else dt.timedelta(minutes=k * 10 - 5)
            user = None if k == 4 else f"u{k % 3}"
            status = "failed" if k == 3 else "success"
            rows.append((pid, user, ts, ts + lag, float(day * 10 + k), [" APP", "bank", None][k % 3], status))
    # re-deliveries: one right away, one many files later
    return rows + [rows[0], rows[7]]


def _arrive(spark, rows, source, order_key, first):
    """Write rows as one file, stamped so that files stream in arrival order."""
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("append").parquet(staging)
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(sorted(x for x in os.listdir(staging) if x.endswith(".parquet"))):
        target = os.path.join(source, f"{order_key:04d}-{f}")
        os.rename(os.path.join(staging, f), target)
        os.utime(target, (first + order_key, first + order_key))


def _feed(spark, rows, source, batches, start):
    rows = sorted(rows, key=lambda r: r[3])
    size = -(-len(rows) // batches)
    for b in range(batches):
        part = rows[b * size:(b + 1) * size]
        if part:
            _arrive(spark, part, source, start + b, 1_500_000_000)


def test_ingest_is_exactly_once_across_a_restart(spark, work):
    rows = _payments()
    half = len(rows) // 2
    ordered = sorted(rows, key=lambda r: r[3])
    source = os.path.join(work, "source")
    _feed(spark, ordered[:half], source, 3, 0)
    pstream.start_ingest(spark, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1).awaitTermination()
    _feed(spark, ordered[half:], source, 3, 10)
    pstream.start_ingest(spark, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in pstream.ingested_payments(spark, f"{work}/sink").collect())
    assert got == sorted(set(rows))


def test_customer_state_and_daily_totals_match_batch_results(spark, work):
    rows = _payments()
    ordered = sorted(rows, key=lambda r: r[3])
    source = os.path.join(work, "source")
    half = len(ordered) // 2
    for part, start in ((ordered[:half], 0), (ordered[half:], 10)):
        _feed(spark, part, source, 3, start)
        pstream.start_customer_state(spark, source, f"{work}/state", f"{work}/ck_state",
                                     max_files_per_trigger=1).awaitTermination()
        for q in pstream.start_daily_totals(spark, source, f"{work}/totals", f"{work}/late", f"{work}/ck_daily",
                                            max_files_per_trigger=1):
            q.awaitTermination()
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    state = sorted(tuple(r) for r in pstream.customer_state(spark, f"{work}/state").collect())
    expected = payments.customer_totals(log).select("user_id", "last_pay_ts", "pay_num", "pay_times")
    assert state == sorted(tuple(r) for r in expected.collect())
    totals = sorted(tuple(r) for r in pstream.daily_totals(spark, f"{work}/totals").collect())
    on_time = payments.daily_totals(log.filter(~payments.is_late()))
    assert totals == sorted(tuple(r) for r in on_time.collect())
    late = sorted(r["pay_id"] for r in pstream.quarantined_payments(spark, f"{work}/late").collect())
    assert late == sorted(r["pay_id"] for r in payments.late_payments(log).collect())


def test_snapshot_stream_merge_ignores_late_older_extracts(spark, work):
    schema = sstream.SNAPSHOT_SCHEMA
    new, old = dt.datetime(2016, 7, 22), dt.datetime(2016, 7, 20)
    batches = [[("a", 1, 30, "2016/7/9", 5.0, 2, new, None)], [("a", 1, 30, "2016/7/1", 50.0, 9, old, None),
                                                              ("b", 2, 20, "2016/7/2", 1.0, 1, old, None)]]
    source = os.path.join(work, "extracts")
    os.makedirs(source)
    for i, rows in enumerate(batches):
        staging = tempfile.mkdtemp(prefix="staging-")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(staging)
        for f in (x for x in os.listdir(staging) if x.endswith(".parquet")):
            target = os.path.join(source, f"{i}-{f}")
            os.rename(os.path.join(staging, f), target)
            os.utime(target, (1_500_000_000 + i, 1_500_000_000 + i))
        sstream.start_snapshot_upsert(spark, source, f"{work}/table", f"{work}/ck").awaitTermination()
    got = {r["user_id"]: r["last_pay_time"] for r in sstream.current_customers(spark, f"{work}/table").collect()}
    assert got == {"a": "2016/7/9", "b": "2016/7/2"}


def test_a_device_clock_that_runs_ahead_loses_no_later_payment(spark, work):
    """Made-up payments: one is stamped five days ahead of its log time, and ordinary ones follow."""
    day = lambda d, h=9: dt.datetime(2016, 6, d, h)
    rows = [(1, "u1", day(1), day(1, 10), 5.0, "app", "success"), (2, "u1", day(6), day(1, 11), 7.0, "app", "success"),
            (3, "u2", day(1, 12), day(2), 1.0, "app", "success"), (4, "u1", day(2), day(2, 10), 2.0, "web", "success"),
            (5, "u1", day(6, 8), day(6), 3.0, "app", "success"), (6, "u3", day(6), day(7), 4.0, "app", "success")]
    source = os.path.join(work, "source")
    for i, row in enumerate(rows):
        _arrive(spark, [row], source, i, 1_500_000_000)
    for q in pstream.start_daily_totals(spark, source, f"{work}/totals", f"{work}/late", f"{work}/ck", max_files_per_trigger=1):
        q.awaitTermination()
    got = sorted(tuple(r) for r in pstream.daily_totals(spark, f"{work}/totals").collect())
    assert got == [(dt.date(2016, 6, 1), "app", 2, 6.0, 2), (dt.date(2016, 6, 2), "web", 1, 2.0, 1), (dt.date(2016, 6, 6), "app", 3, 14.0, 2)]
    assert got == sorted(tuple(r) for r in payments.daily_totals(spark.createDataFrame(rows, LOG_SCHEMA)).collect())


def test_a_busy_day_is_written_by_several_tasks(spark, work):
    at = dt.datetime(2016, 6, 1, 9)
    rows = [(i, f"u{i}", at, at, 1.0, "app", "success") for i in range(200)]
    payments_of_day = spark.createDataFrame(rows, LOG_SCHEMA).withColumn("logged_date", F.to_date("logged_ts")).repartition(4)
    for target, name in (("1k", "large"), ("64m", "small")):  # what counts as a large file
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", target)
        try:
            ledger = pstream.PaymentLedger(spark, f"{work}/{name}")
            ledger.record(payments_of_day, 0)
        finally:
            spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        files = [f for f in os.listdir(f"{work}/{name}/logged_date=2016-06-01") if f.endswith(".parquet")]
        assert len(files) > 1 if name == "large" else len(files) == 1
        assert ledger.payments().count() == 200
