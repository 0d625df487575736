"""Silences, bursts, histories, sketches and linked ids on small made-up logs, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tests.test_streaming import LOG_SCHEMA, _arrive
from valuelens.operators import activity, history, identity, upsert
from valuelens.streaming import activity as astream

CUTOFF = dt.date(2016, 7, 20)


def payment(pay_id, user, day, hour=9, logged=None, amount=5.0, status="success"):
    """A made-up payment ``day`` days after 1 May 2016."""
    at = dt.datetime(2016, 5, 1, hour) + dt.timedelta(days=day)
    return pay_id, user, at, logged or at, amount, "app", status


def silences(df):
    return sorted((r.user_id, r.silent_since.day, r.returned_on and r.returned_on.day, r.silent_days) for r in df.collect())


def test_a_late_payment_splits_a_reported_silence_also_after_a_restart(spark, work):
    source = os.path.join(work, "source")

    def read():
        astream.start_silence_alerts(spark, source, f"{work}/alerts", f"{work}/ck", until=CUTOFF).awaitTermination()
        return silences(astream.silence_alerts(spark, f"{work}/alerts", as_of=CUTOFF))

    assert silences(astream.silence_alerts(spark, f"{work}/alerts", as_of=CUTOFF)) == []
    # "back" pauses for 70 days, "gone" stays away, "same" pays on the 30th day, which is no silence.
    first = [payment(1, "back", 0), payment(2, "back", 70), payment(3, "gone", 9), payment(4, "same", 20), payment(5, "same", 50)]
    _arrive(spark, first, source, 0, 1_500_000_000)
    assert read() == [("back", 1, 10, 70), ("gone", 10, None, 71)]
    # One payment arrives late, one is delivered again, one failed and one lies after the cut-off.
    late = [payment(6, "back", 35), first[2], payment(7, "gone", 40, status="failed"), payment(8, "gone", 90)]
    _arrive(spark, late, source, 1, 1_500_000_000)
    assert read() == [("back", 1, 5, 35), ("back", 5, 10, 35), ("gone", 10, None, 71)]
    _arrive(spark, [payment(9, "back", 10), payment(10, "back", 40), payment(11, "gone", 39)], source, 2, 1_500_000_000)
    assert read() == [("gone", 9, None, 41)]


def test_streamed_bursts_equal_those_of_a_batch_and_of_plain_python(spark, work):
    rng = random.Random(5)
    log = [payment(i, f"u{rng.randint(0, 3)}", rng.randint(0, 40), rng.randint(0, 23), amount=rng.randint(1, 999) / 100)
           for i in range(120)]
    log += [payment(1000, "u0", 3, 5), payment(1001, "u0", 4, 5), payment(1002, "u9", 0, 0), payment(1003, "u9", 1, 0)]
    expected = []
    for user in {r[1] for r in log}:
        run = []
        for row in sorted((r for r in log if r[1] == user), key=lambda r: r[2]):
            if run and row[2] - run[-1][2] >= dt.timedelta(hours=24):
                expected.append(run)
                run = []
            run.append(row)
        expected.append(run)
    expected = sorted((r[0][1], r[0][2], r[-1][2], len(r), round(sum(x[4] for x in r), 2)) for r in expected)
    assert ("u9", dt.datetime(2016, 5, 1), dt.datetime(2016, 5, 1), 1, 5.0) in expected
    assert sorted(map(tuple, activity.payment_bursts(spark.createDataFrame(log + log[:9], LOG_SCHEMA)).collect())) == expected
    rng.shuffle(log)
    source = os.path.join(work, "source")
    for i, part in enumerate((log[:60], log[50:])):
        _arrive(spark, part, source, i, 1_500_000_000)
        astream.start_bursts(spark, source, f"{work}/bursts", f"{work}/ck").awaitTermination()
    assert sorted(map(tuple, astream.bursts(spark, f"{work}/bursts").collect())) == expected


def test_survival_curve_of_four_customers(spark):
    # Silent after 31 and 41 days; censored after 80 days and, paying for the first time shortly before the cut-off, after 10.
    log = [payment(1, "a", 0), payment(2, "b", 0), payment(3, "b", 10), *(payment(4 + i, "c", 20 * i) for i in range(5)),
           payment(20, "d", 70)]
    curve = activity.survival_curve(activity.silence_state(spark.createDataFrame(log, LOG_SCHEMA), CUTOFF), CUTOFF)
    expected = [(10, 4, 0, 1, 1.0), (31, 3, 1, 0, 2 / 3), (41, 2, 1, 0, 1 / 3), (80, 1, 0, 1, 1 / 3)]
    assert sorted(map(tuple, curve.collect())) == [pytest.approx(r) for r in expected]


def test_each_week_of_the_value_history_equals_a_run_of_its_own(spark):
    rng = random.Random(6)
    log = spark.createDataFrame([payment(i, f"u{rng.randint(0, 9)}", rng.randint(25, 80), amount=float(rng.randint(1, 2000)))
                                 for i in range(60)], LOG_SCHEMA)
    weeks = [CUTOFF - dt.timedelta(days=7 * w) for w in (4, 2, 1, 0)]
    columns = ["as_of", "user_id", "R", "F", "M", "customer_value_level"]
    together = activity.value_history(log, weeks).select(columns).collect()
    alone = [row for week in weeks for row in activity.value_history(log, [week]).select(columns).collect()]
    assert sorted(together) == sorted(alone) and len(alone) > 20


def test_the_history_knows_every_customer_as_of_every_day(spark, tmp_path):
    rng = random.Random(7)
    day = lambda n: dt.datetime(2016, 6, 1) + dt.timedelta(days=n)
    rows = [(f" u{rng.randint(0, 5)}", rng.choice([1, 2, None]), 30, "2016/6/1", rng.choice([5.0, float("nan")]), rng.randint(1, 2),
             day(rng.randint(0, 12)), None) for _ in range(80)]
    schema = upsert.CHANGE_SCHEMA.replace(", batch_id BIGINT", "")
    table = history.CustomerHistory(spark, str(tmp_path))
    assert table.versions().count() == 0
    for i, part in enumerate((rows[40:], rows[:40], rows[:10])):
        table.extend(spark.createDataFrame(part, schema), i)
    versions = [r.asDict() for r in table.versions().collect()]
    assert len(versions) < len({(r[0], r[6]) for r in rows})
    for n in range(14):
        extracts = upsert.keyed(spark.createDataFrame([r for r in rows if r[6] <= day(n)], schema))
        expected = sorted(repr(tuple(r)) for r in upsert.latest_per_customer(extracts).drop("extract_ts").collect())
        held = [v for v in versions if v["valid_from"] <= day(n) and (v["valid_to"] is None or day(n) < v["valid_to"])]
        columns = ["user_id", *history.VALUES]
        assert sorted(repr(tuple(v[c] for c in columns)) for v in held) == expected
        assert sorted(repr(tuple(r)) for r in table.as_known_at(day(n)).select(columns).collect()) == expected


def test_payments_are_counted_under_the_version_of_their_log_time(spark):
    at = lambda n, h=0: dt.datetime(2016, 6, n, h)
    versions = spark.createDataFrame([("a", at(1), at(5)), ("a", at(5), None), ("b", at(1), None)],
                                     "user_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    log = [payment(i, "a", 0, logged=t) for i, t in enumerate((dt.datetime(2016, 5, 31), at(1), at(4, 23), at(5)))]
    got = history.with_payments(versions, spark.createDataFrame(log + log, LOG_SCHEMA)).collect()
    assert sorted((r.user_id, r.valid_from.day, r.payments, r.amount_sum) for r in got) == [("a", 1, 2, 10.0), ("a", 5, 1, 5.0), ("b", 1, 0, 0.0)]


def test_spellings_of_one_id_are_linked(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "user_id string")
    got = identity.linked_ids({"first": ids("U1", "u1", "U1", "x", None, " "), "second": ids(" Ｕ１\t", "U2", "é", "É", "\t")})
    assert sorted(map(tuple, got.collect())) == [("U1", " Ｕ１\t", 0, 1), ("U1", "U1", 2, 0), ("U1", "u1", 1, 0)]


def test_cohorts_have_a_row_for_weeks_without_payments(spark):
    log = [payment(1, "a", 1), payment(2, "a", 15), payment(3, "b", 1), payment(4, "c", 9)]  # 2 May 2016 was a Monday
    got = activity.cohort_retention(spark.createDataFrame(log, LOG_SCHEMA)).orderBy("cohort_week", "weeks_later").collect()
    assert [tuple(r)[1:] for r in got] == [(0, 2, 2, 100.0), (1, 2, 0, 0.0), (2, 2, 1, 50.0), (0, 1, 1, 100.0), (1, 1, 0, 0.0)]
