"""Cleaning limits, score cuts and tiers on hand-built boundary rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from valuelens.operators import cleaning, rfm

SCHEMA = "user_id STRING, gender INT, age INT, last_pay_time STRING, pay_num DOUBLE, pay_times INT"

# Rows that survive cleaning, with expected (R, F, M), (R, F, M scores) and tier.
KEPT = [
    (("e01", 1, 15, "2016/7/13", 2000.00, 10), (7, 5.0, 1000.0), (5, 5, 5), "high"),
    (("e02", 2, 80, "2016/07/12", 1999.98, 9), (8, 4.5, 999.99), (4, 4, 4), "high"),
    (("e03", 1, 30, "2016/7/5", 1000.00, 4), (15, 2.0, 500.0), (4, 3, 4), "medium"),
    (("e04", 2, 30, "2016/7/4", 400.00, 4), (16, 2.0, 200.0), (3, 3, 3), "medium"),
    (("e05", 1, 30, "2016/7/1", 400.00, 3), (19, 1.5, 200.0), (3, 2, 3), "general"),
    (("e06", 1, 30, "2016/6/30", 400.00, 3), (20, 3.0, 400.0), (3, 4, 3), "medium"),
    (("e07", 2, 30, "2016/6/20", 49.99, 1), (30, 1.0, 49.99), (3, 2, 1), "general"),
    (("e08", 2, 30, "2016/6/19", 49.99, 1), (31, 1.0, 49.99), (2, 2, 1), "low"),
    (("e09", 1, 30, "2016/5/21", 50.00, 2), (60, 2.0, 50.0), (2, 3, 2), "general"),
    (("e10", 1, 30, "2016/5/20", 50.00, 1), (61, 1.0, 50.0), (1, 2, 2), "low"),
    (("e11", 2, 30, "2016/7/20", 0.29, 1), (0, 0.5, 0.15), (5, 1, 1), "general"),
    (("e12", 1, 30, "2016/7/21", 100.00, 2), (-1, 1.0, 50.0), (5, 2, 2), "medium"),
    (("e13", 2, 30, "2016-07-05", 100.00, 2), (None, None, None), (1, 1, 1), "low"),
    (("e14", 1, 30, "2016/7/5 12:30", 99999.98, 99), (15, 49.5, 49999.99), (4, 5, 5), "high"),
    (("e15", 1, 30, "2016/6/10", 100.00, 1), (40, 1.0, 100.0), (2, 2, 2), "general"),
]

# Rows cleaning removes, with the first rule each one fails.
REMOVED = [
    ((None, 1, 30, "2016/7/1", 100.00, 1), "missing_id"),
    (("  ", 1, 30, "2016/7/1", 100.00, 1), "missing_id"),
    (("x01", 1, 30, None, 100.00, 1), "missing_date"),
    (("x01b", 1, 30, " \t", 100.00, 1), "missing_date"),
    (("x02", 0, 30, "2016/7/1", 100.00, 1), "bad_gender"),
    (("x03", 1, 14, "2016/7/1", 100.00, 1), "bad_age"),
    (("x04", 1, 81, "2016/7/1", 100.00, 1), "bad_age"),
    (("x05", 1, 30, "2016/7/1", 0.00, 1), "bad_amount"),
    (("x06", 1, 30, "2016/7/1", 100.00, 0), "bad_count"),
    (("x07", 1, 30, "2016/7/1", 100.00, 100), "over_cap"),
    (("x08", 1, 30, "2016/7/10", 100000.00, 1), "over_cap"),
    (("x08", 1, 30, "2016/7/1", 100.00, 1), "duplicate"),
    (("e15", 1, 30, "2016/7/10", 0.00, 1), "bad_amount"),
    # An exact copy of a kept row counts once; the copy is a duplicate.
    (("e01", 1, 15, "2016/7/13", 2000.00, 10), "duplicate"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r for r, *_ in KEPT] + [r for r, _ in REMOVED]
    return spark.createDataFrame(rows, SCHEMA)


def test_scores_and_tiers_at_every_cut(raw):
    scored = {r["user_id"]: r for r in rfm.score_customers(cleaning.clean_customers(raw)).collect()}
    assert set(scored) == {r[0] for r, *_ in KEPT}
    for row, measures, scores, tier in KEPT:
        got = scored[row[0]]
        assert (got["R"], got["F"], got["M"]) == measures, row[0]
        assert (got["R_score"], got["F_score"], got["M_score"]) == scores, row[0]
        assert got["rfm_total_score"] == sum(scores)
        assert got["customer_value_level"] == tier, row[0]
        assert got["is_repeat_customer"] == (1 if row[5] >= 2 else 0)


def test_rejects_name_the_first_failed_rule(raw):
    got = sorted((r["user_id"] or "", r["reason"]) for r in cleaning.rejects_with_reason(raw).collect())
    expected = sorted(((r[0] or "").strip(), why) for r, why in REMOVED)
    assert got == expected


def test_rejects_and_clean_rows_add_up(raw):
    assert cleaning.rejects_with_reason(raw).count() + cleaning.clean_customers(raw).count() == raw.count()


def test_cleaning_summary_and_audit(raw):
    s = cleaning.cleaning_summary(raw, cleaning.clean_customers(raw)).collect()[0]
    assert (s["raw_rows"], s["kept_rows"], s["removed_rows"]) == (29, 15, 14)
    assert s["kept_pct"] == round(100 * 15 / 29, 2)
    a = cleaning.quality_audit(raw).collect()[0]
    assert (a["total_rows"], a["bad_id"], a["null_date"]) == (29, 2, 2)
    assert (a["bad_amount"], a["bad_count"]) == (2, 1)


def test_cleaning_is_idempotent_and_order_free(spark, raw):
    once = cleaning.clean_customers(raw)
    twice = cleaning.clean_customers(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = raw.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows * 2, SCHEMA).repartition(5)
    assert sorted(cleaning.clean_customers(shuffled).collect()) == sorted(once.collect())


def test_survivor_prefers_latest_date_then_amount(spark):
    rows = [("a", 1, 30, "2016/7/1", 50.0, 2), ("a", 1, 30, "2016/7/2", 10.0, 1),
            ("b", 1, 30, "2016/7/1", 50.0, 2), ("b", 1, 30, "2016/7/1", 60.0, 1),
            ("c", 1, 30, "bad text", 50.0, 2), ("c", 2, 40, "2016/6/1", 5.0, 1),
            ("d", 2, 30, "2016/7/1", 50.0, 2), ("d", 1, 30, "2016/7/1", 50.0, 2)]
    got = {r["user_id"]: r for r in cleaning.dedup_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["a"]["last_pay_time"] == "2016/7/2"
    assert got["b"]["pay_num"] == 60.0
    assert got["c"]["last_pay_time"] == "2016/6/1"
    assert got["d"]["gender"] == 1


def test_date_parsing_rules(spark):
    texts = ["2016/7/5", "2016/07/05", "2016/7/5 12:30", "2016-07-05", "16/7/5", "2016/2/30", "2016/13/1",
             "unknown", "0000/00/00", "2016/7/051"]
    df = spark.createDataFrame([(t,) for t in texts], "last_pay_time STRING")
    got = [r["pay_date"] for r in rfm.with_pay_date(df).collect()]
    as_text = [d.isoformat() if d else None for d in got]
    assert as_text == ["2016-07-05", "2016-07-05", "2016-07-05", None, None, None, None, None, None, "2016-07-05"]


def test_scores_are_monotonic(spark):
    rows = [(f"u{i}", 1, 30, f"2016/{m}/{d}", float(a), t)
            for i, (m, d, a, t) in enumerate((m, d, a, t) for m in (5, 6, 7) for d in (1, 15, 28)
                                             for a in (10, 300, 3000) for t in (1, 4, 12))]
    scored = rfm.score_customers(cleaning.clean_customers(spark.createDataFrame(rows, SCHEMA))).collect()
    for x in scored:
        for y in scored:
            if x["R"] <= y["R"] and x["F"] >= y["F"] and x["M"] >= y["M"]:
                assert x["R_score"] >= y["R_score"] and x["F_score"] >= y["F_score"] and x["M_score"] >= y["M_score"]


def test_empty_snapshot(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cleaning.clean_customers(empty).count() == 0
    s = cleaning.cleaning_summary(empty, cleaning.clean_customers(empty)).collect()[0]
    assert s == Row(raw_rows=0, removed_rows=0, kept_rows=0, kept_pct=None)
    rate = rfm.repeat_rate(rfm.score_customers(cleaning.clean_customers(empty))).collect()[0]
    assert rate["repeat_pct"] is None and rate["cleaned_customers"] == 0


def test_repeat_rows_spreads_large_counts(spark):
    from valuelens.functions.expand import repeat_rows
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3), ("d", 10), ("e", 7)], "k STRING, n BIGINT")
    got = repeat_rows(df, "n", chunk=3)
    counts = {r["k"]: r["c"] for r in got.groupBy("k").count().withColumnRenamed("count", "c").collect()}
    assert counts == {"b": 1, "c": 3, "d": 10, "e": 7}
    assert got.columns == ["k"]


def test_rejects_expand_many_copies(spark):
    rows = [("z", 1, 30, "2016/7/1", 10.0, 1)] * 25 + [("z", 1, 30, "2016/7/2", 10.0, 1)]
    raw = spark.createDataFrame(rows, SCHEMA)
    got = [r["reason"] for r in cleaning.rejects_with_reason(raw).collect()]
    assert sorted(got) == ["duplicate"] * 25
    assert cleaning.clean_customers(raw).collect()[0]["last_pay_time"] == "2016/7/2"


def test_tier_migration_compares_first_and_last_extract(spark):
    high, low = ("2016/7/13", 2000.0, 10), ("2016/6/19", 49.99, 1)
    rows = [("a", *high, 1), ("a", *low, 2), ("a", *high, 3), ("a", *low, 4),  # high, then low in the end
            ("b", *low, 1), ("b", *high, 2), ("b", *high, 2),
            ("c", *high, 1), ("c", *low, 1),  # one extract only
            ("d", *high, 1), ("d", "2016/7/13", -5.0, 1, 2), (None, *high, 1), (None, *low, 2)]
    raw = spark.createDataFrame(
        [(u, 1, 30, day, paid, times, dt.datetime(2016, 7, n)) for u, day, paid, times, n in rows],
        SCHEMA + ", extract_ts TIMESTAMP_NTZ")
    moved = {(r["from_tier"], r["to_tier"]): r["customers"] for r in rfm.tier_migration(raw).collect()}
    assert moved == {("high", "low"): 1, ("low", "high"): 1}
