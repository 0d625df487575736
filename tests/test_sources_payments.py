"""CSV extracts, segment export round trip, payment-log measures and the current-customer merge."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import tempfile

import pytest

from valuelens.operators import payments, upsert
from valuelens.sources import extract_csv, segment_store

HEADER = "user_id,gender,age,last_pay_time,pay_num,pay_times"
# Extract files made up for the test: good records, padding, odd numbers and malformed lines.
FILE_A = [HEADER, "c1,1,30,2016/7/1,100.5,2", "  c2 , 2 , 41 , 2016/07/02 , 80 , 1", "c3,1,25,,60,1", "c4,1,25",
          "c5,1,25,2016/7/3,60,1,extra", "c6,1,abc,2016/7/3,60,1", "", '"U1,x",1,31,2016/07/18,53.55,3',
          "U2,1,31,2016/07/18,1.2e3,+3", "U3,1,31,x,NaN,3", "U4,1,31,x,12.5 CNY,3", "U5,4 5,31,x,1,3",
          HEADER, "   ", "Ｕ0001,1,52,2016/7/9,184.92,3", "U6,１２,31,x,1,3", "U7,1,31,x,¥88,3"]
FILE_B = [HEADER, "b1,2,50,2016/6/1,10,1", "b1,2,50,2016/6/1,10,1", "b2,,,,,", '"b3,1,30,2016/7/1,10,1',
          "b4,1,30,2016/7/1,10,1"]

INT = re.compile(r"^[+-]?[0-9]+$")
DOUBLE = re.compile(r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$")
KINDS = ["s", "i", "i", "s", "d", "i"]


def brute_force(lines):
    """Accepted records and malformed line numbers, by Python's csv module."""
    ok, bad = [], []
    for no, line in enumerate(lines, start=1):
        if no == 1 or not line.strip():
            continue
        fields = [f.strip() for f in next(csv.reader(io.StringIO(line)))]
        good = len(fields) == 6 and all(
            f == "" or k == "s" or (k == "i" and INT.match(f)) or (k == "d" and DOUBLE.match(f))
            for f, k in zip(fields, KINDS))
        if not good:
            bad.append(no)
            continue
        conv = [None if f == "" else (f if k == "s" else int(f) if k == "i" else float(f))
                for f, k in zip(fields, KINDS)]
        ok.append(tuple(conv))
    return ok, bad


@pytest.fixture(scope="module")
def extracts(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    for name, lines in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "run")
    return extract_csv.ingest_extracts(spark, folder, out)


def _same(a, b):
    def key(row):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)
    return sorted(map(key, a), key=str) == sorted(map(key, b), key=str)


def test_accepted_records_match_a_brute_force_parse(spark, extracts):
    got = [tuple(r) for r in extract_csv.accepted_records(spark, extracts).collect()]
    expected = brute_force(FILE_A)[0] + brute_force(FILE_B)[0]
    assert _same(got, expected)


def test_malformed_lines_are_located_by_file_and_line(spark, extracts):
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["line"])
                 for r in extract_csv.quarantined_lines(spark, extracts).collect())
    expected = sorted([("a.csv", n, FILE_A[n - 1]) for n in brute_force(FILE_A)[1]]
                      + [("b.csv", n, FILE_B[n - 1]) for n in brute_force(FILE_B)[1]])
    assert got == expected


def test_line_numbers_survive_many_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="big-extract-")
    lines = [HEADER] + [f"u{i},1,30,2016/7/1,{i}.5,{i % 7}" if i % 97 else f"u{i},bad" for i in range(1, 20001)]
    with open(os.path.join(folder, "big.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        out = extract_csv.ingest_extracts(spark, folder, os.path.join(tempfile.mkdtemp(prefix="ingest-"), "run"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert spark.read.parquet(out).select("split").distinct().count() > 4
    got = {r["line_no"]: r["line"] for r in extract_csv.quarantined_lines(spark, out).collect()}
    assert got == {i + 1: line for i, line in enumerate(lines) if line.endswith("bad")}


def test_segment_export_round_trip_keeps_display_names(spark):
    schema = segment_store.SEGMENT_SCHEMA
    rows = [("u1", 1, 30, 5, 1.5, 0.1 + 0.2, 0, "high_value", 5, 2, 1, 8, "high", 1),
            ("u,2", 2, 40, 0, None, 1e-7, 3, "at_risk", 5, 1, 1, 7, "low", 0)]
    seg = spark.createDataFrame(rows, schema)
    # Display names made up for the test: accents, CJK, symbols and a comma.
    labels = spark.createDataFrame([(1, "tier", "high", "Prime ★"), (2, "tier", "low", "低活跃"),
                                    (3, "segment", "high_value", "Top, Kunden"), (4, "segment", "at_risk", "Risque ⚠")],
                                   "label_id INT, kind STRING, code STRING, display_name STRING")
    root = tempfile.mkdtemp(prefix="exports-")
    named = segment_store.with_display_names(seg, labels)
    first = segment_store.export_csv(named, root, num_files=1)
    second = segment_store.export_csv(named, root, num_files=2)
    assert segment_store.latest_export(spark, root).endswith(os.path.basename(second))
    back = sorted(segment_store.load_segments(spark, first).collect())
    assert back == sorted(named.collect())
    assert {r["segment"] for r in back} == {"Top, Kunden", "Risque ⚠"}


LOG_SCHEMA = ("pay_id BIGINT, user_id STRING, pay_ts TIMESTAMP_NTZ, logged_ts TIMESTAMP_NTZ, amount DOUBLE, "
              "channel STRING, status STRING")


def _t(day, hour=12):
    return dt.datetime(2016, 6, day, hour)


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (1, "u1", _t(1), _t(1), 100.10, "app", "success"),
        (1, "u1", _t(1), _t(1), 100.10, "app", "success"),          # re-delivered copy
        (2, "u1", _t(2), _t(5, 13), 0.29, " APP", "success"),        # logged 73 hours later
        (3, "u2", _t(2), _t(2), -5.00, "bank", "refund"),
        (4, None, _t(3), _t(3), 7.00, None, "success"),
        (5, "u2", _t(27), _t(27), 400.00, "web", "success"),
        (6, "u3", _t(2), _t(2), 1000.00, "web", "success"),
        (7, "u3", _t(27), _t(27), 700.00, "web", "success"),
        (8, "u4", _t(2), _t(2, 11), None, "agent", "success"),      # logged before it happened
        (9, "u5", _t(3), _t(3), 50.00, "counter", None),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_daily_totals_and_quality_audit(log):
    got = {(r["pay_date"].day, r["channel"]): (r["payments"], r["amount_sum"], r["payers"])
           for r in payments.daily_totals(log).collect()}
    assert got == {(1, "app"): (1, 100.10, 1), (2, "app"): (1, 0.29, 1), (3, "unknown"): (1, 7.0, 0),
                   (27, "web"): (2, 1100.0, 2), (2, "web"): (1, 1000.0, 1), (2, "agent"): (1, 0.0, 1)}
    a = payments.quality_audit(log).collect()[0].asDict()
    assert a == {"total_rows": 10, "distinct_payments": 9, "duplicate_rows": 1, "null_user": 1, "null_amount": 1,
                 "null_status": 1, "late_48h": 1, "clock_ahead": 1, "odd_channel": 2}


def test_trend_classes_at_their_boundaries(log):
    got = {r["user_id"]: (r["early_spend"], r["late_spend"], r["trend"]) for r in payments.value_trend(log).collect()}
    assert got["u1"] == (100.39, 0.0, "declining")
    assert got["u2"] == (0.0, 400.0, "steady")
    assert got["u3"] == (1000.0, 700.0, "declining")   # exactly 70 % of the early spend


def test_top_payers_late_rows_and_orphans(spark, log):
    top = [(r["rank"], r["user_id"]) for r in payments.top_payers(log, 2).collect()]
    assert top == [(1, "u3"), (2, "u2")]
    late = payments.late_payments(log).collect()
    assert [(r["pay_id"], r["lag_hours"]) for r in late] == [(2, 73.0)]
    snap = spark.createDataFrame([(" u1 ",), ("u3",)], "user_id STRING")
    orphans = {r["user_id"]: r["payments"] for r in payments.orphan_payments(log, snap).collect()}
    assert orphans == {"u2": 2, None: 1, "u4": 1, "u5": 1}


def test_heavy_payers_are_exact(log):
    got = {r["user_id"]: r["payments_est"] for r in payments.heavy_payers(log, 0.25).collect()}
    assert got == {"u1": 2.0, "u3": 2.0}


def test_main_channel_breaks_ties_and_skips_missing_channels(spark):
    rows = [("1", "a", " App", "success"), ("1", "a", " App", "success"), ("2", "a", "bank ", "success"),
            ("3", "a", None, "success"), ("4", "a", " ", "success"), ("5", "a", "bank", "failed"),
            ("6", "b", "", "success"), ("7", "c", "app", "success"), ("8", "c", "Web", "success"),
            ("9", "c", "web", "success"), ("10", None, "web", "success")]
    log = spark.createDataFrame(rows, "pay_id string, user_id string, channel string, status string")
    assert {tuple(r) for r in payments.main_channel(log).collect()} == {("a", 4, "app"), ("b", 1, None), ("c", 3, "web")}


SNAP_SCHEMA = ("user_id STRING, gender INT, age INT, last_pay_time STRING, pay_num DOUBLE, pay_times INT, "
               "extract_ts TIMESTAMP_NTZ, remark STRING")


def test_merge_keeps_the_latest_row_whatever_the_batches(spark):
    old, new = dt.datetime(2016, 7, 20), dt.datetime(2016, 7, 21)
    rows = [(" a", 1, 30, "2016/7/1", 10.0, 1, old, None), ("a", 1, 30, "2016/7/9", 5.0, 2, new, None),
            ("b", 2, 40, "2016/7/1", 10.0, 3, new, "x"), ("b", 2, 40, "2016/7/1", 10.0, 3, new, None),
            ("B", 2, 40, "2016/7/2", 1.0, 1, old, None), ("", 1, 1, None, None, None, new, None)]
    expected = {("a", "2016/7/9"), ("b", "2016/7/1"), ("B", "2016/7/2")}
    for split in ([rows], [rows[3:], rows[:3]], [[r] for r in reversed(rows)]):
        table = upsert.CustomerTable(spark, tempfile.mkdtemp(prefix="current-"))
        for i, part in enumerate(split):
            table.merge(spark.createDataFrame(part, SNAP_SCHEMA), i)
        table.merge(spark.createDataFrame(split[0], SNAP_SCHEMA), len(split))   # a batch applied twice
        got = table.current().collect()
        assert {(r["user_id"], r["last_pay_time"]) for r in got} == expected
        assert [r["remark"] for r in got if r["user_id"] == "b"] == ["x"]


def test_run_ids_sort_by_start_time():
    from valuelens.sources.workspace import run_id
    ids = [run_id() for _ in range(200)]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_scan_csv_reads_well_formed_files_with_or_without_a_schema(spark):
    folder = tempfile.mkdtemp(prefix="plain-extract-")
    lines = [HEADER, "c1,1,30,2016/7/1,100.5,2", "  c2 , 2 , 41 , 2016/07/02 , 80 , 1", "c3,1,25,,60,1",
             '"U1,x",1,31,2016/07/18,53.55,3', "c4,1,25", "c6,1,abc,2016/7/3,60,1"]
    with open(os.path.join(folder, "plain.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    typed = extract_csv.scan_csv(spark, folder).collect()
    assert sorted(tuple(r) for r in typed) == sorted([("c1", 1, 30, "2016/7/1", 100.5, 2), ("c2", 2, 41, "2016/07/02", 80.0, 1),
                                                      ("c3", 1, 25, None, 60.0, 1), ("U1,x", 1, 31, "2016/07/18", 53.55, 3)])
    inferred = extract_csv.scan_csv(spark, folder, schema=None)
    assert inferred.schema["pay_num"].dataType.simpleString() == "double"
    assert inferred.schema["age"].dataType.simpleString() == "string"   # "abc" turns the column to text


def test_incremental_rescoring_ignores_batch_order_and_split(spark):
    from valuelens.operators import cleaning, rfm
    from valuelens.operators.rescoring import ScoreLog
    from valuelens.plans.upsert_jobs import apply_extract

    d1, d2, d3 = (dt.datetime(2016, 7, day) for day in (19, 20, 21))
    rows = [("a", 1, 30, "2016/7/1", 100.0, 3, d1, None), ("a", 1, 30, "2016/7/15", 900.0, 9, d2, None),
            ("b", 2, 40, "2016/7/2", 50.0, 2, d1, None), ("b", 2, 40, None, 50.0, 2, d3, None),   # newest row fails cleaning
            ("c", 1, 25, "2016/6/2", 10.0, 1, d2, None), ("c", 1, 25, "2016/6/3", 10.0, 1, d1, None),
            ("d", 1, 99, "2016/7/2", 10.0, 1, d3, None), (" e", 2, 33, "2016/7/10", 70.0, 4, d3, "x")]
    table_rows = upsert.latest_per_customer(upsert.keyed(spark.createDataFrame(rows, SNAP_SCHEMA)))
    expected = sorted(rfm.score_customers(cleaning.clean_customers(table_rows.select(*cleaning.SNAPSHOT_COLUMNS),
                                                                   keep_pay_date=True)).collect())
    by_day = {}
    for r in rows:
        by_day.setdefault(r[6], []).append(r)
    for order in ([d1, d2, d3], [d3, d1, d2], [d2, d3, d1]):
        root = tempfile.mkdtemp(prefix="rescore-")
        table, scores = upsert.CustomerTable(spark, f"{root}/current"), ScoreLog(spark, root)
        for i, day in enumerate(order):
            apply_extract(table, scores, spark.createDataFrame(by_day[day], SNAP_SCHEMA), i)
        apply_extract(table, scores, spark.createDataFrame(by_day[order[0]], SNAP_SCHEMA), len(order))  # re-run
        assert sorted(scores.current().collect()) == expected
