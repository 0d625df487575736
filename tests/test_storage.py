"""Stored tables keep every row and every character."""

from __future__ import annotations

import datetime as dt

from valuelens.operators.upsert import CHANGE_SCHEMA, CustomerTable
from valuelens.sources import extract_csv, segment_store

ROW = CHANGE_SCHEMA.removesuffix(", batch_id BIGINT")


def customer(name, day):
    return name, 1, 30, "2016/7/1", 5.0, 2, dt.datetime(2016, 7, day), None


def test_a_compacted_customer_table_keeps_its_rows_after_the_next_merge(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path / "table"))
    table.merge(spark.createDataFrame([customer("a", 1), customer("b", 1)], ROW), 1)
    compact = table.compact(str(tmp_path / "compact"))
    compact.merge(spark.createDataFrame([customer("b", 2), customer("c", 1)], ROW), 2)
    assert sorted((r["user_id"], r["extract_ts"].day) for r in compact.current().collect()) == [("a", 1), ("b", 2), ("c", 1)]


def test_exported_text_comes_back_unchanged(spark, tmp_path):
    # Made-up names with every character that CSV treats specially.
    names = [" pad ", "", None, 'say "hi"', "two\nlines\r\n", "back\\slash\\n", "\\", "\\\\e", "a,b", "é 客 ★", '"', "\t"]
    rows = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    path = segment_store.export_csv(rows, str(tmp_path / "export"))
    assert sorted(map(tuple, segment_store.load_segments(spark, path, "id INT, name STRING").collect())) == list(enumerate(names))


def test_extract_records_follow_standard_quoting(spark, tmp_path):
    # Made-up records with doubled quotes and backslashes.
    lines = ["user_id,gender,age,last_pay_time,pay_num,pay_times", '"U""1",1,30,2016/7/1,5,1', '"U ""q"", z",1,30,2016/7/1,5,1',
             '"a\\",1,30,2016/7/1,5,1', '"open,1,30,2016/7/1,5,1']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.csv").write_text("\n".join(lines))
    out = extract_csv.ingest_extracts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(r["user_id"] for r in extract_csv.accepted_records(spark, out).collect()) == ['U "q", z', 'U"1', "a\\"]
    assert [r["line_no"] for r in extract_csv.quarantined_lines(spark, out).collect()] == [5]
    assert extract_csv.scan_csv(spark, str(tmp_path / "in")).where("user_id = 'U\"1'").count() == 1


def test_a_catalog_table_is_managed_and_replaced(spark):
    for n in (3, 5):
        saved = segment_store.save_catalog_table(spark.range(n), "storage_test_segments")
        assert saved.count() == n
    found = [t for t in spark.catalog.listTables() if t.name.startswith("storage_test_segments")]
    assert [(t.name, t.tableType) for t in found] == [("storage_test_segments", "MANAGED")]
