"""Results do not depend on the session time zone (all times are wall-clock TIMESTAMP_NTZ)."""

from __future__ import annotations

import pytest

from valuelens.plans import payment_jobs, snapshot_jobs, upsert_jobs

JOBS = [payment_jobs.daily_payment_totals, payment_jobs.late_payment_quarantine, payment_jobs.value_trend_classes,
        payment_jobs.customer_snapshot_from_payments, payment_jobs.payment_log_quality_audit,
        snapshot_jobs.rfm_scored_customers, snapshot_jobs.value_tier_migration, upsert_jobs.snapshot_upsert_latest]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_any_session_time_zone(spark, sf_dir, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(tuple(r) for r in job(spark, sf_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
