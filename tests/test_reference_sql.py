"""Every job that has reference SQL returns the same rows and columns as that SQL.

A job ``name`` in a ``*_jobs`` module is paired with the constant
``NAME_SQL`` in the sibling ``*_sql`` module.
"""

from __future__ import annotations

import pytest

from tests.compare import rows_equal
from valuelens.plans import (activity_jobs, activity_sql, payment_jobs, payment_sql, report_jobs, report_sql, run_jobs, run_sql, segment_jobs,
                             segment_sql, snapshot_jobs, snapshot_sql, upsert_jobs, upsert_sql)

MODULES = [(snapshot_jobs, snapshot_sql), (segment_jobs, segment_sql), (report_jobs, report_sql),
           (payment_jobs, payment_sql), (activity_jobs, activity_sql), (upsert_jobs, upsert_sql), (run_jobs, run_sql)]


def _cases():
    for jobs, sqls in MODULES:
        for const, sql in vars(sqls).items():
            if const.endswith("_SQL") and isinstance(sql, str):
                name = const[:-4].lower()
                yield pytest.param(getattr(jobs, name), sql, id=name)


@pytest.mark.parametrize("job, sql", list(_cases()))
def test_job_matches_reference_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    result = duck.execute(sql)
    sql_columns = [d[0] for d in result.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in sql_columns]
    ok, why = rows_equal(df.collect(), result.fetchall())
    assert ok, why
