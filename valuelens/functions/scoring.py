"""RFM measures and fixed-cut scores as column expressions.

The expressions are written as Spark SQL text over column names and turned
into Columns with ``F.expr``: one call per expression instead of one per
operator keeps plan construction cheap, and the text reads like the rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_number(v: float) -> str:
    """A SQL literal of ``v``: integers as they are, other numbers as exact doubles."""
    if float(v).is_integer() and abs(v) < 2 ** 31:
        return str(int(v))
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def sql_date(d: dt.date) -> str:
    return f"DATE'{d.isoformat()}'"


def recency_sql(pay_date: str, cutoff: dt.date) -> str:
    """Days from the last payment to the cut-off; negative for later payments."""
    return f"datediff({sql_date(cutoff)}, {pay_date})"


def consume_days_sql(pay_date: str, window_start: dt.date) -> str:
    """Days from the window start to the last payment, counting both ends."""
    return f"(datediff({pay_date}, {sql_date(window_start)}) + 1)"


def active_months_sql(days: str, month_days: int) -> str:
    """1 for up to one month (earlier dates included), else whole months rounded up.

    A null day count stays null rather than becoming one month.
    """
    return (f"(CASE WHEN {days} <= {int(month_days)} THEN CAST(1 AS BIGINT) "
            f"ELSE ceil({days} / CAST({int(month_days)} AS DOUBLE)) END)")


def per_month_sql(value: str, months: str) -> str:
    """``value / months`` rounded half up to 2 decimals on its shortest decimal form."""
    return f"round({value} / {months}, 2)"


def repeat_flag_sql(pay_times: str, min_times: int) -> str:
    """1 for customers whose total payment count reaches ``min_times``, else 0."""
    return f"(CASE WHEN {pay_times} >= {int(min_times)} THEN 1 ELSE 0 END)"


def score_at_most_sql(value: str, cuts: Sequence[float]) -> str:
    """5 when ``value <= cuts[0]``, 4 when ``<= cuts[1]`` ... else 1 (null scores 1)."""
    whens = " ".join(f"WHEN {value} <= {sql_number(c)} THEN {s}" for s, c in zip(range(5, 1, -1), cuts))
    return f"(CASE {whens} ELSE 1 END)"


def score_at_least_sql(value: str, cuts: Sequence[float]) -> str:
    """5 when ``value >= cuts[0]``, 4 when ``>= cuts[1]`` ... else 1 (null scores 1)."""
    whens = " ".join(f"WHEN {value} >= {sql_number(c)} THEN {s}" for s, c in zip(range(5, 1, -1), cuts))
    return f"(CASE {whens} ELSE 1 END)"


def value_tier_sql(total: str, cuts: Sequence[int], codes: Sequence[str]) -> str:
    """Tier code from the total score: first cut reached wins, else the last code."""
    whens = " ".join(f"WHEN {total} >= {int(c)} THEN '{code}'" for code, c in zip(codes, cuts))
    return f"(CASE {whens} ELSE '{codes[len(cuts)]}' END)"


def expr(sql: str) -> Column:
    return F.expr(sql)
