"""Exact money arithmetic and half-up rounding of ratios.

Amounts are summed as whole cents so totals are exact, and rounded ratios
(means, percentages) are computed with integer division so that a value such
as 0.125 never turns into 0.13 through an intermediate rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """Amount in yuan as whole cents (BIGINT)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c * 100).cast("long")


def cents_to_yuan(cents: Column | str) -> Column:
    """Whole cents back to a yuan DOUBLE."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return c.cast("double") / F.lit(100.0)


def sum_yuan(amount: Column | str) -> Column:
    """Exact sum of amounts in yuan (null amounts ignored, null when all are null)."""
    return cents_to_yuan(F.sum(to_cents(amount)))


def half_up_ratio(numerator: Column, denominator: Column, decimals: int, scale: int = 1) -> Column:
    """``round_half_up(scale * numerator / denominator, decimals)`` for non-negative integers.

    Computed as an integer division on DECIMAL(38, 0), so the result is exact
    for any count or cent total. A zero or null denominator gives null.
    """
    unit = 10 ** decimals
    den = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    num = numerator.cast("decimal(38,0)") * F.lit(2 * unit * scale) + den
    quotient = F.call_function("div", num, den * F.lit(2))
    return quotient.cast("double") / F.lit(float(unit))


def pct_half_up(part: Column, whole: Column, decimals: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; null when ``whole`` is 0."""
    return half_up_ratio(part, whole, decimals, scale=100)
