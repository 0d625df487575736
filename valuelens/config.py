"""Run parameters: analysis window, cleaning limits, score cuts and labels.

All rules are frozen dataclasses so a run's parameters can be passed around
and logged as one value. The defaults are the business rules of the
customer-value analysis.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RfmRules:
    """Cleaning limits, the RFM window, score cuts and value tiers."""

    # Analysis window: months are counted from window_start, recency up to cutoff.
    window_start: dt.date = dt.date(2016, 6, 1)
    cutoff: dt.date = dt.date(2016, 7, 20)
    month_days: int = 30
    # Valid demographics (inclusive age range).
    genders: tuple[int, ...] = (1, 2)
    min_age: int = 15
    max_age: int = 80
    # Outlier caps, both exclusive.
    max_amount: float = 100000.0
    max_times: int = 100
    # Recency score: R <= cut gives 5, 4, 3, 2 in turn, else 1.
    recency_cuts: tuple[int, ...] = (7, 15, 30, 60)
    # Frequency score: F >= cut gives 5, 4, 3, 2 in turn, else 1.
    frequency_cuts: tuple[float, ...] = (5, 3, 2, 1)
    # Monetary score: M >= cut gives 5, 4, 3, 2 in turn, else 1.
    monetary_cuts: tuple[float, ...] = (1000, 500, 200, 50)
    # Value tier by total score: >= 12 high, >= 9 medium, >= 6 general, else low.
    tier_cuts: tuple[int, ...] = (12, 9, 6)
    tier_codes: tuple[str, ...] = ("high", "medium", "general", "low")
    # A repeat customer has paid at least this many times in total.
    repeat_min_times: int = 2


@dataclass(frozen=True)
class SegmentRules:
    """K-means parameters and segment naming."""

    k: int = 4
    max_iter: int = 100
    seed: int = 12345
    tol: float = 1e-4
    # Names given to centres ordered by (1 - r) + f + m, best first.
    rank_names: tuple[str, ...] = ("high_value", "core", "general", "at_risk")
    # The fixed id -> name mapping of the original job; other ids are at_risk.
    id_names: tuple[str, ...] = ("high_value", "general", "core")
    id_default_name: str = "at_risk"
    # Largest number of centres accepted when centres are inlined into a plan.
    max_centroids: int = 64
    # Partitions the points are laid out in before fitting, for reproducible fits;
    # None uses the session's spark.sql.shuffle.partitions.
    fit_partitions: int | None = None


@dataclass(frozen=True)
class ChurnRules:
    """Rule-based churn risk from recency, with an alert for high spenders."""

    high_after_days: int = 60
    medium_after_days: int = 30
    alert_min_m_score: int = 4


@dataclass(frozen=True)
class PaymentRules:
    """Payment-log conventions."""

    success_status: str = "success"
    # Channel codes of the billing system, exactly as the log should write them.
    channels: tuple[str, ...] = ("app", "autopay", "bank", "web", "counter", "agent")
    unknown_channel: str = "unknown"
    # A payment logged more than this many hours after it happened is late.
    late_after_hours: int = 48
    # Trend periods: [early_start, late_start) and [late_start, late_end).
    early_start: dt.date = dt.date(2016, 6, 1)
    late_start: dt.date = dt.date(2016, 6, 26)
    late_end: dt.date = dt.date(2016, 7, 21)
    golden_min_spend: float = 500.0
    # Declining when late spend is at most this fraction of early spend.
    declining_ratio: tuple[int, int] = (7, 10)
