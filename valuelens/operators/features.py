"""Feature vectors and per-feature scaling of the RFM measures.

Scaling statistics (means, deviations, minima, maxima) are computed by one
aggregate that Spark runs as a scalar subquery of the same plan, so scaling
needs no join and no separate action; only a handful of numbers move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RFM_FEATURES = ("R", "F", "M")


def complete_measures(df: DataFrame, cols: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """Rows whose measures are all present and not NaN (the rows a feature vector can hold)."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def feature_vectors(scored: DataFrame, cols: Sequence[str] = RFM_FEATURES, out: str = "features") -> DataFrame:
    """``user_id`` and the raw measures packed as ``ARRAY<DOUBLE>``; incomplete rows skipped."""
    return complete_measures(scored, cols).select(
        "user_id", F.array(*[F.col(c).cast("double") for c in cols]).alias(out))


def _stats_column(df: DataFrame, aggs: dict[str, str]) -> Column:
    """One-row statistics of ``df`` (SQL aggregate text per name) as a struct-valued scalar subquery."""
    fields = ", ".join(f"'{name}', {sql}" for name, sql in aggs.items())
    return df.agg(F.expr(f"named_struct({fields})").alias("s")).scalar()


def standard_scale(df: DataFrame, cols: Sequence[str], outs: Sequence[str], keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """``(x - mean) / sample_stddev`` per column; 0 when the deviation is 0 or undefined."""
    aggs = {}
    for i, c in enumerate(cols):
        aggs[f"mean{i}"] = f"avg(CAST(`{c}` AS DOUBLE))"
        aggs[f"sd{i}"] = f"stddev_samp(CAST(`{c}` AS DOUBLE))"
    with_stats = df.withColumn("_s", _stats_column(df, aggs))
    scaled = [F.expr(f"CASE WHEN _s.sd{i} IS NULL OR _s.sd{i} = 0 THEN CAST(0 AS DOUBLE) "
                     f"ELSE (CAST(`{c}` AS DOUBLE) - _s.mean{i}) / _s.sd{i} END").alias(o)
              for i, (c, o) in enumerate(zip(cols, outs))]
    return with_stats.select(*keep, *scaled)


def minmax_scale(df: DataFrame, cols: Sequence[str], outs: Sequence[str], keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """``(x - min) / (max - min)`` per column, in [0, 1]; 0.5 when the column is constant."""
    aggs = {}
    for i, c in enumerate(cols):
        aggs[f"lo{i}"] = f"min(CAST(`{c}` AS DOUBLE))"
        aggs[f"hi{i}"] = f"max(CAST(`{c}` AS DOUBLE))"
    with_stats = df.withColumn("_s", _stats_column(df, aggs))
    scaled = [F.expr(f"CASE WHEN _s.hi{i} = _s.lo{i} THEN CAST(0.5 AS DOUBLE) "
                     f"ELSE (CAST(`{c}` AS DOUBLE) - _s.lo{i}) / (_s.hi{i} - _s.lo{i}) END").alias(o)
              for i, (c, o) in enumerate(zip(cols, outs))]
    return with_stats.select(*keep, *scaled)


def minmax_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of per-column minimum and maximum (``lo_<col>``, ``hi_<col>``): a fitted min-max scaler."""
    return df.agg(*[F.expr(f"min(CAST(`{c}` AS DOUBLE))").alias(f"lo_{c}") for c in cols],
                  *[F.expr(f"max(CAST(`{c}` AS DOUBLE))").alias(f"hi_{c}") for c in cols])


def minmax_with_bounds(df: DataFrame, cols: Sequence[str], outs: Sequence[str], bounds: dict[str, float],
                       keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """Min-max scaling with bounds fitted earlier (values outside them fall outside [0, 1])."""
    def literal(v: float) -> str:
        return f"CAST('{float(v)!r}' AS DOUBLE)"
    scaled = []
    for c, o in zip(cols, outs):
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        scaled.append(F.expr(f"CAST(0.5 AS DOUBLE)" if hi == lo else
                             f"(CAST(`{c}` AS DOUBLE) - {literal(lo)}) / {literal(hi - lo)}").alias(o))
    return df.select(*keep, *scaled)


NORM_COLUMNS = ("r_norm", "f_norm", "m_norm")
STD_COLUMNS = ("r_std", "f_std", "m_std")


def rfm_minmax(scored: DataFrame, keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """0-1 scaled R, F, M of the scored customers with complete measures."""
    return minmax_scale(complete_measures(scored), RFM_FEATURES, NORM_COLUMNS, keep)


def rfm_standard(scored: DataFrame, keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """Standardized R, F, M of the scored customers with complete measures."""
    return standard_scale(complete_measures(scored), RFM_FEATURES, STD_COLUMNS, keep)
