"""Deterministic "pick one row per key" without a per-key sort.

A survivor order such as "latest date first, then greatest amount, then the
smallest text" is turned into a struct whose natural (ascending) order is the
survivor order. ``min`` of that struct per key is an ordinary aggregate, so
Spark combines rows map-side before the shuffle: a key that holds a third of
all rows is reduced to one row per task before it moves, unlike a
``row_number()`` window that would sort all of that key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Order:
    """One step of a survivor order; nulls always sort last.

    ``kind`` is ``num`` (integer or floating), ``date``, ``ts`` or ``str``.
    Descending order is supported for every kind but ``str``.
    """

    column: str
    kind: str = "num"
    descending: bool = False


def asc(column, kind: str = "num") -> Order:
    return Order(column, kind, False)


def desc(column, kind: str = "num") -> Order:
    if kind == "str":
        raise ValueError("descending text order is not supported")
    return Order(column, kind, True)


def _order_fields_sql(orders: Sequence[Order]) -> list[str]:
    """``name, expression`` pairs (SQL text) whose ascending order is the survivor order."""
    fields: list[str] = []
    for i, o in enumerate(orders):
        c = f"`{o.column}`"
        fields.append(f"'n{i}', CASE WHEN {c} IS NULL THEN 1 ELSE 0 END")
        if not o.descending:
            fields.append(f"'v{i}', {c}")
        elif o.kind == "num":
            # NaN is the greatest number, so it comes first in descending order.
            fields.append(f"'q{i}', CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN 0 ELSE 1 END")
            fields.append(f"'v{i}', -{c}")
        elif o.kind == "date":
            fields.append(f"'v{i}', -unix_date({c})")
        elif o.kind == "ts":
            fields.append(f"'v{i}', -timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                          f"CAST({c} AS TIMESTAMP_NTZ))")
        else:
            raise ValueError(f"unknown order kind {o.kind!r}")
    return fields


def order_key(orders: Sequence[Order]) -> Column:
    """A struct whose ascending order is the given survivor order."""
    return F.expr(f"named_struct({', '.join(_order_fields_sql(orders))})")


def first_row(orders: Sequence[Order], columns: Sequence[str]) -> Column:
    """Aggregate: a struct of ``columns`` from the group's first row in ``orders``, combined map-side.

    Rows that tie on every order field and every column are identical, so the
    choice never depends on row order or partitioning.
    """
    row = ", ".join(f"'{c}', `{c}`" for c in columns)
    return F.expr(f"min(named_struct('k', named_struct({', '.join(_order_fields_sql(orders))}), 'r', named_struct({row}))).r")


def pick_one_per_key(df: DataFrame, keys: Sequence[str], orders: Sequence[Order],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``, chosen by :func:`first_row`.

    Returns ``keys`` followed by ``columns`` (default: all other columns).
    """
    payload = [c for c in (columns or df.columns) if c not in keys]
    best = df.groupBy(*keys).agg(first_row(orders, payload).alias("_best"))
    return best.selectExpr(*[f"`{k}`" for k in keys], *[f"_best.`{c}` AS `{c}`" for c in payload])
