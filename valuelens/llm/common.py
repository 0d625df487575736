"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.sources.workspace import new_dir

#: Rows of a narrow table (ids, hashes, small arrays) that one broadcast may hold: about 100 MB.
BROADCAST_ROWS = 2_000_000
#: Bytes of a table with wide rows that one broadcast may hold.
BROADCAST_BYTES = 64 << 20


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later passes, and tasks rerun after an executor is lost, read the files
    instead of repeating the work behind them.
    """
    path = new_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; beyond that the join shuffles.

    ``df`` is counted, so pass a table that is cheap to read (see :func:`written`).
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def broadcast_below(df: DataFrame, row_bytes: Column, most: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows, each of ``row_bytes``, take at most ``most`` bytes; beyond that the join shuffles."""
    return F.broadcast(df) if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= most else df


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))
