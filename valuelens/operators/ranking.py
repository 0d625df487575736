"""A place for every row of a table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.sources.workspace import reliable


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with each row's place, from 1, in ``order``, without gaps or repeats.

    Tasks sort ranges of the order; a row's place is the one in its range plus the
    sizes of the ranges before it. So no task sees all rows, as it would in a window over the table.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    # The id holds the range in its upper bits and the place there in the lower 33.
    placed = reliable(placed).withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))  # one row for each range
    ranges = ranges.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    in_range = F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.join(ranges, "_range").withColumn(name, F.col("_before") + in_range + 1).drop("_range", "_place", "_before")
