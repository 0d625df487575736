"""Re-expanding counted rows without concentrating a large count in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies generated per task-sized piece of a counted row.
CHUNK = 100_000


def repeat_rows(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (0 drops it); ``count_col`` is removed.

    Rows with small counts expand in place. A row with a large count is first
    cut into pieces of at most ``chunk`` copies and the pieces are shuffled
    apart by piece number, so one row counted a billion times does not make
    one task write a billion rows.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.filter(n <= chunk).select(*cols, F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_i"))
    big = df.filter(n > chunk)
    pieces = big.select(*cols, n.alias("_n"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", n - 1, F.lit(chunk)))).alias("_p"))
    pieces = pieces.withColumn("_k", F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_p") * chunk))
    spread = pieces.repartition(F.col("_p"), *[F.col(c) for c in cols[:1]]).select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col("_k").cast("int"))).alias("_i"))
    return small.unionByName(spread).drop("_i")
