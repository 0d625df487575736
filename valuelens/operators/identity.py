"""Customers whose id is spelled in several ways."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.text import BLANK_CHARS

_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F)))
_PLAIN = "".join(map(chr, range(0x21, 0x7F)))
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def person_id(user_id: Column | str) -> Column:
    """The id without surrounding blanks and tabs, with full-width characters as plain ones and a-z as capitals."""
    return F.translate(F.btrim(user_id, F.lit(BLANK_CHARS)), _WIDE + _LOWER, _PLAIN.upper() + _UPPER)


def linked_ids(sources: dict[str, DataFrame]) -> DataFrame:
    """Spellings of ids that belong to one customer, for every customer with at least two.

    ``sources`` maps the name of a count to a table with ``user_id``: the result
    has ``person_id, user_id`` and the rows of each source with exactly that spelling.
    Rows are counted per spelling in every task before they move, so no customer is too large.
    """
    counts = [rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(name))
              for name, rows in sources.items()]
    spelled = reduce(DataFrame.unionByName, counts).groupBy("user_id").agg(
        *(F.coalesce(F.sum(F.when(F.col("source") == name, F.col("rows"))), F.lit(0)).alias(name) for name in sources))
    people = spelled.withColumn("person_id", person_id("user_id")).filter(F.col("person_id") != "")
    spellings = F.count(F.lit(1)).over(Window.partitionBy("person_id"))
    return people.withColumn("spellings", spellings).filter(F.col("spellings") > 1).select("person_id", "user_id", *sources)
