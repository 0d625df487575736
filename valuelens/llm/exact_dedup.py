"""Exact duplicate documents: one 128-bit hash per text, then a comparison of the texts themselves."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.common import text_or_empty

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_LARGEST_ID = Decimal(2**63 - 1)
_IDS = Decimal(2**64)


def find_exact_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: its group of equal texts and whether it stays.

    Texts are equal when they are identical without white space; a null text
    counts as empty, so all empty texts form one group. Of equal texts the one
    with the most code points stays, then the smallest ``doc_id``. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``; other columns of
    ``docs`` are ignored. Rows that repeat both id and text share one verdict.

    Groups are keyed by ``content_hash`` and by the text, so a hash collision
    cannot merge different texts. Each task combines its own copies before the
    shuffle, so a text with very many copies travels once per task.
    """
    rows = docs.select("doc_id", text_or_empty("text").alias("text")).select(
        "doc_id", F.length("text").alias("points"), F.regexp_replace("text", WHITE_SPACE, "").alias("content"))
    rows = rows.withColumn("hash", content_hash(F.col("content")))
    # The longest text, then the smallest id, as one number: aggregated in place, unlike a struct.
    rank = F.col("points") * F.lit(_IDS) + (F.lit(_LARGEST_ID) - F.col("doc_id"))
    groups = (rows.groupBy("hash", "content").agg(F.max(rank).alias("best"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select("hash", F.sha2("content", 256).alias("text_sha256"), "group_size",
                      (F.lit(_LARGEST_ID) - F.col("best") % F.lit(_IDS)).cast("long").alias("keep_id")))
    members = rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    return (members.join(groups, ["hash", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("doc_id") == F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256"))
