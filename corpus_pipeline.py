"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept. All but the last return documents
with all their columns and ``row_key``, which the first stage adds: ids may be
missing or repeated, so rows are judged and dropped by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import exact_dedup, jobs, simhash
from valuelens.llm.common import broadcast_if_small, written
from valuelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers accept."""
    docs = with_row_keys(docs)
    return _without(docs, jobs.score_toxicity(_by_key(docs), data_dir).where("toxic"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.find_exact_copies(_by_key(docs)).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with similar fingerprints: the one with the smallest id."""
    copies = simhash.find_near_copies(_by_key(docs), shingle_words=3, max_distance=2)
    return _without(docs, copies.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, jobs.find_leaks(_by_key(docs), data_dir))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    placed = jobs.pack(_by_key(docs))
    other = written(docs.where("NOT doc_id <=> row_key").select("row_key", F.col("doc_id").alias("given_id")), "given_ids")
    given = F.when(F.col("row_key").isNull(), F.col("doc_id")).otherwise(F.col("given_id"))
    return (placed.join(broadcast_if_small(other), placed["doc_id"] == other["row_key"], "left")
            .withColumn("doc_id", given).select(placed.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back before the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline_" + name.replace(" ", "_"))
    return docs


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, written once, with a unique ``row_key``.

    It is the ``doc_id`` of the first row that has it, so the smallest id still
    decides which copy stays. Rows without an id and further rows of one id get numbers above all ids.
    """
    rows = written(docs.withColumn("row_key", F.monotonically_increasing_id()), "documents_with_keys")
    largest = rows.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    firsts = (rows.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("repeated_id"))
              .agg(F.min("row_key").alias("first_row"), F.count("*").alias("n")).where("n > 1").drop("n"))
    firsts = written(firsts, "repeated_ids")
    has_own = F.col("doc_id").isNotNull() & (F.col("first_row").isNull() | (F.col("first_row") == F.col("row_key")))
    key = F.when(has_own, F.col("doc_id")).otherwise(F.col("row_key") + F.lit(largest + 1))
    return (rows.join(broadcast_if_small(firsts), rows["doc_id"] == firsts["repeated_id"], "left")
            .withColumn("row_key", key).drop("repeated_id", "first_row"))


def _by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with their keys in place of their ids."""
    return docs.withColumn("doc_id", F.col("row_key"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a ``doc_id`` of ``rejected``."""
    keys = written(rejected.select(F.col("doc_id").alias("rejected_key")).distinct(), "rejected_keys")
    return docs.join(broadcast_if_small(keys), docs["row_key"] == keys["rejected_key"], "left_anti")
