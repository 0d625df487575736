"""Input tables, read from Parquet by name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (filters and projections push into the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_snapshot")


def payment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_log")


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_centroids")


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_labels")


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "display_labels")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_csv_lines")
