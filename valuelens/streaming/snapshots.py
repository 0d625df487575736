"""Streaming merge of snapshot extracts into the current-customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from valuelens.operators.upsert import CustomerTable

SNAPSHOT_SCHEMA = ("user_id STRING, gender INT, age INT, last_pay_time STRING, pay_num DOUBLE, pay_times INT, "
                   "extract_ts TIMESTAMP_NTZ, remark STRING")


def start_snapshot_upsert(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = 1, once: bool = True) -> StreamingQuery:
    """Merge every micro-batch of extract files into the current-customer table at ``table_root``.

    The merge is order-independent and idempotent, so a batch replayed after
    a restart, or an older extract arriving late, leaves the table as it should be.
    """
    table = CustomerTable(spark, table_root)
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def current_customers(spark: SparkSession, table_root: str) -> DataFrame:
    return CustomerTable(spark, table_root).current()
