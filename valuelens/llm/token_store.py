"""Token ids in ORC files that are sorted by document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.llm.tokens import encoded_parts, tokenizer_in_task

SCHEMA = "doc_id long, file int, start_in_file long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write the ids of ``docs(doc_id, text)`` to a new folder ``path``, in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``; a null or empty text has no others.
    ORC run-length encodes the integers. Its stripes can be read in parallel,
    and its row indexes and the Bloom filter on ``doc_id`` let a reader that looks for
    some documents skip the rest. Files are numbered in document order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, file, start = tokenizer_in_task(tokenizer_json), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        for rows in batches:
            for part, ids in encoded_parts(rows, tokenizer):
                ids = [x + end for x in ids]
                ends = np.cumsum([len(x) // 4 for x in ids])
                starts = np.concatenate(([0], ends[:-1]))
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(ids), file, np.int32)), pa.array(start + starts),
                     pa.array(ends - starts), lists], ["doc_id", "file", "start_in_file", "n_tokens", "ids"])
                start += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(run, SCHEMA).write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document; ``start`` counts the ids of all documents before it."""
    stored = spark.read.schema(SCHEMA).orc(path)
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def with_checksum(rows: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of ``ids``: the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [c for c in rows.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            lists = part.column("ids")
            ids, at = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[s:e]) for s, e in zip(at, at[1:])]
            yield part.select(kept).append_column("ids_crc32", pa.array(sums, pa.int64()))

    return rows.mapInArrow(run, rows.select(*kept).schema.add("ids_crc32", "long"))
