"""Pack tokenised documents into training sequences of one length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.bins import complete_bins
from valuelens.llm.common import written
from valuelens.llm.tokens import encoded_parts, tokenizer_in_task


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise ``docs(doc_id, text)``, end each document with ``end_id`` and cut it every ``capacity`` ids.

    Returns ``doc_id, piece`` (from 0) ``, start`` (ids of the document before
    it) ``, length, ids`` (little-endian unsigned 32-bit integers). A null or empty text is
    its end id alone. The pieces are written once; ``batch`` and ``nth`` count
    those of equal length within the task that wrote them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = tokenizer_in_task(tokenizer_json), Counter()
        batch, end = TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        for rows in batches:
            for part, encoded in encoded_parts(rows, tokenizer):
                out = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at:at + 4 * capacity]
                        length = len(cut) // 4
                        out.append((doc_id, piece, at // 4, length, cut, batch, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types.types)], schema=types)

    schema = "doc_id long, piece int, start long, length long, ids binary, batch int, nth long"
    types = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                       ("ids", pa.binary()), ("batch", pa.int32()), ("nth", pa.int64())])
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return written(texts.mapInArrow(run, schema), "token_pieces", compression="zstd")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each of ``pieces(length, batch, nth, ...)`` a ``sequence_id`` and its ``offset`` there.

    Sequences are filled by bin completion on the number of pieces of each
    length: at most ``capacity`` numbers, whatever the size of the corpus. The
    plan says which ranks among the pieces of a length go where; ranks come from
    counts per task, so pieces of one length never meet in one task. Other
    columns are kept. An empty table gives an empty result.
    """
    counts = pieces.groupBy("length", "batch").count()
    before = Window.partitionBy("length").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "batch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(lengths, capacity)
    ranked = pieces.join(first, ["length", "batch"]).withColumn("rank", F.col("first") + F.col("nth"))
    kept = [c for c in pieces.columns if c not in ("batch", "nth")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            length, rank = rows["length"].to_numpy(), rows["rank"].to_numpy()
            at = np.searchsorted(slots["key"], _key(length, rank), side="right") - 1
            turn = rank - slots["first"][at]
            each = slots["each"][at]
            yield rows[kept].assign(sequence_id=slots["sequence"][at] + turn // each,
                                    offset=slots["offset"][at] + turn % each * length)

    schema = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*kept, "rank").mapInPandas(run, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: each sequence's ids in order, from :func:`place_pieces` rows with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.expr("aggregate(parts, X'', (all, p) -> all || p.ids)").alias("ids"))


def _key(length, rank):
    """Orders by length, then rank; a length has fewer than 2**48 pieces."""
    return np.asarray(length, np.int64) * (1 << 48) + rank


def _slots(lengths: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: from rank ``first`` on, ``each`` to a sequence, from ``sequence`` and ``offset`` on."""
    rows, placed, sequence = [], Counter(), 0
    for filling in complete_bins(lengths, capacity):
        offset = 0
        for length, each in filling.pieces:
            rows.append((_key(length, placed[length]), placed[length], each, sequence, offset))
            placed[length] += each * filling.times
            offset += each * length
        sequence += filling.times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("key", "first", "each", "sequence", "offset"), table.T))
