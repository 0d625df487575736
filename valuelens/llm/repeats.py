"""Where windows of tokens occur more than once in a corpus, without a row for each window.

Windows are sorted into groups by ever longer digits: first by a key of part of
the window, then by the whole path of windows around it, and only where paths
part by the single window. Each pass drops what is settled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.common import BROADCAST_ROWS, broadcast_if_small, written
from valuelens.llm.windows import paths, window_hashes

Tokens = Callable[[str | None], np.ndarray]
#: Rows that a task hands over at once.
BATCH = 1 << 16


def repeated_ranges(docs: DataFrame, tokens: Tokens, window: int, part: int, anywhere: bool) -> DataFrame:
    """``(doc_id, start, end)``: the tokens of ``docs(doc_id, text)`` that repeated windows cover, as separate ranges.

    With ``anywhere``, a window is repeated if it starts at any other place;
    otherwise, if it also starts in a document with a smaller ``doc_id``.
    ``part`` tokens of each window form its key: longer parts mean more, shorter paths.
    """
    docs = docs.select("doc_id", "text")
    shared = written(_shared_keys(docs, tokens, window, part, anywhere), "shared_keys")
    found = written(_paths(docs, tokens, window, part).join(broadcast_if_small(shared), "key"), "shared_paths")
    # Equal paths hold equal windows, so one of them stands for all.
    kinds = found.groupBy("key", "content").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    kinds = written(kinds, "path_kinds")
    keys = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"))
    settled = "n > 1" if anywhere else "first < doc_id"
    # A path that is the first of its kind is settled only if its key has no other kind.
    parted = "fewest = 1" if anywhere else "kinds > 1"
    open_kinds = kinds.join(keys.where(parted).select("key"), "key")
    opened = found.join(open_kinds, ["key", "content"]).where("doc_id = first").select("doc_id", "start", "count", "n")
    single = _repeated_windows(docs, written(opened, "open_paths"), tokens, window, anywhere)
    whole = found.join(kinds, ["key", "content"]).where(settled).select("doc_id", "start", "count")
    return written(_merged(whole.unionByName(single), window), "repeated_ranges")


def with_ranges(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with their ``rows``: each other column becomes an array of numbers, all in the same order.

    Few rows are broadcast.
    """
    columns = [c for c in rows.columns if c != "doc_id"]
    few = rows.limit(BROADCAST_ROWS // 2 + 1).count() <= BROADCAST_ROWS // 2
    lists = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    lists = lists.select("doc_id", *(F.col("rows")[c].alias(c) for c in columns))
    return docs.join(F.broadcast(lists) if few else lists, "doc_id", how)


def _paths(docs: DataFrame, tokens: Tokens, window: int, part: int) -> DataFrame:
    def of(rows: pd.DataFrame) -> Iterator[dict]:
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            for p in paths(tokens(text), window, part):
                yield {"key": p.key, "content": p.content, "doc_id": doc_id, "start": p.start, "count": p.count}

    return docs.mapInPandas(_in_batches(of), "key long, content long, doc_id long, start long, count long")


def _in_batches(of: Callable[[pd.DataFrame], Iterator[dict]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Gathers the many small groups of rows that ``of`` makes: columns as arrays, the first of which gives the length."""
    def joined(groups: list[dict]) -> pd.DataFrame:
        sizes = [len(next(iter(g.values()))) for g in groups]
        columns = {}
        for name, first in groups[0].items():
            values = [g[name] for g in groups]
            values = np.concatenate(values) if isinstance(first, np.ndarray) else np.repeat(np.array(values, np.int64), sizes)
            columns[name] = values.view(np.int64)
        return pd.DataFrame(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, size = [], 0
        for rows in batches:
            for group in of(rows):
                groups.append(group)
                size += len(next(iter(group.values())))
                if size >= BATCH:
                    yield joined(groups)
                    groups, size = [], 0
        if groups:
            yield joined(groups)

    return run


def _shared_keys(docs: DataFrame, tokens: Tokens, window: int, part: int, anywhere: bool) -> DataFrame:
    """Keys of windows that can be repeated: those of more than one place, or of more than one document."""
    def of(rows: pd.DataFrame) -> Iterator[dict]:
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            for p in paths(tokens(text), window, part, find_twice=anywhere):
                yield {"key": p.key, "doc_id": doc_id, "places": 1 + p.twice.astype(np.int64) if anywhere else 1}

    rows = docs.mapInPandas(_in_batches(of), "key long, doc_id long, places long")
    if anywhere:
        return rows.groupBy("key").agg(F.sum("places").alias("n")).where("n > 1").select("key")
    return rows.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")


def _repeated_windows(docs: DataFrame, opened: DataFrame, tokens: Tokens, window: int, anywhere: bool) -> DataFrame:
    """Repeated windows of the ``opened(doc_id, start, count, n)`` paths, each of which stands for ``n`` equal ones."""
    def of(rows: pd.DataFrame) -> Iterator[dict]:
        for doc_id, text, start, count, n in zip(*(rows[c] for c in ("doc_id", "text", "start", "count", "n"))):
            at, hashes = window_hashes(tokens(text), window, start, count)
            yield {"hash": hashes, "doc_id": doc_id, "start": at, "n": np.repeat(n, count)}

    rows = with_ranges(docs, opened, "inner").mapInPandas(_in_batches(of), "hash long, doc_id long, start long, n long")
    rows = written(rows, "open_windows")
    if anywhere:
        groups = rows.groupBy("hash").agg(F.sum("n").alias("places")).where("places > 1").select("hash")
        found = rows.where("n = 1").join(groups, "hash")
    else:
        groups = rows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        found = rows.join(groups, "hash").where("doc_id > low")
    return found.select("doc_id", "start", F.lit(1).cast("long").alias("count"))


def _merged(runs: DataFrame, window: int) -> DataFrame:
    """The tokens that runs of ``count`` windows from ``start`` cover, as ranges that don't touch."""
    def of(rows: pd.DataFrame) -> Iterator[dict]:
        for doc_id, start, count in zip(rows["doc_id"], rows["starts"], rows["counts"]):
            order = np.argsort(start)
            low = start[order]
            high = np.maximum.accumulate(low + count[order] - 1 + window)
            cuts = np.flatnonzero(low[1:] > high[:-1]) + 1
            yield {"start": low[np.append(0, cuts)], "end": high[np.append(cuts, len(low)) - 1], "doc_id": doc_id}

    lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return lists.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.count").alias("counts")).mapInPandas(
        _in_batches(of), "doc_id long, start long, end long")
