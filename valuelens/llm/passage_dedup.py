"""Remove passages that an earlier document already has, by a De Bruijn graph of word windows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from valuelens.llm.repeats import repeated_ranges, with_ranges
from valuelens.llm.windows import word_tokens


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs(doc_id, text)`` without words that a repeated window covers.

    A window is ``window`` consecutive words of one document; it is repeated if
    the same words also start in a document with a smaller ``doc_id``. Words
    are runs without ASCII white space. All windows are judged on the input.
    Returns ``doc_id, n_words, n_removed, kept_text`` with the kept words
    joined by one space. A null text has no words. Other columns are ignored.

    Windows are the edges of a De Bruijn graph. Runs of edges that always occur
    together are compacted into paths, which Spark joins compare as a
    whole; single edges are compared only where paths branch. The
    smallest ``doc_id`` of a path or edge is the source that decides.
    """
    repeated = repeated_ranges(docs, word_tokens, window, part=max(1, window * 7 // 10), anywhere=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, starts, ends in zip(rows["doc_id"], rows["text"], rows["start"], rows["end"]):
                words = (text or "").encode().split()
                kept, at = [], 0
                for start, end in ([] if starts is None else sorted(zip(starts.tolist(), ends.tolist()))):
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    return with_ranges(docs.select("doc_id", "text"), repeated, "left").mapInPandas(
        run, "doc_id long, n_words long, n_removed long, kept_text string")
