"""Remove byte strings that occur more than once, by a radix sort of suffixes to a fixed depth."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from valuelens.llm.repeats import repeated_ranges, with_ranges
from valuelens.llm.windows import byte_tokens


def remove_repeated_bytes(docs: DataFrame, depth: int = 400) -> DataFrame:
    """``docs(doc_id, text)`` without bytes that a repeated string of ``depth`` bytes covers.

    A string is repeated if it also starts anywhere else, in the same document
    or another, overlaps included. Strings don't cross documents, and all are
    judged on the input. Returns ``doc_id, n_bytes, n_removed, n_spans`` (removed runs) and
    ``kept`` (the other bytes, which may split a character). A null text is
    empty. Other columns are ignored.

    Suffixes need sorting only to ``depth``: those equal so far are the
    repeated strings. Each pass sorts by the next digit and drops groups of one.
    Digits are hashes of parts of the string, chosen by its own content, so
    neighbouring suffixes share a row as long as they stay together.
    """
    repeated = repeated_ranges(docs, byte_tokens, depth, part=max(1, depth * 17 // 20), anywhere=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, starts, ends in zip(rows["doc_id"], rows["text"], rows["start"], rows["end"]):
                data = (text or "").encode()
                spans = ([] if starts is None else sorted(zip(starts.tolist(), ends.tolist())))
                cuts = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                out.append((doc_id, len(data), len(data) - len(kept), len(spans), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_ranges(docs.select("doc_id", "text"), repeated, "left").mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
