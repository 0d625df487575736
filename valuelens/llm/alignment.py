"""Align the tokens of two tokenizers over the same text, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.byte_bpe import byte_bpe_in_task
from valuelens.llm.common import broadcast_if_small, written

#: Tokens aligned at once, but for a single longer text.
TOKENS = 1 << 19


def align_tokenizers(docs: DataFrame, byte_bpe_json: str, sentencepiece_model: bytes) -> DataFrame:
    """Align a byte-level BPE (A) with a SentencePiece model (B) on ``docs(doc_id, text)``.

    Both encode a blank and the text; the strings of special tokens are plain text. A
    text has no tokens if it is null or empty or either side's tokens don't give back its
    bytes, as a model that normalises text may do. Places where a token ends on both sides cut the tokens into
    groups; an A and a B token are linked if they share a byte. A link's count says how often its two ids are linked in the corpus.

    Returns for every row ``doc_id, n_a, n_b, n_groups, n_links, n_best`` (links to the A id that has its B id's
    highest count, ties included) ``, count_sum`` (over all links) and ``groups_sha256`` of the groups as
    ``a1,a2|b1;a3|b2,b3`` (empty without tokens). Rows with equal or missing ``doc_id`` stay apart, other
    columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = _Pair(byte_bpe_json, sentencepiece_model)
        for rows in batches:
            for low, high in _slices(rows["text"]):
                some = rows[low:high]
                yield pair.align(some["text"]).assign(doc_id=some["doc_id"].to_numpy())

    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<int>")
    aligned = docs.select("doc_id", "text").mapInPandas(run, schema).withColumn("row", F.monotonically_increasing_id())
    aligned = written(aligned, "aligned_tokens", compression="zstd")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).toDF("row", "pair", "times")
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    b_id = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = F.col("count") == F.max("count").over(Window.partitionBy(b_id))  # at most one row for each id of A
    counts = written(counts.select("pair", "count", best.alias("best")), "pair_counts")
    scores = links.join(broadcast_if_small(counts), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def coalesce_intervals(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group and link two ways to cut the same bytes, given where the tokens of each end.

    Tokens of both sides are sorted by start. A group breaks where a token starts at the
    running maximum of the ends before it. Within groups, overlaps expand to links: at each
    start, the latest tokens of both sides share the next byte. Returns the sorted tokens (B's counted after
    A's), whether each opens a group, and the A and B token of every link.
    """
    n_a = len(a_end)
    starts = np.concatenate(([0], a_end[:-1], [0], b_end[:-1]))
    side = np.repeat([0, 1], [n_a, len(b_end)])
    order = np.lexsort((side, starts))
    start = starts[order]
    reached = np.maximum.accumulate(np.concatenate((a_end, b_end))[order])
    opens = np.append(True, start[1:] >= reached[:-1])
    last_at_start = np.append(start[1:] > start[:-1], True)
    of_b = np.cumsum(side[order])
    return order, opens, (np.arange(len(order)) - of_b)[last_at_start], (of_b - 1)[last_at_start]


class _Pair:
    def __init__(self, byte_bpe_json: str, sentencepiece_model: bytes):
        self.a = byte_bpe_in_task(byte_bpe_json)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in side], np.int64) for side in (self.a.token_bytes, self.b_bytes)]
        # Every id as text, with each separator that can follow it.
        ids = range(max(len(self.a.token_bytes), len(self.b_bytes)))
        self.written = np.array([[f"{i}{sep}" for i in ids] for sep in ",|;"], object)

    def align(self, texts: pd.Series) -> pd.DataFrame:
        a, b = [], []
        for text in texts:
            ids = (self.a.encode(" " + text, added_tokens=False), self.b.encode(text)) if text else ([], [])
            if text:
                data = (" " + text).encode()
                if any(b"".join(map(of.__getitem__, i)) != data for of, i in zip((self.a.token_bytes, self.b_bytes), ids)):
                    ids = [], []
            a.append(ids[0])
            b.append(ids[1])
        n_a, n_b = (np.array([len(i) for i in side], np.int64) for side in (a, b))
        out = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": None, "times": None})
        if n_a.any():
            self._fill(out, np.concatenate([np.array(i, np.int64) for i in a]), np.concatenate([np.array(i, np.int64) for i in b]))
        return out

    def _fill(self, out: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> None:
        """Groups and links of all texts at once: laid end to end, they break between texts anyway."""
        order, opens, link_a, link_b = coalesce_intervals(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        of_text = np.repeat(np.arange(len(out)), out["n_a"])
        size = len(out)
        out["n_groups"] = np.bincount(np.concatenate((of_text, np.repeat(np.arange(size), out["n_b"])))[order][opens], minlength=size)
        out["n_links"] = np.bincount(of_text[link_a], minlength=size)

        side = order >= len(a)
        listed = np.lexsort((side, np.cumsum(opens)))  # within a group, A's tokens before B's
        side, group = side[listed], np.cumsum(opens)[listed]
        separator = np.where(np.append(group[1:] > group[:-1], True), 2, np.append(side[1:] != side[:-1], False))
        text = self.written[separator, np.concatenate((a, b))[order[listed]]].tolist()
        ends = np.cumsum(out["n_a"] + out["n_b"]).tolist()
        out["groups_sha256"] = [hashlib.sha256("".join(text[low:high])[:-1].encode()).hexdigest() if high > low else ""
                                for low, high in zip([0, *ends], ends)]

        pair, text_of = a[link_a] << 32 | b[link_b], of_text[link_a]
        order = np.lexsort((pair, text_of))
        pair, text_of = pair[order], text_of[order]
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text_of[1:] != text_of[:-1])))
        times = np.diff(np.append(first, len(pair))).astype(np.int32)
        cuts = np.searchsorted(text_of[first], np.arange(1, size))
        out["pairs"], out["times"] = np.split(pair[first], cuts), np.split(times, cuts)


def _slices(texts: pd.Series) -> Iterator[tuple[int, int]]:
    """Ranges of rows that have about ``TOKENS`` tokens together."""
    low, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= 2 * TOKENS:
            yield low, i + 1
            low, held = i + 1, 0
    if low < len(texts):
        yield low, len(texts)
