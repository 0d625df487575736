"""Encode and decode a corpus with byte-level BPE, doing the chunks that documents share only once."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.byte_bpe import ByteBpe, byte_bpe_in_task
from valuelens.llm.common import broadcast_below, broadcast_if_small, written
from valuelens.llm.windows import BYTE_HASHES, SLICE, RollingHash, mixed

#: Bytes whose rolling hash decides whether a chunk ends, the mean length of chunks, and their least length.
LOOK_BACK, MEAN_BYTES, LEAST_BYTES = 32, 512, 64
#: Where both the text before and the text after encode as they do together: no token spans a blank that follows a word.
SURE_SPLIT = re.compile(r"(?<=\S) ")


def chunks(text: str | None) -> list[str]:
    """Cut ``text`` where its own content says so: equal passages have equal chunks, but for their edges."""
    data = (text or "").encode()
    ends, last = [], 0
    codes = np.frombuffer(data, np.uint8)
    for low in range(0, len(data) - LOOK_BACK, SLICE):
        piece = codes[low:low + SLICE + LOOK_BACK]
        hashes = mixed(RollingHash(BYTE_HASHES[piece[:-1]]).every(LOOK_BACK))
        chosen = (hashes % np.uint64(MEAN_BYTES) == 0) & (piece[LOOK_BACK:] & 0xC0 != 0x80)  # never within a character
        for end in (np.flatnonzero(chosen) + low + LOOK_BACK).tolist():
            if end - last >= LEAST_BYTES:
                ends.append(end)
                last = end
    return [data[a:b].decode() for a, b in zip([0, *ends], [*ends, len(data)]) if a < b]


def split_at_edges(chunk: str) -> tuple[str, str, str] | None:
    """The chunk's cut first word, what is sure to encode alike in any text, and its last word; None if nothing is sure."""
    first = SURE_SPLIT.search(chunk)
    if first is None:
        return None
    last = max(first.start(), _last_split(chunk))
    return chunk[:first.start()], chunk[first.start():last], chunk[last:]


def _last_split(chunk: str) -> int:
    at = len(chunk)
    while (at := chunk.rfind(" ", 0, at)) > 0:
        if not chunk[at - 1].isspace():
            return at
    return 0


def digest_of(chunk: str) -> tuple[int, int]:
    """The chunk's 128-bit hash as two signed 64-bit integers."""
    return struct.unpack("<qq", xxhash.xxh3_128_digest(chunk.encode()))


def join_chunks(parts: list[str], known: dict[tuple[int, int], np.ndarray], bpe: ByteBpe) -> np.ndarray:
    """Ids of the text that ``parts`` make up; ``known`` has those of the sure middle of some chunks, by digest.

    Each join is encoded anew, from the last sure place before it to the next one
    after it. The stretch grows over chunks without such a place until both sides agree.
    """
    ids, open_text = [], []
    for part in parts:
        edges = split_at_edges(part)
        if edges is None:
            open_text.append(part)
            continue
        before, middle, after = edges
        ids.append(bpe.encode("".join([*open_text, before])))
        found = known.get(digest_of(part)) if known else None
        ids.append(bpe.encode(middle) if found is None else found)
        open_text = [after]
    ids.append(bpe.encode("".join(open_text)))
    return np.concatenate([np.asarray(x, "<u4") for x in ids])


def encode_shared_chunks_once(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and decode the ids again.

    Returns ``doc_id, ids`` (little-endian unsigned 32-bit integers) ``, n_tokens, decoded``
    for every row. A null text counts as empty and has no ids. Repeated and missing
    ``doc_id`` keep a row each; other columns are ignored, and an empty table gives an empty result.

    A rolling hash cuts texts into chunks. Those that several documents have are
    encoded once, in one of them, and joined to all; each document then encodes
    only the rest and the joins.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    held = written(rows.select("row", "text").mapInPandas(_digests, "row long, high long, low long"), "chunks")
    shared = held.groupBy("high", "low").agg(F.count("*").alias("n"), F.min("row").alias("row")).where("n > 1").drop("n")
    shared = written(shared, "shared_chunks")
    wanted = shared.groupBy("row").agg(F.collect_list(F.struct("high", "low")).alias("digests"))
    wanted = broadcast_below(written(wanted, "chunk_sources"), 16 * (F.size("digests") + 4))

    def encode_wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe_in_task(tokenizer_json)
        for batch in batches:
            for text, digests in zip(batch["text"], batch["digests"]):
                here, out = {(d["high"], d["low"]) for d in digests}, []
                for part in chunks(text):
                    key, edges = digest_of(part), split_at_edges(part)
                    if key in here and edges is not None:
                        out.append((*key, np.array(bpe.encode(edges[1]), "<u4").tobytes()))
                yield pd.DataFrame(out, columns=["high", "low", "ids"])

    encoded = rows.join(wanted, "row").select("text", "digests").mapInPandas(encode_wanted, "high long, low long, ids binary")
    encoded = written(encoded.dropDuplicates(["high", "low"]), "encoded_chunks", compression="zstd")
    reused = (held.distinct().join(broadcast_below(encoded, F.length("ids") + 40), ["high", "low"])
              .groupBy("row").agg(F.collect_list(F.struct("high", "low", "ids")).alias("reused")))
    sharing = held.join(broadcast_if_small(encoded.select("high", "low")), ["high", "low"]).select("row").distinct()
    sharing = broadcast_if_small(written(sharing, "sharing_rows"))
    # Only texts that share chunks move to where their ids are.
    joined = rows.join(sharing, "row", "left_semi").join(reused, "row").select("doc_id", "text", "reused")
    alone = rows.join(sharing, "row", "left_anti").select("doc_id", "text", F.lit(None).cast(reused.schema["reused"].dataType))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe_in_task(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), 200):
                some, out = batch[at:at + 200], []
                for text, reuse in zip(some["text"], some["reused"]):
                    known = {} if reuse is None else {(r["high"], r["low"]): np.frombuffer(r["ids"], "<u4") for r in reuse}
                    ids = join_chunks(chunks(text), known, bpe)
                    out.append((ids.tobytes(), len(ids), bpe.decode(ids.tolist())))
                result = pd.DataFrame(out, columns=["ids", "n_tokens", "decoded"])
                result.insert(0, "doc_id", some["doc_id"].to_numpy())
                yield result

    return joined.union(alone).mapInPandas(
        finish, "doc_id long, ids binary, n_tokens long, decoded string")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row's chunks, repeated ones once."""
    for batch in batches:
        out = [(row, *digest) for row, text in zip(batch["row"], batch["text"]) for digest in {digest_of(c) for c in chunks(text)}]
        yield pd.DataFrame(out, columns=["row", "high", "low"])
