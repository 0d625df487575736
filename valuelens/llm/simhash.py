"""Near-duplicate documents by SimHash, with candidates filtered on a ring of bit segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.common import written
from valuelens.llm.components import connected_components

BITS = 64
#: A fingerprint is cut into this many equal segments, read as a ring.
SEGMENTS = 8
#: Shingles whose bits are counted at once, so that a very long text needs no more memory than this.
BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit fingerprint of one text (as a signed integer).

    ASCII letters are lower-cased and words are runs without ASCII white space.
    Bit i is set if it is set in over half of the XXH64 hashes of the text's
    shingles, repeats included. A text with fewer words is one shingle; a text
    without words has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    digest, total = xxhash.xxh64_intdigest, len(words) - k + 1
    hashes = np.fromiter((digest(joined[s:e], seed) for s, e in spans), np.uint64, total)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, total, BLOCK):
        ones += np.unpackbits(hashes[i:i + BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"],
                                "fingerprint": [simhash(t, shingle_words) for t in rows["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint long")


def find_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) ``, component_id`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their fingerprints differ in at most
    ``max_distance`` bits (0 to 3). ``component_id`` is the smallest ``doc_id``
    that links lead to, the document itself included. Null and empty texts have
    fingerprint zero and are linked like any other. Equal fingerprints are
    merged before any comparison. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    found = connected_components(_links(nodes, max_distance))
    placed = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(placed, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes within ``max_distance`` bits of each other.

    If at most ``d`` of the bits differ, then on a ring of ``m`` segments some
    start has a chain whose first ``l`` segments differ in at most ``l * d / m``
    bits, for every ``l`` (the pigeonring principle). Where that budget is below one bit,
    the segments are equal: they are the join key. The rest of the chain is
    checked length by length before a pair counts.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    if max_distance == 0:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    width = BITS // SEGMENTS
    equal = (SEGMENTS - 1) // max_distance
    starts = F.array(*(F.struct(F.lit(i).alias("start"), _rotated("fingerprint", i * width).alias("ring"))
                       for i in range(SEGMENTS)))
    rings = nodes.select("node", "fingerprint", F.explode(starts).alias("s")).select(
        "node", "fingerprint", "s.start", "s.ring", F.expr(f"shiftrightunsigned(s.ring, {BITS - equal * width})").alias("head"))
    # Beyond this many rows, pairs under one head outnumber the midpoints of its fingerprints.
    crowded = (rings.groupBy("start", "head").count()
               .where(F.col("count") > 2 * BITS ** ((max_distance + 1) // 2)).select("start", "head"))
    crowded = written(crowded, "crowded_heads")
    sparse = rings.join(crowded, ["start", "head"], "left_anti").select("start", "head", "node", "ring")
    other = sparse.select("start", "head", F.col("node").alias("b"), F.col("ring").alias("other"))
    differing = "shiftrightunsigned(ring ^ other, {})"
    chain = " AND ".join(f"bit_count({differing.format(BITS - n * width)}) <= {n * max_distance // SEGMENTS}"
                         for n in range(equal + 1, SEGMENTS + 1))
    pairs = (sparse.join(other, ["start", "head"]).where("node < b").where(chain)
             .select(F.col("node").alias("a"), "b"))
    dense = rings.join(crowded, ["start", "head"], "left_semi").select("node", "fingerprint").distinct()
    return pairs.unionByName(_links_by_midpoint(dense, max_distance))


def _rotated(name: str, by: int) -> Column:
    return F.expr(f"shiftleft({name}, {by}) | shiftrightunsigned({name}, {BITS - by})") if by else F.col(name)


def _links_by_midpoint(nodes: DataFrame, max_distance: int) -> DataFrame:
    """The same links without pairs, for fingerprints that lie close together.

    Fingerprints within two bits share one that is at most one bit from both.
    For an odd distance, one position is left out of the comparison first.
    So every node is tied to the smallest one under each such midpoint.
    """
    flips = "concat(array({0}), transform(sequence(0, 63), i -> {0} ^ shiftleft(1L, i)))"
    masked = "transform(sequence(0, 63), j -> struct(j AS gap, fingerprint & ~shiftleft(1L, j) AS point))"
    points = {
        1: masked,
        2: f"transform({flips.format('fingerprint')}, p -> struct(-1 AS gap, p AS point))",
        3: f"flatten(transform({masked}, m -> transform({flips.format('m.point')}, p -> struct(m.gap AS gap, p AS point))))",
    }[max_distance]
    near = nodes.select("node", F.explode(F.expr(points)).alias("p")).select("node", "p.gap", "p.point")
    hubs = near.groupBy("gap", "point").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return near.join(hubs, ["gap", "point"]).where("node != b").select(F.col("node").alias("a"), "b").distinct()
