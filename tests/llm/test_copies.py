"""Exact copies, near copies and connected components against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from valuelens.llm import components, exact_dedup, simhash

DOCS = "doc_id long, text string, keep_id string, hash long"


def docs_of(spark, texts):
    """Documents with ids from 0 and two columns whose names clash with the results'."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


# Made up for the tests.
ODD_TEXTS = [None, "", " \t\n", "a b", "ab", "a  b\n", "a b", "word " * 3000, "word" * 3000, "Ünï cødé", "Ünïcødé", "a b"]


def exact_expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                  for k, g in groups.items() for _, i in g)


@pytest.mark.parametrize("texts", [ODD_TEXTS, []])
def test_exact_copies_match_brute_force(spark, texts):
    got = exact_dedup.find_exact_copies(docs_of(spark, texts)).collect()
    assert sorted(map(tuple, got)) == exact_expected(texts)


def test_exact_copies_survive_hash_collisions(spark):
    got = exact_dedup.find_exact_copies(docs_of(spark, ODD_TEXTS), content_hash=lambda text: F.length(text) % 2).collect()
    assert sorted(map(tuple, got)) == exact_expected(ODD_TEXTS)


def fingerprint(text, k=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    lowest = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            x = stack.pop()
            if x not in lowest:
                lowest[x] = start
                stack += [y for y in nodes if y not in lowest and linked(x, y)]
    return lowest


def test_near_copies_match_brute_force(spark):
    rng = random.Random(7)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(300)) for _ in range(8)]
    texts = [*ODD_TEXTS, *base, *(b.replace("aaa", "AAA", 3) for b in base), *(b + " end" for b in base), "one two"]
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    expected = reachable(prints, lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 2)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.find_near_copies(docs_of(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert simhash.find_near_copies(docs_of(spark, [])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("crowd", [40, 700])
def test_fingerprint_links_connect_what_lies_within_the_distance(spark, distance, crowd):
    """One crowd of fingerprints within a few bits of each other and some far ones."""
    rng = random.Random(distance)
    flipped = lambda x, n: x ^ sum(1 << i for i in rng.sample(range(64), n))
    prints = sorted({flipped(0x0123456789ABCDEF, rng.randint(0, 3)) for _ in range(crowd)} | {rng.getrandbits(64) for _ in range(50)})
    nodes = dict(enumerate(prints))
    signed = lambda x: x - (x >> 63 << 64)
    table = spark.createDataFrame([(i, signed(p)) for i, p in nodes.items()], "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in components.connected_components(simhash._links(table, distance)).collect()}
    expected = reachable(nodes, lambda x, y: (nodes[x] ^ nodes[y]).bit_count() <= distance)
    assert {i: found.get(i, i) for i in nodes} == expected


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    odd = [(5, 5), (200, 201), (201, 200), (200, 201), (None, 3), (300, 300)]
    got = components.connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()
    expected = {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert sorted(map(tuple, got)) == sorted(expected.items())
