"""Repeated passages and byte strings against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from valuelens.llm import jobs, passage_dedup, suffix_dedup


def texts_with_repeats(seed):
    """Made-up texts over few letters: copies, shared passages, periodic and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, other = text(30), text(14)
    docs = [text(rng.randint(0, 60)) for _ in range(15)]
    docs += [f"{text(9)} {passage} {text(9)}" for _ in range(6)] + [f"{text(5)}\n{other}  {text(3)} {other} {passage[20:]}" for _ in range(4)]
    docs += ["a " * 50, "a " * 37, "aé aé b " * 12, None, "", "  ", docs[3], docs[3], docs[18]]
    rng.shuffle(docs)
    return docs


def covered(items, window, repeated):
    """Whether each item lies in a window for which ``repeated(tuple, at)`` holds."""
    out = [False] * len(items)
    for at in range(len(items) - window + 1):
        if repeated(tuple(items[at:at + window])):
            out[at:at + window] = [True] * window
    return out


@pytest.mark.parametrize("seed, window", [(1, 10), (2, 7), (3, 3)])
def test_passages_match_brute_force(spark, seed, window):
    texts = texts_with_repeats(seed)
    docs = [(i, [w for w in (t or "").split()]) for i, t in enumerate(texts)]
    first = {}
    for i, words in docs:
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at:at + window]), i)
    expected = []
    for i, words in docs:
        gone = covered(words, window, lambda w: first[w] < i)
        expected.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    assert sorted(map(tuple, passage_dedup.remove_repeated_passages(table, window).collect())) == expected


@pytest.mark.parametrize("seed, depth", [(1, 40), (2, 23), (3, 5)])
def test_bytes_match_brute_force(spark, seed, depth):
    texts = texts_with_repeats(seed)
    docs = [(i, (t or "").encode()) for i, t in enumerate(texts)]
    places = defaultdict(int)
    for _, data in docs:
        for at in range(len(data) - depth + 1):
            places[tuple(data[at:at + depth])] += 1
    expected = []
    for i, data in docs:
        gone = covered(data, depth, lambda w: places[w] > 1)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = sorted((*r[:4], bytes(r[4])) for r in suffix_dedup.remove_repeated_bytes(table, depth).collect())
    assert got == expected


def test_an_empty_table_gives_an_empty_result(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert passage_dedup.remove_repeated_passages(none).count() == suffix_dedup.remove_repeated_bytes(none).count() == 0


def test_windows_of_50_words_and_400_bytes_and_the_digests(spark, tmp_path):
    """The jobs with their own windows, on made-up texts around those lengths."""
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(n))
    shared = text(120)
    words = shared.split()
    texts = [f"{text(20)} {shared}", f"{' '.join(words[:50])} {text(30)}", f"{text(9)} {' '.join(words[30:79])} {text(9)}",
             f"{text(3)}\n{' '.join(words[40:110])}", shared, text(300), None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    by_words, by_bytes = [], []
    first, places = {}, defaultdict(int)
    for i, t in enumerate(texts):
        own, data = (t or "").split(), (t or "").encode()
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at:at + 50]), i)
        for at in range(len(data) - 399):
            places[data[at:at + 400]] += 1
    for i, t in enumerate(texts):
        own, data = (t or "").split(), (t or "").encode()
        gone = covered(own, 50, lambda w: first[w] < i)
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        by_words.append((i, len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
        gone = covered(data, 400, lambda w: places[bytes(w)] > 1)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        by_bytes.append((i, len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    assert [r[2] for r in by_words] == [0, 50, 0, 70, 120, 0, 0, 0]
    assert sorted(map(tuple, jobs.repeated_passages(spark, str(tmp_path)).collect())) == by_words
    assert sorted(map(tuple, jobs.repeated_bytes(spark, str(tmp_path)).collect())) == by_bytes
