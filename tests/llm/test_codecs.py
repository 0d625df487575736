"""Chunk-wise encoding, whitening and tokenizer alignment against the libraries and brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from valuelens.llm import alignment, byte_bpe, chunk_codec, jobs, whitening

# Made up for the tests.
TEXTS = [None, "", " ", "  two  blanks ", "éa ́x  y", "a.\x1c b\x85c", "tab\tand　wide", "<|endoftext|> x", "<s>a</s> ▁b",
         "don't\r\nstop 123 4", "日本語 テキスト", "word " * 9000, "x" * 5000, "a b  c", "<|endo ftext|>", "😀" * 300]


@pytest.fixture(scope="module")
def bpe_file():
    return jobs.tokenizer_file("byte_bpe_50k.json")


def random_texts(seed, count, length):
    rng = random.Random(seed)
    some = [" ", "  ", "\n", "a", "b", "'s", "é", "漢", "<|endoftext|>", "12", ".", "the", " cat", " ", "\x1c", "ing"]
    return ["".join(rng.choices(some, k=rng.randint(0, length))) for _ in range(count)]


def test_byte_bpe_gives_the_ids_of_the_library(bpe_file):
    mine, plain = byte_bpe.ByteBpe(bpe_file), Tokenizer.from_str(bpe_file)
    texts = [t or "" for t in TEXTS] + random_texts(1, 2000, 12) + [" " * 300_000]
    for added in (True, False):
        plain.encode_special_tokens = not added
        for text in texts:
            ids = plain.encode(text, add_special_tokens=False).ids
            assert mine.encode(text, added_tokens=added) == ids
            assert mine.decode(ids) == plain.decode(ids, skip_special_tokens=False)


def test_chunks_are_the_text_and_follow_its_content():
    rng = random.Random(2)
    shared = " ".join(rng.choice(["alpha", "bétá", "gamma", "漢字"]) + str(rng.randint(0, 999)) for _ in range(3000))
    cut = [chunk_codec.chunks(start + shared) for start in ("", "another start " * 9)]
    assert ["".join(c) for c in cut] == [shared, "another start " * 9 + shared]
    assert len(set(cut[0]) & set(cut[1])) > 0.9 * len(cut[0]) > 10
    assert chunk_codec.chunks(None) == chunk_codec.chunks("") == []


@pytest.mark.parametrize("mean, least", [(512, 64), (8, 1)])
def test_joined_chunks_encode_as_the_whole_text(spark, bpe_file, monkeypatch, mean, least):
    plain = Tokenizer.from_str(bpe_file)
    mine = byte_bpe.ByteBpe(bpe_file)
    monkeypatch.setattr(chunk_codec, "MEAN_BYTES", mean)
    monkeypatch.setattr(chunk_codec, "LEAST_BYTES", least)
    for text in random_texts(3, 300, 400):
        parts = chunk_codec.chunks(text)
        known = {chunk_codec.digest_of(p): np.array(mine.encode(e[1]), "<u4")
                 for p in parts[::2] if (e := chunk_codec.split_at_edges(p))}
        assert chunk_codec.join_chunks(parts, known, mine).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_a_corpus_with_shared_chunks(spark, bpe_file):
    passage = "".join(f"sentence {i} of a shared passage. " for i in range(300))
    texts = TEXTS + [passage, "before " + passage, passage + "after", passage]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(3, passage, 1, "x"), (3, passage, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, ids string")
    plain = Tokenizer.from_str(bpe_file)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, np.array(ids, "<u4").tobytes(), len(ids), text or ""] += 1
    result = chunk_codec.encode_shared_chunks_once(docs, bpe_file)
    assert Counter((r.doc_id, bytes(r.ids), r.n_tokens, r.decoded) for r in result.collect()) == expected
    assert chunk_codec.encode_shared_chunks_once(docs.limit(0), bpe_file).count() == 0


VECTORS = "vec_id long, embedding array<float>, component int, w string"


def test_whitening_is_exact_and_uncorrelated(spark):
    rng = np.random.default_rng(4)
    mixed = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    bad = [None, [], [1.0] * 5, [1.0] * 5 + [None], [math.nan] + [1.0] * 5, [math.inf] + [1.0] * 5]
    rows = [(i, v, 0, "x") for i, v in enumerate(mixed + [mixed[0]] + bad)]
    result = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=4).toPandas()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in mixed + [mixed[0]]], object)
    n, sums = len(x), x.sum(axis=0)
    assert set(result["vec_id"]) == set(range(n)) and len(result) == 4 * n and set(result["n"]) == {n}
    deviation = [int(sum((n * v - s)**2 for v, s in zip(row, sums))) for row in x]
    assert result.groupby("vec_id")["deviation"].first().tolist() == deviation

    centred = np.array([[float(Fraction(n * int(v) - int(s), n)) for v, s in zip(row, sums)] for row in x])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for k in range(4):
        mine = result[result["component"] == k + 1].sort_values("vec_id")
        expected = centred @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(mine["whitened"] - sign * expected).max() for sign in (1, -1)) < 1e-8
        assert mine["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
    assert result["identity_error"].max() < 1e-8


def test_covariance_from_squares_of_very_large_integers():
    y = np.array([[2**40, -3], [5, 2**41], [-2**40, 8]], object)
    rest = y.sum(axis=0).tolist()
    got = whitening.covariance_from_squares(list(whitening._squares(y)), rest, 3)
    for i in range(2):
        for j in range(2):
            exact = Fraction(sum((3 * r[i] - rest[i]) * (3 * r[j] - rest[j]) for r in y.tolist()), 27)
            assert got[i, j] == float(exact)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    result = whitening.whiten(spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(vectors)], VECTORS))
    assert result.count() == 0
    assert result.columns[:7] == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_alignment_equals_comparing_all_tokens(spark, bpe_file):
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    a_side, b_side = Tokenizer.from_str(bpe_file), sentencepiece.SentencePieceProcessor(model_proto=model)
    a_side.encode_special_tokens = True
    letters = byte_bpe.byte_letters()
    texts = [t if t is None else t[:600] for t in TEXTS] + random_texts(5, 40, 30) + ["the cat sat on the mat"] * 3
    expected, links_of, counts = [], [], Counter()
    for i, text in enumerate(texts):
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(b_side.id_to_piece(t)[3:5], 16)]) if b_side.is_byte(t) else
                   b_side.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            a = b = a_bytes = b_bytes = []
        spans = [[(sum(map(len, side[:k])), sum(map(len, side[:k + 1]))) for k in range(len(side))] for side in (a_bytes, b_bytes)]
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ["|".join(",".join(str(t) for t, (_, e) in zip(ids, span) if low < e <= high)
                           for ids, span in zip((a, b), spans)) for low, high in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        expected.append([i, len(a), len(b), len(groups), len(links), digest])
        links_of.append(links)
        counts.update(links)
    top = defaultdict(int)
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    for row, links in zip(expected, links_of):
        row[5:5] = [sum(counts[x, y] == top[y] for x, y in links), sum(counts[k] for k in links)]
    assert sum(r[1] > 0 for r in expected) > 40
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair int, count string")
    result = alignment.align_tokenizers(docs, bpe_file, model)
    assert sorted(map(list, result.collect())) == expected
    assert alignment.align_tokenizers(docs.limit(0), bpe_file, model).count() == 0
    assert alignment.align_tokenizers(docs.unionAll(docs), bpe_file, model).count() == 2 * len(texts)
