"""Tokenising, packing and token files against the tokenizers library and simple rules."""

from __future__ import annotations

import itertools
import os
import random
import struct
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from valuelens.llm import bins, jobs, packing, token_store, tokens

# Made up for the tests.
TEXTS = [None, "", " ", "Hello  world\n\n it's  FINE ", "éa ́x  y", "a.\x1c b\x85c", "tab\tand　wide", "<|endoftext|> x",
         "don't\r\nstop 123 4", "日本語 テキスト", "word " * 9000, "x" * 5000]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_whole_text_ids(name, special_as_text):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain.encode_special_tokens = special_as_text
    rng = random.Random(3)
    odd = ["".join(rng.choice(" \n\t\x1c a.,!'sé1") for _ in range(30)) for _ in range(2000)]
    odd += ["a<|endoftext|>b ,<|endoftext|>. x", "<|startoftext|><|endoftext|> <|ENDOFTEXT|>", "a  <|endoftext|>\n b"]
    cached = tokens.CachedTokenizer(jobs.tokenizer_file(name), special_as_text)
    for texts in (TEXTS, odd, TEXTS):
        expected = [struct.pack(f"<{len(i)}I", *i) for i in (plain.encode(t or "", add_special_tokens=False).ids for t in texts)]
        assert cached.encode(texts) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_skip_the_splitting_and_keep_their_ids(name, monkeypatch):
    """Made-up words of Latin letters never reach the slow path, which is for all other pieces."""
    rng = random.Random(5)
    letters = "abcdefgstuABCDZàéèêßÀÉÞÿø"
    text = " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 14))) for _ in range(5000))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    cached, slow = tokens.CachedTokenizer(jobs.tokenizer_file(name)), []

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            slow.extend(pieces)
            return plain.encode_batch_fast(pieces, **options)

    monkeypatch.setattr(cached, "tokenizer", Watched())
    ids = plain.encode(text + ", 12", add_special_tokens=False).ids
    assert cached.encode([text + ", 12"]) == [struct.pack(f"<{len(ids)}I", *ids)]
    assert sorted(slow) == [" 12", ","]


def test_texts_are_encoded_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(tokens, "PART", 10)
    texts = ["abcd", None, "abcd", "abcd", "a" * 35, "", "b"]
    assert [texts[p] for p in tokens.parts(texts)] == [["abcd", None, "abcd"], ["abcd"], ["a" * 35, "", "b"]]
    assert tokens.parts([]) == []


def test_encoding_many_texts_takes_little_memory():
    """Made-up words, most of them new, as in large corpora: a worker's memory must not grow with its batch."""
    rng = random.Random(7)
    texts = pa.array([" ".join(f"{rng.getrandbits(20):x}" for _ in range(1000)) for _ in range(1000)])
    cached = tokens.CachedTokenizer(jobs.tokenizer_file("word_bpe_49k.json"))
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part, _ in tokens.encoded_parts(pa.record_batch([texts], ["text"]), cached))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1000 and peak < 250e6, peak


def test_words_met_lately_stay_in_a_full_memory(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 4)
    cached, asked = tokens.CachedTokenizer(jobs.tokenizer_file("word_bpe_49k.json")), []
    look_up = cached._ids
    monkeypatch.setattr(cached, "_ids", lambda pieces: asked.extend(pieces) or look_up(pieces))
    for text in ("one two three", "four five six", "one two three"):
        cached.encode([text])
    assert len(asked) == len(set(asked)) == 6


def test_a_full_memory_starts_afresh(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 4)
    cached = tokens.CachedTokenizer(jobs.tokenizer_file("word_bpe_49k.json"))
    first = cached.encode(["one two three"])
    cached.encode(["four five six"])
    assert len(cached.seen) <= 4
    assert cached.encode(["one two three"]) == first


@pytest.mark.parametrize("seed", range(6))
def test_bins_hold_every_piece_once_and_waste_little(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 200])
    counts = {rng.randint(1, capacity): rng.randint(1, 400) for _ in range(rng.randint(1, 40))}
    plan = bins.complete_bins(counts, capacity, effort=300)
    used = dict.fromkeys(counts, 0)
    for filling in plan:
        assert filling.times > 0 and sum(s * n for s, n in filling.pieces) <= capacity
        for size, n in filling.pieces:
            used[size] += n * filling.times
    assert used == counts
    best_fit = []
    for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        fits = [i for i, room in enumerate(best_fit) if room >= size]
        if fits:
            best_fit[min(fits, key=best_fit.__getitem__)] -= size
        else:
            best_fit.append(capacity - size)
    assert sum(f.times for f in plan) <= len(best_fit)


def test_bins_find_what_best_fit_misses():
    """Best fit puts 6 with 4 and needs three bins; 6+2+2 and 4+3+3 need two."""
    assert sum(f.times for f in bins.complete_bins({6: 1, 4: 1, 3: 2, 2: 2}, 10)) == 2
    assert bins.complete_bins({}, 10) == []


def test_bins_find_the_one_full_filling_among_many():
    """2096 fits with each of 50 large pieces, but only 2096+1000+1000 leaves the others what they need."""
    counts = {2096: 1, 1000: 2, 1040: 50} | dict.fromkeys([*range(1950, 2000), *range(1057, 1107)], 1)
    assert sum(f.times for f in bins.complete_bins(counts, 4096)) == 51


def test_every_filling_that_no_piece_could_join_is_tried():
    rng = random.Random(1)
    for _ in range(300):
        room = rng.randint(0, 25)
        rest = {s: rng.randint(0, 3) for s in sorted(rng.sample(range(1, 26), 5), reverse=True) if s <= room}
        expected = set()
        for chosen in itertools.product(*(range(n + 1) for n in rest.values())):
            waste = room - sum(s * n for s, n in zip(rest, chosen))
            if waste >= 0 and all(n == rest[s] or s > waste for s, n in zip(rest, chosen)):
                expected.add(tuple((s, n) for s, n in zip(rest, chosen) if n))
        found = list(bins._fill(rest, room))
        assert len(found) == len(expected) and set(found) == expected


def test_many_small_pieces_that_fit_one_bin_are_taken_at_once():
    counts = {26: 25, 25: 25, 24: 25, 23: 25, 22: 25, 21: 25}
    assert bins.complete_bins(counts, 4096) == [bins.Filling(1, tuple(counts.items()))]


def test_packed_sequences_hold_all_ids_without_gaps(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length int").repartition(3)
    pieces = packing.token_pieces(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=64)
    placed = packing.place_pieces(pieces, 64)
    rows = placed.collect()
    cached = tokens.CachedTokenizer(jobs.tokenizer_file("word_bpe_49k.json"))
    for i, t in enumerate(TEXTS * 3):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert b"".join(bytes(r["ids"]) for r in own) == cached.encode([t])[0] + b"\x01\0\0\0"
        assert [r["start"] for r in own] == list(range(0, sum(r["length"] for r in own), 64))
    at = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= 64
    whole = packing.packed_sequences(placed).collect()
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in whole} == at
    assert packing.place_pieces(pieces.limit(0), 64).count() == 0


def test_token_files_give_back_every_document(spark, tmp_path):
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(TEXTS * 4)], "doc_id long, text string, file int").orderBy(F.rand(1))
    token_store.write_token_files(docs, str(tmp_path / "ids"), jobs.tokenizer_file("byte_bpe_50k.json"), end_id=2)
    got = sorted(map(tuple, token_store.with_checksum(token_store.read_token_files(spark, str(tmp_path / "ids"))).collect()))
    cached, start, expected = tokens.CachedTokenizer(jobs.tokenizer_file("byte_bpe_50k.json")), 0, []
    for i, ids in enumerate(cached.encode(TEXTS * 4)):
        ids += b"\x02\0\0\0"
        expected.append((i * 3, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert got == expected
