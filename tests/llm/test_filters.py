"""Benchmark decontamination and toxicity on small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from valuelens.llm import decontaminate, jobs, toxicity


def bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_decontamination_matches_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    text = lambda n: [word() for _ in range(n)]
    items = [text(rng.randint(12, 60)) for _ in range(12)] + [text(3), []]
    items.append(items[0])
    docs = [text(rng.randint(0, 150)) for _ in range(10)]
    for k, item in enumerate(items[:12]):
        docs.append(text(20) + item + text(k))
        changed = list(item)
        changed[len(item) // 2] = "changed"
        docs += [text(4) + changed, text(3) + item[:len(item) * 9 // 10], item[2:] + text(30), item * 2]
    expected = {}
    for i, words in enumerate(docs):
        for j, item in enumerate(items):
            size = len(item) - 4
            for at in range(len(words) - 4 if size > 0 else 0):
                ours = bag(words[at:at + len(item)])
                alike = (ours & bag(item)).total() / (ours | bag(item)).total()
                if alike >= 0.8:
                    expected[i, j] = max(expected.get((i, j), 0), alike)
    rows = [(i, ", ".join(w).upper() + "!?", 0) for i, w in enumerate(docs)] + [(900, None, 0), (901, "", 0), (902, "...", 0)]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string, size int"),
                                               spark.createDataFrame([(j, " ".join(t)) for j, t in enumerate(items)] + [(None, "a b c d e f g")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()} == pytest.approx(expected)


def test_decontamination_finds_items_that_the_text_cuts_off(spark):
    """Texts that end when 80 to 85 % of an item's shingles are there."""
    rng = random.Random(3)
    items, docs, expected = [], [], {}
    for i in range(400):
        size = rng.randint(25, 55)
        there = rng.randint(-(-size * 4 // 5), size * 17 // 20)
        words = [f"w{rng.getrandbits(40)}" for _ in range(size + 4)]
        items.append((i, " ".join(words)))
        docs.append((i, " ".join(["before", *words[:there + 4]])))
        expected[i, i] = there / size
    found = decontaminate.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()} == pytest.approx(expected)


def test_repeated_rows_and_hits_across_stretches_are_found(spark):
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.getrandbits(40)}" for _ in range(40))) for i in range(60)]
    whole = " ".join(text for _, text in items)
    docs = [(1, whole), (1, whole), (2, items[3][1]), (2, items[4][1]), (3, "before " * 1010 + items[5][1])]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items + items[:9], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): (r["start_word"], r["n_words"], r["similarity"]) for r in found} == {
        (1, i): (40 * i, 40, 1.0) for i in range(60)} | {(2, 3): (0, 40, 1.0), (2, 4): (0, 40, 1.0), (3, 5): (1010, 40, 1.0)}
    assert len(found) == 63


def test_unrelated_windows_are_no_candidates(spark):
    """Bags of one size whose shingles are drawn from the same 5,000."""
    rng = random.Random(6)
    known = [rng.getrandbits(63) for _ in range(5_000)]
    bags = [(i, 40, sorted((1, shingle) for shingle in rng.sample(known, 40))) for i in range(600)]
    bag = "array<struct<n: long, shingle: long>>"
    windows = spark.createDataFrame(bags[:300] + [(900, *bags[300][1:])], f"window long, size int, bag {bag}")
    items = spark.createDataFrame(bags[300:], f"item_id long, size int, item_bag {bag}")
    pairs = {tuple(r) for r in decontaminate._candidates(windows, items, 0.8, 23).collect()}
    assert (900, 300) in pairs and len(pairs) < 0.01 * 300 * 300


def test_decontamination_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "one two three four five six")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert decontaminate.find_benchmark_items(docs, items).count() == 1
    assert decontaminate.find_benchmark_items(docs.limit(0), items).count() == 0
    assert decontaminate.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_toxicity_is_learnt_from_labels(spark):
    """Held-out documents of a made-up language in which two words are rude."""
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeioubcd") for _ in range(4)) for _ in range(300)]
    docs, labels = [], []
    for i in range(1500):
        rude, dull = rng.random() < 0.2, rng.random() < 0.5
        words = rng.choices(plain, k=rng.randint(5, 60))
        share = 1 + len(words) // 10
        words += rng.choices(["grum", "Blarg"], k=share * rude) + ["yawn"] * (share * dull)
        rng.shuffle(words)
        docs.append((i, ", ".join(words), 0.5))
        labels.append((i, int(not dull), int(rude)))
    docs += [(5000, None, 0.5), (5001, "", 0.5)]
    table = spark.createDataFrame(docs, "doc_id long, text string, p_toxic double")
    known = spark.createDataFrame(labels[:1200] + [(6000, None, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit_toxicity_chain(table, known, ("quality", "toxic"))
    got = {r["doc_id"]: r for r in chain.score(table).collect()}
    assert len(got) == len(docs)
    held_out = labels[1200:]
    assert sum((got[i]["p_toxic"] >= 0.5) == t for i, _, t in held_out) >= 0.97 * len(held_out)
    assert sum((got[i]["p_quality"] >= 0.5) == q for i, q, _ in held_out) >= 0.97 * len(held_out)
    assert got[5000]["p_toxic"] < 0.5 and got[5001]["p_toxic"] < 0.5
    with pytest.raises(toxicity.TooFewLabels):
        toxicity.fit_toxicity_chain(table, known.limit(0), ("quality", "toxic"))


def test_without_labels_no_document_is_judged(spark, work):
    for name, schema in [("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int, toxic int")]:
        spark.createDataFrame([], schema).write.parquet(f"{work}/{name}.parquet")
    docs = spark.createDataFrame([(1, "some words"), (2, None), (None, "")], "doc_id long, text string")
    assert jobs.toxic_documents(spark, work).count() == 0
    got = jobs.score_toxicity(docs, work)
    assert got.columns == jobs.toxic_documents(spark, work).columns
    assert sorted(tuple(r) for r in got.fillna(0, ["doc_id"]).collect()) == [(i, None, None, None) for i in range(3)]
