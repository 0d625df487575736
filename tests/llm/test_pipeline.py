"""The corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import corpus_pipeline


def test_rows_are_judged_one_by_one_whatever_their_ids(spark):
    """Made-up documents, of which those with two rude words are toxic."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeioubcd", k=4)) for _ in range(300)]
    text = lambda rude=False: " ".join(rng.choices(plain, k=40) + ["grum", "blarg"] * 5 * rude)
    labels = [(i, i // 2 % 2, i % 2) for i in range(400)]
    docs = [(i, text(rude) + " yawn" * 5 * (not quality)) for i, quality, rude in labels]
    twice = (1000, text())
    docs += [twice, twice, (None, text()), (None, text(rude=True)), (1001, text()), (1001, text(rude=True)), (1002, twice[1])]
    data_dir = tempfile.mkdtemp(prefix="pipeline-test-")
    for name, rows, schema in [("documents", docs, "doc_id long, text string"),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", [(1, text())], "item_id long, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    packed = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, data_dir).collect())
    assert {i: packed[i] for i in (1000, None, 1001, 1002)} == {1000: 1, None: 1, 1001: 1, 1002: 0}


def test_an_empty_corpus_gives_an_empty_result(spark, work):
    for name, schema in [("documents", "doc_id long, text string, source string"), ("labels", "doc_id long, quality int, toxic int"),
                         ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], schema).write.parquet(f"{work}/{name}.parquet")
    packed = corpus_pipeline.run(spark, work)
    assert packed.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(packed.columns)


def test_odd_texts_pass_every_stage(spark, work):
    """No labels and no benchmark: missing, blank and very long texts all stay, but for copies."""
    long = " ".join(f"w{i * i}" for i in range(60_000))
    docs = [(1, None, "a"), (2, "", "a"), (3, " \n", None), (4, long, "b"), (5, long, "b"), (6, "one short text", "b")]
    for name, rows, schema in [("documents", docs, "doc_id long, text string, source string"), ("labels", [], "doc_id long, quality int, toxic int"),
                               ("benchmark", [], "item_id long, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{work}/{name}.parquet")
    packed = corpus_pipeline.run(spark, work).collect()
    # Texts 1 to 3 are equal without white space; the longest of them stays.
    assert {r["doc_id"] for r in packed} == {3, 4, 6}
    pieces = sorted((r["piece"], r["start"], r["length"]) for r in packed if r["doc_id"] == 4)
    assert len(pieces) > 30 and all(start == 4096 * piece for piece, start, _ in pieces)
