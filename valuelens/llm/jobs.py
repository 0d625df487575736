"""Runnable jobs: each reads its table under ``data_dir`` and returns its whole result."""

from __future__ import annotations

import os
import warnings
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import (alignment, chat, chunk_codec, decontaminate, exact_dedup, packing, passage_dedup, simhash,
                           suffix_dedup, token_store, toxicity, warc, whitening)
from valuelens.sources.tables import read_table
from valuelens.sources.workspace import new_dir

#: Probability from which a document counts as toxic.
TOXIC = 0.5
SEQUENCE_LENGTH = 4096


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when the corpus is packed into 4096-token sequences."""
    return pack(read_table(spark, data_dir, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_LENGTH)
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return simhash.find_near_copies(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality and toxicity probabilities, and whether it counts as toxic."""
    return score_toxicity(read_table(spark, data_dir, "documents"), data_dir)


def score_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` with a chain fitted on the labelled documents under ``data_dir``.

    Where the labels are too few to learn from, as in empty tables, no document is judged: all results are null.
    """
    spark = docs.sparkSession
    try:
        chain = toxicity.fit_toxicity_chain(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                            ("quality", "toxic"))
    except toxicity.TooFewLabels as reason:
        warnings.warn(f"documents are not judged: {reason}")
        unknown = F.lit(None).cast("double")
        return docs.select("doc_id", unknown.alias("p_quality"), unknown.alias("p_toxic"), F.lit(None).cast("boolean").alias("toxic"))
    return chain.score(docs).withColumn("toxic", F.col("p_toxic") >= TOXIC)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with their place."""
    return find_leaks(read_table(spark, data_dir, "documents"), data_dir)


def find_leaks(docs: DataFrame, data_dir: str) -> DataFrame:
    benchmark = read_table(docs.sparkSession, data_dir, "benchmark")
    return decontaminate.find_benchmark_items(docs, benchmark, shingle_words=5, similarity=0.8)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of exact copies and whether it is the one that stays."""
    return exact_dedup.find_exact_copies(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat 50-word passages of earlier documents, and a digest of the rest."""
    kept = passage_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in 400-byte strings that occur elsewhere, and a digest of the rest."""
    kept = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"), depth=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the index of what was read back, in order of url and time.

    ``pages`` has no capture time; page ids rise as pages are captured, so they stand in for seconds.
    """
    path = new_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages").withColumn("captured_at", F.col("page_id")), path)
    return warc.read_capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue rendered for training from each participant's perspective."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC files and return each document's place and checksum as read back."""
    path = new_dir(spark, "tokens")
    token_store.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.with_checksum(token_store.read_token_files(spark, path))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with byte-level BPE; digests of the ids and of the decoded texts."""
    coded = chunk_codec.encode_shared_chunks_once(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight strongest components, each with variance 1."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=8)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are in the corpus."""
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
