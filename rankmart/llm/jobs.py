"""One function per corpus operator: ``(spark, data_folder) -> DataFrame``.

Each reads its table from the folder whole, applies the operator with its
production settings and returns one row per document, page, vector or piece.
Vocabularies come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.llm import (decontaminate, hilbert, huffman, infill, language, minhash, packing, pseudonyms,
                          repetition, rotation_codes, secret_scan, warc, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The tokenizer file that documents are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key() -> bytes:
    """The key in ``PSEUDONYM_KEY``; if unset a new one, and pseudonyms link within one run only."""
    phrase = os.environ.get("PSEUDONYM_KEY")
    return hashlib.sha256(phrase.encode()).digest() if phrase else secrets.token_bytes(32)


def coded_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as Huffman-coded files and read every document back."""
    return huffman.round_trip(spark, _table(spark, folder, "documents"), vocabulary(), end_id=1)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their pairs of neighbouring words."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into full training windows of at most 4,096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary(), end_id=2)


def hilbert_sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in eight shards along a curve over source, language and size."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", F.expr("coalesce(octet_length(text), 0) + 1L").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        hilbert.text_rank(F.col("source")).alias("source"), hilbert.text_rank(F.col("lang")).alias("lang"))
    dimensions = {name: F.col(name) for name in ("source", "lang", "size")}
    return (hilbert.hilbert_shards(docs, dimensions, shards=8, then=["text_crc32", "doc_id"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "curve"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents repeat, also with other numbers and names."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in all documents by pseudonyms of the same format."""
    return pseudonyms.replace_personal_data(
        _table(spark, folder, "documents").select("doc_id", "text"), pseudonym_key())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find passwords, access keys, tokens and encoded keys in all documents."""
    return secret_scan.scan_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out from training."""
    docs = (_table(spark, folder, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", F.expr("crc32(CAST(doc_id AS STRING)) % 5 = 0")))
    model = language.train(docs.filter("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings whose cosine is at least 0.9."""
    return rotation_codes.near_vectors(_table(spark, folder, "embeddings"), threshold=0.9)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC bundles and read every record back."""
    return warc.archive(spark, _table(spark, folder, "pages"))


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by their counts of words and by the substrings that they repeat."""
    return repetition.filter_repetitive(_table(spark, folder, "documents")).drop("repeats")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings along their sixteen leading directions."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange documents for filling in the middle, and digest the new and the restored texts."""
    rearranged = infill.infill_documents(_table(spark, folder, "documents"))
    return infill.restore_documents(rearranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
