"""The corpus operators applied to whole tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.llm import (
    bpe, divergence, embedding_dedup, exact_dedup, licences, nearest, packing, quality, secrets, sharding, simhash, warc, whitening,
)
from armada.llm.store import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Ranks of the byte-level BPE vocabulary; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.token_digests(bpe.encode_documents(table(spark, folder, "documents"), rank_file()))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, by kind and place."""
    return secrets.scan_secrets(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    return quality.score_quality(docs, quality.learn_quality(docs, table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, by document and start."""
    return packing.pack_documents(table(spark, folder, "documents"), rank_file(), with_tokens=False)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with a gapless slot for every document."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = table(spark, folder, "documents").withColumn("text_crc32", F.crc32(text))  # before the exchange: texts stay behind
    return sharding.shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word shingles are within four bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, bits=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from a web archive that stores equal payloads once."""
    path = new_folder(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), path)
    return warc.read_records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return embedding_dedup.near_embeddings(table(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document states, or that its source has: one of its documents is the licence itself."""
    path = F.concat_ws("/", "source", F.col("doc_id").cast("string"))
    return licences.scan_licences(table(spark, folder, "documents").withColumn("path", path), named=False)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    return nearest.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four leading components, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def source_term_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source lies from the other sources of its language, and by which terms."""
    return divergence.source_divergence(table(spark, folder, "documents"))
