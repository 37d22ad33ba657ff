"""From raw documents to packed training sequences.

Low-quality documents go, then exact copies, then near copies; secrets are masked in what is left, and
its texts are packed. Every stage is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.llm import exact_dedup, packing, quality, secrets, simhash
from armada.llm.components import connected_components
from armada.llm.queries import rank_file, table
from armada.llm.store import new_folder, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a null ``doc_id`` is scored like any other."""
    trees = quality.learn_quality(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.accepted(F.col("text"), trees))


KEY = ["_digest", "_id", "_no_id"]


def row_key(digest) -> list:
    """What tells documents apart where a ``doc_id`` is missing or used twice: the digest of the text, too."""
    return [digest.alias("_digest"), F.coalesce("doc_id", F.lit(0)).alias("_id"), F.isnull("doc_id").alias("_no_id")]


def keyed(docs: DataFrame) -> DataFrame:
    """Every document as the struct ``row`` beside its key, so that no column of ``docs`` can clash with the key's."""
    return docs.select(F.struct("*").alias("row"), *row_key(F.sha2(exact_dedup.normalised(F.col("text")), 256)))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, with or without a ``doc_id``; one delivered twice stays once.

    Different texts under one ``doc_id`` all stay.
    """
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(*row_key(F.col("text_sha256"))).distinct()
    longest = F.max_by("row", F.struct(F.length("row.text"), "row.text"))
    return keyed(docs).join(kept, KEY).groupBy(*KEY).agg(longest.alias("row")).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates; one without is the last choice.

    Fingerprints are linked, not documents, so a missing or repeated ``doc_id`` neither joins nor loses texts.
    """
    fingerprint = F.udf(lambda text: simhash.simhash(text or "", 4), "long", useArrow=True)
    prints = stored(keyed(docs).select(*KEY, fingerprint("row.text").alias("fingerprint")), new_folder(spark, "fingerprints"))
    distinct = stored(prints.select("fingerprint", F.col("fingerprint").alias("id")).distinct(), new_folder(spark, "fingerprints-distinct"))
    groups = connected_components(stored(simhash.link_near(distinct, bits=4), new_folder(spark, "fingerprint-links")))
    first = F.min(F.struct("_no_id", "_id", "_digest")).alias("first")
    # Copies of a fingerprint are reduced before the join, so that a large group is no burden to one task.
    kept = (prints.groupBy("fingerprint").agg(first).join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select(F.coalesce("component", "fingerprint").alias("group"), "first.*").groupBy("group").agg(first).select("first.*"))
    return keyed(docs).join(kept, KEY, "left_semi").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    masked = docs.withColumn("text", secrets.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths with their tokens."""
    return packing.pack_documents(docs, rank_file())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("simhash near-dedup", without_near_copies),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), new_folder(spark, name.replace(" ", "-")))
    return docs
