"""Exact duplicates by content, without ever gathering a group of copies in one task.

Copies are combined three times: inside each map task, then per (digest, salt), then over the
salts of a digest. The normalised text itself is part of the first two grouping keys and is
compared again in the third, so equal digests alone never merge two documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that don't count when texts are compared: space, and tab to carriage return.
IGNORED = " \t\n\x0b\x0c\r"
_LAST_ID = 2**63 - 1
_WHOLE = "decimal(38,0)"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return reduce(lambda c, ch: F.replace(c, F.lit(ch), F.lit("")), IGNORED, F.coalesce(text, F.lit("")))


def _rank(text: Column, doc_id: Column) -> Column:
    """One number that is highest for the longest original text, then for the smallest id.

    A number, unlike a struct, can be aggregated in place by a hash aggregate, without a sort.
    """
    length = F.length(F.coalesce(text, F.lit(""))).cast("decimal(12,0)")
    return (length * _two_to_64() + _last_id() - F.coalesce(doc_id, F.lit(_LAST_ID)).cast("decimal(20,0)")).cast(_WHOLE)


def _two_to_64() -> Column:
    return F.lit(str(2**64)).cast("decimal(20,0)")


def _last_id() -> Column:
    return F.lit(_LAST_ID).cast("decimal(20,0)")


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """Which document stays for each text, one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Texts are equal when
    they are identical without white space. The row with the longest original text stays, then the
    smallest ``doc_id``; a null id loses every tie. Null texts equal empty ones. Rows that repeat a
    ``doc_id`` and its text are all marked as kept: they are one document delivered twice. An empty
    table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    content = normalised(F.col("text"))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.pmod(F.hash(F.col("doc_id").cast("long")), F.lit(salts)).alias("salt"),
        content.alias("content"),
        _rank(F.col("text"), F.col("doc_id").cast("long")).alias("rank"))
    salted = keyed.groupBy("digest", "salt", "content").agg(
        F.max("rank").alias("rank"), F.count(F.lit(1)).alias("n"))
    # At most `salts` rows per digest reach this window, however many copies there are.
    same = Window.partitionBy("digest")
    best = F.max("rank").over(same)
    one_content = F.min("content").over(same) == F.max("content").over(same)
    winners = salted.select(
        "digest", "salt",
        F.when(one_content, best).otherwise(
            F.raise_error(F.lit("two different texts share one SHA-256 digest")).cast(_WHOLE)).alias("best"),
        F.sum("n").over(same).alias("group_size"),
    ).withColumn("keep_id", (_last_id() - F.pmod("best", _two_to_64())).cast("long"))
    keep = F.nullif(F.col("keep_id"), F.lit(_LAST_ID))
    return (keyed.select("doc_id", "digest", "salt")
            .join(winners, ["digest", "salt"])
            .select("doc_id", keep.alias("keep_id"), F.col("group_size").cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
