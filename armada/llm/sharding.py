"""Shards of nearly equal bytes by histogram sort.

Every document has a 64-bit key. Exact byte counts below candidate boundaries are summed over all
partitions, and only the key ranges that still hold a wanted boundary are probed again, eight bits
finer each time, until every boundary is close enough. Documents then move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armada.llm.store import new_folder, stored

STEP_BITS, KEY_BITS = 8, 64
#: Low bits of the key that come from the document id; they spread copies of one text.
SPREAD_BITS = 24


def sort_key(text: Column, doc_id: Column) -> Column:
    """Equal texts lie side by side, yet a boundary can still pass between any two of the copies."""
    spread = (1 << SPREAD_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~spread)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(spread)))


def find_splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin. ``sizes`` has ``key`` and ``size``.

    A boundary is settled when the bytes below it miss the target by at most ``tolerance`` of a
    shard, or when no key lies between it and the next candidate. At most ``shards - 1`` ranges of
    ``2 ** STEP_BITS`` counts come to the driver in a round, at any input size.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = {k: total * k / shards for k in range(1, shards)}
    settled: dict[int, int] = {}
    base = {None: 0}  # bytes below each range that is probed
    owner: dict[int, int | None] = dict.fromkeys(targets)  # boundary -> range (key prefix) that holds it
    bits = STEP_BITS
    while owner:
        cell = F.shiftright("key", KEY_BITS - bits)
        probed = sizes if None in base else sizes.where(
            F.shiftright("key", KEY_BITS - bits + STEP_BITS).isin(sorted(base)))
        cells = sorted((r.cell, r.size, r.n) for r in
                       probed.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect())
        following, next_base = {}, {}
        for k, parent in owner.items():
            below = base[parent]
            for c, size, n in cells:
                if parent is not None and c >> STEP_BITS != parent:
                    continue
                if below + size >= targets[k]:
                    break
                below += size
            else:
                settled[k] = 2**63 - 1
                continue
            short, over = targets[k] - below, below + size - targets[k]
            if min(short, over) <= tolerance * total / shards or n == 1 or bits == KEY_BITS:
                edge = c if short <= over else c + 1
                settled[k] = min(edge << (KEY_BITS - bits), 2**63 - 1)
            else:
                following[k], next_base[c] = c, below
        owner, base = following, next_base
        bits += STEP_BITS
    return [settled[k] for k in sorted(settled)]


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, part_rows: int = 10_000) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (0, 1, ... without gaps in a shard).

    Shards differ in bytes by little more than the tolerance or one document, whichever is larger.
    Null texts have size 1. Rows alike in text and ``doc_id`` share a shard. Columns of ``docs``
    that already have one of the three names are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    key = sort_key(F.col("text"), F.col("doc_id"))
    sizes = stored(docs.select(key.alias("key"), F.xxhash64("doc_id").alias("spread"), size.alias("size")),
                   new_folder(spark, "shard-sizes"))
    splitters = find_splitters(sizes, shards, tolerance)
    shard = lambda k: sum((F.when(k >= F.lit(s), 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")
    # A shard is numbered in parts of bounded size, so no task has to hold one whole.
    parts = max(1, -(-sizes.count() // (shards * part_rows)))
    part = lambda c: F.pmod(c, F.lit(parts)).cast("int")
    # Names that no column of docs begins with, so that none is lost or ambiguous.
    mark = "_"
    while any(c.startswith(mark) for c in docs.columns):
        mark += "_"
    row_key, in_shard, in_part, n, offset, row = (mark + name for name in ("key", "shard", "part", "n", "offset", "row"))
    before = Window.partitionBy(in_shard).orderBy(in_part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.groupBy(shard(F.col("key")).alias(in_shard), part(F.col("spread")).alias(in_part))
               .agg(F.count(F.lit(1)).alias(n))
               .select(in_shard, in_part, F.coalesce(F.sum(n).over(before), F.lit(0)).alias(offset)))
    inside = Window.partitionBy(in_shard, in_part).orderBy(row_key, "doc_id")
    placed = docs.withColumns({"size": size, row_key: key, in_shard: shard(key), in_part: part(F.xxhash64("doc_id"))})
    return (placed.withColumn(row, F.row_number().over(inside))
            .join(offsets, [in_shard, in_part])
            .withColumns({"shard": F.col(in_shard), "slot": (F.col(offset) + F.col(row) - 1).cast("long")})
            .drop(row_key, in_shard, in_part, row, offset))
