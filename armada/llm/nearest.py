"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are centred and scaled to unit length, turned by fast pseudo-rotations (random signs and a
Hadamard transform, three times), and put into the bucket of the nearest signed axis. Every table has
its own rotations. A query looks into the buckets of its nearest axes in all tables; what it finds
there is ranked by the exact distance. How many buckets it takes is measured: sampled queries are
compared with all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armada.llm.store import new_folder, stored
from armada.llm.vectors import is_finite, matrix, usual_length

SAMPLED = 256  # queries compared with all rows to choose the number of buckets
AT_ONCE = 256  # queries hashed or compared at a time
FOUND = "query_id long, vec_id long, score double"


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width, half = *rows.shape, 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


class PolytopeHash:
    """Buckets of vectors in ``tables`` tables; a bucket joins the nearest signed axes of ``depth`` rotations."""

    def __init__(self, centre: np.ndarray, tables: int, depth: int):
        self.centre, self.width = centre, 1 << (len(centre) - 1).bit_length()
        self.signs = np.random.default_rng(11).choice([-1.0, 1.0], (tables, depth, 3, self.width))
        self.buckets = (2 * self.width) ** depth

    def closeness(self, vectors: np.ndarray):
        """For each table and depth, the products of all vectors with the signed axes."""
        unit = np.zeros((len(vectors), self.width))
        unit[:, :len(self.centre)] = vectors - self.centre
        unit /= np.maximum(np.linalg.norm(unit, axis=1), 1e-300)[:, None]
        for table in self.signs:
            turned = []
            for rounds in table:
                rows = unit
                for signs in rounds:
                    rows = hadamard(rows * signs)
                turned.append(np.concatenate([rows, -rows], axis=1))
            yield turned

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table, ``(vectors, tables)``."""
        codes = []
        for turned in self.closeness(vectors):
            code = np.zeros(len(vectors), np.int64)
            for products in turned:
                code = code * (2 * self.width) + products.argmax(axis=1)
            codes.append(code)
        return np.stack(codes, axis=1)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All buckets of each table from the nearest to the farthest, ``(vectors, tables, buckets)``."""
        orders = []
        for turned in self.closeness(vectors):
            total = np.zeros((len(vectors), 1))
            for products in turned:
                total = (total[:, :, None] + products[:, None, :]).reshape(len(vectors), -1)
            orders.append(np.argsort(-total, axis=1, kind="stable").astype(np.int32))
        return np.stack(orders, axis=1)


def nearest_rows(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs ``(query, row)`` with their Euclidean distance: the ``k`` nearest rows of each query, ties included."""
    squares, found = (rows ** 2).sum(axis=1), []
    for at in range(0, len(queries), AT_ONCE):
        own = queries[at:at + AT_ONCE]
        sizes = (own ** 2).sum(axis=1)[:, None]
        rough = sizes + squares - 2 * own @ rows.T
        last = min(k, len(rows)) - 1
        limit = np.partition(rough, last, axis=1)[:, last:last + 1]
        q, r = np.nonzero(rough <= limit + 1e-12 * (sizes + squares.max()))
        found.append((q + at, r, np.sqrt(((own[q] - rows[r]) ** 2).sum(axis=1))))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def mean_vector(distinct: DataFrame, length: int) -> np.ndarray:
    def add(batches):
        total, n = np.zeros(length), 0
        for batch in batches:
            total, n = total + matrix(batch.column("v")).sum(axis=0), n + batch.num_rows
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(-1, length), pa.int32()), "total": [float(n), *total]})

    totals = {r.i: r.total for r in distinct.select("v").mapInArrow(add, "i int, total double").groupBy("i").agg(F.sum("total").alias("total")).collect()}
    return np.array([totals[i] for i in range(length)]) / totals[-1]


def buckets_needed(distinct: DataFrame, sample: np.ndarray, hashes: PolytopeHash, k: int, recall: float) -> int:
    """In how many buckets per table queries must look to find a share ``recall`` of their ``k`` nearest rows."""
    ranks = np.empty((len(sample), hashes.signs.shape[0], hashes.buckets), np.int32)
    for at in range(0, len(sample), AT_ONCE // 8):
        part = hashes.order(sample[at:at + AT_ONCE // 8])
        np.put_along_axis(ranks[at:at + AT_ONCE // 8], part, np.arange(hashes.buckets, dtype=np.int32)[None, None], axis=2)

    def compare(batches):
        for batch in batches:
            rows = matrix(batch.column("v"))
            if len(rows):
                q, r, far = nearest_rows(sample, rows, k + 1)
                needed = ranks[q[:, None], np.arange(ranks.shape[1]), hashes.own(rows[r])].min(axis=1) + 1
                yield pa.RecordBatch.from_pydict({"q": pa.array(q, pa.int32()), "far": far, "needed": pa.array(needed, pa.int32())})

    nearest = Window.partitionBy("q").orderBy("far", "needed")
    counts = (distinct.select("v").mapInArrow(compare, "q int, far double, needed int")
              .where("far > 0").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
              .groupBy("needed").count().orderBy("needed").collect())
    seen = np.cumsum([r["count"] for r in counts])
    return counts[int((seen >= recall * seen[-1]).argmax())].needed if counts else 1


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 10, tables: int = 4, recall: float = 0.95,
                       unit_rows: int = 8_192) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` where ``asks`` holds, its ``k`` nearest other rows.

    ``vectors`` has ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance of the vectors as
    given, in double precision; ranks count from 1, ties go to the smaller ``vec_id``. A query with fewer
    than ``k`` finds is compared with all rows, so it gets ``k``, or all there are. ``recall`` is the
    share of true neighbours that sampled queries have to find.

    Vectors that are null, empty or zero, hold null or non-finite parts or differ in length from most, and
    rows without ``vec_id``, take no part. Of equal vectors only the ``k + 1`` smallest ids are kept, which
    is all that a result can hold. If a ``vec_id`` comes with several vectors, its nearest one counts.
    A bucket is compared in blocks of ``unit_rows`` rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"), F.coalesce(asks, F.lit(False)).alias("asks"))
            .where(F.col("vec_id").isNotNull() & is_finite("v") & F.exists("v", lambda x: x != 0)))
    length = usual_length(rows, "v")
    if not length:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = stored(rows.where(F.size("v") == length), new_folder(spark, "nearest-vectors"))
    smallest = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = stored(sound.select("v", "vec_id").withColumn("place", smallest).where(F.col("place") <= k + 1)
                      .groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), new_folder(spark, "nearest-distinct"))
    queries = sound.where("asks").select(F.col("vec_id").alias("query_id"), "v")
    sample = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLED).select("v").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    width = 2 << (length - 1).bit_length()
    hashes = PolytopeHash(mean_vector(distinct, length), tables, 1 if distinct.count() <= width * unit_rows else 2)
    probes = buckets_needed(distinct, matrix(sample.column("v")), hashes, k, recall)
    first = np.arange(tables) * hashes.buckets  # cells number the buckets of all tables

    def deal(batches):
        for batch in batches:
            cells = hashes.own(matrix(batch.column("v"))) + first if batch.num_rows else np.empty((0, tables), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    def probe(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE // 8):
                part = batch.slice(at, AT_ONCE // 8)
                cells = hashes.order(matrix(part.column("v")))[:, :, :probes] + first[:, None]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells.reshape(part.num_rows, -1)), pa.list_(pa.int64()))],
                                                 [*part.schema.names, "cells"])

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        q, r, far = nearest_rows(matrix(asked.column("v")), matrix(rows.column("v")), k + 1) if len(rows) and len(asked) else (np.empty(0, int),) * 3
        ids = rows.column("ids").combine_chunks().take(pa.array(r, pa.int64()))
        copies = np.asarray(ids.value_lengths(), dtype=np.int64)
        query, other, far = asked.column("query_id").to_numpy()[np.repeat(q, copies)], np.asarray(ids.flatten(), dtype=np.int64), np.repeat(far, copies)
        order = np.lexsort([other, far, query])
        order = order[query[order] != other[order]]
        query, other, far = query[order], other[order], far[order]
        starts = np.flatnonzero(np.append(True, query[1:] != query[:-1])[:len(query)])
        place = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        best = place < k
        return pa.table({"query_id": query[best].astype(np.int64), "vec_id": other[best], "score": far[best].astype(float)})

    vector = distinct.schema["v"].dataType.simpleString()
    placed = distinct.mapInArrow(deal, f"v {vector}, ids array<long>, cells array<long>").select("v", "ids", F.explode("cells").alias("cell"))

    def search(asked: DataFrame) -> DataFrame:
        """The nearest rows among those that share a cell with each query of ``asked`` (``query_id, v, cell``)."""
        size = (placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / unit_rows).alias("blocks"))
                .join(asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / unit_rows).alias("turns")), "cell"))
        left = (placed.join(size, "cell").withColumn("block", F.pmod(F.xxhash64("ids"), F.col("blocks")))
                .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))))
        right = (asked.join(size, "cell").withColumn("turn", F.pmod(F.xxhash64("query_id"), F.col("turns")))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        key = ["cell", "block", "turn"]
        right = right.toDF(*right.columns)  # columns of its own, for both sides come from ``size``
        found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, FOUND)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
                .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    asked = queries.mapInArrow(probe, f"query_id long, v {vector}, cells array<long>").select("query_id", "v", F.explode("cells").alias("cell"))
    found = stored(search(asked), new_folder(spark, "nearest-found"))
    enough = found.where(F.col("rank") == k).select("query_id")
    short = queries.join(enough, "query_id", "left_anti")
    if short.isEmpty():
        return found
    # All buckets of one table hold every row once.
    everywhere = short.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(hashes.buckets - 1)).cast("array<long>")))
    return found.join(enough, "query_id", "left_semi").unionByName(search(everywhere))
