"""Near duplicates by SimHash fingerprints, found exactly with vantage-point trees.

Of two fingerprints 4 bits apart, one third of the bits differs in 1 bit at most, so each third has
its own tree with that smaller search radius. A tree sends every fingerprint to the shard at the end
of its path, and also to each other shard that the radius reaches past a boundary. At most 23 values lie
within 1 bit of a third, which bounds the shards that a fingerprint visits at any input size; within
4 of 64 bits lie 679,121. Inside a shard whole fingerprints are compared, and rings around further
vantage points leave only pairs whose distances to the point differ by the whole radius at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.llm.components import Forest, connected_components
from armada.llm.store import new_folder, stored

SEED = 42
SLICE = 100_000  # shingles whose bits are counted at a time
BLOCK = 1_000_000  # pairs compared at a time


def simhash(text: str, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are divided by ASCII white space, with A-Z in lower case. A text of fewer words than a
    shingle has one shingle, a text without words the fingerprint zero.
    """
    words = text.encode("utf-8").lower().split()  # bytes: only A-Z change, only ASCII space divides
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SLICE):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[at:at + SLICE], ends[at:at + SLICE], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) for every row; null texts are empty."""
    def run(batches):
        for batch in batches:
            prints = [simhash(text.as_py() or "", shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class VantageTree:
    """A tree of ``depth`` levels in arrays: the points within ``radii[i]`` bits of ``points[i]`` go on to node 2i + 1, the others to 2i + 2."""

    def __init__(self, sample: np.ndarray, depth: int):
        """Each level splits the sample at the median distance from one of its points."""
        self.depth = depth
        self.points = np.zeros((1 << depth) - 1, np.uint64)
        self.radii = np.full(len(self.points), -1_000)  # without two points to tell apart, all go to one side
        todo = [(0, sample)]
        while todo:
            node, own = todo.pop()
            if node < len(self.points) and len(own) > 1:
                distance = np.bitwise_count(own ^ own[0])
                self.points[node], self.radii[node] = own[0], int(np.median(distance))
                near = distance <= self.radii[node]
                todo += [(2 * node + 1, own[near][1:]), (2 * node + 2, own[~near])]

    def reach(self, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, shard)`` of every shard that may hold a point within ``bits`` of the row; exactly one for 0 bits."""
        rows, node = np.arange(len(prints)), np.zeros(len(prints), int)
        for _ in range(self.depth):
            distance = np.bitwise_count(prints[rows] ^ self.points[node]).astype(int)
            inside, outside = distance - bits <= self.radii[node], distance + bits > self.radii[node]
            rows, node = np.concatenate([rows[inside], rows[outside]]), np.concatenate([2 * node[inside] + 1, 2 * node[outside] + 2])
        return rows, node - len(self.points)


def near_pairs(a: np.ndarray, b: np.ndarray, bits: int):
    """Yield index arrays ``(i, j)`` of all pairs with ``a[i]`` and ``b[j]`` at most ``bits`` apart."""
    todo = [(np.arange(len(a)), np.arange(len(b)), 3)]
    while todo:
        i, j, levels = todo.pop()
        if levels and len(i) * len(j) > BLOCK:
            point = a[i[0]]
            near, far = np.bitwise_count(a[i] ^ point).astype(int), np.bitwise_count(b[j] ^ point).astype(int)
            order = np.argsort(far, kind="stable")
            far, j = far[order], j[order]
            for ring in np.unique(near):
                low, high = np.searchsorted(far, [ring - bits, ring + bits + 1])
                todo.append((i[near == ring], j[low:high], levels - 1))
            continue
        step = max(1, BLOCK // max(1, len(j)))
        for at in range(0, len(i), step):
            for to in range(0, len(j), BLOCK):
                part, other = i[at:at + step], j[to:to + BLOCK]
                x, y = np.nonzero(np.bitwise_count(a[part][:, None] ^ b[other]) <= bits)
                if len(x):
                    yield part[x], other[y]


def bit_range(prints: np.ndarray, k: int, ranges: int) -> np.ndarray:
    """The ``k``-th of ``ranges`` nearly equal parts of all 64-bit numbers."""
    low, high = 64 * k // ranges, 64 * (k + 1) // ranges
    return prints << np.uint64(64 - high) >> np.uint64(64 - high + low)


def link_near(prints: DataFrame, bits: int, shard_rows: int = 8_192, sample_rows: int = 16_384, ranges: int = 3) -> DataFrame:
    """Edges ``a, b`` that connect all ids whose fingerprints are at most ``bits`` apart.

    ``prints`` has distinct ``fingerprint`` and ``id``. Each of ``ranges`` parts of the bits has a tree,
    fitted on ``sample_rows`` fingerprints or four a shard; that affects only how evenly shards fill. Trees
    grow with the fingerprints, up to a level for each bit of their part, when the sample takes 64 MB. A shard
    with more than ``shard_rows`` own fingerprints is compared block by block, in as many tasks as it needs.
    Each task returns one edge per fingerprint at most, however many pairs it finds.
    """
    spark, n = prints.sparkSession, prints.count()
    # Shards fill to between a quarter and half of a block on average, so few need a second one.
    depth = min(64 // ranges, (2 * n // shard_rows).bit_length())
    share = max(sample_rows, 4 << depth) / max(1, n)
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30))).select("fingerprint").toArrow()
    sample = np.random.default_rng(7).permutation(np.sort(drawn.column(0).to_numpy())).view(np.uint64)
    trees = [VantageTree(bit_range(sample, k, ranges), depth) for k in range(ranges)]

    def route(batches):
        for batch in batches:
            prints_, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("fingerprint", "id"))
            home = np.empty(len(ids), int)
            for k, tree in enumerate(trees):
                own = bit_range(prints_.view(np.uint64), k, ranges)
                rows, shard = tree.reach(own, 0)
                home[rows] = shard
                rows, shard = tree.reach(own, bits // ranges)
                first = home[rows] <= shard  # of two shards that reach each other, the first asks the second
                rows, shard = rows[first], shard[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((k << depth) + shard, pa.int32()), pa.array(home[rows] == shard), pa.array(prints_[rows]), pa.array(ids[rows])],
                    ["shard", "home", "fingerprint", "id"])

    routed = stored(prints.select("fingerprint", "id").mapInArrow(route, "shard int, home boolean, fingerprint long, id long"),
                    new_folder(spark, "simhash-shards"))
    blocks = lambda rows, most: F.greatest(F.lit(1), F.ceil(rows / most)).cast("int")
    sizes = stored(routed.groupBy("shard").agg(blocks(F.count_if("home"), shard_rows).alias("n"),
                                               blocks(F.count(F.lit(1)), 8 * shard_rows).alias("m")), new_folder(spark, "simhash-sizes"))
    dealt = routed.join(sizes, "shard")  # stored, so that its size decides how it is joined
    own = lambda count: F.pmod(F.xxhash64("fingerprint"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    units = (dealt.where("home").select("shard", own("n").alias("i"), every("m").alias("j"), F.lit(True).alias("held"), "fingerprint", "id")
             .union(dealt.select("shard", every("n").alias("i"), own("m").alias("j"), F.lit(False), "fingerprint", "id")))

    def compare(table: pa.Table) -> pa.Table:
        held = table.column("held").to_numpy()
        fingerprint = table.column("fingerprint").to_numpy().view(np.uint64)
        ids, node = np.unique(table.column("id").to_numpy(), return_inverse=True)
        forest, (left, right) = Forest(len(ids)), (node[held], node[~held])
        waiting, size = [], 0
        for i, j in near_pairs(fingerprint[held], fingerprint[~held], bits):
            apart = forest.root[left[i]] != forest.root[right[j]]
            waiting.append((left[i[apart]], right[j[apart]]))
            size += len(waiting[-1][0])
            if size > BLOCK:
                forest.link(*map(np.concatenate, zip(*waiting, strict=True)))
                waiting, size = [], 0
        if waiting:
            forest.link(*map(np.concatenate, zip(*waiting, strict=True)))
        moved = forest.root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[forest.root[moved]]})

    return units.groupBy("shard", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link when their fingerprints differ in at most ``bits`` bits; ``component_id`` is the
    smallest ``doc_id`` reached by links, itself included. Texts without words have the fingerprint
    zero, as 16 hexadecimal digits like the others, and link like any other. Rows without a
    ``doc_id`` link with nothing and have no component unless a copy has one. Different texts under one
    ``doc_id`` each have the component of their own fingerprint. Other columns are ignored.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, shingle), new_folder(spark, "simhash"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), new_folder(spark, "simhash-distinct"))
    # Fingerprints are linked, not documents, so that two texts under one doc_id don't join their groups.
    linked = distinct.where("first IS NOT NULL").select("fingerprint", F.col("fingerprint").alias("id"))
    groups = connected_components(stored(link_near(linked, bits), new_folder(spark, "simhash-links")))
    placed = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    named = stored(placed.join(placed.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fingerprint", "component_id"),
                   new_folder(spark, "simhash-named"))
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
