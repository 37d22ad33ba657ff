"""Near-duplicate embeddings by a robust-pruned flat graph.

Vectors of a label are dealt to tasks by their nearest pivots, overlapping so that close vectors meet;
sampled vectors, compared with the whole label, tell how many pivots each vector has to go to.
A task links each vector with diverse neighbours inside small overlapping clusters, unites the
adjacency lists, and searches the graph from the cluster medoids and its own neighbours for every vector, widening as long
as it finds vectors in range. A brute-force audit of a sample decides whether the search was wide
enough, and every link is verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armada.llm.components import Forest, connected_components
from armada.llm.store import new_folder, stored

CLUSTER = 256  # vectors in a cluster of the build, about
CANDIDATES, DEGREE = 48, 20
QUERIES = 128  # searched at a time
PAIRS = 200_000  # compared at a time
AUDITED = 256
SAMPLED = 1_024  # vectors of a split label that are compared with all of it
SLACK = 0.08  # the search goes on from vectors this much below the threshold


def robust_prune(similar: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Neighbours of rows ``own`` of a similarity matrix, each closer to the row than to a neighbour kept before; -1 pads."""
    n = len(similar)
    near = similar[own].copy()
    near[np.arange(len(own)), own] = -np.inf
    width = min(CANDIDATES, n - 1)
    order = np.argpartition(-near, width - 1, axis=1)[:, :width] if width else np.empty((len(own), 0), int)
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(near, order, 1), axis=1, kind="stable"), 1)
    closeness = np.take_along_axis(near, order, 1)
    alive, kept = np.ones(order.shape, bool), np.full(order.shape, -1)
    for k in range(width):
        keep = alive[:, k] & ((kept >= 0).sum(axis=1) < DEGREE)
        kept[keep, k] = order[keep, k]
        alive &= ~(keep[:, None] & (similar[order[:, k][:, None], order] > closeness))
    return kept


class Neighbours:
    """Neighbour lists of all nodes, end to end in one array."""

    def __init__(self, n: int, links: np.ndarray):
        """``links`` has pairs of nodes in two rows, sorted."""
        self.ends = np.cumsum(np.bincount(links[0], minlength=n))
        self.counts, self.nodes = np.diff(self.ends, prepend=0), links[1]

    def of(self, q: np.ndarray, v: np.ndarray):
        """Yield ``q`` repeated and the neighbours of ``v``, about ``PAIRS`` at a time."""
        part = np.cumsum(self.counts[v]) // PAIRS
        for rows in np.split(np.arange(len(v)), np.flatnonzero(np.diff(part)) + 1):
            counts = self.counts[v[rows]]
            shift = np.repeat(self.ends[v[rows]] - np.cumsum(counts), counts)
            yield np.repeat(q[rows], counts), self.nodes[shift + np.arange(len(shift))]


def cosines(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of unit vectors ``a`` and ``b``, without holding all pairs of vectors at once."""
    parts = [np.einsum("ij,ij->i", vectors[a[i:i + PAIRS]], vectors[b[i:i + PAIRS]]) for i in range(0, len(a), PAIRS)]
    return np.concatenate(parts) if parts else np.empty(0)


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, Neighbours]:
    """Medoids, and the union of the neighbour lists of all clusters, in both directions."""
    n = len(vectors)
    centres = vectors[np.random.default_rng(7).permutation(n)[:max(1, 2 * n // CLUSTER)]]
    nearest = np.argsort(-(vectors @ centres.T), axis=1, kind="stable")[:, :2]
    medoids, links = [], []
    for c in range(len(centres)):
        members = np.flatnonzero((nearest == c).any(axis=1))
        if not len(members):
            continue
        medoids.append(members[(vectors[members] @ vectors[members].mean(axis=0)).argmax()])
        # A crowded cluster is built in random parts; the search below joins them through the other lists.
        members = np.random.default_rng(c).permutation(members)
        for part in np.array_split(members, -(-len(members) // (8 * CLUSTER))):
            kept = robust_prune(vectors[part] @ vectors[part].T, np.arange(len(part)))
            row, column = np.nonzero(kept >= 0)
            links.append(np.stack([part[row], part[kept[row, column]]]))
        links.append(np.stack([members, np.roll(members, 1)]))  # a ring: no member is out of reach
    both = np.concatenate(links, axis=1)
    both = np.unique(np.concatenate([both, both[::-1]], axis=1), axis=1)
    both = both[:, both[0] != both[1]]
    return np.unique(medoids), Neighbours(n, both)


def search(vectors: np.ndarray, queries: np.ndarray, medoids: np.ndarray, lists: Neighbours,
           threshold: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, vector)`` index pairs of different vectors at or above the threshold, found along the graph."""
    seen = np.zeros((len(queries), len(vectors)), bool)
    starts = medoids[np.argsort(-(vectors[queries] @ vectors[medoids].T), axis=1)[:, :beam]]
    seen[np.repeat(np.arange(len(queries)), starts.shape[1]), starts.ravel()] = True
    for q, v in lists.of(np.arange(len(queries)), queries):
        seen[q, v] = True
    seen[np.arange(len(queries)), queries] = False
    q, v = np.nonzero(seen)
    seen[np.arange(len(queries)), queries] = True
    best, found = np.full(len(queries), -np.inf), [(np.empty(0, int), np.empty(0, int))]
    while len(q):
        near = cosines(vectors, queries[q], v)
        found.append((q[near >= threshold], v[near >= threshold]))
        # Greedy: go on from the best new vectors while they improve. Range: go on from all that are close.
        order = np.lexsort([-near, q])
        q, v, near = q[order], v[order], near[order]
        first = np.flatnonzero(np.diff(q, prepend=-1))
        rank = np.arange(len(q)) - np.repeat(first, np.diff(np.append(first, len(q))))
        better = near[first] > best[q[first]]
        best[q[first]] = np.maximum(best[q[first]], near[first])
        go = (near >= threshold - SLACK) | ((rank < beam) & np.repeat(better, np.diff(np.append(first, len(q)))))
        reached = [np.empty(0, int)]
        for to, v_next in lists.of(q[go], v[go]):
            new = ~seen[to, v_next]
            reached.append(np.unique(to[new] * len(vectors) + v_next[new]))
            seen.ravel()[reached[-1]] = True
        q, v = np.divmod(np.concatenate(reached), len(vectors))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def audited_beam(vectors: np.ndarray, medoids: np.ndarray, lists: Neighbours, threshold: float, least: float) -> int:
    """The narrowest beam, doubling from 4, with a recall of ``least`` on a sample against brute force.

    A beam as wide as the medoids and all new vectors sees everything, so one is always found.
    """
    queries = np.unique(np.linspace(0, len(vectors) - 1, AUDITED).astype(int))
    near = vectors[queries] @ vectors.T >= threshold
    near[np.arange(len(queries)), queries] = False
    true = near.sum()
    beam = 4
    while beam < len(vectors) and len(search(vectors, queries, medoids, lists, threshold, beam)[0]) < least * true:
        beam *= 2
    return beam


def cells_needed(pivots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """To how many of their nearest pivots both rows of each pair ``a[i], b[i]`` must go to meet at one."""
    rank = lambda v: np.argsort(np.argsort(-(v @ pivots.T), axis=1), axis=1)
    return np.maximum(rank(a), rank(b)).min(axis=1) + 1


def audited_overlap(distinct: DataFrame, pivots: dict[tuple, np.ndarray], queries: dict[tuple, np.ndarray],
                    threshold: float, least: float) -> dict[tuple, int]:
    """For each label and width in ``queries``, the fewest nearest pivots at which a share ``least`` of close pairs meets.

    The pairs are those of the queries with the whole label. As there can be few, the same share must hold
    for the queries and points at the threshold from them, in the direction of other queries.
    """
    keys = list(queries)

    def audit(batches):
        for batch in batches:
            rows: dict[tuple, list] = {}
            for label, v in zip(batch.column("label").to_pylist(), batch.column("v"), strict=True):
                if (key := (label, len(v.values))) in queries:
                    rows.setdefault(key, []).append(v.values.to_numpy(zero_copy_only=False))
            for key, vs in rows.items():
                v = np.array(vs) / np.linalg.norm(vs, axis=1)[:, None]
                near = queries[key] @ v.T
                a, b = np.nonzero((near >= threshold) & (near < 1 - 1e-9))  # not the query itself
                if len(a):
                    some = np.random.default_rng(len(a)).permutation(len(a))[:max(100, PAIRS // len(pivots[key]))]
                    needed, pairs = np.unique(cells_needed(pivots[key], queries[key][a[some]], v[b[some]]), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"key": pa.array([keys.index(key)] * len(needed), pa.int32()),
                                                      "needed": pa.array(needed, pa.int32()), "pairs": pairs * (len(a) / len(some))})

    seen = distinct.select("label", "v").mapInArrow(audit, "key int, needed int, pairs double").groupBy("key", "needed").agg(F.sum("pairs").alias("pairs"))
    met = {key: np.zeros(len(pivots[key]) + 1) for key in keys}
    for r in seen.collect():
        met[keys[r.key]][r.needed] = r.pairs
    overlaps = {}
    for key, own in queries.items():
        away = np.roll(own, 1, axis=0)
        away = away - (away * own).sum(axis=1)[:, None] * own
        away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
        edge = threshold * own + max(0.0, 1 - threshold ** 2) ** 0.5 * away
        total = met[key].cumsum()
        overlaps[key] = max(int((total >= least * total[-1]).argmax()),
                            int(np.quantile(cells_needed(pivots[key], own, edge), least, method="higher")))
    return overlaps


def first_shared(cells: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest cell that rows ``a[i]`` and ``b[i]`` of ``cells`` share; -1 pads rows, and counts as none."""
    step, none = max(1, PAIRS // cells.shape[1]), np.iinfo(np.int32).max
    parts = [np.empty(0, int)]
    for at in range(0, len(a), step):
        own, other = cells[a[at:at + step]], cells[b[at:at + step]]
        shared = (own[:, :, None] == other[:, None, :]).any(axis=2) & (own >= 0)
        parts.append(np.where(shared, own, none).min(axis=1))
    return np.concatenate(parts)


def near_embeddings(vectors: DataFrame, threshold: float = 0.93, unit_rows: int = 8_192, overlap: int = 3,
                    recall: float = 0.99) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors link when their labels are equal and their cosine is at least ``threshold``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest ``vec_id`` reached by
    links. Vectors that are null, empty or zero, hold null or non-finite parts or have no label link
    with nothing; so do vectors of different length. Copies of a vector are searched once. A label
    with more than ``unit_rows`` distinct vectors is split at pivots sampled from it, each vector going
    to the ``overlap`` nearest or to as many more as it takes for close vectors to meet; a crowded pivot
    is worked off in pairs of blocks. A label whose vectors would have to go to so many pivots that
    comparing all its blocks costs no more is not split. ``recall`` is the share of links to find, by the
    samples that decide on pivots and search. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("v").isNotNull()
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    checked = stored(rows.withColumn("sound", F.coalesce(sound, F.lit(False))), new_folder(spark, "vectors"))
    distinct = stored(checked.where("sound").groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")),
                      new_folder(spark, "vectors-distinct"))

    # Pivots: the vectors of lowest hash in each label, one for a third of a unit, at most 1,024 in all.
    wanted = F.ceil(overlap * F.count(F.lit(1)) / unit_rows)
    labels = distinct.groupBy("label", F.size("v").alias("width")).agg(F.when(F.count(F.lit(1)) > unit_rows, wanted).otherwise(1).alias("p"))
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    order = Window.partitionBy("label", "width").orderBy(chance, "id")
    rare = distinct.groupBy("label", F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("rows"))
    chosen = (distinct.withColumn("width", F.size("v")).join(labels.join(rare, ["label", "width"]), ["label", "width"])
              .where(chance <= F.greatest(F.lit(1), F.ceil(4_000_000 * (F.col("p") + 8) / F.col("rows"))))
              .withColumn("k", F.row_number().over(order)).where("k <= p").orderBy("k", "label").limit(1024).collect())
    pivots: dict[tuple, list] = {}
    for r in chosen:
        pivots.setdefault((r.label, r.width), []).append(r.v)
    units = {key: np.array(vs) / np.linalg.norm(vs, axis=1)[:, None] for key, vs in pivots.items()}
    least = recall ** 0.5  # a link is lost where vectors don't meet, or where the search misses it
    visits = dict.fromkeys(units, overlap)
    if split := {key: own for key, own in units.items() if len(own) > overlap}:
        draw = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000))
        sampled = (distinct.withColumn("width", F.size("v")).join(rare.where(F.col("rows") > unit_rows), ["label", "width"])
                   .where(draw <= F.ceil(2_000_000 * SAMPLED / F.col("rows")))
                   .withColumn("k", F.row_number().over(Window.partitionBy("label", "width").orderBy(draw, "id")))
                   .where(F.col("k") <= SAMPLED).orderBy("k", "label").limit(8 * SAMPLED).collect())
        queries: dict[tuple, list] = {}
        for r in sampled:
            if (r.label, r.width) in split:
                queries.setdefault((r.label, r.width), []).append(r.v)
        queries = {key: np.array(vs) / np.linalg.norm(vs, axis=1)[:, None] for key, vs in queries.items()}
        for key, needed in audited_overlap(distinct, split, queries, threshold, least).items():
            visits[key] = max(overlap, needed)
            if needed > overlap and needed ** 2 >= len(units[key]):
                units[key] = units[key][:1]

    def deal(batches):
        for batch in batches:
            cells = []
            for label, v in zip(batch.column("label").to_pylist(), batch.column("v"), strict=True):
                own = units.get((label, len(v.values)))
                near = [] if own is None else np.argsort(-(own @ v.values.to_numpy(zero_copy_only=False)))[:visits[label, len(v.values)]]
                cells.append(sorted(int(c) for c in near) or [0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    kind = distinct.schema["label"].dataType.simpleString()
    dealt = stored(distinct.mapInArrow(deal, f"label {kind}, v array<double>, id long, n long, cells array<int>")
                   .withColumns({"width": F.size("v"), "cell": F.explode("cells")}), new_folder(spark, "vectors-dealt"))
    key = ["label", "width", "cell"]
    crowd = dealt.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / unit_rows).cast("int").alias("blocks"))
    placed = dealt.join(crowd, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    paired = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(ids)  # the same graph whatever order the rows came in
        ids, copies = ids[order], copies[order]
        exact = np.array(table.column("v").combine_chunks().flatten()).reshape(len(ids), -1)[order]
        exact /= np.linalg.norm(exact, axis=1)[:, None]
        rough = exact.astype(np.float32)
        cells = [set(c) for c in np.array(table.column("cells").to_pylist(), object)[order].tolist()] if len(ids) else []
        width = max(map(len, cells))
        cell_rows = np.array([sorted(c) + [-1] * (width - len(c)) for c in cells])
        cell, i, j = (table.column(c)[0].as_py() for c in ("cell", "i", "j"))
        block = table.column("block").to_numpy()[order]
        medoids, lists = build_graph(rough)
        beam = audited_beam(rough, medoids, lists, threshold, least)
        links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
        for at in range(0, len(ids), QUERIES):
            queries = np.arange(at, min(at + QUERIES, len(ids)))
            q, v = search(rough, queries, medoids, lists, threshold - 1e-5, beam)
            q = queries[q]
            true = (q != v) & (cosines(exact, q, v) >= threshold)
            q, v = q[true], v[true]
            forest.link(q, v)
            # Two vectors can meet in several cells and blocks; the first that they share counts them.
            mine = (first_shared(cell_rows, q, v) == cell) & ((block[q] != block[v]) | (i == j))
            links += np.bincount(q[mine], copies[v[mine]], len(ids)).astype(np.int64)
        return pa.table({"id": ids, "links": links, "root": ids[forest.root]})

    result = stored(paired.groupBy(*key, "i", "j").applyInArrow(compare, "id long, links long, root long"), new_folder(spark, "vector-links"))
    groups = connected_components(result.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = result.groupBy("id").agg(F.sum("links").alias("links"))
    named = stored(distinct.join(totals, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
                   .select("label", "v", (F.col("links") + F.col("n") - 1).alias("links"), F.coalesce("component", "id").alias("component")),
                   new_folder(spark, "vectors-named"))
    linked = (checked.where("sound").join(named, ["label", "v"]).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id")))
    alone = checked.where("NOT sound").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
