"""How far the word use of sources lies apart, and by which terms.

Term counts per language form a sparse matrix of sources and terms. Blocks of its columns are held as
quadtrees, in which an empty quadrant is a single zero bit. A walk down two rows of sources at once prices
a range of terms that neither source uses in one step, and visits only the other cells.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armada.llm.store import new_folder, stored

#: Every byte outside of terms becomes a space, and A-Z small; the bytes of other characters are part of terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
HELD = 300_000  # terms counted before they are passed on
CELLS = 100_000  # counts in a block, about
WALKED = 500_000  # cells visited at once


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term, and documents that hold it."""
    def count(batches):
        counts, held = {}, 0
        for batch in batches:
            keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            for key, text in zip(keys, batch.column("text").cast(pa.binary()), strict=True):
                words = Counter(text.as_py().translate(TERM_BYTES).split())
                n, docs = counts.setdefault(key, (Counter(), Counter()))
                before = len(n)
                n.update(words)
                docs.update(words.keys())
                held += len(n) - before
                if held >= HELD:
                    yield from flush(counts)
                    counts, held = {}, 0
        yield from flush(counts)

    def flush(counts):
        for (lang, source), (n, docs) in counts.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()),
                "term": pa.array(n.keys(), pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                "docs": pa.array([docs[term] for term in n], pa.int64())})

    return (docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def interleaved(row: np.ndarray, column: np.ndarray, height: int) -> np.ndarray:
    """Bits of row and column in turn: the path from the root of a quadtree to the cell."""
    path = np.zeros(len(row), np.int64)
    for bit in reversed(range(height)):
        path = path << 2 | (row >> bit & 1) << 1 | column >> bit & 1
    return path


class QuadTree:
    """A sparse matrix as bits: four for every quadrant that is not empty, level by level from the top."""

    def __init__(self, row: np.ndarray, column: np.ndarray, shape: tuple[int, int]):
        self.shape, self.height = shape, (max(*shape, 2) - 1).bit_length()
        path = interleaved(row, column, self.height)
        self.cells = np.argsort(path)  # leaves, in order, as positions in ``row``
        self.bits, self.before = [], []
        parents = np.zeros(1, np.int64)
        for level in reversed(range(self.height)):
            nodes = np.unique(path >> 2 * level)
            bits = np.zeros(4 * len(parents), bool)
            bits[4 * np.searchsorted(parents, nodes >> 2) + (nodes & 3)] = True
            self.bits.append(bits)
            self.before.append(np.cumsum(bits) - 1)
            parents = nodes

    def child(self, depth: int, node: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """The nodes in the given quadrants, -1 where nothing but zeros lies there."""
        at = 4 * np.maximum(node, 0) + quadrant
        return np.where((node >= 0) & self.bits[depth][at], self.before[depth][at], -1)


def price(p, q):
    """``floor((p - q)² / (p + q))``, exact in 64 bits for probabilities in billionths."""
    return (p - q) ** 2 // (p + q)


def pair_sums(tree: QuadTree, values: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """For all rows ``a < b``, the summed prices of their cells; ``values`` are the cells', ``zero`` an empty cell's by row."""
    rows, columns = tree.shape
    sums = np.zeros((rows, rows), np.int64)
    empty = {}  # by the size of quadrants: columns in which two ranges of rows have nothing
    start = np.zeros(1, np.int64)
    waiting = [(0, *((start - (not len(values))),) * 2, start, start, start)] if columns else []
    while waiting:
        depth, left, right, a, b, c = waiting.pop()
        if len(a) > WALKED:
            half = len(a) // 2
            waiting += [(depth, *(x[:half] for x in (left, right, a, b, c))), (depth, *(x[half:] for x in (left, right, a, b, c)))]
            continue
        size = 1 << tree.height - depth
        nothing = (left < 0) & (right < 0)
        if nothing.any():
            width = np.minimum((c[nothing] + 1) * size, columns) - c[nothing] * size
            ranges = -(-rows // size)
            np.add.at(empty.setdefault(size, np.zeros((ranges, ranges), np.int64)), (a[nothing], b[nothing]), width)
            left, right, a, b, c = (x[~nothing] for x in (left, right, a, b, c))
        if size == 1:
            p, q = (np.where(node >= 0, values[tree.cells[node]], zero[row]) for node, row in ((left, a), (right, b)))
            np.add.at(sums, (a, b), price(p, q))
            continue
        if not len(a):
            continue
        children = []
        for quadrant in range(8):
            x, y, z = quadrant >> 2 & 1, quadrant >> 1 & 1, quadrant & 1
            below = (2 * a + x, 2 * b + y, 2 * c + z)
            half = size // 2
            inside = (below[0] <= below[1]) & (below[1] * half < rows) & (below[2] * half < columns)
            if half == 1:
                inside &= below[0] != below[1]
            children.append([x[inside] for x in (tree.child(depth, left, np.int64(2 * x + z)), tree.child(depth, right, np.int64(2 * y + z)), *below)])
        waiting.append((depth + 1, *(np.concatenate(x) for x in zip(*children, strict=True))))
    shared = sum((ranges[np.ix_(np.arange(rows) // size, np.arange(rows) // size)] for size, ranges in empty.items()), np.zeros_like(sums))
    return np.triu(sums + shared * price(zero[:, None], zero[None, :]), 1)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language, and in what.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty text. Terms are runs of letters A-Z, in
    either case, and of characters beyond ASCII. A language keeps the terms found in at least ``least_docs`` of
    its documents. The probability of a term is smoothed by two occurrences and counted in billionths; two
    probabilities differ by ``(p - q)² / (p + q)``, rounded down. All sums are exact.

    Part ``pair`` gives every other source of the language with the sum over all kept terms, part ``term`` the
    ``top`` terms that the source uses more than its language does. Ranks go by value, then by item. A source
    without kept terms still has pairs. Repeated rows count as documents of their own. The number of pairs
    grows with the square of the sources in a language.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(texts), new_folder(spark, "term-counts"))
    spread = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
              .where(F.col("docs") >= least_docs).drop("docs"))
    kept = stored(counts.drop("docs").join(spread, ["lang", "term"]), new_folder(spark, "term-kept"))

    langs = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"), F.count(F.lit(1)).alias("cells"))
             .groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"), F.sum("cells").alias("cells")))
    smoothed = lambda total: F.coalesce(total, F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))
    groups = (texts.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", smoothed(F.col("total")).alias("total"), smoothed(F.col("lang_total")).alias("lang_total"),
                      F.ceil(F.coalesce("cells", F.lit(1)) / CELLS).cast("int").alias("blocks")))
    groups = stored(groups, new_folder(spark, "term-groups"))
    billionths = lambda n, total: F.expr(f"1 + (1000000000 * CAST({n} + 2 AS DECIMAL(20, 0))) DIV NULLIF({total}, 0)")
    priced = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", billionths("n", "total").alias("p"), billionths("lang_n", "lang_total").alias("q"),
        F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"))

    def compare(cells: pa.Table, sources: pa.Table) -> pa.Table:
        order = np.argsort(np.array(sources.column("source").to_pylist(), object))
        names = sources.column("source").take(pa.array(order)).combine_chunks()
        zero = np.asarray(sources.column("zero").fill_null(1))[order]
        terms = cells.column("term").combine_chunks().dictionary_encode()
        row = np.asarray(pc.index_in(cells.column("source"), names), dtype=np.int64)
        # Terms used by the same sources lie side by side, so that empty quadrants are large.
        column, width = np.asarray(terms.indices, dtype=np.int64), len(terms.dictionary)
        users = np.zeros(width, np.uint64)
        np.bitwise_or.at(users, column, np.uint64(1) << (row % 64).astype(np.uint64))
        place = np.empty(width, np.int64)
        place[np.argsort(users, kind="stable")] = np.arange(width)
        tree = QuadTree(row, place[column], (len(names), width))
        sums = pair_sums(tree, cells.column("p").to_numpy(), zero)
        a, b = np.triu_indices(len(names), 1)
        lang = sources.column("lang")[0].as_py()
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": sums[a, b]})

    dealt = groups.select("lang", "source", billionths("0", "total").alias("zero"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    sums = (priced.select("lang", "source", "term", "p", "block").groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block"))
            .applyInArrow(compare, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = sums.select("lang", "value", sides.alias("side")).select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    above = (priced.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          F.expr("(p - q) * (p - q) DIV (p + q)").alias("value")))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).where(F.col("rank") <= top))
