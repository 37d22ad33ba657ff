"""A quality score for documents: histogram gradient-boosted trees over statistics of the text.

Trees are complete and of equal depth, flattened into arrays of split features, thresholds and leaf
values, so a batch of documents walks all trees by numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_bytes", "log_words", "word_length", "distinct_words", "distinct_lines", "letters", "capitals", "digits",
            "punctuation", "symbols", "other_bytes", "spaces", "log_line_words", "top_byte", "closed")
_BYTES = np.arange(256)
_CLASSES = np.stack([np.isin(_BYTES, list(chars)) for chars in (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~",
    range(128, 256), b" \t\n\r")]).astype(float)


def text_statistics(text: str) -> list[float]:
    """The ``FEATURES`` of a whole text; an empty text has zeros."""
    raw = text.encode("utf-8")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lower, upper, digits, marks, symbols, others, spaces = _CLASSES @ counts / len(raw)
    return [np.log1p(len(raw)), np.log1p(len(words)), (len(raw) - counts[32]) / len(words), len(set(words)) / len(words),
            len(set(lines)) / len(lines), lower + upper, upper, digits, marks, symbols, others, spaces,
            np.log1p(len(words) / len(lines)), counts.max() / len(raw), float(words[-1][-1:] in b".!?\"")]


@dataclass
class Trees:
    """Complete trees in level order: node n has children 2n + 1 and 2n + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # rows with a larger value go right
    leaf: np.ndarray  # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        tree, row = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - self.feature.shape[1]].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 1.0) -> Trees:
    """Boost trees on the logistic loss with gradient histograms over ``bins`` quantile bins."""
    if not len(y):
        return Trees(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)), 0.0)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)  # (bins - 1, features)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    margin, inner = np.full(len(y), start), 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            at = (node - first) * bins
            sums = np.array([[np.bincount(at + b, w, n * bins).reshape(n, bins).cumsum(axis=1) for w in (grad, hess)]
                             for b in binned])  # (features, 2, nodes, bins)
            g, h = sums[:, 0], sums[:, 1]
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain = gain[..., :-1].transpose(1, 0, 2).reshape(n, -1)
            best = gain.argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            split = gain[np.arange(n), best] > 1e-9
            out.feature[t, first:first + n] = f
            out.threshold[t, first:first + n] = np.where(split, edges[b, f], np.inf)
            mine = node - first
            node = 2 * node + 1 + ((binned[f[mine], np.arange(len(y))] > b[mine]) & split[mine])
        leaf = node - inner
        value = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + penalty)
        out.leaf[t] = value
        margin += value[leaf]
    return out


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _statistics(docs: DataFrame, keep: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            rows = [text_statistics(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(rows, pa.list_(pa.float64()))], [keep, "x"])

    return docs.select(keep, "text").mapInArrow(run, f"{keep} {docs.schema[keep].dataType.simpleString()}, x array<double>")


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit trees on at most ``max_rows`` labelled documents outside the held-out fifth.

    The rows are those with the lowest hash of their id, the same in every run. Labels other than 0
    and 1 are ignored. Without any label every score is one half.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = _statistics(labelled, "quality").toPandas()
    x = np.array(rows.x.to_list(), float).reshape(len(rows), len(FEATURES))
    order = np.lexsort([*x.T, rows.quality])  # the same trees in whatever order the rows arrive
    x = x[order]
    return fit_trees(x, rows.quality.to_numpy(float)[order])


def score_quality(docs: DataFrame, trees: Trees, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Null and empty texts are scored as texts without words. Repeated rows give repeated results;
    columns other than ``doc_id`` and ``text`` are never read.
    """
    def run(batches):
        for batch in batches:
            x = np.array([text_statistics(text.as_py() or "") for text in batch.column("text")], float)
            scores = trees.score(x.reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def accepted(text: Column, trees: Trees, threshold: float = 0.3) -> Column:
    """Whether a text scores at least ``threshold``."""
    def passes(texts: pa.Array) -> pa.Array:
        x = np.array([text_statistics(t.as_py() or "") for t in texts], float).reshape(-1, len(FEATURES))
        return pa.array(trees.score(x) >= threshold)

    return F.arrow_udf(passes, "boolean")(text)
