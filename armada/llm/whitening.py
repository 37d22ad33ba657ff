"""Whitening of embeddings along their leading principal components.

The eigenvalues of the covariance are found by spectrum slicing: a factorisation LDLᵀ of the shifted
matrix tells how many eigenvalues lie above the shift, which isolates each leading one by bisection.
Rayleigh quotient iteration then converges within the slice, and two more counts certify the number
of the component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.llm.store import new_folder, stored
from armada.llm.vectors import is_finite, matrix, usual_length

#: Entries are multiplied by this and rounded down, so that sums over all rows are exact.
STEPS = 256
#: Eigenvalues below this share of the largest are rounding errors.
NOISE = 1e-12
PIVOT = (1 + 17 ** 0.5) / 8  # keeps the growth of entries small in both kinds of steps


def count_negative(symmetric: np.ndarray) -> int:
    """How many eigenvalues are negative: as many as in the D of LDLᵀ, by Sylvester's law of inertia.

    D has single pivots, and blocks of two where the diagonal is small; such a block has one negative eigenvalue.
    """
    a, negative, at = symmetric.copy(), 0, 0
    while at < len(a):
        rest = a[at:, at:]
        diagonal = np.abs(rest.diagonal())
        i = int(diagonal.argmax())
        beside = np.abs(np.tril(rest, -1))
        p, q = np.unravel_index(int(beside.argmax()), beside.shape)
        if diagonal[i] == beside[p, q] == 0:
            break
        size, chosen = (1, (i,)) if diagonal[i] >= PIVOT * beside[p, q] else (2, (q, p))
        for k, row in enumerate(chosen):
            rest[[k, row]] = rest[[row, k]]
            rest[:, [k, row]] = rest[:, [row, k]]
        pivot, below = rest[:size, :size], rest[size:, :size]
        negative += 1 if size == 2 else int(pivot[0, 0] < 0)
        rest[size:, size:] -= below @ np.linalg.solve(pivot, below.T)
        at += size
    return negative


def rayleigh(symmetric: np.ndarray, shift: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit eigenvector, orthogonal to the columns of ``known``."""
    n, scale = len(symmetric), np.abs(symmetric).max()
    x, value = np.random.default_rng(n).standard_normal(n), shift
    for step in range(60):
        try:
            x = np.linalg.solve(symmetric - value * np.eye(n), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(symmetric - (value + 4e-16 * n * scale) * np.eye(n), x)
        for _ in range(2):
            x = x - known @ (known.T @ x)
            x /= np.linalg.norm(x)
        if step >= 2:  # the first steps keep the shift, so that the nearest eigenvector takes the lead
            value = float(x @ symmetric @ x)
            if np.linalg.norm(symmetric @ x - value * x) <= 1e-15 * n * scale:
                break
    return float(x @ symmetric @ x), x


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues in falling order, and their unit eigenvectors as columns."""
    n = len(covariance)
    scale = float(np.abs(covariance).sum(axis=1).max())
    values, vectors = np.zeros(count), np.eye(n)[:, :count]
    if scale == 0:
        return values, vectors
    margin = 1e-13 * n * scale
    above = lambda shift: n - count_negative(covariance - shift * np.eye(n))
    for k in range(count):
        low, high = -margin, scale + margin
        while True:
            middle = (low + high) / 2
            if high - low <= margin or (above(low), above(high)) == (k + 1, k):
                value, vector = rayleigh(covariance, middle, vectors[:, :k])
                if high - low <= margin or low <= value <= high:
                    break
            low, high = (middle, high) if above(middle) > k else (low, middle)
        if not above(value + 2 * margin) <= k < above(value - 2 * margin):
            raise ArithmeticError(f"component {k + 1} could not be certified")
        values[k], vectors[:, k] = value, vector
    return values, vectors


def _whole(rows: np.ndarray) -> np.ndarray:
    """Whole numbers as 64-bit integers, or as Python's where sums could overflow."""
    return rows if not rows.size or np.abs(rows.astype(float)).max() < 2 ** 40 else rows.astype(object)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding``) and component: the whitened coordinate.

    Every entry becomes ``x``, a whole number of 256ths. Mean and covariance are those of the distinct
    ``x`` vectors, so copies don't weigh more. Returns ``vec_id, component, n, deviation, whitened,
    explained, identity_error``: ``n`` distinct vectors; ``deviation``, the exact sum of ``(n x - S)²`` over
    the dimensions, where ``S`` are the sums of ``x`` (null beyond 64 bits); ``whitened``, the coordinate
    along the component over its standard deviation; ``explained``, the component's share of the variance;
    ``identity_error``, the largest difference between the covariance of the whitened vectors and the identity.

    Vectors that are null or empty, hold null or non-finite entries or differ in length from most are left
    out. Vectors with fewer dimensions than ``components`` have as many components as dimensions. Along a
    component without variance ``whitened`` is null. Repeated rows give repeated results.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v")).where(is_finite("v"))
    length = usual_length(rows, "v")
    if not length:
        return spark.createDataFrame([], schema)
    whole = F.transform("v", lambda c: F.floor(c.cast("double") * STEPS))
    rows = stored(rows.where(F.size("v") == length).select("vec_id", whole.alias("x")), new_folder(spark, "whitening-rows"))
    fit = stored(rows.select("x").distinct(), new_folder(spark, "whitening-fit"))

    def add(batches):
        total, n = np.zeros(length, object), 0
        for batch in batches:
            total, n = total + _whole(matrix(batch.column("x"), np.int64)).sum(axis=0), n + batch.num_rows
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(-1, length), pa.int32()), "total": pa.array([n, *map(int, total)], pa.decimal128(38, 0))})

    totals = {r.i: int(r.total) for r in fit.mapInArrow(add, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    n, sums = totals[-1], np.array([totals[i] for i in range(length)], object)
    mean = (sums / n).astype(float)

    def covariance_of(project) -> np.ndarray:
        """Mean products of the columns of ``project(x)`` over the distinct vectors."""
        def multiply(batches):
            total = None
            for batch in batches:
                part = project(matrix(batch.column("x")))
                total = part.T @ part + (0 if total is None else total)
            if total is not None:
                i, j = np.triu_indices(len(total))
                yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "product": total[i, j]})

        products = fit.mapInArrow(multiply, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
        i, j, product = (products.column(c).to_numpy() for c in ("i", "j", "product"))
        out = np.zeros((i.max() + 1,) * 2)
        out[i, j] = out[j, i] = product / n
        return out

    covariance = covariance_of(lambda x: x - mean)
    values, axes = leading_components(covariance, min(components, length))
    varied = values > NOISE * max(values[0], 0.0)
    scaled = axes[:, varied] / np.sqrt(values[varied])
    error = float(np.abs(covariance_of(lambda x: (x - mean) @ scaled) - np.eye(varied.sum())).max()) if varied.any() else None
    share = [float(max(v, 0.0) / covariance.trace()) if varied.any() else 0.0 for v in values]

    def project(batches):
        for batch in batches:
            x = matrix(batch.column("x"), np.int64)
            if not len(x):
                continue
            exact = x if n * (np.abs(x.astype(float)).max() + np.abs(mean).max()) < 2 ** 31 / length else x.astype(object)
            apart = ((n * exact - (sums if exact.dtype == object else sums.astype(np.int64))) ** 2).sum(axis=1)
            whitened = np.full((len(x), len(values)), np.nan)
            whitened[:, varied] = (x - mean) @ scaled
            rows = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)), pa.array([int(d) if d < 2 ** 63 else None for d in apart[rows]], pa.int64()),
                pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(share, len(x))), pa.array([error] * len(rows), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
