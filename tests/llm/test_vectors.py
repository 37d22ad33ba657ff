"""Nearest neighbours and whitening, each against a plain computation over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from armada.llm import nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string, v string, cell string, x string"


def vectors() -> list[tuple[int | None, list | None]]:
    """Made up for the tests: clusters, copies, ties, unusable vectors and repeated rows."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 10))
    rows = [(i, (centres[i % 12] + 0.4 * draw.standard_normal(10)).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(1500, 1560)]  # copies
    rows += [(1600, None), (1700, []), (1701, [0.0] * 10), (1702, [1.0] * 9 + [None]), (1703, [float("nan")] + [1.0] * 9),
             (1704, [float("inf")] * 10), (1705, [1.0, 2.0]), (None, rows[3][1]), rows[100], rows[100], rows[9]]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, *["x"] * 5) for i, v in rows], SCHEMA)


def sound(rows, zero: bool):
    return [(i, np.array(v)) for i, v in rows if v and len(v) == 10 and None not in v and np.isfinite(v).all() and (zero or any(v))]


def test_nearest_neighbours_find_nearly_all(spark):
    rows = sound(vectors(), zero=False)
    known = dict((i, v) for i, v in rows if i is not None)
    got = nearest.nearest_neighbours(frame(spark, vectors()), F.col("vec_id") % 20 == 0, k=10, unit_rows=300).collect()
    ids = np.array(sorted(known))
    matrix = np.array([known[i] for i in ids])
    found = 0
    for query in (i for i in ids if i % 20 == 0):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        far = np.sqrt(((matrix - known[query]) ** 2).sum(axis=1))
        assert [r["rank"] for r in own] == list(range(1, 11)) and query not in [r.vec_id for r in own]
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert np.allclose([r.score for r in own], far[np.searchsorted(ids, [r.vec_id for r in own])], rtol=1e-12)
        order = np.lexsort([ids, far])
        found += len({int(i) for i in ids[order][ids[order] != query][:10]} & {r.vec_id for r in own})
    queries = sum(i % 20 == 0 for i in ids)
    assert len(got) == 10 * queries and found >= 0.9 * len(got)


def test_few_rows_are_all_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, -1.0]), (3, [1.0, 0.0])]
    got = nearest.nearest_neighbours(frame(spark, rows), F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 3, 0.0), (2, 1, 2 ** 0.5), (3, 2, 2 ** 0.5)]
    for nothing in ([], [(1, None)], [(1, [1.0, 2.0])]):
        assert nearest.nearest_neighbours(frame(spark, nothing), F.col("vec_id") == 0).count() == 0


def test_whitened_coordinates(spark):
    rows = sound(vectors(), zero=True)
    got = whitening.whiten(frame(spark, vectors())).collect()
    x = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    fit = np.unique(x, axis=0)
    n, values = len(fit), np.linalg.eigh(np.cov(fit.T, bias=True))[0][::-1]
    axes = np.linalg.eigh(np.cov(fit.T, bias=True))[1][:, ::-1]
    deviation = {}
    for (i, _), row in zip(rows, x, strict=True):
        deviation.setdefault(i, int(((n * row - fit.sum(axis=0)) ** 2).sum()))
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    for k in range(4):
        own = {r.vec_id: r.whitened for r in got if r.component == k + 1}
        true = {i: (row - fit.mean(axis=0)) @ axes[:, k] / values[k] ** 0.5 for (i, _), row in zip(rows, x, strict=True)}
        sign = np.sign(own[0] * true[0])
        assert all(abs(own[i] - sign * true[i]) < 1e-9 for i in true)
        assert all(r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) for r in got if r.component == k + 1)
    assert got[0].identity_error < 1e-9


def test_vectors_without_variance_have_no_coordinate(spark):
    got = whitening.whiten(frame(spark, [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 5.0]), (3, [1.0, 2.0, 5.0])])).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in got) == [(i, c, 2) for i in (1, 2, 3) for c in (1, 2, 3)]
    assert {r.whitened is None for r in got if r.component > 1} == {True}
    assert {abs(r.whitened) for r in got if r.component == 1} == {1.0}
    assert all(r.whitened is None and r.deviation == 0 for r in whitening.whiten(frame(spark, [(1, [1.0, 2.0])])).collect())
    assert whitening.whiten(frame(spark, [])).count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [3, 3, 3, 1, 1, 0], [1, 1 - 1e-9, 0.5, 0, 0, 0], [2, 0, 0, 0, 0, 0]])
def test_leading_components_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    got, axes = whitening.leading_components((matrix + matrix.T) / 2, 4)
    assert np.allclose(got, values[:4], atol=1e-12) and np.allclose(axes.T @ axes, np.eye(4), atol=1e-9)
    assert np.allclose(matrix @ axes, axes * got, atol=1e-8)


def test_inertia_of_matrices_with_small_diagonals():
    draw = np.random.default_rng(2)
    for n in (1, 2, 3, 8, 33):
        a = draw.standard_normal((n, n))
        a = a + a.T - np.diag(2 * a.diagonal()) * (n % 2 == 0)
        assert whitening.count_negative(a) == (np.linalg.eigvalsh(a) < 0).sum()
