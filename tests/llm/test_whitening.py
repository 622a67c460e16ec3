"""Whitening against numpy's own eigenvalues, and vectors of every odd kind."""

import numpy as np
import pytest

from loglens.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"
NAN = float("nan")


def test_leading_eigenpairs():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    spectra = [rng.random(30) * 9, [5] * 4 + [5 + 1e-9] * 3 + [1] * 23, [7, 3] + [0] * 28, [0] * 30, [1] * 30, [1e-20] * 2 + [0] * 28]
    for spectrum in spectra:
        matrix = (turn * np.array(spectrum, float)) @ turn.T
        values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 16)
        assert len(values) == min(16, np.count_nonzero(spectrum))
        scale = max(spectrum)
        assert np.allclose(values, sorted(spectrum, reverse=True)[: len(values)], rtol=1e-13, atol=1e-13 * scale)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    return (rng.standard_normal((400, 20)) * np.linspace(0.2, 4, 20) + 50).astype(np.float32)


def test_whitened_rows(spark, vectors):
    odd = [None, [], [1.0, None] + [2.0] * 18, [NAN] * 20, [float("inf")] * 20, [1e30] * 20, [1.0] * 19]
    stored = [*vectors.tolist(), *[vectors[0].tolist()] * 150]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(stored + odd)], SCHEMA).repartition(4)
    rows = whiten(frame, components=6).collect()
    points = np.floor(64 * np.array(stored, float)).astype(int) + 1_000_000
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    spread = np.cov(distinct.T, bias=True)
    values, directions = (x[..., ::-1] for x in np.linalg.eigh(spread))
    assert len(rows) == 6 * len(stored)
    for row in rows:
        k, point = row.component - 1, points[row.vec_id]
        assert (row.n, row.deviation) == (n, int(((n * point - sums) ** 2).sum()))
        assert abs(row.whitened) == pytest.approx(abs((point - sums / n) @ directions[:, k] / values[k] ** 0.5), abs=1e-7)
        assert row.explained == pytest.approx(values[k] / np.trace(spread), rel=1e-9)
        assert row.identity_error < 1e-9


def test_deviations_beyond_64_bits_are_null(spark):
    rows = whiten(spark.createDataFrame([(1, [4e12, 1.0], ""), (2, [1.0, 2.0], ""), (3, [0.0, 5.0], "")], "vec_id long, embedding array<double>, x string"))
    assert {r.deviation for r in rows.collect()} == {None}


def test_vectors_without_spread(spark):
    for stored in ([], [None], [[1.0, 2.0]] * 3):
        assert whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(stored)], SCHEMA)).collect() == []
