"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from squadstats.llm import whitening


@pytest.mark.parametrize("length", [1, 2, 5, 40, 150])
def test_leading_axes_match_a_full_decomposition(length):
    points = np.random.default_rng(length).normal(size=(2 * length + 9, length)) * np.linspace(1, 3, length)
    matrix = points.T @ points / len(points)
    axes, values = whitening.leading_axes(lambda columns: matrix @ columns, length, 4, 1e-15 * np.trace(matrix))
    expected, vectors = np.linalg.eigh(matrix)
    wanted = min(4, length)
    assert values == pytest.approx(expected[::-1][:wanted], rel=1e-12)
    assert np.abs((axes * vectors[:, ::-1][:, :wanted]).sum(axis=0)) == pytest.approx(np.ones(wanted), abs=1e-9)


def test_equal_eigenvalues_give_an_orthonormal_basis():
    matrix = np.diag([5.0, 5, 5, 5, 5, 1, 1, 1, 0, 0, 0, 0])
    axes, values = whitening.leading_axes(lambda columns: matrix @ columns, 12, 4, 1e-13)
    assert values == pytest.approx([5] * 4)
    assert axes.T @ axes == pytest.approx(np.eye(4), abs=1e-12)
    assert matrix @ axes == pytest.approx(5 * axes, abs=1e-12)


def test_whitened_points_have_unit_covariance(spark):
    rng = np.random.default_rng(7)
    points = rng.integers(-200, 200, size=(300, 9)) * np.arange(1, 10)
    points[:150] = points[0]
    rows = [(i, row.tolist(), "kept") for i, row in enumerate(points)]
    vectors = spark.createDataFrame([*rows, (-1, None, "kept")], "vec_id bigint, embedding array<bigint>, whitened string")
    usable = whitening.usable_vectors(vectors.withColumn("embedding", vectors.embedding.cast("array<double>")))
    assert usable.count() == 300
    fitted = whitening.fit_whitening(vectors.where("vec_id >= 0").repartition(5).select("embedding"), components=3)
    assert (fitted.count, fitted.sums.tolist()) == (300, points.sum(axis=0).tolist())
    assert fitted.identity_error < 1e-12
    assert fitted.total_variance == pytest.approx(points.var(axis=0).sum())
    found = {r.vec_id: r.whitened for r in whitening.whiten(vectors, fitted).collect()}
    assert found.pop(-1) is None
    placed = np.array([found[i] for i in range(300)])
    assert placed.mean(axis=0) == pytest.approx(np.zeros(3), abs=1e-12)
    assert placed.T @ placed / 300 == pytest.approx(np.eye(3), abs=1e-12)


@pytest.mark.parametrize("points, kept", [([], 0), ([[1, 2]], 0), ([[1, 2], [1, 2]], 0), ([[1, 2], [3, 4], [5, 6]], 1)])
def test_components_without_variance_are_left_out(spark, points, kept):
    table = spark.createDataFrame([(p,) for p in points], "embedding array<bigint>")
    fitted = whitening.fit_whitening(table)
    assert fitted.axes.shape[1] == len(fitted.variances) == kept
    assert whitening.usable_vectors(spark.createDataFrame([], "embedding array<float>")).count() == 0
