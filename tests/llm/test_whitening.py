"""Spectrum slicing and whitened vectors against NumPy's dense solver."""

import numpy as np
import pytest

from panelforge.llm import whitening

DRAW = np.random.default_rng(1)
MATRICES = {
    "repeated eigenvalues": np.diag([3.0, 3, 3, 1, 0]), "equal": np.eye(30), "one direction": np.ones((5, 5)),
    "zero diagonal": np.kron(np.eye(3), [[2.0, 1], [1, 2]]), "nothing": np.zeros((4, 4)),
    "few rows": np.cov(DRAW.normal(size=(9, 40)).T), "many rows": np.cov(DRAW.normal(size=(300, 64)).T)}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs(name):
    matrix = MATRICES[name]
    values, vectors = whitening.leading_eigenpairs(matrix, 16)
    exact = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(16, (exact > 1e-9).sum())
    assert np.allclose(values, exact[:len(values)], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_counts_of_an_indefinite_matrix():
    for size in (1, 2, 7, 20):
        matrix = DRAW.integers(-2, 3, (size, size)).astype(float)
        matrix += matrix.T
        np.fill_diagonal(matrix, 0)
        for shift in DRAW.normal(size=9) * size:
            assert whitening.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def whitened(spark, rows, components=16):
    table = spark.createDataFrame(rows, "id long, v array<float>, n string, sums long")
    held = whitening.grid_rows(table, "v")
    return held, whitening.fit(held, components)


def test_whitened_vectors(spark):
    vectors = DRAW.normal(size=(300, 12)).astype(np.float32).tolist()
    rows = [(i, x, "own", 5) for i, x in enumerate(vectors + vectors[:100] * 2)]  # repeats count once
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12, [1.0, 2.0]]
    held, model = whitened(spark, rows + [(None, x, None, None) for x in odd], 5)
    found = {row.id: row.w for row in held.select("id", model.apply(held.x).alias("w")).collect()}
    assert sorted(found) == [*range(500)]
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    exact = (x - x.mean(0)) @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert model.n == 300 and model.sums == x.sum(0).astype(int).tolist() and model.error < 1e-9
    assert np.allclose(np.abs([found[i] for i in range(300)]), np.abs(exact), atol=1e-8)
    assert np.isclose(model.trace, values.sum())


def test_tables_without_variation(spark):
    assert whitened(spark, [])[1] is None
    assert len(whitened(spark, [(1, [1.0, 2.0], "", 1)] * 4)[1].values) == 0
    assert len(whitened(spark, [(i, [i / 4, i / 2], "", 1) for i in range(9)])[1].values) == 1
