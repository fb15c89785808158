"""Whitening of embeddings, compared with numpy's own decomposition on small made-up vectors."""

from __future__ import annotations

import numpy as np

from salesmart.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whiten

ROW = "vec_id long, embedding array<float>, whitened string"


def test_factor_and_rotations_give_the_eigenvectors():
    rng = np.random.default_rng(1)
    for rank, size in [(7, 7), (3, 8), (1, 5), (6, 6)]:
        matrix = (lambda a: a @ a.T)(rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank))
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, rtol=1e-12)
        columns = orthogonal_columns(factor)
        assert np.allclose((columns * columns).sum(0), np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6)
        assert np.allclose(columns @ columns.T, matrix, rtol=1e-12)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[200:] = vectors[0]
    odd = [(1000, None), (1001, [float("nan")] + [1.0] * 5), (1002, [None] * 6), (1003, [float("inf")] * 6), (1004, []), (1005, [1.0] * 4), (1006, [1e30] * 6)]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), (None, vectors[1].tolist()), (5, vectors[5].tolist()), *odd]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], ROW)
    model = fit_whitening(table, 4)
    done = whiten(table, model).collect()
    grid = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    assert (model.count, model.sums) == (len(fit), tuple(fit.sum(0))) and model.identity_error < 1e-9 and len(done) == 302
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((grid - fit.mean(0)) @ directions / np.sqrt(values))[:, ::-1][:, :4]
    got = np.array([r["whitened"] for r in sorted(done, key=lambda r: (r["vec_id"] is None, r["vec_id"])) if r["vec_id"] is not None])
    ids = [r["vec_id"] for r in sorted(done, key=lambda r: (r["vec_id"] is None, r["vec_id"])) if r["vec_id"] is not None]
    assert np.allclose(got, expected[ids] * np.sign((got * expected[ids]).sum(0)), atol=1e-8)
    deviation = {i: sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(row, fit.sum(0))) for i, row in enumerate(grid)}
    assert all(int(r["deviation"]) == deviation[1 if r["vec_id"] is None else r["vec_id"]] for r in done)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())


def test_tables_without_spread(spark):
    assert fit_whitening(spark.createDataFrame([], ROW)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], ROW)
    model = fit_whitening(same)
    assert model.count == 1 and [(r["whitened"], int(r["deviation"])) for r in whiten(same, model).collect()] == [([], 0), ([], 0)]
