"""Whitening against a plain eigenvalue solver, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from roadlens.llm.whitening import identity_error, jacobi, learn_whitening, pivoted_cholesky, whitened, whitening_report


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (5, 3), (16, 16), (33, 20)])
def test_factor_and_rotations_give_the_eigenvalues(size, rank):
    part = np.random.default_rng(size).normal(size=(size, rank)) * np.logspace(0, -4, rank)
    matrix = part @ part.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-14)
    components, values = jacobi(factor)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6)
    assert np.allclose(components.T @ components, np.eye(rank), atol=1e-12)
    assert np.allclose(matrix @ components, components * values, atol=1e-13)


def test_whole_numbers_far_from_zero(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 300).astype(np.int64) + 100_000
    odd = [(900, None), (901, [1, None, 3, 4, 5, 6])]
    rows = [(i // 2, v.tolist()) for i, v in enumerate(x)] + odd
    vectors = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<long>, n int, v string")
    got = whitening_report(vectors.repartition(7), components=4).toPandas()
    assert len(got) == 4 * len(x) and set(got.n) == {len(x)}
    sums = x.sum(axis=0)
    want = sorted(int(sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True))) for v in x)
    assert sorted(got[got.component == 1].deviation) == want
    centred = x - sums / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    for k in range(4):
        part = got[got.component == k + 1]
        assert part.explained.to_numpy() == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
        expected = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        found = np.sort(part.whitened.to_numpy())
        assert min(np.abs(found - np.sort(expected)).max(), np.abs(found - np.sort(-expected)).max()) < 1e-8
    assert got.identity_error.max() < 1e-9


def test_odd_vectors_and_no_variance(spark):
    rows = [(1, [0.5, float("nan")]), (2, [float("inf"), 1.0]), (3, [1.0]), (4, [2.0, 1.0]), (5, []), (None, [0.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    learned = learn_whitening(vectors)
    # Shorter vectors count as if they ended in zeros.
    assert (learned.n, learned.sums.tolist()) == (4, [3.0, 4.0])
    assert sorted(r.component for r in whitened(vectors, learned).collect()) == [1] * 4 + [2] * 4
    assert identity_error(vectors, learned) < 1e-12
    for same in ([], [(1, [2, 3])] * 5, [(1, None)]):
        table = spark.createDataFrame(same, "vec_id long, embedding array<long>")
        assert whitening_report(table).collect() == []
