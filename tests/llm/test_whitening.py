"""Slicing and whitening compared with numpy's own decomposition and exact whole-number sums."""

import numpy as np
import pytest

from wordtide.llm import jobs
from wordtide.llm.spectrum import count_above, leading_eigenpairs, tridiagonal
from wordtide.llm.whitening import fit_whitening, identity_error, whiten

RNG = np.random.default_rng(7)
TURN = np.linalg.qr(RNG.standard_normal((40, 40)))[0]
SPECTRA = {"spread": np.arange(40.0, 0, -1), "ties": [5.0] * 3 + [4.0] * 5 + [1.0] * 32, "alike": [2.0] * 40, "close": 1 + 1e-9 * np.arange(40),
           "flat": [3.0] + [0.0] * 39, "steep": 10.0 ** -np.arange(40)}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs(name):
    v = (TURN * np.array(SPECTRA[name], float)) @ TURN.T
    v = (v + v.T) / 2
    values, vectors = leading_eigenpairs(v, 8)
    expected = np.linalg.eigvalsh(v)[::-1]
    assert np.allclose(values, expected[:8], rtol=0, atol=1e-13 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-13)
    assert np.abs(v @ vectors - vectors * values).max() < 1e-13 * expected[0]
    middle = (expected[:-1] + expected[1:]) / 2
    if name == "spread":
        assert count_above(*tridiagonal(v), middle).tolist() == list(range(1, 40))


@pytest.mark.parametrize("v", [np.zeros((5, 5)), np.eye(5), np.full((1, 1), 2.0), np.ones((3, 3)), np.diag([1.0, -4.0, 2.0])])
def test_small_and_diagonal_matrices(v):
    values, vectors = leading_eigenpairs(v, 8)
    assert np.allclose(values, np.linalg.eigvalsh(v)[::-1]) and np.allclose(vectors.T @ vectors, np.eye(len(v)))


def test_rows_and_odd_vectors(spark, tmp_path):
    good = (RNG.standard_normal((300, 12)) * np.arange(12, 0, -1) / 8).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [1.0], [None] + [1.0] * 11, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [1e30] * 12]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(good)] + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, good[0].tolist(), "")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).collect()

    x = np.floor(np.vstack([good, good[:1]]).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    e, u = np.linalg.eigh(covariance)
    e, u = e[::-1], u[:, ::-1]
    assert len(found) == n * 8 and {r.n for r in found} == {n}
    for r in found:
        i, k = n - 1 if r.vec_id is None else r.vec_id, r.component - 1
        assert r.deviation == sum(int(d) ** 2 for d in n * x[i] - sums)
        assert abs(r.whitened) == pytest.approx(abs(centred[i] @ u[:, k]) / np.sqrt(e[k]), abs=1e-9)
        assert r.explained == pytest.approx(e[k] / e.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_tables_without_variation_or_rows(spark):
    schema = "vec_id long, embedding array<double>"
    same = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)
    model = fit_whitening(same, "embedding")
    rows = whiten(same, model, "embedding", "vec_id")
    assert [(r.deviation, np.isnan(r.whitened).all()) for r in rows.collect()] == [(0, True)] * 2
    assert identity_error(rows, model) is None and model.explained == [None, None]
    none = same.limit(0)
    assert whiten(none, fit_whitening(none, "embedding"), "embedding", "vec_id").count() == 0
    wide = spark.createDataFrame([(i, [float(i) * 2**30, 0.0]) for i in range(40)], schema)
    assert all(r.deviation is None for r in whiten(wide, fit_whitening(wide, "embedding"), "embedding", "vec_id").collect() if r.vec_id != 19)
