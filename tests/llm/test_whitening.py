"""Whitened vectors against a direct eigenvalue solution. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm.whitening import polar_factor, spectral_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, component string"


def _matrix(kind: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(n)
    turn = np.linalg.qr(rng.normal(size=(n, n)))[0]
    values = {"random": rng.random(n), "equal": np.ones(n), "two values": np.arange(n) % 2 + 1.0,
              "low rank": np.where(np.arange(n) < n // 3 + 1, 1.0 + np.arange(n), 0.0), "steep": 10.0 ** -np.linspace(0, 14, n)}[kind]
    return turn * values @ turn.T


@pytest.mark.parametrize("n", [1, 2, 7, 40])
@pytest.mark.parametrize("kind", ["random", "equal", "two values", "low rank", "steep"])
def test_components_of_a_matrix(kind, n):
    a = _matrix(kind, n)
    values, basis = spectral_components(a)
    assert np.allclose(values, np.linalg.eigvalsh((a + a.T) / 2)[::-1], atol=1e-13 * np.linalg.norm(a))
    assert np.abs(basis.T @ basis - np.eye(n)).max() < 1e-13
    assert np.abs(a @ basis - basis * values).max() < 1e-13 * np.linalg.norm(a)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    a = _matrix("random", 12) - 0.4 * np.eye(12)
    values, basis = np.linalg.eigh(a)
    assert np.allclose(polar_factor(a), basis * np.sign(values) @ basis.T, atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)] + [(1000 + i, x[0].tolist(), None) for i in range(200)]
    odd = [(2000, None, None), (2001, [1.0] * 5 + [None], None), (2002, [float("inf")] * 6, None), (2003, [], None)]
    got = whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert len(got) == 4 * len(rows)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    fit = np.unique(np.stack(list(whole.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    signs = {}
    for r in got:
        want = (whole[r.vec_id] - total / n) @ basis[:, -r.component] / values[-r.component] ** 0.5
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(r.whitened - sign * want) < 1e-9
        assert (r.n, int(r.deviation)) == (n, int(((n * whole[r.vec_id] - total) ** 2).sum()))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_vectors_without_variance(spark):
    same = whitened_vectors(spark.createDataFrame([(i, [1.0, 2.0], "own") for i in range(3)], SCHEMA)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.explained is None and r.n == 1 and r.deviation == 0 for r in same)
    line = whitened_vectors(spark.createDataFrame([(i, [float(i), 0.0], "own") for i in range(3)], SCHEMA)).collect()
    assert {r.component: r.whitened is None for r in line} == {1: False, 2: True}
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
