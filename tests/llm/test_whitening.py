"""Whitening against a direct decomposition of the whole covariance matrix."""

import math

import numpy as np
import pytest

from urbanmove.llm import whitening
from urbanmove.llm.whitening import Spectrum, whiten_vectors


@pytest.mark.parametrize("kind", ["plain", "low rank", "repeated", "large mean"])
def test_spectrum_follows_every_update(kind):
    random = np.random.default_rng(3)
    x = random.normal(size=(300, 12)) * np.geomspace(1, 1e-4, 12)
    x = {"plain": x, "low rank": x[:, :3] @ random.normal(size=(3, 12)), "repeated": np.repeat(x[:5], 60, axis=0), "large mean": x + 1e3}[kind]
    parts = []
    for rows in np.array_split(x, 3):
        spectrum = Spectrum(0, np.zeros(12), np.zeros(12), np.eye(12))
        for block in np.array_split(rows, [1, 20, 21, 70]):
            spectrum.add_block(block)
        parts.append(spectrum)
    whole = parts[0].add(parts[1]).add(parts[2])
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert whole.count == 300 and np.allclose(whole.mean, x.mean(0))
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-8)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-7 * np.abs(scatter).max())


def test_whitened_vectors_match_a_direct_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_PARTS", 2)
    random = np.random.default_rng(1)
    vectors = np.round(random.normal(size=(500, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 1, 3)
    rows = [(i, v.tolist(), "r", 1) for i, v in enumerate(vectors)] + [(600, vectors[0].tolist(), "again", 1)]
    odd = [(700, None, "r", 1), (701, [None] + [1.0] * 5, "r", 1), (702, [math.nan] * 6, "r", 1), (703, [math.inf] * 6, "r", 1), (704, [1e300] * 6, "r", 1), (705, [], "r", 1), (706, [2.0, 3.0], "r", 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string, n int").repartition(7)
    x = np.floor(256 * vectors).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {(r.vec_id, r.component): r for r in whiten_vectors(table).collect()}
    assert {i for i, _ in got} == {*range(500), 600} and len(got) == 501 * 4
    for k in range(1, 5):
        want = (x - fit.mean(0)) @ axes[:, -k] / math.sqrt(values[-k])
        have = np.array([got[i, k].whitened for i in range(500)])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-9)
        assert math.isclose(got[0, k].explained, values[-k] / values.sum(), rel_tol=1e-9)
    assert [got[i, 2].deviation for i in range(500)] == [int(v) for v in ((len(fit) * x - fit.sum(0)) ** 2).sum(1)]
    assert got[3, 1].n == len(fit) and got[3, 1].identity_error < 1e-9
    assert got[600, 1].whitened == got[0, 1].whitened


def test_no_vectors(spark):
    assert whiten_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<float>")).count() == 0
