"""Whitened embeddings against numpy on one machine."""

from __future__ import annotations

import numpy as np
import pytest

from geoheat.llm import whitening


def _vectors():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 4).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, float("-inf")], [0.5] * 4, vectors[0]]
    return vectors, [(k, v, "row", 1.5) for k, v in enumerate(vectors + odd)]


def test_components_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # several blocks and splits
    vectors, rows = _vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, row double").repartition(3)
    found = whitening.whiten(table, components=4)
    x = np.floor(64 * np.array([*vectors, vectors[0]], np.float64)) + 1_000_000
    assert found.n == len(x) and found.sums == x.sum(0).astype(int).tolist()
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ directions / np.sqrt(values))[:, ::-1][:, :4]
    got = {r.vec_id: r["values"] for r in found.rows.select("source.vec_id", "values").collect()}
    got = np.array([got[k] for k in [*range(300), 306]])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-8)
    assert np.allclose(found.explained, (values / values.sum())[::-1][:4]) and found.identity_error < 1e-9


@pytest.mark.parametrize("rows, components", [([], None), ([(1, None)], None), ([(1, [0.1, 0.2])] * 3, 0), ([(1, [0.0, 0.2]), (2, [1.0, 0.2])], 1)])
def test_little_or_no_spread(spark, rows, components):
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert (found and len(found.explained)) == components
    if found:
        assert {len(r["values"]) for r in found.rows.collect()} == {components}
