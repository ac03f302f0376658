"""Pair counts amid many places. All places are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from geoheat.operators import crowded, spatial

D = 0.001


def _crowd(rng, n, spread):
    """Places on a lattice, so that many are exactly ``D`` apart."""
    return np.round(-74 + rng.random(n) * spread, 5), np.round(40.7 + rng.random(n) * spread, 5), rng.integers(1, 4, n)


def _compared(a, b):
    x, y = a[0][:, None] - b[0], a[1][:, None] - b[1]
    return int(((np.sqrt(x * x + y * y) <= D) * (a[2][:, None] * b[2])).sum())


@pytest.mark.parametrize(("n", "m", "spread"), [(1, 1, 0.0), (1, 700, 0.002), (65, 64, 0.003), (900, 2500, 0.003), (300, 300, 1e-5)])
def test_crowds_equal_comparing_all_places(n, m, spread):
    rng = np.random.default_rng(n)
    a, b = _crowd(rng, n, spread), _crowd(rng, m, spread)
    assert crowded.pair_weight_between(a, b, D) == _compared(a, b)


def test_far_off_places_are_compared_too():
    rng = np.random.default_rng(3)
    a, b = _crowd(rng, 200, 0.002), _crowd(rng, 300, 0.002)
    a[0][:3], b[0][:2] = (1e300, -1e300, 5e18), (1e300, 5e18)
    with np.errstate(over="ignore"):
        assert crowded.pair_weight_between(a, b, D) == _compared(a, b)


def test_compared_places_grow_slower_than_pairs(monkeypatch):
    shares = []
    whole = crowded._rim_weight

    def rim(one, other, p, q, d):
        shares.append(len(p) * one.weights.shape[1] * other.weights.shape[1])
        return whole(one, other, p, q, d)

    monkeypatch.setattr(crowded, "_rim_weight", rim)
    for n in (2_000, 32_000):
        rng = np.random.default_rng(n)
        crowd = _crowd(rng, n, 0.003)
        crowded.pair_weight_between(crowd, crowd, D)
    # Sixteen times the places have 256 times the pairs.
    assert shares[1] < 100 * shares[0]


@pytest.mark.parametrize("part", [60, 100_000])
def test_pairs_in_crowded_tiles(spark, monkeypatch, part):
    monkeypatch.setattr(spatial, "CROWD", 40)
    monkeypatch.setattr(spatial, "CROWD_PART", part)
    rng = np.random.default_rng(5)
    x, y, w = (np.concatenate(c) for c in zip(_crowd(rng, 700, 0.003), _crowd(rng, 150, 0.02)))
    rows = {(a, b): c for a, b, c in zip(x.tolist(), y.tolist(), w.tolist())}
    spots = spark.createDataFrame([(*at, n) for at, n in rows.items()], "lon double, lat double, weight long")
    places = (*np.array(list(rows)).T, np.array(list(rows.values())))
    assert spatial.self_pair_weight(spots, D).first()["pair_weight"] == _compared(places, places)
