"""Near-duplicate embeddings against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd

from geoheat.llm import vectors


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    rows = np.concatenate([base, base[:40] + 0.1 * rng.normal(size=(40, 16)), base[:5], 2 * base[5:9]])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    table = spark.createDataFrame([(k, v) for k, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
    got = np.array([found[k]["n_links"] for k in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(len(rows), len(rows) + len(odd)))


def test_every_node_of_a_graph_is_in_reach():
    rng = np.random.default_rng(2)
    # Tight groups make the graph replace links, which can cut nodes off.
    rows = np.repeat(rng.normal(size=(12, 8)), 60, axis=0) + 1e-3 * rng.normal(size=(720, 8))
    world = vectors.SmallWorld(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    reached, new = {0}, [0]
    while new:
        new = sorted({int(k) for k in world.layers[0][new].ravel() if k >= 0} - reached)
        reached.update(new)
    assert len(reached) == len(rows)


def test_a_graph_holds_its_vectors_once():
    rows = np.random.default_rng(3).normal(size=(600, 64))
    shard = pd.DataFrame({"shard": 0, "id": np.arange(600), "embedding": list(rows)})
    assert len(vectors._built(shard)["graph"][0]) < 1.5 * rows.nbytes


def test_wide_beams_find_the_same_links_for_few_queries_at_once(monkeypatch):
    rng = np.random.default_rng(4)
    # Groups larger than a beam, so that it has to widen.
    rows = np.repeat(rng.normal(size=(4, 16)), 100, axis=0) + 1e-2 * rng.normal(size=(400, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    world = vectors.SmallWorld(rows)
    links = lambda: sorted(zip(*map(np.ndarray.tolist, world.within(rows, 0.9, 48))))
    at_once = links()
    monkeypatch.setattr(vectors, "BEAM_CELLS", 1000)
    assert links() == at_once and len(at_once) == 4 * 100 * 100


def test_large_groups_need_no_wide_beams(monkeypatch):
    rng = np.random.default_rng(4)
    group = rng.normal(size=32) + rng.normal(scale=0.05, size=(3000, 32))  # made up: all near each other
    world = vectors.SmallWorld(group / np.linalg.norm(group, axis=1, keepdims=True))
    widths, beam = [], vectors.SmallWorld._beam
    monkeypatch.setattr(vectors.SmallWorld, "_beam", lambda self, q, e, k, width: widths.append(width) or beam(self, q, e, k, width))
    query, found = world.within(world.vectors[:20], 0.9, vectors.BEAM)
    assert len(set(zip(query, found))) == len(query) == (world.vectors[:20] @ world.vectors.T >= 0.9).sum() > 50_000
    assert max(widths) == vectors.BEAM
