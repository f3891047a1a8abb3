"""Linked embeddings against all cosines, and the lattice against its definition."""

from __future__ import annotations

import numpy as np

from clickpulse.llm import vector_links

ROWS = "vec_id long, embedding array<float>, node string"


def test_nearest_lattice_points():
    rng = np.random.default_rng(1)
    steps = vector_links.shortest_vectors()
    assert steps.shape == (240, 8) and (steps @ steps.T == 2).sum() == 240
    x = rng.normal(size=(500, 8)) * 3
    point = vector_links.nearest_point(x)
    assert np.all(point.sum(axis=1) % 2 == 0) and np.all((2 * point) % 2 == (2 * point[:, :1]) % 2)
    gap = ((x - point) ** 2).sum(axis=1)
    assert gap.max() <= 1 and all((((x - point - s) ** 2).sum(axis=1) >= gap - 1e-9).all() for s in steps)


def expected(vectors: dict[int, list | None], least: float):
    ids = sorted(i for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v))
    unit = np.array([vectors[i] for i in ids], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    low = np.arange(len(ids))
    for _ in ids:
        low = np.where(linked, low[None, :], len(ids)).min(axis=1)
    found = {i: (0, i, True) for i in vectors}
    return found | {i: (int(linked[k].sum()) - 1, ids[low[k]], ids[low[k]] == i) for k, i in enumerate(ids)}


def test_links_as_by_all_cosines(spark, monkeypatch):
    """Single vectors, chains, a large group of near copies, exact copies, and odd rows."""
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=32).tolist() for i in range(100, 400)}
    centre = rng.normal(size=32)
    vectors |= {i: (centre + rng.normal(size=32) * 0.12).tolist() for i in range(1000, 1900)}
    vectors |= {i: vectors[1000] for i in range(1900, 1950)} | {i: vectors[150] for i in (50, 51)}
    # A chain: neighbours are close, its ends are not.
    a, b = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    vectors |= {3000 - i: (np.cos(i / 5) * a + np.sin(i / 5) * b).tolist() for i in range(8)}
    vectors |= {4000: None, 4001: [], 4002: [0.0] * 32, 4003: [None] * 32, 4004: [float("nan")] * 32, 4005: [float("inf")] * 32}
    frame = spark.createDataFrame([(i, v, "extra") for i, v in vectors.items()], ROWS).repartition(4)
    monkeypatch.setattr(vector_links, "TILE", 64)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(frame).collect()}
    wanted = expected(vectors, 0.95)
    assert set(found) == set(wanted)
    wrong = {i: (found[i], wanted[i]) for i in wanted if found[i] != wanted[i]}
    assert not wrong
    assert vector_links.link_vectors(frame.limit(0)).collect() == []


def test_most_pairs_at_the_limit_meet():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    met = np.zeros(len(a), dtype=bool)
    for table in range(vector_links.TABLES):
        x, y = (vector_links.cells(v, table, vector_links.SPACES, vector_links.SCALE, vector_links.NEIGHBOURS) for v in (a, b))
        met |= (x[:, :, None] == y[:, None, :]).any(axis=(1, 2))
    assert met.mean() >= 0.98
