"""Vector operators against brute-force versions on small made-up vectors, odd rows included."""

import hashlib

import numpy as np
import pytest

from starmart.llm import centroid_clustering, lattice_join

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, cell int"


def odd_rows(dims):
    """Made-up rows without a usable vector, or without an id."""
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [0.0] * dims, [1.0] * (dims - 1), [nan] + [1.0] * (dims - 1), [1.0] * (dims - 1) + [inf], [None] + [1.0] * (dims - 1)]
    return [(10_000 + i, v, 0, "clash", 1) for i, v in enumerate(bad)]


def floats(x):
    return [float(v) for v in np.asarray(x, np.float32)]


def plain_k_means(ids, grid, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = [list(map(int, grid[i])) for i in order[:k]]

    def nearest():
        squares = [[sum((int(a) - b) ** 2 for a, b in zip(row, c)) for c in centroids] for row in grid]
        return [(min(s), s.index(min(s))) for s in squares]

    for _ in range(rounds):
        found = nearest()
        for c in range(len(centroids)):
            own = [row for row, (_, cluster) in zip(grid, found) if cluster == c]
            if own:
                centroids[c] = [int(sum(map(int, column))) // len(own) for column in zip(*own)]
    return nearest(), centroids


@pytest.mark.parametrize("n, scale", [(400, 1024), (400, 2), (5, 1024)])
def test_clusters_match_plain_k_means(spark, n, scale):
    rng = np.random.default_rng(n + scale)
    x = np.float32(rng.normal(0, 1, (6, 8))[rng.integers(0, 6, n)] + rng.normal(0, 0.4, (n, 8)))
    rows = [(i, floats(v), None, "clash", 1) for i, v in enumerate(x)]
    found = centroid_clustering.cluster_vectors(
        spark.createDataFrame(rows + [r for r in odd_rows(8) if r[1] != [0.0] * 8], SCHEMA).repartition(3), dimensions=8, scale=scale).collect()
    grid = np.floor(scale * x.astype(float)).astype(int)
    expected, centroids = plain_k_means(list(range(n)), grid, 8, 10)
    got = {r.vec_id: r for r in found}
    assert sorted(got) == list(range(n)) and [(got[i].distance, got[i].cluster) for i in range(n)] == expected
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    for r in found:
        assert r.centroid_sha256 == names[r.cluster]
        assert r.cluster_inertia == sum(d for d, c in expected if c == r.cluster) and r.inertia == sum(d for d, _ in expected)


def test_bounds_skip_comparisons_but_stay_exact():
    rng = np.random.default_rng(1)
    grid = (1000 * (rng.normal(0, 1, (5, 16))[rng.integers(0, 5, 2000)] * 3 + rng.normal(0, 1, (2000, 16)))).astype(np.int64)
    bounds = np.zeros(len(grid), centroid_clustering._BOUNDS)
    bounds["cluster"] = -1
    history, compared = [grid[:5]], []
    for _ in range(12):
        compared.append(len(centroid_clustering.reassign(grid, bounds, history)))
        nearest = centroid_clustering.squared_distances(grid, history[-1]).argmin(axis=1)
        assert (bounds["cluster"] == nearest).all()
        history.append(np.array([grid[nearest == c].mean(axis=0) for c in range(5)]).astype(np.int64))
    assert compared[0] == 2000 and compared[-1] < 200


def test_clusters_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert centroid_clustering.cluster_vectors(empty).columns == [
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert centroid_clustering.cluster_vectors(spark.createDataFrame(odd_rows(64)[:2], SCHEMA)).count() == 0


def test_a_lattice_point_is_the_nearest():
    x = np.random.default_rng(2).normal(0, 2, (500, 8))
    point = lattice_join.nearest_point(x)
    steps = lattice_join._shortest()
    assert len(steps) == 240 and (np.abs((steps ** 2).sum(axis=1) - 2) < 1e-9).all()
    own = ((x - point) ** 2).sum(axis=1)
    assert (own[:, None] <= ((x[:, None] - point[:, None] - steps) ** 2).sum(axis=2) + 1e-9).all()
    assert (point.sum(axis=1) % 2 == 0).all() and (np.isin(point % 1, [0, 0.5])).all()


def test_linked_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice_join, "BLOCK_ROWS", 16)  # crowded cells take several blocks
    rng = np.random.default_rng(3)
    centers = rng.normal(0, 1, (40, 32))
    x = centers[rng.integers(0, 40, 500)] + rng.normal(0, 0.05, (500, 32))
    x[:60] = centers[0] + rng.normal(0, 0.05, (60, 32))  # one large group of near copies
    x[60:80] = 3 * x[60]
    x = np.float32(x)
    label = [None if i % 50 == 49 else int(i >= 80 and i % 3) for i in range(500)]
    rows = [(i, floats(v), label[i], "clash", 1) for i, v in enumerate(x)] + [(None, floats(x[0]), 0, None, None)]
    found = lattice_join.near_duplicate_vectors(spark.createDataFrame(rows + odd_rows(32), SCHEMA)).collect()
    assert len(found) == 501 + len(odd_rows(32))
    got = {r.vec_id: r for r in found if r.vec_id is not None}
    unit = x.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    unit, label = np.vstack([unit, unit[0]]), label + [0]
    near = (unit @ unit.T >= 0.98) & np.array([[a is not None and a == b for b in label] for a in label])
    np.fill_diagonal(near, False)
    wanted, links = near[:500].sum(axis=1), np.array([got[i].n_links for i in range(500)])
    assert (links <= wanted).all() and links.sum() >= 0.98 * wanted.sum() > 0
    root = lattice_join.linked_roots(501, *np.nonzero(near))
    assert np.mean([got[i].component_id == root[i] for i in range(500)]) > 0.98
    assert all(got[i].kept == (got[i].component_id == i) for i in range(500))
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for i, r in got.items() if i >= 10_000 and i not in (10_003,))


def test_links_of_nothing(spark):
    assert lattice_join.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
