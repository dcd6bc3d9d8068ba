"""Clustering and near-duplicate search of vectors against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from wordspace.llm import centroids, metric_join

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, label int, embedding array<float>, cluster string, node int, weight int"


def _table(spark, rows):
    """Rows (id, label, vector), with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)


def _vectors(n: int, dimensions: int, groups: int = 6, seed: int = 1):
    """Invented vectors around a few centres, some of them repeated."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, dimensions))
    vectors = centres[rng.integers(groups, size=n)] + rng.normal(scale=0.1, size=(n, dimensions))
    vectors[n // 2 : n // 2 + 20] = vectors[0]
    return vectors.astype(np.float32).tolist()


ODD = [
    (900, 1, None),
    (901, 1, []),
    (902, 1, [0.5] * 63),
    (903, 1, [0.5] * 63 + [None]),
    (904, 1, [0.5] * 63 + [NAN]),
    (905, 1, [0.5] * 63 + [INF]),
]


def _lloyd(rows, k, rounds):
    ids = [i for i, _, _ in rows]
    whole = np.floor(np.array([v for _, _, v in rows]) * 256).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centres = whole[order[:k]].copy()
    distance = lambda: ((whole[:, None] - centres) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = distance().argmin(axis=1)
        for c in set(nearest.tolist()):
            centres[c] = whole[nearest == c].sum(axis=0) // (nearest == c).sum()
    found = distance()
    return dict(zip(ids, zip(found.argmin(axis=1).tolist(), found.min(axis=1).tolist()))), centres


def test_clusters_equal_plain_k_means(spark):
    rows = [(i, None, v) for i, v in enumerate(_vectors(300, 64))]
    expected, centres = _lloyd(rows, 7, 5)
    found = centroids.cluster(_table(spark, rows + ODD).repartition(5), k=7).collect()
    assert {row.vec_id: (row.cluster, row.distance) for row in found} == expected
    assert len(found) == len(rows)
    total = sum(distance for _, distance in expected.values())
    for row in found:
        assert row.inertia == total
        assert row.cluster_inertia == sum(d for c, d in expected.values() if c == row.cluster)
        text = ",".join(map(str, centres[row.cluster].tolist()))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_clusters_of_few_and_repeated_vectors(spark):
    near, far = [0.5] * 64, [-3.0] * 64
    rows = [(1, None, near), (2, None, near), (2, None, near), (None, None, far)]
    found = centroids.cluster(_table(spark, rows)).collect()
    assert sorted((row.vec_id or 0, row.distance) for row in found) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    # Equally near centroids: the smaller number.
    assert {row.cluster for row in found if row.vec_id} == {0}
    assert centroids.cluster(_table(spark, ODD)).count() == 0


def _brute_links(rows, least=0.98):
    usable = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links = {i: {i} for i, _, _ in rows}
    good = [(i, label, np.array(v, float)) for i, label, v in rows if label is not None and usable(v)]
    for i, label, v in good:
        for j, other, w in good:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links[i].add(j)
    lowest = {i: i for i in links}
    for _ in links:
        lowest = {i: min(lowest[j] for j in links[i]) for i in links}
    return {i: (len(links[i]) - 1, lowest[i], lowest[i] == i) for i in links}


@pytest.mark.parametrize("part", [metric_join.PART, 10])
def test_near_duplicate_vectors_equal_brute_force(spark, part):
    rows = [(i, i % 3 or None, v) for i, v in enumerate(_vectors(420, 12))]
    # Chains, opposite and scaled vectors, and no direction at all.
    turned = [(500 + i, 1, [math.cos(i / 6), math.sin(i / 6), *[0.0] * 10]) for i in range(30)]
    rows += turned + ODD + [(600, 2, [1e30] * 12), (601, 2, [1e-30] * 12), (602, 2, [-1.0] * 12), (603, 2, [0.0] * 12)]
    found = metric_join.near_duplicates(_table(spark, rows).repartition(4), part=part).collect()
    assert len(found) == len(rows)
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found} == _brute_links(rows)


def test_near_duplicate_vectors_without_ids_or_rows(spark):
    v = [1.0, 2.0]
    found = metric_join.near_duplicates(_table(spark, [(None, 1, v), (1, 1, v), (1, 1, v), (2, None, v)]))
    assert sorted((row.vec_id or 0, row.n_links, row.component_id) for row in found.collect()) == [
        (0, 0, None), (1, 1, 1), (1, 1, 1), (2, 0, 2),
    ]
    assert metric_join.near_duplicates(_table(spark, [])).count() == 0
