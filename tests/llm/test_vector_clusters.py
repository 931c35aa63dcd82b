"""Exact k-means against a plain version in whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tessera.llm import clustering


def plain_clusters(rows: dict[int, list[float]], clusters: int, rounds: int, seed: int, scale: int = 256):
    """vec_id -> (cluster, distance, cluster_inertia, inertia, centroid_sha256), comparing every pair."""
    points = {i: [int(np.floor(float(x) * scale)) for x in vector] for i, vector in rows.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, centroid, strict=True)), k) for k, centroid in enumerate(centroids))

    for _ in range(rounds):
        found = {i: nearest(point)[1] for i, point in points.items()}
        for k in range(len(centroids)):
            members = [points[i] for i in points if found[i] == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    last = {i: nearest(point) for i, point in points.items()}
    inertia = [sum(d for d, k in last.values() if k == number) for number in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    return {i: (k, d, inertia[k], sum(inertia), digests[k]) for i, (d, k) in last.items()}


@pytest.mark.parametrize("size, clusters", [(6, 5), (2, 9), (1, 3), (6, 100)])
def test_clusters_equal_plain_ones(spark, size, clusters):
    draw = np.random.default_rng(size)
    rows = {i: (draw.normal(size=size) * 2 + i % 4).astype(np.float32).tolist() for i in range(60)}
    rows[60], rows[61] = rows[0], [0.0] * size
    odd = [(70, None), (71, []), (72, [1.0] * (size + 1)), (73, [None] + [1.0] * (size - 1)), (74, [float("nan")] * size),
           (75, [float("-inf")] * size)]
    vectors = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>").repartition(5)
    got = {row[0]: tuple(row)[1:] for row in clustering.cluster(vectors, clusters, 3, size, seed=2).collect()}
    assert got == plain_clusters(rows, clusters, 3, seed=2)


def test_clusters_of_equal_repeated_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, cluster string"
    same = spark.createDataFrame([(1, [0.5, 0.5], "x"), (1, [0.5, 0.5], "x"), (None, [0.5, 0.5], None)], schema)
    got = clustering.cluster(same, 2, 2, 2).collect()
    assert sorted(str(row.vec_id) for row in got) == ["1", "1", "None"]
    assert {(row.cluster, row.distance, row.inertia) for row in got} == {(0, 0, 0)}
    assert clustering.cluster(same.limit(0), 2, 2, 2).collect() == []
    with pytest.raises(ValueError, match="must lie within"):
        clustering.cluster(spark.createDataFrame([(1, [1e30, 0.0], "x")], schema), 2, 2, 2)


def test_bounds_enclose_distances_and_rule_centroids_out():
    draw = np.random.default_rng(1)
    points = np.floor(draw.normal(size=(300, 20)) * 50 + 200 * (np.arange(300) % 8)[:, None]).astype(np.int64)
    simplex = clustering.span_simplex(points[:40], 10)
    apexes = simplex.apexes(points)
    assert apexes.shape == (300, 10)
    exact = ((points[:, None] - points[:40]) ** 2).sum(axis=2)
    for sign, beyond in ((1, np.less_equal), (-1, np.greater_equal)):
        turned = apexes[:40] * np.append(np.ones(9), sign)
        assert beyond(((apexes[:, None] - turned) ** 2).sum(axis=2), exact + sign * 1e-3).all()
    possible = clustering.possible_nearest(apexes, apexes[:40])
    assert possible[np.arange(300), exact.argmin(axis=1)].all()
    assert possible.mean() < 0.3
