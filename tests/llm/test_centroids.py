"""Clustering in whole numbers against plain Python integers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from strata.llm import centroids
from strata.sources.tables import read_table, work_dir
from tests.conftest import folder

VECTORS = "vec_id long, embedding array<double>, cluster string, vector int"


def plain_clusters(rows, width, clusters, rounds, scale):
    """Compare every vector with every centroid."""
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    places = [kept[i] for i in sorted(kept)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, place)), k) for k, place in enumerate(places))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        places = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else place for k, place in enumerate(places)]
    return {i: (*reversed(nearest(v)), places[nearest(v)[1]]) for i, v in kept.items()}


def test_clusters_equal_plain_integers(spark):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder("sf0.001"), "embeddings").limit(150).collect()]
    rows += [(900, None), (901, [1.0]), (902, [None] + [0.0] * 63), (903, [math.nan] * 64), (904, [math.inf] * 64), (905, [0.0] * 64)]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], VECTORS)
    found = centroids.cluster_vectors(table, F.col("vec_id"), work_dir(spark), clusters=8, rounds=10).collect()
    expected = plain_clusters(rows, 64, 8, 10, 1024)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for k, d, _ in expected.values() if k == r.cluster)


def test_search_equals_comparison_with_all(spark):
    """Many ties: small whole components, repeated centroids and vectors on them."""
    rng = np.random.default_rng(3)
    for size in (1, 2, 40):
        places, vectors = rng.integers(-3, 4, (size, 5)), rng.integers(-3, 4, (500, 5))
        apart = ((vectors[:, None] - places[None]) ** 2).sum(axis=2)
        number, distance = centroids.CentroidSearch(places).nearest(vectors)
        assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [2.0, -0.5], "x", 0), (1, [2.0, -0.5], "x", 0), (2, [2.0, -0.5], "x", 0)], VECTORS)
    found = centroids.cluster_vectors(same, F.col("vec_id"), work_dir(spark), width=2, scale=1).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.centroid) for r in sorted(found)] == [(1, 0, 0, [2, -1]), (1, 0, 0, [2, -1]), (2, 0, 0, [2, -1])]
    assert centroids.cluster_vectors(same.limit(0), F.col("vec_id"), work_dir(spark), width=2).count() == 0
