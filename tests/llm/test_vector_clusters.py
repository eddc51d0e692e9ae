"""Clusters against plain Python arithmetic on every vector."""

import hashlib
import math

import numpy as np

from gamepulse.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def _direct(rows, clusters, rounds, width):
    finite = lambda v: v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    vectors = [(i, [math.floor(float(np.float32(x)) * 256) for x in v]) for i, v, *_ in rows if finite(v)]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(vectors, key=lambda r: (r[0] is None, sha(f"2:{r[0]}"), r[1]))[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        found = [(nearest(v)[1], v) for _, v in vectors]
        for n in {n for n, _ in found}:
            own = [v for m, v in found if m == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    last = [(i, *nearest(v)) for i, v in vectors]
    inertia = lambda n: sum(d for _, d, m in last if n in (None, m))
    return sorted((repr(i), n, d, inertia(n), inertia(None), sha(",".join(map(str, centroids[n])))) for i, d, n in last)


def _rows(frame):
    return sorted((repr(r[0]), *r[1:]) for r in frame.collect())


def test_same_as_direct_clustering_with_copies_and_unusable_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(250, 6)).tolist() + [[0.25] * 6] * 120 + [[0.0, -0.001, 3.5, 0.1, 0.2, 0.3]] * 2
    vectors += [None, [], [0.5] * 5, [None] * 6, [float("nan")] + [1.0] * 5, [float("-inf")] * 6]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)] + [(7, [0.5] * 6, None, None), (None, [0.75] * 6, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert _rows(cluster_vectors(frame, clusters=12, rounds=3, width=6)) == _direct(rows, 12, 3, 6)


def test_few_vectors_and_none(spark):
    rows = [(1, [1.0, 2.0], "", 0), (1, [1.0, 2.0], "", 0), (2, [5.0, 5.0], "", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert _rows(cluster_vectors(frame, width=2)) == _direct(rows, 40, 5, 2)
    assert cluster_vectors(frame.limit(0), width=2).count() == 0
    assert cluster_vectors(frame, width=3).count() == 0
    absurd = spark.createDataFrame([(1, [1e30, 0.0], "", 0), (2, [-1e30, 0.0], "", 0)], SCHEMA)
    assert [r.distance for r in cluster_vectors(absurd, clusters=1, width=2).collect()] == [2**54, 2**54]
