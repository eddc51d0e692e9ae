"""Top-k search against a comparison with every vector."""

import numpy as np

from gamepulse.llm.metric_tree import nearest_by_product

SCHEMA = "vec_id long, embedding array<float>, score long"


def _direct(rows, every, k):
    usable = [(i, [int(np.floor(np.float32(x).astype(float) * 256)) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for query, own in usable:
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != query)
            found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


def test_same_as_direct_search_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [v.tolist() for v in draw.normal(size=(300, 8)).round(1)] + [[0.5] * 8] * 200 + [[100.0] + [0.0] * 7]
    vectors += [None, [], [None] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [0.1, -0.7]]
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(None, [1.0] * 8, 0)]
    got = nearest_by_product(spark.createDataFrame(rows, SCHEMA), every=20)
    assert {tuple(r) for r in got.collect()} == _direct(rows, 20, 5)
    blocks = nearest_by_product(spark.createDataFrame(rows, SCHEMA), every=20, query_block=7)
    assert sorted(map(tuple, blocks.collect())) == sorted(map(tuple, got.collect()))


def test_few_vectors(spark):
    rows = [(0, [1.0, 2.0], 0), (50, [2.0, 1.0], 0), (3, [0.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in nearest_by_product(frame).collect()} == _direct(rows, 50, 5)
    assert nearest_by_product(frame.limit(0)).count() == 0
    assert nearest_by_product(frame.where("vec_id = 3")).count() == 0
    assert nearest_by_product(frame.where("vec_id = 0")).count() == 0
