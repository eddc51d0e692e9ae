"""Centroid clustering of integer vectors with scalar lookup tables.

Vectors are stored once as blocks: per dimension the integer values that occur
in the block, and for each vector the places of its values among them. In each
round a task tabulates, for every dimension and occurring value, the squared
difference to each centroid. A vector's distances are then sums of table rows,
with no multiplication for each vector. Only sums and counts for each cluster
leave the tasks, so the session's driver sees one row for each cluster and
dimension, however many vectors there are. All arithmetic is on integers, so
the result does not depend on how the vectors are partitioned.

Defined cases: vectors of another width than asked for, and those that are null
or hold nulls, NaN or infinities, take no part. A component beyond
``LARGEST`` after scaling counts as ``LARGEST``, so that distances fit 64 bits;
an inertia that does not fit is null. Repeated rows count as often as they
occur. Equal centroids stay apart: ties go to the smaller number and the other
stays empty. With fewer vectors than clusters, each vector starts a cluster. A
row without an id starts one only if there are not enough others. An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.storage import Workspace

BLOCK_VECTORS = 2048
LARGEST = 2**27

BLOCK_SCHEMA = "ids array<long>, occurring array<long>, dimensions array<int>, places binary"
SUM_SCHEMA = "cluster int, dimension int, total long, vectors long"
RESULT_SCHEMA = (
    "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
)


def integer_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of each component, for the usable vectors of ``width`` components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = F.lit(float(LARGEST))
    scaled = lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale)))
    return embeddings.where(F.size("embedding") == width).where(finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", scaled).alias("vector")
    )


def _to_blocks(batches):
    for batch in batches:
        for first in range(0, len(batch), BLOCK_VECTORS):
            part = batch.iloc[first : first + BLOCK_VECTORS]
            vectors = np.stack(part["vector"])
            occurring, places, before = [], np.empty(vectors.shape, np.uint32), 0
            for dimension, column in enumerate(vectors.T):
                values, at = np.unique(column, return_inverse=True)
                places[:, dimension] = at + before
                occurring.append(values)
                before += len(values)
            dimensions = np.repeat(np.arange(len(occurring), dtype=np.int32), [len(v) for v in occurring])
            ids = [None if pd.isna(i) else int(i) for i in part["vec_id"]]
            yield pd.DataFrame({
                "ids": [ids], "occurring": [np.concatenate(occurring)], "dimensions": [dimensions],
                "places": [places.tobytes()],
            })


def _nearest(block, centroids: np.ndarray):
    """Places, nearest centroid and squared distance to it for the vectors of a block."""
    table = (block.occurring[:, None] - centroids.T[block.dimensions]) ** 2
    places = np.frombuffer(block.places, np.uint32).reshape(-1, centroids.shape[1])
    distances = table[places[:, 0]]
    for dimension in range(1, places.shape[1]):
        distances += table[places[:, dimension]]
    cluster = distances.argmin(axis=1)
    return places, cluster, distances[np.arange(len(cluster)), cluster]


def _sum_clusters(centroids: np.ndarray):
    def run(batches):
        totals, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for block in batch.itertuples():
                places, cluster, _ = _nearest(block, centroids)
                vectors = block.occurring[places]
                for c in np.unique(cluster):
                    own = cluster == c
                    totals[c] += vectors[own].sum(axis=0)
                    sizes[c] += own.sum()
        cluster, dimension = np.nonzero(np.broadcast_to(sizes[:, None] > 0, totals.shape))
        yield pd.DataFrame({
            "cluster": cluster, "dimension": dimension, "total": totals[cluster, dimension], "vectors": sizes[cluster]
        })

    return run


def _assign(centroids: np.ndarray):
    def run(batches):
        for batch in batches:
            for block in batch.itertuples():
                _, cluster, distance = _nearest(block, centroids)
                ids = pd.array([None if pd.isna(i) else int(i) for i in block.ids], "Int64")
                yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": distance})

    return run


def _moved(centroids: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    sums = blocks.mapInPandas(_sum_clusters(centroids), SUM_SCHEMA).groupBy("cluster", "dimension").agg(
        exact("total"), exact("vectors")
    )
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row.dimension] = int(row.total) // int(row.vectors)
    return moved


def _as_long(total: int) -> int | None:
    return total if total < 2**63 else None


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds of moving the centroids.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Returns vec_id, cluster, its squared distance to the
    centroid, the sum of these over the cluster and over all vectors, and a
    SHA-256 of the centroid's components.
    """
    spark = embeddings.sparkSession
    space = Workspace(spark, "vector-clusters")
    vectors = space.keep(integer_vectors(embeddings, width, scale), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    if not start:
        return spark.createDataFrame([], RESULT_SCHEMA)
    centroids = np.array([row.vector for row in start], np.int64)
    blocks = space.keep(vectors.mapInPandas(_to_blocks, BLOCK_SCHEMA), "blocks")
    for _ in range(rounds):
        centroids = _moved(centroids, blocks)

    assigned = space.keep(blocks.mapInPandas(_assign(centroids), "vec_id long, cluster int, distance long"), "assigned")
    space.drop("vectors", "blocks")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = _as_long(sum(int(row.inertia) for row in sums))
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    about = spark.createDataFrame(
        [(r.cluster, _as_long(int(r.inertia)), inertia, digest(centroids[r.cluster])) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
