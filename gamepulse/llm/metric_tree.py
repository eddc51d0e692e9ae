"""Exact top-k search by inner product with an M-tree over Spark partitions.

Inner products become distances by one more coordinate: with
``sqrt(M - |x|^2)`` appended, M the largest squared length, all vectors have
the same length and the nearest to a query has the largest inner product.

The tree has three levels. Regions are Voronoi cells of a bounded sample of
vectors; each region's vectors are dealt into pages of bounded size; a page is
a row with its centre, covering radius, its centre's distance to the region's
pivot, and each entry's distance to the centre. The pages lie in a table.

Queries are taken in blocks of bounded size. Every task goes through its pages,
nearest first for each query, and keeps the k best entries found so far. The
stored distances bound what a region, page or entry can hold by the triangle
inequality; what cannot beat the k-th best is left out without computing its
distance. Scores are computed in integers and bounds have a margin for
rounding, so results are exact, ties included.

Defined cases: rows without an id and vectors that are null, or hold nulls, NaN
or infinities take no part; shorter vectors count as if filled up with zeros;
equal vectors are separate candidates, and a row that repeats a query's id is
none of its candidates; with k or fewer candidates all are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gamepulse.llm.storage import Workspace

PIVOTS = 256
PAGE_VECTORS = 256
QUERY_BLOCK = 8192
MARGIN = 1e-6

PAGE_SCHEMA = (
    "region int, to_pivot double, radius double, centre array<double>, ids array<long>, "
    "to_centre array<double>, vectors binary"
)


def quantised(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of each component; unusable vectors are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _lifted(vectors: np.ndarray, longest: int) -> np.ndarray:
    """The vectors with the coordinate that makes them all as long as the longest."""
    rest = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0).astype(float))
    return np.column_stack([vectors.astype(float), rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _assign_regions(pivots: np.ndarray, width: int, longest: int):
    def run(batches):
        for batch in batches:
            points = _lifted(_matrix(batch["vector"], width), longest)
            yield batch.assign(region=_distances(points, pivots).argmin(axis=1).astype("int32"))

    return run


def _build_page(pivots: np.ndarray, width: int, longest: int):
    def run(page: pd.DataFrame) -> pd.DataFrame:
        page = page.sort_values("vec_id")
        vectors = _matrix(page["vector"], width)
        points = _lifted(vectors, longest)
        centre = points.mean(axis=0)
        to_centre = np.sqrt(((points - centre) ** 2).sum(axis=1))
        region = int(page["region"].iloc[0])
        return pd.DataFrame({
            "region": [region], "to_pivot": [float(np.linalg.norm(centre - pivots[region]))],
            "radius": [float(to_centre.max())], "centre": [centre], "ids": [page["vec_id"].to_numpy()],
            "to_centre": [to_centre], "vectors": [vectors.tobytes()],
        })

    return run


class _Best:
    """The k best entries of each query so far, by score and then by smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), np.iinfo(np.int64).min)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.ids.shape[1]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def _search(query_ids, queries, pivots, start, width: int, longest: int, k: int):
    """Best-first search of a task's pages for a block of queries.

    ``start`` holds for each query a score that k other vectors are known to
    reach, so a task need not find k good entries before it can leave pages out.
    """

    def run(batches):
        points = _lifted(queries, longest)
        length = (points * points).sum(axis=1)
        to_pivots = _distances(points, pivots)
        best = _Best(len(queries), k)

        def reach():
            """The distance within which an entry can still be among the k best."""
            known = np.maximum(start, best.scores[:, -1]).astype(float)
            return np.sqrt(np.maximum(length + longest - 2 * known, 0)) * (1 + MARGIN) + MARGIN

        for batch in batches:
            centres = np.stack(batch["centre"])
            region, to_pivot, radius = (batch[c].to_numpy() for c in ("region", "to_pivot", "radius"))
            open_pages = np.abs(to_pivots[:, region] - to_pivot) - radius <= reach()[:, None]
            nearest = np.full(open_pages.shape, np.inf)
            for page in np.flatnonzero(open_pages.any(axis=0)):
                rows = np.flatnonzero(open_pages[:, page])
                nearest[rows, page] = _distances(points[rows], centres[page : page + 1])[:, 0]
            least = np.maximum(nearest - radius, 0)
            order = np.argsort(least, axis=1, kind="stable")
            for turn in range(len(batch)):
                pages = order[:, turn]
                alive = least[np.arange(len(pages)), pages] <= reach()
                if not alive.any():
                    break
                for page in np.unique(pages[alive]):
                    rows = np.flatnonzero(alive & (pages == page))
                    entries = batch.iloc[page]
                    gaps = np.abs(nearest[rows, page][:, None] - entries["to_centre"]) <= reach()[rows][:, None]
                    some = np.flatnonzero(gaps.any(axis=0))
                    if not len(some):
                        continue
                    ids = entries["ids"][some]
                    vectors = np.frombuffer(entries["vectors"], np.int64).reshape(-1, width)[some]
                    scores = queries[rows] @ vectors.T
                    scores[query_ids[rows][:, None] == ids] = np.iinfo(np.int64).min
                    best.offer(rows, scores, ids)
        row, place = np.nonzero((best.scores > np.iinfo(np.int64).min) & (best.scores >= start[:, None]))
        yield pd.DataFrame({"query_id": query_ids[row], "vec_id": best.ids[row, place], "score": best.scores[row, place]})

    return run


def nearest_by_product(
    embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The k largest inner products of each query with all other vectors.

    Queries are the rows whose vec_id is divisible by ``every``. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    """
    spark = embeddings.sparkSession
    space = Workspace(spark, "metric-tree")
    vectors = space.keep(quantised(embeddings, scale), "vectors")
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not n:
        return empty
    width = max(width, 1)

    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    sample_ids = np.array([r.vec_id for r in sample])
    sample_vectors = _matrix([r.vector for r in sample], width)
    pivots = np.unique(_lifted(sample_vectors, longest), axis=0)

    regions = space.keep(
        vectors.mapInPandas(_assign_regions(pivots, width, longest), "vec_id long, vector array<long>, region int"), "regions"
    )
    counts = regions.groupBy("region").agg(F.ceil(F.count("*") / PAGE_VECTORS).alias("pages"))
    dealt = regions.join(F.broadcast(counts), "region").withColumn("page", F.pmod(F.xxhash64("vec_id"), F.col("pages")))
    pages = space.keep(
        dealt.groupBy("region", "page").applyInPandas(_build_page(pivots, width, longest), PAGE_SCHEMA), "pages"
    )
    pages = pages.repartition(spark.sparkContext.defaultParallelism)

    queries = vectors.where(F.col("vec_id") % every == 0)
    blocks = -(-queries.count() // query_block)
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        ids, matrix = rows["vec_id"].to_numpy(), _matrix(rows["vector"], width)
        known = matrix @ sample_vectors.T
        known[ids[:, None] == sample_ids] = np.iinfo(np.int64).min
        start = np.sort(known, axis=1)[:, -k] if len(sample) >= k else np.full(len(ids), np.iinfo(np.int64).min)
        search = _search(ids, matrix, pivots, start, width, longest, k)
        found.append(space.keep(pages.mapInPandas(search, "query_id long, vec_id long, score long"), f"found-{block}"))
    if not found:
        return empty
    ranked = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    every_block = found[0]
    for other in found[1:]:
        every_block = every_block.unionByName(other)
    return (
        every_block.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
