"""Connected components by alternating large-star and small-star.

Each step links nodes to the least neighbour they know of, until every
component is a star around its least node. A step is a grouping and a join,
so it spreads over the cluster; the least neighbours are written to a table
first, which lets Spark split the join where one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.storage import Workspace


def _linked_to_least(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """Each link (node, other) with the least of the node and all its others."""
    least = space.keep(links.groupBy("node").agg(F.min("other").alias("least")), name)
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_star(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _linked_to_least(both, space, name).where("other > node").select(
        F.col("other").alias("node"), F.col("least").alias("other")
    )


def _small_star(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    near = _linked_to_least(links, space, name)
    return near.select(
        F.explode(F.array(F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("link")
    ).select("link.*").where("node > other").distinct()


def connected_components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the least of each component."""
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    edges = space.keep(edges, f"{name}-0")
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "other")))
    before, step = edges.select(state).first()[0], 0
    while before[0]:
        step += 1
        large = space.keep(_large_star(edges, space, f"{name}-{step}-large-least").distinct(), f"{name}-{step}-large")
        edges = space.keep(_small_star(large, space, f"{name}-{step}-small-least"), f"{name}-{step}")
        space.drop(f"{name}-{step - 1}", f"{name}-{step}-large-least", f"{name}-{step}-large", f"{name}-{step}-small-least")
        after = edges.select(state).first()[0]
        if after == before:
            break
        before = after
    return edges.select("node", F.col("other").alias("component"))
