"""Shards of equal size from a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``CELLS`` places. Every shard has ``NODES`` virtual nodes on it, and
a document's id picks its place. A document goes to the shard of the next node
clockwise. A shard takes no more documents than its bound; what overflows goes on
clockwise to the next shard with room. With no slack the bounds add up to the
number of documents, so counts differ by one at most. When a shard is added, most
documents stay where they were.

How many documents of a place go to which shard follows from the number at each
place alone, so only these numbers, one for each place, reach the session's driver.
Inside a place, documents have an order that depends on id and text, taken in
pieces of about ``PIECE_ROWS`` rows, so that no task sorts a hot place alone. The
order also numbers the documents of each shard without gaps.

Defined cases: a null text has no bytes and the checksum of an empty text. Rows
without an id have no place of their own and are spread over the ring by their
position in the input. Rows that repeat an id start at the same place and count one
by one. With fewer documents than shards, some shards stay empty. An empty table
gives no rows.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gamepulse.llm.storage import Workspace

CELLS = 1 << 14
NODES = 100
PIECE_ROWS = 50_000
RECORD_BYTES = 8


def _ring(shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all virtual nodes clockwise, and whose they are."""
    nodes = sorted(
        (xxhash.xxh3_64_intdigest(f"{shard}/{node}") % CELLS, node, shard) for shard in range(shards) for node in range(NODES)
    )
    return np.array([place for place, _, _ in nodes]), np.array([shard for _, _, shard in nodes])


def deal_places(documents: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Which documents of each place go where: (place, first, end, shard, slot of the first).

    ``documents`` has the number at each place. A shard's bound is its even share
    and ``slack`` times as much again.
    """
    places, owners = _ring(shards)
    even, rest = divmod(sum(documents.values()), shards)
    bound = [even + (shard < rest) + int(slack * even) for shard in range(shards)]
    filled, dealt = [0] * shards, []
    waiting = [(place, 0, int(np.searchsorted(places, place))) for place in sorted(documents)]
    while waiting:
        overflow = []
        for place, first, node in waiting:
            shard = int(owners[node % len(owners)])
            end = min(documents[place], first + bound[shard] - filled[shard])
            if end > first:
                dealt.append((place, first, end, shard, filled[shard]))
                filled[shard] += end - first
            if end < documents[place]:
                overflow.append((place, end, node + 1))
        waiting = overflow
    return dealt


def shard_documents(documents: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.

    Returns doc_id, size (UTF-8 bytes and ``RECORD_BYTES``), text_crc32, shard and slot.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    order = F.when(F.col("doc_id").isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64("doc_id", text))
    place = F.when(F.col("doc_id").isNull(), F.col("order")).otherwise(F.xxhash64("doc_id"))
    keys = space.keep(
        documents.select(
            "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), order.alias("order"),
        ).withColumn("place", F.pmod(place, F.lit(CELLS)).cast("int")),
        "keys",
    )
    counts = {r.place: r["count"] for r in keys.groupBy("place").count().collect()}
    pieces = spark.createDataFrame([(p, -(-n // PIECE_ROWS)) for p, n in counts.items()], "place int, pieces int")
    dealt = spark.createDataFrame(
        deal_places(counts, shards, slack), "place int, first long, end long, shard int, first_slot long"
    )

    keys = keys.join(F.broadcast(pieces), "place").withColumn("piece", F.pmod("order", "pieces")).drop("pieces")
    before = W.partitionBy("place").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    pieces = keys.groupBy("place", "piece").count().select(
        "place", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    in_piece = F.row_number().over(W.partitionBy("place", "piece").orderBy("order", "doc_id", "size")) - 1
    ranked = keys.withColumn("in_piece", in_piece).join(pieces, ["place", "piece"]).withColumn(
        "rank", F.col("before") + F.col("in_piece")
    )
    here = (ranked["place"] == dealt["place"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(dealt), here).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")
    )
