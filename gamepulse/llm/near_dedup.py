"""Near-duplicate documents: MinHash, banding, verification and connected components.

Documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent`` / 100. Steps:

1. Each document gets its shingle set's size, digest and band keys. Documents
   with the same set are one text from here on.
2. Texts that share a band key are candidates. In each band, every text is
   compared with the band's first text, not with all others, and the confirmed
   links give first components. A group of copies of any size costs one
   comparison for each member and band.
3. What is left are pairs in a band whose texts are still in different
   components. All of them are compared, so no link is lost to step 2.

Signatures are compared before texts are. A sketch keeps 4 bits of 480 minima;
pairs whose sketches differ in more places than those of similar texts do, by
4.5 standard deviations, go no further. This leaves out texts that share only a
common passage, and the more distant members of a large family of copies. The few
minima that texts of up to ``SHORT`` shingles have vary more, so these are always
compared in full.

Candidates are confirmed on the full shingle sets of whole texts. With 40
bands of 6 rows, a pair at similarity 0.8 is missed once in about 190,000.

Defined cases: null and empty texts have no shingles and are linked with
nothing; a text shorter than a shingle is one shingle; a document without an
id joins the group of its text but is always kept; repeated rows of a doc_id get the same answer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.components import connected_components
from gamepulse.llm.minhash import MinHasher
from gamepulse.llm.storage import Workspace
from gamepulse.llm.text import common, shingle_set

BANDS, ROWS = 40, 6
SKETCH_MINIMA = 2 * BANDS * ROWS
SHORT = 16
ONES = 0x1111111111111111


def _sketch(signature: np.ndarray) -> np.ndarray:
    """The last 4 bits of each minimum, 16 minima in a value."""
    bits = (signature & 15).astype(np.uint8)
    return (bits[::2] << 4 | bits[1::2]).view(np.int64)


def _alike(one: str, other: str, size: str, percent: int) -> Column:
    """Whether two sketches differ in no more places than those of similar texts do, or belong to short texts."""
    odds = (1 - percent / 100) * 15 / 16
    most = SKETCH_MINIMA * odds + 4.5 * (SKETCH_MINIMA * odds * (1 - odds)) ** 0.5
    differing = F.lit(0)
    for i in range(SKETCH_MINIMA // 16):
        bits = F.col(one)[i].bitwiseXOR(F.col(other)[i])
        pairs = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        places = pairs.bitwiseOR(F.shiftrightunsigned(pairs, 2)).bitwiseAND(F.lit(ONES))
        differing += F.bit_count(places)
    return (differing <= F.lit(most)) | (F.col(size) <= SHORT)


def _describe(shingle_words: int):
    def run(batches):
        hasher = MinHasher(2 * BANDS, ROWS)  # the second half serves the sketch alone
        for batch in batches:
            sizes, digests, bands, sketches = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signature = hasher.signature(shingles) if len(shingles) else None
                bands.append(None if signature is None else hasher.band_keys(signature)[:BANDS])
                sketches.append(None if signature is None else _sketch(signature))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "bands": bands, "sketch": sketches}
            )

    return run


def _confirm(shingle_words: int, percent: int):
    def run(batches):
        kept: tuple = (None, None)
        for batch in batches:
            linked = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if kept[0] != b:
                    kept = (b, shingle_set(text_b, shingle_words))
                mine, other = shingle_set(text_a, shingle_words), kept[1]
                shared = common(mine, other)
                linked.append(100 * shared >= percent * (len(mine) + len(other) - shared))
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    return run


def _links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return both.mapInPandas(_confirm(shingle_words, percent), pairs.schema)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (least doc_id of the group) and kept, for each document."""
    space = Workspace(documents.sparkSession, "near-duplicates")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    described = space.keep(
        documents.select("doc_id", "text").mapInPandas(
            _describe(shingle_words), f"doc_id {id_type}, n_shingles long, digest binary, bands array<long>, sketch array<long>"
        ),
        "described",
    )
    texts = space.keep(
        described.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        ),
        "texts",
    )

    banded = texts.select("node", "size", F.explode("bands").alias("band"))
    shared = space.keep(
        banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .where("leader != last").drop("last"),
        "shared",
    )
    sketches = texts.select("node", "sketch")
    members = space.keep(banded.join(shared, "band").join(sketches, "node"), "members")
    compared = space.keep(
        documents.select(F.col("doc_id").alias("node"), "text").join(members.select("node").distinct(), "node", "left_semi"),
        "compared",
    )

    leaders = sketches.select(F.col("node").alias("leader"), F.col("sketch").alias("leader_sketch"))
    stars = (
        members.where("node != leader").select("node", "leader", "sketch", "size").distinct()
        .join(leaders, "leader").where(_alike("sketch", "leader_sketch", "size", percent))
        .select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )
    links = space.keep(_links(stars, compared, shingle_words, percent), "star-links")
    groups = connected_components(links, space, "groups")

    placed = space.keep(
        members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed"
    )
    open_bands = space.keep(
        placed.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by("component", "node").alias("main"),
        ).where("low != high").select("band", "main"),
        "open-bands",
    )
    still_open = space.keep(placed.join(open_bands, "band"), "still-open")
    own_bands = still_open.groupBy("node").agg(F.collect_list("band").alias("own_bands"))  # at most BANDS
    rest = space.keep(still_open.join(own_bands, "node"), "rest")
    one, other = rest.where("component != main").alias("one"), rest.where("node != leader").alias("other")
    pairs = (
        one.join(other, F.col("one.band") == F.col("other.band"))
        .where("one.component != other.component AND (other.component = other.main OR one.node > other.node)")
        .where(f"100 * least(one.size, other.size) >= {percent} * greatest(one.size, other.size)")
        .where(_alike("one.sketch", "other.sketch", "one.size", percent))
        # a pair that shares several bands is taken in one of them
        .where(F.array_min(F.array_intersect("one.own_bands", "other.own_bands")) == F.col("one.band"))
        .select(F.greatest("one.node", "other.node").alias("a"), F.least("one.node", "other.node").alias("b"))
        .distinct()
    )
    more = space.keep(_links(pairs, compared, shingle_words, percent), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), space, "all-groups")
    space.drop("shared", "members", "compared", "placed", "open-bands", "still-open", "rest")

    found = texts.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    return described.join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one of least doc_id.

    Each row counts as a document of its own, also where ids are missing or repeated. A row
    without an id stays only if its whole group has none.
    """
    space = Workspace(documents.sparkSession, "numbered-documents")
    # Written once, as the numbers could differ if they were computed again.
    numbered = space.keep(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "documents")
    ids = numbered.select("row", F.col("document.doc_id").alias("id"))
    texts = numbered.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))
    groups = near_duplicates(texts, shingle_words, percent).select(F.col("doc_id").alias("row"), "component_id")
    groups = space.keep(groups.join(ids, "row"), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"))
    dropped = groups.join(first, "component_id").where("row != first.row").select("row")
    return numbered.join(dropped, "row", "left_anti").select("document.*")
