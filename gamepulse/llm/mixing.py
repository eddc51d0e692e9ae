"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of a source are shuffled and laid end to end, and the line of
their words is cut into blocks of equal length. Golden-ratio points, mapped
through the cumulative target shares, say which source fills each slot of the
mix; the k-th slot of a source takes its k-th block. Past the end of a line
the source starts again, at most ``max_repeats`` times. So every stretch of
the mix holds the sources near their target shares.

All steps are DataFrame operations. A running sum over a source is taken in
two levels, over buckets of bounded size and then inside each, so that a
source with most of the rows still spreads over the cluster.

Defined cases: a null text has no words; a null source is a source of its own,
ordered last; documents without words take no part in the mix; rows that
repeat a doc_id or have none are placed one by one; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gamepulse.llm.storage import Workspace
from gamepulse.llm.text import WORD, word_count

BLOCK_WORDS = 4096
BUCKET_DOCUMENTS = 20_000
CHUNK_SLOTS = 20_000
GRID = 4096
GOLDEN = 0.6180339887498949


def _key() -> Column:
    """The same number for rows equal in id, source and text only."""
    return F.xxhash64("doc_id", F.isnull("source"), "source", F.isnull("text"), "text")


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size in words; ``key`` and ``copy`` tell every row from all others."""
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key().alias("key"))
    return sizes.withColumn("copy", F.row_number().over(W.partitionBy("key").orderBy("doc_id")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words each source gives to a mix as large as the corpus.

    Sources in code-point order, null last, have ``weights`` in turn. No
    source gives more than ``max_repeats`` times its words; what it cannot
    give is shared by weight among the others. That is the level at which
    ``least(limit, level * weight)`` adds up to the whole, found by going
    through the sources in the order in which they reach their limits.
    One row per source goes through the windows.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    by_limit = W.orderBy("reach", "source_no")
    everywhere = W.partitionBy()
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weight = F.array(*map(F.lit, weights))
    levels = (
        totals.withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(weight, F.col("source_no") % len(weights)).cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("reach", F.col("most") / F.col("weight"))
        .withColumn("whole", F.sum("source_size").over(everywhere))
        .withColumn("full", F.coalesce(F.sum("most").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", (F.col("whole") - F.col("full")) / F.col("open_weight"))
    )
    first_open = F.min(F.when(F.col("reach") > F.col("level"), F.struct("reach", "source_no", "level")))
    return levels.withColumn("level", first_open.over(everywhere)["level"]).select(
        "source_no", "source", "source_size", "documents",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def _place(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Shuffle the documents of each source and give each its first word's place on the line."""
    lot = F.xxhash64(F.lit("order"), F.col("key"), F.col("copy"))
    buckets = F.ceil(F.col("documents") / BUCKET_DOCUMENTS)
    dealt = (
        sizes.where("size > 0").withColumnRenamed("source", "own_source")
        .join(sources, F.col("own_source").eqNullSafe(F.col("source")))
        .withColumn("lot", lot)
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit("bucket"), F.col("key"), F.col("copy")), buckets))
        .select("source_no", "source_size", "target", "bucket", "lot", "key", "copy", "size")
    )
    before = W.partitionBy("source_no").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
        .withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
        .drop("bucket_size")
    )
    inside = W.partitionBy("source_no", "bucket").orderBy("lot", "key", "copy").rowsBetween(W.unboundedPreceding, -1)
    return dealt.join(starts, ["source_no", "bucket"]).withColumn(
        "start", F.col("bucket_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    )


def _golden_point(slot: Column) -> Column:
    """Fractional part of slot * GOLDEN; taken in two parts to keep its digits for large slots."""
    part = 1 << 20
    return F.pmod(
        F.floor(slot / part) * F.lit(part * GOLDEN % 1) + (slot % part) * F.lit(GOLDEN), F.lit(1.0)
    )


def schedule(spark, sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: slot, source_no and turn (which of the source's slots it is, from 0).

    The points give each source its share of slots but for a few. Slots over a
    source's quota are left out; missing ones follow at the end.
    """
    quota = F.ceil(F.round("target") / block_words)
    quotas = sources.select("source_no", quota.alias("quota")).where("quota > 0")
    n = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    upto = W.orderBy("source_no")
    shares = quotas.withColumn("high", F.sum("quota").over(upto) / F.lit(float(max(n, 1)))).withColumn(
        "low", F.lag("high", 1, 0.0).over(upto)
    )
    cells = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * GRID), F.floor(F.col("high") * GRID)))
    )
    point = _golden_point(F.col("slot"))
    drawn = (
        spark.range(n).withColumnRenamed("id", "slot").withColumn("point", point)
        .withColumn("cell", F.floor(F.col("point") * GRID))
        .join(cells, "cell")
        .where("point >= low AND point < high")
        .withColumn("chunk", F.floor(F.col("slot") / CHUNK_SLOTS))
        .select("slot", "chunk", "source_no", "quota")
    )
    counts = drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("slots"))
    before = W.partitionBy("source_no").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    earlier = counts.select(
        "source_no", "chunk", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("earlier")
    )
    inside = W.partitionBy("source_no", "chunk").orderBy("slot")
    ranked = (
        drawn.join(earlier, ["source_no", "chunk"])
        .withColumn("turn", F.col("earlier") + F.row_number().over(inside) - 1)
        .where("turn < quota")
        .select("slot", "source_no", "turn")
    )
    missing = (
        quotas.join(counts.groupBy("source_no").agg(F.sum("slots").alias("slots")), "source_no", "left")
        .withColumn("slots", F.coalesce("slots", F.lit(0)))
        .where("slots < quota")
        .withColumn("turn", F.explode(F.sequence("slots", F.col("quota") - 1)))
        .select((F.lit(n) + F.col("turn")).alias("slot"), "source_no", "turn")
    )
    return ranked.unionByName(missing)


def mix_sources(
    sizes: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The mix: one row for each piece of a document that a slot takes.

    Columns: slot, key and copy of the document, source_no, pass (0 for the first time through the
    source), first_word and last_word (of the document, last excluded).
    """
    placed = _place(sizes, sources)
    whole = F.round("target").cast("long")
    passes = F.ceil((whole - F.col("start")) / F.col("source_size"))
    pieces = (
        placed.where(F.col("start") < whole)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
        .withColumn("from", F.col("pass") * F.col("source_size") + F.col("start"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), whole))
        .withColumn("turn", F.explode(F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words))))
    )
    first = F.greatest(F.col("from"), F.col("turn") * block_words)
    last = F.least(F.col("to"), (F.col("turn") + 1) * block_words)
    return pieces.join(schedule(sizes.sparkSession, sources, block_words), ["source_no", "turn"]).select(
        "slot", "key", "copy", "source_no", "pass",
        (first - F.col("from")).alias("first_word"), (last - F.col("from")).alias("last_word"),
    )


def mix_shares(
    documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """For each document, its size, its source's size and target, and the words the mix takes of it.

    Also its source, and the first slot of the mix that it is in.
    """
    space = Workspace(documents.sparkSession, "mixing")
    sizes = space.keep(document_sizes(documents), "sizes")
    sources = space.keep(source_targets(sizes, weights, max_repeats), "sources")
    taken = mix_sources(sizes, sources, block_words).groupBy("key", "copy").agg(
        F.sum(F.col("last_word") - F.col("first_word")).alias("taken"), F.min("slot").alias("first_slot")
    )
    rows = sizes.withColumnRenamed("source", "own_source").join(
        sources, F.col("own_source").eqNullSafe(F.col("source"))
    )
    return rows.drop("source").join(taken, ["key", "copy"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.col("own_source").alias("source"), "first_slot",
    )


def mixed_documents(
    documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The mixed corpus: a row for each time the mix goes through a document.

    The columns are those of ``documents`` and ``mix``, a struct of the first
    slot, the pass and the words taken. The text is whole, except for the one
    document of each source at which its target is reached: that text is cut
    there.
    """
    space = Workspace(documents.sparkSession, "mixing")
    sizes = space.keep(document_sizes(documents), "sizes")
    sources = space.keep(source_targets(sizes, weights, max_repeats), "sources")
    turns = mix_sources(sizes, sources, block_words).groupBy("key", "copy", "pass").agg(
        F.min("slot").alias("slot"), F.max("last_word").alias("words")
    ).groupBy("key").agg(F.collect_list(F.struct("slot", "pass", "words", "copy")).alias("turns"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)")), F.lit(1), F.col("mix.words").cast("int")), "")
    text = F.when(word_count(F.col("text")) > F.col("mix.words"), cut).otherwise(F.col("text"))
    own = documents.select(_key().alias("key"), F.struct("*").alias("document"), "text").join(turns, "key")
    copy = F.row_number().over(W.partitionBy("key").orderBy("document.doc_id"))
    mixed = own.withColumn("copy", copy).withColumn("mix", F.explode(F.filter("turns", lambda t: t["copy"] == F.col("copy"))))
    columns = [text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns if c != "mix"]
    return mixed.select(*columns, F.struct("mix.slot", "mix.pass", "mix.words").alias("mix"))
