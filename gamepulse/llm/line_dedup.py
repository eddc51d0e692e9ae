"""Repeated passages of whole lines, found by winnowing over line hashes.

A window is the shortest run of lines from a given line on that has at least
``min_words`` words. The least line hash of each window is its fingerprint, so
two texts that share a passage of at least ``min_words`` words always select
the same line of it. Windows whose fingerprint occurs elsewhere are extended
from it to both ends and compared as a whole, and then once more with each line
added that follows before the next window's end. Each line of a run that
occurred earlier (by doc_id, then line) is deleted, so exactly those lines go
that lie in some repeated run of at least ``min_words`` words, its last lines
included. Long lines are windows of their own, and short lines such as licence
notes or headings only go with a long enough run.

All steps are DataFrame operations, and the first occurrence of each run is
written to a table before the join, so a passage in very many documents costs
one row for each of them. Every line is added to one window at most, so the
longer runs do not outnumber the lines.

Defined cases: a null text stays null; blank lines count for nothing, and go
if they lie inside a deleted run; spaces at the ends of a line are ignored;
documents are told apart by doc_id and text, and repeated rows of one document
get the same answer; a document left without words is dropped only by
``drop_repeated_lines``, and only if lines were deleted from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gamepulse.llm.storage import Workspace
from gamepulse.llm.text import word_count

MIN_WORDS = 50
DOCUMENT = ("doc_id", "text_key")


def line_windows(documents: DataFrame, min_words: int) -> DataFrame:
    """The windows of each document: first and last line, fingerprint, its line, the whole run's hash and its tail.

    The tail is the lines after a window that come before the next window's last line, or all that are left if
    there is no next window.
    """
    lines = (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select(*DOCUMENT, "line", F.xxhash64(F.trim("content", F.lit(" \t\r"))).alias("hash"), word_count(F.col("content")).alias("words"))
        .where("words > 0")
        .repartition(*DOCUMENT)
        .dropDuplicates([*DOCUMENT, "line"])
    )
    whole = W.partitionBy(*DOCUMENT)
    before = whole.orderBy("line").rowsBetween(W.unboundedPreceding, -1)
    ordered = whole.orderBy("start")
    run = ordered.rangeBetween(0, min_words - 1)
    windows = lines.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).select(
        *DOCUMENT, "start", F.col("line").alias("first_line"), F.min(F.struct("hash", "line")).over(run).alias("least"),
        F.collect_list(F.struct("line", "hash")).over(run).alias("lines"), F.sum("words").over(run).alias("words"),
    )
    following = F.lead("lines").over(ordered)
    complete = (F.lead("words").over(ordered) >= min_words).cast("int")
    return (
        windows.withColumns({"following": following, "complete": complete})
        .where(F.col("words") >= min_words)
        .select(
            *DOCUMENT, "first_line", F.element_at("lines", -1)["line"].alias("last_line"),
            F.col("least.hash").alias("fingerprint"), F.col("least.line").alias("at"), F.xxhash64("lines.hash").alias("run"),
            F.when(
                F.size("following") - F.col("complete") >= F.size("lines"),
                F.slice("following", F.size("lines"), F.size("following") - F.col("complete") - F.size("lines") + 1),
            ).alias("tail"),
        )
    )


def _with_tails(windows: DataFrame) -> DataFrame:
    """Each window, and each run of it and the first lines of its tail."""
    none = F.array().cast("array<int>")
    ends = F.concat(F.array("last_line"), F.coalesce("tail.line", none))
    return windows.select(*DOCUMENT, "first_line", "run", "tail", F.posexplode(ends).alias("added", "last_line")).select(
        *DOCUMENT, "first_line", "last_line",
        F.when(F.col("added") == 0, F.col("run")).otherwise(F.xxhash64("run", F.slice("tail.hash", 1, F.col("added")))).alias("run"),
    )


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines that occurred earlier: doc_id, text_key, first_line, last_line."""
    space = Workspace(documents.sparkSession, "line-dedup")
    windows = space.keep(line_windows(documents, min_words), "windows")
    place = F.struct(*DOCUMENT, "at")
    matched = space.keep(
        windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high"))
        .where("low != high").select("fingerprint"),
        "matched",
    )
    extended = space.keep(_with_tails(windows.join(matched, "fingerprint")), "extended")
    start = F.struct(*DOCUMENT, "first_line")
    first = space.keep(
        extended.groupBy("run").agg(F.min(start).alias("first"), F.max(start).alias("last"))
        .where("first != last").select("run", "first"),
        "first",
    )
    later = extended.join(first, "run").where(~start.eqNullSafe(F.col("first"))).select(*DOCUMENT, "first_line", "last_line")
    upto = W.partitionBy(*DOCUMENT).orderBy("first_line")
    reached = F.max("last_line").over(upto.rowsBetween(W.unboundedPreceding, -1))
    new = F.coalesce(F.col("first_line") > reached + 1, F.lit(True)).cast("int")
    return (
        later.withColumn("new", new)
        .withColumn("island", F.sum("new").over(upto.rowsBetween(W.unboundedPreceding, 0)))
        .groupBy(*DOCUMENT, "island").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
        .drop("island")
    )


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each row of ``documents`` as a struct, with its text less the repeated runs and the runs deleted."""
    runs = repeated_runs(documents, min_words).groupBy(*DOCUMENT).agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("runs")
    )
    own = documents.select(
        F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key")
    )
    outside = lambda _, i: ~F.exists("runs", lambda r: i.between(r["first_line"], r["last_line"]))
    text = F.col("document")["text"]
    return own.join(runs, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key")), "left").select(
        "document",
        F.when(F.col("runs").isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), outside), "\n")).alias("text"),
        F.coalesce("runs", F.array()).alias("runs"),
    )


def deleted_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, the text that stays, and the runs (first_line, last_line) deleted from it."""
    return without_repeated_lines(documents, min_words).select("document.doc_id", "text", "runs")


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without repeated runs of lines; n_chars, if there, follows the text."""
    cleaned = without_repeated_lines(documents, min_words).where(
        (F.size("runs") == 0) | (word_count(F.col("text")) > 0)
    )
    changed = F.size("runs") > 0
    columns = {
        "text": F.col("text"),
        "n_chars": F.when(changed, F.length("text").cast("long")).otherwise(F.col("document")["n_chars"]) if "n_chars" in documents.columns else None,
    }
    return cleaned.select(*(columns.get(c, F.col("document")[c]).alias(c) for c in documents.columns))
