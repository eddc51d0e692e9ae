"""Jobs over a folder of corpus tables, one ``<name>.parquet`` each.

Each takes ``(spark, tables)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import (
    decontamination,
    licenses,
    line_dedup,
    metric_tree,
    mixing,
    near_dedup,
    quality,
    sharding,
    token_counts,
    url_rules,
    vector_clusters,
    warc,
)
from gamepulse.llm.storage import Workspace
from gamepulse.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def line_token_counts(spark: SparkSession, tables: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of every line of every document; the vocabulary is by default one in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_counts.count_tokens(read_table(spark, tables, "documents"), ranks_file)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words a mix with source weights 5, 2, 1 in turn takes of each document."""
    return mixing.mix_shares(read_table(spark, tables, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Each benchmark item found in a document."""
    return decontamination.benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC records, equal payloads once, and list the records read back."""
    folder = f"{Workspace(spark, 'page-archive').folder}/archives"
    warc.write_warc(warc.page_records(read_table(spark, tables, "pages")), folder)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return warc.read_warc(spark, folder).where(F.col("record_type").isin("response", "revisit")).select(
        number("record_id").alias("page_id"),
        F.when(response, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", number("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 vectors of largest inner product with each vector whose id is divisible by 50."""
    return metric_tree.nearest_by_product(read_table(spark, tables, "embeddings"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents name."""
    return licenses.find_licenses(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80% alike."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), shingle_words=4)


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the passages of 50 or more words that an earlier line run had."""
    return line_dedup.deleted_lines(read_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality and toxicity of every document, learned from the labelled ones."""
    documents = read_table(spark, tables, "documents")
    return quality.score_documents(documents, quality.train(documents, read_table(spark, tables, "labels")))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(read_table(spark, tables, "pages"), rules)


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings in 40 clusters, after 5 rounds."""
    return vector_clusters.cluster_vectors(read_table(spark, tables, "embeddings"))


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """The documents in shards whose counts differ by one at most."""
    return sharding.shard_documents(read_table(spark, tables, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
