"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before has left, and its result is
written as Parquet in the shared checkpoint folder and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.llm import decontamination, line_dedup, mixing, near_dedup, quality
from gamepulse.llm.storage import Workspace
from gamepulse.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of lines that occurred in an earlier document."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document may come up to three times."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", delete_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` table below ``sf_dir``."""
    space = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
