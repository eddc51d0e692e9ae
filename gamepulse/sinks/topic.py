"""Topic folders: cleaned events and rejects written like the raw topic.

A clean-topic folder holds the same columns as the raw topic
(``kafka_partition, kafka_offset, broker_ts, payload``) with the cleaned JSON
as payload, so every reader of the raw topic reads it too. With Kafka, the
``payload`` column becomes the message value instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_topic_rows(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(
        "kafka_partition", "kafka_offset", "broker_ts",
        F.encode(F.col(text_col), "UTF-8").alias("payload"),
    )


def write_folder(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(folder)


def write_kafka(df: DataFrame, options: dict) -> None:
    df.select(F.col("payload").alias("value")).write.format("kafka").options(**options).save()
