"""The raw topic: one row per delivered message.

Columns are ``kafka_partition int, kafka_offset bigint, broker_ts timestamp,
payload binary``. The bounded reader and the streaming reader return the same
columns whether the messages come from Kafka or from files that hold a copy
of the topic (Parquet, for example).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_COLUMNS = ("kafka_partition", "kafka_offset", "broker_ts", "payload")

# Into how many partitions to deal a topic read from files, for few files of one row group each.
PARTITIONS_SETTING = "spark.gamepulse.topicPartitions"

RAW_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, broker_ts timestamp, payload binary"
)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("payload"),
    )


def read_raw_topic(
    spark: SparkSession,
    location: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Bounded read of the whole topic, from its earliest offset.

    ``fmt="kafka"`` reads a broker (``options`` carry
    ``kafka.bootstrap.servers`` and ``subscribe``); any file format reads a
    folder or file of raw messages.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("endingOffsets", "latest")
        return _from_kafka(spark.read.format("kafka").options(**options).load())
    raw = spark.read.format(fmt).options(**options).load(location).select(*RAW_COLUMNS)
    partitions = spark.conf.get(PARTITIONS_SETTING, None)
    return raw.repartition(int(partitions)) if partitions else raw


def stream_raw_topic(
    spark: SparkSession,
    location: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Unbounded read of the topic; the first start begins at the earliest offset."""
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return _from_kafka(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream.format(fmt).schema(RAW_SCHEMA).options(**options)
    return reader.load(location).select(*RAW_COLUMNS)
