"""Streaming cleaner: raw topic to clean topic, with rejects on the side.

Each micro-batch is parsed and judged once; parseable messages are cleaned with the
configured rules (and, when contracts are given, only valid ones are
published); unparseable and invalid messages go to the reject output with
their reasons. Outputs are written per batch and overwritten on replay, so a
restart neither loses nor repeats events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators import rules as R
from gamepulse.operators import validation as V
from gamepulse.session import prepare_session
from gamepulse.sinks import topic as ST
from gamepulse.streaming.storage import batch_folder

UNPARSEABLE_REASON = "unparseable"


class CleanWriter:
    def __init__(self, rules, clean_root: str, reject_root: str, contracts=None):
        self.rules = list(rules)
        self.clean_root = clean_root
        self.reject_root = reject_root
        self.contracts = contracts

    def __call__(self, judged: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of messages from ``judge``."""
        prepare_session(judged.sparkSession)
        judged.persist()
        try:
            accepted = F.col("reasons").isNull()
            clean = judged.where(accepted).select("kafka_partition", "kafka_offset", "broker_ts", "text")
            ST.write_folder(ST.to_topic_rows(clean, "text"), batch_folder(self.clean_root, batch_id))
            bad = judged.where(~accepted).withColumnRenamed("text", "payload_text")
            ST.write_folder(bad, batch_folder(self.reject_root, batch_id))
        finally:
            judged.unpersist()

    def judge(self, raw: DataFrame) -> DataFrame:
        """Every message with its ``text``, cleaned or as sent, and the ``reasons`` against it, NULL if there are none."""
        reasons = F.when(~F.col("is_object"), F.array(F.lit(UNPARSEABLE_REASON)))
        if self.contracts is not None:
            raw = V.judged(raw, self.contracts).withColumnRenamed("reasons", "broken")
            reasons = reasons.when(F.size("broken") > 0, F.col("broken"))
        cleaned = R.with_clean_json(raw, self.rules).withColumn("reasons", reasons)
        as_sent = F.make_valid_utf8(F.col("payload").cast("string"))
        text = F.when(F.col("reasons").isNull(), F.col("clean_payload")).otherwise(as_sent)
        return cleaned.select("kafka_partition", "kafka_offset", "broker_ts", text.alias("text"), "reasons")


def start(source: DataFrame, writer: CleanWriter, checkpoint: str, trigger: dict | None = None):
    prepare_session(source.sparkSession)
    # Judging is part of the stream, so that its plan is built once and not for every batch. A batch
    # then holds finished reasons: choosing rows by them does not repeat the checks.
    q = writer.judge(source).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return q.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_clean(spark, clean_root: str) -> DataFrame:
    df = spark.read.parquet(clean_root)
    return df.select(
        "kafka_partition", "kafka_offset", F.col("payload").cast("string").alias("clean_payload")
    )
