"""Lateness of the stream, batch by batch: late, early and dropped messages.

A message is dropped when the per-minute metrics leave it out: its one-minute
window ended at or before the watermark, which trails the greatest event time
of all earlier batches. Each batch's report keeps that time for the next one,
so a restart carries on and a replayed batch gives the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.events import KNOWN_KINDS
from gamepulse.operators import decode as D
from gamepulse.operators.audits import delay_seconds, lateness_counts
from gamepulse.operators.rules import apply_rules
from gamepulse.session import prepare_session
from gamepulse.streaming.storage import batch_folder


def timed_messages(events: DataFrame) -> DataFrame:
    """(delay, event_time, known) of each event with a time; known kinds are those that the metrics count."""
    known = F.coalesce(F.col("event_type").isin(*KNOWN_KINDS), F.lit(False))
    return events.where(F.col("event_time").isNotNull()).select(delay_seconds().alias("delay"), "event_time", known.alias("known"))


class LatenessMonitor:
    """``foreachBatch`` function writing one row for each micro-batch of ``timed_messages`` under its id."""

    def __init__(self, rules, root: str, lateness_minutes: int = 10):
        self.rules = list(rules)
        self.root = root
        self.lateness_minutes = lateness_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare_session(spark)
        before = None
        if batch_id:
            before = spark.read.schema("newest timestamp").parquet(batch_folder(self.root, batch_id - 1)).first().newest
        newest_before = F.lit(before).cast("timestamp")
        watermark = newest_before - F.make_dt_interval(mins=F.lit(self.lateness_minutes))
        window_end = F.date_trunc("minute", "event_time") + F.make_dt_interval(mins=F.lit(1))
        known = F.col("known")
        report = batch.agg(
            *lateness_counts(F.col("delay")),
            F.count_if(known & (window_end <= watermark)).alias("dropped"),
            F.greatest(F.max(F.when(known, F.col("event_time"))), newest_before).alias("newest"),
        )
        report.write.mode("overwrite").parquet(batch_folder(self.root, batch_id))


def start(source: DataFrame, monitor: LatenessMonitor, checkpoint: str, trigger: dict | None = None):
    """Start the monitor; ``trigger`` defaults to one batch per minute."""
    prepare_session(source.sparkSession)
    # Decoding is part of the stream, so that its plan is built once and not for every batch.
    timed = timed_messages(apply_rules(D.decode_wide(source), monitor.rules))
    writer = timed.writeStream.foreachBatch(monitor).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_lateness(spark, root: str) -> DataFrame:
    """(batch_id, messages, late, early, dropped) for each finished batch."""
    return spark.read.parquet(root).select(F.col("batch_id").cast("bigint"), "messages", "late", "early", "dropped")
