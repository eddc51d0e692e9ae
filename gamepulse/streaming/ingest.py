"""Streaming table loader: each micro-batch becomes one load of a live event table.

Each micro-batch is parsed once. Every parseable, cleaned event goes to the table
(no filter, no deduplication), and unparseable payloads go to the reject folder. A
load is one catalog entry under the batch's id, so its rows appear together and a
replay neither loses nor repeats rows. ``compact`` moves the loads into the
partitioned part of the table, at any time while the loader runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import decode as D
from gamepulse.operators.rules import apply_rules
from gamepulse.session import prepare_session
from gamepulse.sinks import live_table
from gamepulse.sinks import topic as ST
from gamepulse.streaming.storage import batch_folder, exists


class TableLoader:
    """``foreachBatch`` function appending to the table."""

    def __init__(self, rules, table: str, reject_folder: str):
        self.rules = list(rules)
        self.table = table
        self.reject_folder = reject_folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare_session(spark)
        parsed = D.read_events(batch).persist()
        try:
            ST.write_folder(D.rejected(parsed), batch_folder(self.reject_folder, batch_id))
            events = apply_rules(D.decode_read(parsed), self.rules)
            live_table.append_load(spark, events, self.table, batch_id)
        finally:
            parsed.unpersist()


def start(
    spark: SparkSession,
    raw_stream: DataFrame,
    rules,
    table: str,
    location: str,
    reject_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Create the table below ``location`` if missing and start loading it.

    A new checkpoint counts its batches from 0 again, and the table leaves out batches
    that it has seen, so a table takes one checkpoint only.
    """
    live_table.create_table(spark, table, location)
    loaded = live_table.current_version(spark, table).packed >= 0 or live_table.load_numbers(spark, table)
    if loaded and not exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{table} is loaded by a stream with another checkpoint than {checkpoint}")
    writer = raw_stream.writeStream.foreachBatch(TableLoader(rules, table, reject_folder))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()
