"""Per-micro-batch reports with a durable user-to-country lookup.

For micro-batch ``n`` the reporter:

1. decodes and cleans the batch once and keeps it for the steps below;
2. writes the users whose country the batch sets as change set ``n`` of the lookup;
3. computes, for that batch alone, the global metrics, revenue by country and
   matches by country, countries taken from the lookup after ``n`` (so a later init
   in the batch applies to earlier purchases), and writes them under batch ``n``.

The lookup after ``n`` is the last whole lookup and the change sets since. A whole
lookup is written by batch 0, from the saved one, and then by every ``FOLD``-th batch,
so that what a batch writes follows its own size and not the number of users. A
replayed batch reads the same earlier folders and overwrites the same outputs, so
it reproduces them exactly. Folders that neither a reader of the last whole lookup
nor a replay can need are removed by the run that wrote them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.events import KNOWN_KINDS, acting_user
from gamepulse.operators import decode as D
from gamepulse.operators import lookup as L
from gamepulse.operators import metrics as M
from gamepulse.operators.rules import apply_rules
from gamepulse.session import prepare_session
from gamepulse.streaming.storage import BatchFolders, batch_folder, last_complete_batch

REPORTS = ("global_metrics", "revenue_by_country", "matches_by_country")
FOLD = 50
LOOKUP = "user_id string, country string, batch_id bigint, updated_at timestamp"


def _lookup_before(spark: SparkSession, state_root: str, batch_id: int) -> tuple[DataFrame, int]:
    """The last whole lookup written before the batch, and by which batch."""
    whole = (batch_id - 1) // FOLD * FOLD
    return spark.read.schema(LOOKUP).parquet(batch_folder(f"{state_root}/whole", whole)), whole


def _changes(spark: SparkSession, state_root: str, batches) -> DataFrame:
    return spark.read.schema(LOOKUP).parquet(*[batch_folder(f"{state_root}/changes", n) for n in batches])


class LookupReporter:
    """``foreachBatch`` function keeping the lookup and writing the three reports."""

    def __init__(self, rules, state_root: str, report_root: str, saved_state: DataFrame | None):
        self.rules = list(rules)
        self.state_root = state_root
        self.report_root = report_root
        self.saved_state = saved_state
        self.folders = BatchFolders()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare_session(spark)
        events = apply_rules(D.decode_wide(batch), self.rules).persist()
        try:
            nobody = spark.createDataFrame([], LOOKUP)
            changes = L.merge_state(nobody, events, batch_id, dt.datetime.now(dt.timezone.utc))
            self.folders.write(changes, f"{self.state_root}/changes", batch_id)
            if batch_id:
                whole, written_by = _lookup_before(spark, self.state_root, batch_id)
            else:
                whole, written_by = nobody if self.saved_state is None else self.saved_state.select(*nobody.columns), -1
            changes = _changes(spark, self.state_root, range(written_by + 1, batch_id + 1))

            # Only the batch's own users are looked up.
            users = events.where(F.col("event_type").isin(*KNOWN_KINDS)).select(acting_user().alias("user_id"))
            theirs = lambda lookup: lookup.join(users, "user_id", "left_semi")
            lookup = L.with_changes(theirs(whole), theirs(changes)).select("user_id", "country")
            reports = {
                "global_metrics": M.global_metrics(events),
                "revenue_by_country": M.revenue_by_country(events, lookup),
                "matches_by_country": M.matches_by_country(events, lookup),
            }
            for name, df in reports.items():
                df.coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{self.report_root}/{name}", batch_id))
            if batch_id % FOLD == 0:
                self.folders.write(L.with_changes(whole, changes), f"{self.state_root}/whole", batch_id)
                self.folders.expire(spark, f"{self.state_root}/whole", batch_id - FOLD)
                self.folders.expire(spark, f"{self.state_root}/changes", batch_id - FOLD + 1)
        finally:
            events.unpersist()


def read_report(spark, report_root: str, name: str) -> DataFrame:
    """All batches of one report, with ``batch_id``."""
    df = spark.read.parquet(f"{report_root}/{name}")
    cols = [c for c in df.columns if c != "batch_id"]
    return df.select(F.col("batch_id").cast("bigint"), *cols)


def read_state(spark, state_root: str) -> DataFrame:
    """The lookup after the newest batch, one row per user."""
    last = last_complete_batch(spark, f"{state_root}/changes")
    if last is None or last_complete_batch(spark, f"{state_root}/whole") is None:
        raise FileNotFoundError(f"no complete lookup under {state_root}")
    whole, written_by = _lookup_before(spark, state_root, max(last, 1))
    if last == written_by:
        return whole
    return L.with_changes(whole, _changes(spark, state_root, range(written_by + 1, last + 1)))


def start(source: DataFrame, reporter: LookupReporter, checkpoint: str, trigger: dict | None = None):
    """Start the reporting query; ``trigger`` defaults to one batch per minute."""
    writer = source.writeStream.foreachBatch(reporter).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()
