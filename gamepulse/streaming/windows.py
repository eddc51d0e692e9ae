"""Event-time streaming reports: per-minute metrics and daily distinct users.

Minute metrics use a watermark: the greatest event time seen so far minus the
allowed lateness. Rows whose one-minute window ends at or before the
watermark are dropped, and a window's state is released once the watermark
passes it. Results are emitted in update mode and written per micro-batch; a
window's final row is its latest update.

Daily distinct users never drop late rows: a message days late still counts
in its event day. Each (day, country, platform, user) is remembered once, so
redeliveries and re-inits do not change counts, and each day's count is
updated as rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions.events import INIT, KNOWN_KINDS, PURCHASE, acting_user, money, utc_date
from gamepulse.operators import decode as D
from gamepulse.operators.metrics import revenue_total
from gamepulse.operators.rules import apply_rules
from gamepulse.streaming import storage
from gamepulse.streaming.storage import batch_folder

USER_SLOTS = 64


def _kind() -> Column:
    return F.col("event_type")


def minute_metrics_stream(raw_stream: DataFrame, rules, lateness: str = "10 minutes") -> DataFrame:
    """Streaming frame of per-minute purchase count, revenue and distinct active users.

    A minute's users are dealt over slots, each a state row of its own, so that
    no state row holds all users of a minute.
    """
    events = apply_rules(D.decode_wide(raw_stream), rules)
    rows = events.where(_kind().isin(*KNOWN_KINDS) & F.col("event_time").isNotNull())
    rows = rows.withWatermark("event_time", lateness)
    purchase = _kind() == PURCHASE
    slot = F.pmod(F.xxhash64(acting_user()), F.lit(USER_SLOTS))
    agg = rows.groupBy(F.window("event_time", "1 minute").alias("w"), slot.alias("slot")).agg(
        F.count_if(purchase).alias("purchase_count"),
        F.sum(F.when(purchase, money(F.col("purchase_value")))).alias("revenue"),
        # Exact distinct count; the set lives only until the watermark passes the window.
        F.size(F.collect_set(acting_user())).cast("bigint").alias("distinct_users"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "slot", "purchase_count", "revenue", "distinct_users")


def read_minute_metrics(spark, root: str) -> DataFrame:
    """The per-minute report: the newest row of each minute and slot of users, added up."""
    total = latest_rows(spark, root, ["window_start", "slot"]).groupBy("window_start").agg(
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("revenue").alias("_rev"),
        F.sum("distinct_users").alias("distinct_users"),
    )
    return total.select(
        "window_start", "purchase_count",
        revenue_total(F.col("purchase_count"), F.col("_rev")).alias("total_revenue"), "distinct_users",
    )


def daily_users_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming frame of distinct init users per UTC day, country and platform."""
    inits = D.decode_wide(raw_stream).where(_kind() == INIT)
    keys = inits.select(
        utc_date(F.col("event_time")).alias("event_date"), "country", "platform", "user_id"
    ).dropDuplicates(["event_date", "country", "platform", "user_id"])
    return keys.groupBy("event_date", "country", "platform").agg(
        F.count("user_id").alias("distinct_users")
    )


class BatchWriter:
    """``foreachBatch`` function writing each micro-batch's rows under its id."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(self.root, batch_id))


# Since Spark 3.4 a stateful operator drops late rows against the watermark of
# the previous micro-batch, so that chained stateful operators stay correct.
# The minute report has one stateful operator and drops rows whose window ends
# at or before the current watermark (the greatest event time of all earlier
# triggers minus the lateness); this setting restores that.
CURRENT_WATERMARK_SETTINGS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def state_partitions(spark: SparkSession) -> dict[str, str]:
    """A setting for at most one state partition per core.

    Every trigger loads and commits each of them, however few rows it holds, and the
    state of the open minutes is small.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {"spark.sql.shuffle.partitions": str(min(configured, spark.sparkContext.defaultParallelism))}


def start(
    frame: DataFrame,
    root: str,
    checkpoint: str,
    mode: str,
    trigger: dict | None = None,
    settings: dict | None = None,
):
    """Start a report query writing each micro-batch under ``root``.

    ``settings`` apply to this query only: a streaming query copies the
    session's settings when it starts, so they are restored right after.
    """
    spark = frame.sparkSession
    q = (
        frame.writeStream.outputMode(mode)
        .foreachBatch(BatchWriter(root))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    settings = settings or {}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return q.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_minute_metrics(
    raw_stream: DataFrame, rules, root: str, checkpoint: str,
    lateness: str = "10 minutes", trigger: dict | None = None,
):
    """Start the per-minute metrics report, late rows judged by the current watermark."""
    frame = minute_metrics_stream(raw_stream, rules, lateness)
    settings = CURRENT_WATERMARK_SETTINGS | state_partitions(raw_stream.sparkSession)
    return start(frame, root, checkpoint, "update", trigger, settings)


def latest_rows(spark, root: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest micro-batch that updated it."""
    df = spark.read.parquet(root)
    cols = [c for c in df.columns if c != "batch_id"]
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    latest = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.select(*cols)


def last_complete_batch(spark, root: str) -> DataFrame:
    """Rows of the newest micro-batch (complete-mode output holds every group)."""
    return spark.read.parquet(batch_folder(root, storage.last_complete_batch(spark, root)))
