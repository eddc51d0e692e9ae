"""Revenue and matches per event-time minute and country, on the stream.

A purchase or match counts for the country of its user's last init before the end of
its minute. Both arrive late and out of order, so a minute's countries can change as
long as the minute is open: until the watermark, the greatest event time of all
earlier micro-batches minus the allowed lateness, has passed its end. Messages of
closed minutes are dropped, as in the global minute metrics.

Micro-batch ``n`` writes, each below its id:

* ``activity``: one row per user and open minute, with sums of what they did and
  their last init of that minute. The next batch goes on from these rows.
* ``report``: every open minute anew, by an as-of join of ``activity`` with the users'
  earlier inits. A minute that the batch has closed is marked final and never
  written again.
* ``inits``, every ``FOLD`` batches only: the last init of each user before all open
  minutes. Later batches look up their users here and in the ``activity`` since.

Each batch reads only what earlier batches have written, so a replay or a restart
writes the same rows. Activity and inits that not even a replay can need are removed
by the run that wrote them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions.events import KNOWN_KINDS, MATCH, MONEY_DECIMAL, PURCHASE, UNKNOWN_COUNTRY, acting_user, money
from gamepulse.operators import decode as D
from gamepulse.operators.lookup import is_usable_init, saved_lookup
from gamepulse.operators.metrics import minute_start, revenue_total
from gamepulse.operators.rules import apply_rules
from gamepulse.session import prepare_session
from gamepulse.streaming.storage import BatchFolders, batch_folder

FOLD = 20

INIT = "struct<event_time:timestamp,broker_ts:timestamp,kafka_partition:int,kafka_offset:bigint,country:string>"
ACTIVITY = (
    f"minute timestamp, user_id string, purchases bigint, revenue {MONEY_DECIMAL}, matches bigint, "
    f"init {INIT}, newest timestamp"
)


def _user_minutes(rows: DataFrame) -> DataFrame:
    """Partial rows of the same user and minute, added up."""
    return rows.groupBy("minute", "user_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"), F.sum("matches").alias("matches"),
        F.max("init").alias("init"), F.max("newest").alias("newest"),
    )


def user_activity(events: DataFrame) -> DataFrame:
    """What each event adds to its user's minute."""
    kind = F.col("event_type")
    init = F.struct(*[F.col(c) for c in ("event_time", "broker_ts", "kafka_partition", "kafka_offset", "country")])
    return events.where(kind.isin(*KNOWN_KINDS) & F.col("event_time").isNotNull()).select(
        minute_start(F.col("event_time")).alias("minute"), acting_user().alias("user_id"),
        (kind == PURCHASE).cast("bigint").alias("purchases"),
        F.when(kind == PURCHASE, money(F.col("purchase_value"))).alias("revenue"),
        (kind == MATCH).cast("bigint").alias("matches"),
        F.when(is_usable_init(), init).cast(INIT).alias("init"), F.col("event_time").alias("newest"),
    )


class MinuteCountries:
    """``foreachBatch`` function keeping the report below ``root``; takes batches of ``user_activity``."""

    def __init__(self, root: str, saved_state: DataFrame | None = None, lateness_minutes: int = 10):
        self.root = root
        self.saved_state = saved_state
        self.lateness = dt.timedelta(minutes=lateness_minutes)
        self.folders = BatchFolders()
        self._newest: dict[int, dt.datetime | None] = {}

    def _written(self, spark: SparkSession, batches) -> DataFrame:
        return spark.read.schema(ACTIVITY).parquet(*[batch_folder(f"{self.root}/activity", n) for n in batches])

    def _open(self, spark: SparkSession, batch_id: int) -> Column:
        """Whether a minute is open after the batch."""
        if batch_id not in self._newest:
            newest = self._written(spark, [batch_id]).agg(F.max("newest").alias("newest")).first().newest
            self._newest = {batch_id - 1: self._newest.get(batch_id - 1), batch_id: newest}
        newest = self._newest[batch_id]
        if newest is None:
            return F.lit(True)
        return F.col("minute") + F.make_dt_interval(mins=F.lit(1)) > F.lit(newest - self.lateness)

    def _earlier_inits(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """(user_id, minute, init) from before the batch; minutes before all open ones are null."""
        folded = batch_id // FOLD * FOLD - 1
        if folded >= 0:
            inits = spark.read.schema(f"user_id string, init {INIT}").parquet(batch_folder(f"{self.root}/inits", folded))
        elif self.saved_state is not None:
            # Without times, a saved country comes before every init.
            times = [F.lit(None).alias(c) for c in ("event_time", "broker_ts", "kafka_partition", "kafka_offset")]
            inits = saved_lookup(self.saved_state).select("user_id", F.struct(*times, "country").cast(INIT).alias("init"))
        else:
            inits = spark.createDataFrame([], f"user_id string, init {INIT}")
        inits = inits.withColumn("minute", F.lit(None).cast("timestamp"))
        since = range(folded + 1, batch_id)
        if since:
            inits = inits.unionByName(self._written(spark, since).select("user_id", "init", "minute"))
        return inits.where("init IS NOT NULL AND user_id IS NOT NULL")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare_session(spark)
        rows = batch
        if batch_id:
            still_open = self._open(spark, batch_id - 1)
            rows = rows.where(still_open).unionByName(self._written(spark, [batch_id - 1]).where(still_open))
        self.folders.write(_user_minutes(rows), f"{self.root}/activity", batch_id)

        now, earlier = self._written(spark, [batch_id]), self._earlier_inits(spark, batch_id)
        still_open = self._open(spark, batch_id)
        users = now.where("purchases + matches > 0").select("user_id")
        dated = now.unionByName(earlier.join(users, "user_id", "left_semi"), allowMissingColumns=True)
        last_init = F.max("init").over(Window.partitionBy("user_id").orderBy("minute"))  # all of the minute included
        located = dated.withColumn("country", F.coalesce(last_init["country"], F.lit(UNKNOWN_COUNTRY)))
        report = located.where("purchases + matches > 0").groupBy("minute", "country").agg(
            F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"), F.sum("matches").alias("matches")
        )
        self.folders.write(report.withColumn("is_final", ~still_open), f"{self.root}/report", batch_id)
        if batch_id % FOLD == FOLD - 1:
            closed = earlier.unionByName(now.where("init IS NOT NULL").select("user_id", "init", "minute"))
            closed = closed.where(F.col("minute").isNull() | ~still_open)
            self.folders.write(closed.groupBy("user_id").agg(F.max("init").alias("init")), f"{self.root}/inits", batch_id)
            for name in ("inits", "activity"):  # what a replay of this batch would read stays
                self.folders.expire(spark, f"{self.root}/{name}", batch_id - FOLD)


def start(source: DataFrame, rules, report: MinuteCountries, checkpoint: str, trigger: dict | None = None):
    """Start the report; ``trigger`` defaults to one batch per minute."""
    # Decoding is part of the stream, so that its plan is built once and not for every batch.
    activity = user_activity(apply_rules(D.decode_wide(source), rules))
    writer = activity.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_minute_countries(spark: SparkSession, root: str) -> DataFrame:
    """(window_start, country, revenue, match_count, is_final), each minute as last reported."""
    schema = f"minute timestamp, country string, purchases bigint, revenue {MONEY_DECIMAL}, matches bigint, is_final boolean"
    reported = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{root}/report")
    last = F.max("batch_id").over(Window.partitionBy("minute"))
    return reported.withColumn("last", last).where("batch_id = last").select(
        F.col("minute").alias("window_start"), "country",
        revenue_total(F.col("purchases"), F.col("revenue")).alias("revenue"),
        F.col("matches").alias("match_count"), "is_final",
    )
