"""Active users over any span of days, from one small sketch per day.

A day's sketch takes some kilobytes however many users it has, and sketches can be
merged. Events that arrive later add a sketch for each of their own days and leave
the others alone; all sketches of a day count together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.events import KNOWN_KINDS, acting_user, utc_date

# Sketches of 2^14 registers are off by 0.8% in the mean.
REGISTERS = 14
SCHEMA = "event_date date, users binary"


def add_events(events: DataFrame, folder: str) -> None:
    """Add the events' users to the daily sketches in ``folder``."""
    rows = events.where(F.col("event_type").isin(*KNOWN_KINDS) & F.col("event_time").isNotNull())
    users = rows.select(utc_date(F.col("event_time")).alias("event_date"), acting_user().alias("user")).where("user IS NOT NULL")
    sketches = users.groupBy("event_date").agg(F.hll_sketch_agg("user", REGISTERS).alias("users"))
    sketches.coalesce(1).write.mode("append").parquet(folder)


def active_users(spark: SparkSession, folder: str, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """(end_date, days, active_users) for each day with a sketch and each length of span."""
    stored = spark.read.schema(SCHEMA).parquet(folder)
    daily = stored.groupBy("event_date").agg(F.hll_union_agg("users").alias("users"))
    days = F.explode(F.array(*map(F.lit, spans))).alias("days")
    ends = F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    reached = daily.select("event_date", "users", days).withColumn("later", ends).select(
        F.date_add("event_date", F.col("later")).alias("end_date"), "days", "users"
    )
    return reached.join(stored.select(F.col("event_date").alias("end_date")), "end_date", "left_semi").groupBy(
        "end_date", "days"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))
