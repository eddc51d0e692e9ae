"""Audits of the raw topic: consistency, ordering, redelivery and lateness.

None of them removes anything; they report what a data team should look at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.events import INIT, MATCH, PURCHASE, money, utc_date
from gamepulse.operators import decode as D

def _kind() -> Column:
    return F.col("event_type")

# Lateness beyond which an event counts as late, in seconds.
LATE_AFTER_SECONDS = 300


def match_consistency(events: DataFrame) -> DataFrame:
    """Matches whose winner is not a player, or whose players are the same user."""
    m = events.where(_kind() == MATCH)
    a, b, w = F.col("user_a"), F.col("user_b"), F.col("winner")
    winner_ok = F.coalesce(w == a, F.lit(False)) | F.coalesce(w == b, F.lit(False))
    problems = F.filter(
        F.array(
            F.when(w.isNull() | ~winner_ok, F.lit("winner_not_player")),
            F.when(a.isNotNull() & b.isNotNull() & (a == b), F.lit("same_players")),
        ),
        lambda p: p.isNotNull(),
    )
    return m.select(
        "kafka_partition", "kafka_offset", F.explode(problems).alias("problem"),
        "user_a", "user_b", "winner",
    )


def activity_before_init(events: DataFrame) -> DataFrame:
    """Purchases and match players with no earlier init of the same user.

    Each user's first init position is computed once per user; every checked
    row is then compared to it through a join, which adaptive execution
    splits when one user dominates.
    """
    timed = events.where(F.col("event_time").isNotNull())
    pos = F.struct("event_time", "broker_ts", "kafka_partition", "kafka_offset")
    first_init = (
        timed.where((_kind() == INIT) & F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("_u"))
        .agg(F.min(pos).alias("_first"))
    )
    sides = F.array(
        F.when(_kind() == PURCHASE, F.struct(F.lit("actor").alias("role"), F.col("user_id").alias("uid"))),
        F.when(_kind() == MATCH, F.struct(F.lit("actor").alias("role"), F.col("user_a").alias("uid"))),
        F.when(_kind() == MATCH, F.struct(F.lit("opponent").alias("role"), F.col("user_b").alias("uid"))),
    )
    checked = (
        timed.where(_kind().isin(PURCHASE, MATCH))
        .select("kafka_partition", "kafka_offset", pos.alias("_pos"), F.explode(sides).alias("c"))
        .where(F.col("c").isNotNull() & F.col("c.uid").isNotNull())
        .select("kafka_partition", "kafka_offset", "_pos", F.col("c.role").alias("role"), F.col("c.uid").alias("user_id"))
    )
    joined = checked.join(first_init, checked["user_id"] == first_init["_u"], "left")
    flagged = joined.where(F.col("_first").isNull() | (F.col("_pos") < F.col("_first")))
    return flagged.select("kafka_partition", "kafka_offset", "role", "user_id")


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Payload byte strings delivered more than once, with count and first/last arrival.

    Payloads are grouped by a SHA-256 digest and length, so the counting
    shuffle moves a few dozen bytes per message rather than the payload. One
    message of each group is then fetched for its payload by its position.
    Null payloads are left out.
    """
    position = ["kafka_partition", "kafka_offset"]
    repeated = (
        raw.where(F.col("payload").isNotNull())
        .groupBy(F.sha2(F.col("payload"), 256), F.length("payload"))
        .agg(
            F.min(F.struct(*position)).alias("_at"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .where(F.col("deliveries") >= 2)
        .select("_at.*", "deliveries", "first_broker_ts", "last_broker_ts")
    )
    return raw.select(*position, "payload").join(repeated, position).dropDuplicates(position).select(
        F.make_valid_utf8(F.col("payload").cast("string")).alias("payload_text"),
        "deliveries", "first_broker_ts", "last_broker_ts",
    )


def unusable_prices(events: DataFrame) -> DataFrame:
    """Purchases per UTC day and product whose price is too large to be money.

    Revenue leaves these prices out, as it does missing ones.
    """
    price = F.col("purchase_value")
    return (
        events.where((F.col("event_type") == PURCHASE) & price.isNotNull() & money(price).isNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"), "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def delay_seconds() -> Column:
    """Seconds from an event to its arrival at the broker; negative for one that is ahead of time."""
    return (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def lateness_counts(delay: Column) -> list[Column]:
    return [
        F.count("*").alias("messages"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("late"),
        F.count_if(delay < 0).alias("early"),
    ]


def late_event_report(events: DataFrame) -> DataFrame:
    """Per broker day: messages, late ones, early ones and the largest delay."""
    timed = events.where(F.col("event_time").isNotNull())
    rows = timed.select(utc_date(F.col("broker_ts")).alias("broker_date"), delay_seconds().alias("_lag"))
    return rows.groupBy("broker_date").agg(
        *lateness_counts(F.col("_lag")),
        F.max("_lag").alias("max_lag_seconds"),
    )


UNPARSEABLE_KIND = "<unparseable>"


def raw_event_distribution(raw: DataFrame) -> DataFrame:
    """Messages per event _kind(), with unparseable payloads as a _kind() of their own."""
    from gamepulse.functions import json_values as J

    parsed = D.parse_messages(raw)
    k = F.when(
        F.col("doc").isNull(), F.lit(UNPARSEABLE_KIND)
    ).otherwise(J.as_text(J.member(F.col("doc"), "event-type")))
    return parsed.groupBy(k.alias("event_type")).agg(F.count(F.lit(1)).alias("events"))
