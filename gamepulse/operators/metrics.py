"""Player metrics over the canonical event frame.

Every operator takes the frame (decoded, optionally cleaned) and returns a
small report. Exact distinct counts rely on Spark's partial aggregation,
which removes repeats of a (group, user) pair inside each task before the
shuffle, so a hot user never lands whole in one task. Money is summed as
exact decimals so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.events import (
    INIT,
    KNOWN_KINDS,
    MATCH,
    PURCHASE,
    acting_user,
    money,
    money_out,
    utc_date,
)
from gamepulse.operators import lookup as L

def _kind() -> Column:
    return F.col("event_type")


def is_purchase() -> Column:
    return _kind() == PURCHASE


def revenue_total(count: Column, total: Column) -> Column:
    """0.0 with no purchases, NULL when every purchase lacks a value."""
    return F.when(count == 0, F.lit(0.0)).otherwise(money_out(total))


def filter_kinds(events: DataFrame, kinds) -> DataFrame:
    """Keep events whose _kind() is one of ``kinds``, compared exactly."""
    return events.where(_kind().isin(list(kinds)))


def daily_distinct_users(events: DataFrame) -> DataFrame:
    """Distinct init users per UTC day, country and platform; NULL keys are groups."""
    inits = events.where(_kind() == INIT)
    out = inits.groupBy(
        utc_date(F.col("event_time")).alias("event_date"), "country", "platform"
    ).agg(F.count_distinct("user_id").alias("distinct_users"))
    return out.orderBy(
        F.col("event_date").asc_nulls_first(),
        F.col("country").asc_nulls_first(),
        F.col("platform").asc_nulls_first(),
    )


def global_metrics(events: DataFrame) -> DataFrame:
    """Purchase count, revenue and distinct active users: one row, even for no input."""
    agg = events.agg(
        F.count_if(is_purchase()).alias("purchase_count"),
        F.sum(F.when(is_purchase(), money(F.col("purchase_value")))).alias("_rev"),
        F.count_distinct(acting_user()).alias("distinct_users"),
    )
    return agg.select(
        "purchase_count",
        revenue_total(F.col("purchase_count"), F.col("_rev")).alias("total_revenue"),
        "distinct_users",
    )


def minute_start(ts: Column) -> Column:
    """Start of the one-minute tumbling window holding ``ts``."""
    return F.date_trunc("minute", ts)


def _known_kinds_with_time(events: DataFrame) -> DataFrame:
    return events.where(_kind().isin(*KNOWN_KINDS) & F.col("event_time").isNotNull())


def minute_global_metrics(events: DataFrame) -> DataFrame:
    """Global metrics per event-time minute, for minutes with a known-_kind() event."""
    rows = _known_kinds_with_time(events)
    agg = rows.groupBy(minute_start(F.col("event_time")).alias("window_start")).agg(
        F.count_if(is_purchase()).alias("purchase_count"),
        F.sum(F.when(is_purchase(), money(F.col("purchase_value")))).alias("_rev"),
        F.count_distinct(acting_user()).alias("distinct_users"),
    )
    return agg.select(
        "window_start",
        "purchase_count",
        revenue_total(F.col("purchase_count"), F.col("_rev")).alias("total_revenue"),
        "distinct_users",
    )


def approx_minute_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active users per minute from a HyperLogLog++ sketch per window."""
    rows = _known_kinds_with_time(events)
    return rows.groupBy(minute_start(F.col("event_time")).alias("window_start")).agg(
        F.approx_count_distinct(acting_user(), rsd).alias("active_users")
    )


def approx_daily_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily init users per country and platform from bounded-size sketches."""
    inits = events.where(_kind() == INIT)
    return inits.groupBy(
        utc_date(F.col("event_time")).alias("event_date"), "country", "platform"
    ).agg(F.approx_count_distinct("user_id", rsd).alias("distinct_users"))


def daily_active_users(events: DataFrame) -> DataFrame:
    rows = events.where(_kind().isin(*KNOWN_KINDS) & F.col("event_time").isNotNull())
    rows = rows.withColumn("_actor", acting_user()).where(F.col("_actor").isNotNull())
    return rows.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count_distinct("_actor").alias("active_users")
    )


def daily_purchases_by_product(events: DataFrame) -> DataFrame:
    rows = events.where(is_purchase())
    agg = rows.groupBy(utc_date(F.col("event_time")).alias("event_date"), "product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(money(F.col("purchase_value"))).alias("_rev"),
    )
    return agg.select("event_date", "product_id", "purchases", money_out(F.col("_rev")).alias("revenue"))


def match_tier_summary(events: DataFrame) -> DataFrame:
    rows = events.where(_kind() == MATCH)
    return rows.groupBy("game_tier").agg(
        F.count(F.lit(1)).alias("match_count"),
        F.avg("duration").alias("avg_duration"),
        F.count_if(F.col("winner") == F.col("user_a")).alias("user_a_wins"),
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    rows = events.where(_kind().isin(*KNOWN_KINDS)).withColumn("_actor", acting_user())
    rows = rows.where(F.col("_actor").isNotNull())
    agg = rows.groupBy(F.col("_actor").alias("user_id")).agg(
        F.count_if(_kind() == INIT).alias("inits"),
        F.count_if(is_purchase()).alias("purchases"),
        F.count_if(_kind() == MATCH).alias("matches"),
        F.sum(F.when(is_purchase(), money(F.col("purchase_value")))).alias("_rev"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return agg.select(
        "user_id", "inits", "purchases", "matches",
        revenue_total(F.col("purchases"), F.col("_rev")).alias("revenue"),
        "first_event_time", "last_event_time",
    )


def top_spenders(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest revenue; ties by user id, binary order."""
    rows = events.where(
        is_purchase() & F.col("user_id").isNotNull() & F.col("purchase_value").isNotNull()
    )
    per_user = rows.groupBy("user_id").agg(F.sum(money(F.col("purchase_value"))).alias("_rev"))
    order = [F.col("_rev").desc(), F.col("user_id").asc()]
    # The limit is the report: a top-n per task, then one merge of n rows per task.
    top = per_user.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "user_id", money_out(F.col("_rev")).alias("revenue")
    )


def users_multi_country(events: DataFrame) -> DataFrame:
    inits = L.usable_inits(events)
    agg = inits.groupBy("user_id").agg(F.count_distinct("country").alias("country_count"))
    return agg.where(F.col("country_count") >= 2)


def _purchase_totals_per(events: DataFrame, keys: list) -> DataFrame:
    return events.where(is_purchase()).groupBy(*keys).agg(
        F.sum(money(F.col("purchase_value"))).alias("_rev")
    )


def revenue_by_country(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue per country of the buyer, from a one-row-per-user lookup.

    Purchases are first totalled per user, so the join sees one row per buyer.
    """
    per_user = _purchase_totals_per(events, ["user_id"])
    with_country = L.with_lookup_country(per_user, lookup)
    agg = with_country.groupBy("country").agg(F.sum("_rev").alias("_rev"))
    return agg.select("country", money_out(F.col("_rev")).alias("revenue"))


def matches_by_country(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Match count per country of the first player; the second player is not credited."""
    per_user = events.where(_kind() == MATCH).groupBy(F.col("user_a").alias("user_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    with_country = L.with_lookup_country(per_user, lookup)
    return with_country.groupBy("country").agg(F.sum("_n").cast("bigint").alias("match_count"))


def _purchase_measures() -> dict[str, Column]:
    return {"_rev": F.sum(F.when(is_purchase(), money(F.col("purchase_value"))))}


def _match_measures() -> dict[str, Column]:
    return {"_n": F.count_if(_kind() == MATCH)}


def revenue_by_country_merged(events: DataFrame, state: DataFrame) -> DataFrame:
    """Revenue per buyer country, countries from the inits in ``events`` upserted onto ``state``.

    Equal to ``revenue_by_country(events, merge_lookup(state, events))``, in
    one pass over ``events``: buyers and their inits are grouped together.
    """
    per_user = L.activity_with_known_country(events, is_purchase(), F.col("user_id"), _purchase_measures())
    agg = L.locate_whole_input(per_user, state).groupBy("country").agg(F.sum("_rev").alias("_rev"))
    return agg.select("country", money_out(F.col("_rev")).alias("revenue"))


def matches_by_country_merged(events: DataFrame, state: DataFrame) -> DataFrame:
    """Matches per first-player country, as ``revenue_by_country_merged`` locates buyers."""
    per_user = L.activity_with_known_country(events, _kind() == MATCH, F.col("user_a"), _match_measures())
    return L.locate_whole_input(per_user, state).groupBy("country").agg(
        F.sum("_n").cast("bigint").alias("match_count")
    )


def revenue_by_country_per_bucket(
    events: DataFrame, bucket: Column, bucket_name: str, saved: DataFrame | None = None
) -> DataFrame:
    """Revenue per (bucket, country), each buyer's country as known at the bucket's end."""
    per = L.activity_with_known_country(
        events, is_purchase(), F.col("user_id"), _purchase_measures(), bucket, bucket_name
    )
    located = L.locate_per_bucket(per, saved, bucket_name)
    agg = located.groupBy(bucket_name, "country").agg(F.sum("_rev").alias("_rev"))
    return agg.select(bucket_name, "country", money_out(F.col("_rev")).alias("revenue"))


def matches_by_country_per_bucket(
    events: DataFrame, bucket: Column, bucket_name: str, saved: DataFrame | None = None
) -> DataFrame:
    """Matches per (bucket, country) of the first player as known at the bucket's end."""
    per = L.activity_with_known_country(
        events, _kind() == MATCH, F.col("user_a"), _match_measures(), bucket, bucket_name
    )
    located = L.locate_per_bucket(per, saved, bucket_name)
    return located.groupBy(bucket_name, "country").agg(
        F.sum("_n").cast("bigint").alias("match_count")
    )


def daily_revenue_by_platform(events: DataFrame) -> DataFrame:
    """Revenue per UTC day and platform of the buyer's latest init, as known at the day's end."""
    dated = events.where(~is_purchase() | F.col("event_time").isNotNull())
    by_platform = dated.drop("country").withColumnRenamed("platform", "country")
    return revenue_by_country_per_bucket(by_platform, day_end_bucket(), "event_date").withColumnRenamed("country", "platform")


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Play sessions: a user's events with no more than ``gap_minutes`` between one and the next.

    No session breaks inside a slot as long as the gap, so events are totalled per
    user and slot first. A very active user then sends one row per slot to the
    window, however many events they have.
    """
    slot = F.floor(F.unix_seconds("event_time") / (60 * gap_minutes))
    slots = (
        _known_kinds_with_time(events).select(acting_user().alias("user_id"), "event_type", "event_time")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", slot.alias("slot")).agg(
            F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count("*").alias("events"),
            F.count_if(is_purchase()).alias("purchases"), F.count_if(_kind() == MATCH).alias("matches"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    breaks = F.col("start") > F.lag("end").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = slots.withColumn("breaks", breaks).withColumn("session", F.count_if("breaks").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("events", "purchases", "matches")],
    ).drop("session")


def daily_retention(events: DataFrame, after_days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Users per UTC day of their first init, and how many of them act again so many days later."""
    user_days = (
        _known_kinds_with_time(events)
        .select(acting_user().alias("user_id"), utc_date(F.col("event_time")).alias("day"), (_kind() == INIT).alias("init"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "day").agg(F.max("init").alias("init"))
    )
    users = user_days.groupBy("user_id").agg(
        F.min(F.when(F.col("init"), F.col("day"))).alias("cohort_date"),
        F.collect_list("day").alias("days"),  # one entry for each active day
    )
    back = [F.count_if(F.array_contains("days", F.date_add("cohort_date", n))).alias(f"day_{n}") for n in after_days]
    return users.where("cohort_date IS NOT NULL").groupBy("cohort_date").agg(F.count("*").alias("new_users"), *back)


def day_end_bucket() -> Column:
    return utc_date(F.col("event_time"))


def unknown_country_activity(events: DataFrame, state: DataFrame) -> DataFrame:
    """Buyers and first players with no usable init and no saved country, with their counts.

    One pass groups each acting user with their inits; users without a
    usable init are then checked against the saved lookup.
    """
    # After the filter every init row is a usable one, so the cleaned country
    # is referenced once (each reference would repeat the whole rule chain).
    acts = _kind().isin(PURCHASE, MATCH)
    actor = F.when(_kind() == MATCH, F.col("user_a")).otherwise(F.col("user_id"))
    rows = events.where(L.is_usable_init() | acts)
    per_user = rows.select(actor.alias("_actor"), "event_type").where(F.col("_actor").isNotNull()).groupBy(
        F.col("_actor").alias("user_id")
    ).agg(
        F.count_if(is_purchase()).alias("purchases"),
        F.count_if(_kind() == MATCH).alias("matches"),
        F.count_if(_kind() == INIT).alias("_inits"),
    )
    unknown = per_user.where(F.col("_inits") == 0)
    return unknown.join(state.select("user_id"), "user_id", "left_anti").drop("_inits")


def daily_new_users(events: DataFrame, state: DataFrame) -> DataFrame:
    """Users whose first init falls on a day and who had no saved country."""
    inits = events.where(
        (_kind() == INIT) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    first = inits.groupBy("user_id").agg(F.min("event_time").alias("_first"))
    new = first.join(state.select("user_id"), "user_id", "left_anti")
    return new.groupBy(utc_date(F.col("_first")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("new_users")
    )


def latest_player_progress(events: DataFrame) -> DataFrame:
    """Each player's latest post-match info; within one match the first player is later."""
    matches = events.where((_kind() == MATCH) & F.col("event_time").isNotNull())
    sides = F.array(
        F.struct(F.col("user_a").alias("player"), F.col("user_a_postmatch_info").alias("info"), F.lit(1).alias("side")),
        F.struct(F.col("user_b").alias("player"), F.col("user_b_postmatch_info").alias("info"), F.lit(0).alias("side")),
    )
    obs = matches.select(
        "event_time", "broker_ts", "kafka_partition", "kafka_offset", F.inline(sides)
    ).where(F.col("player").isNotNull() & F.col("info").isNotNull())
    order = F.struct("event_time", "broker_ts", "kafka_partition", "kafka_offset", "side")
    value = F.struct(
        F.col("info.coin_balance_after_match").alias("coin_balance"),
        F.col("info.level_after_match").alias("level"),
        F.col("info.device").alias("device"),
        F.col("info.platform").alias("platform"),
        F.col("event_time"),
    )
    latest = obs.groupBy(F.col("player").alias("user_id")).agg(F.max_by(value, order).alias("v"))
    return latest.select("user_id", "v.*")


def player_win_rates(events: DataFrame) -> DataFrame:
    """Per player of ``match`` rows, either side: matches played, wins and win rate.

    Each match gives one observation per distinct non-null player, so a
    match of a user against themself counts once. A win is a match whose
    winner equals the player exactly. The per-player aggregation combines
    rows inside each task first, so a player in a large share of all matches
    sends one partial row per task.
    """
    matches = events.where(_kind() == MATCH)
    players = F.array_distinct(F.array_compact(F.array(F.col("user_a"), F.col("user_b"))))
    obs = matches.select(F.explode(players).alias("user_id"), "winner")
    agg = obs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("user_id")).alias("wins"),
    )
    return agg.withColumn("win_rate", F.col("wins") / F.col("matches"))
