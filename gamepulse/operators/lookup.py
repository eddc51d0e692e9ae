"""The user-to-country lookup.

Only init events carry a country, so every by-country purchase or match
figure goes through this lookup. A user's country is the one of their last
usable init (kind exactly ``init`` with both user and country set), ordered by
event time with NULL times oldest, then by arrival. A saved lookup from an
earlier run fills in users without such an init.

Every step aggregates per user with ``max_by``, which combines rows before the
shuffle, so a user with a third of all events costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.events import INIT, UNKNOWN_COUNTRY, arrival_order, utc_date


def is_usable_init() -> Column:
    """Kind exactly ``init`` with both user and country set (empty text counts)."""
    return (F.col("event_type") == INIT) & F.col("user_id").isNotNull() & F.col("country").isNotNull()


def usable_inits(events: DataFrame) -> DataFrame:
    return events.where(is_usable_init())


def latest_country(events: DataFrame) -> DataFrame:
    """``(user_id, country)``: each user's last usable init."""
    return usable_inits(events).groupBy("user_id").agg(
        F.max_by("country", arrival_order()).alias("country")
    )


def country_periods(events: DataFrame) -> DataFrame:
    """``(user_id, country, valid_from, valid_to)``: the history that ``latest_country`` ends.

    A period lasts from the first of a user's consecutive inits with one country
    to their first init with another; the last has no end. Of several countries
    at one time the greatest counts. Inits that change nothing within their day
    go first, day by day, so that a very active user's whole history is short.
    """
    def changes(rows: DataFrame, *keys) -> DataFrame:
        before = F.lag("country").over(Window.partitionBy("user_id", *keys).orderBy("valid_from"))
        return rows.withColumn("_before", before).where("_before IS NULL OR _before != country").drop("_before")

    inits = (
        usable_inits(events).where(F.col("event_time").isNotNull())
        .groupBy("user_id", F.col("event_time").alias("valid_from")).agg(F.max("country").alias("country"))
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return changes(changes(inits, utc_date(F.col("valid_from")))).select(
        "user_id", "country", "valid_from", next_start.alias("valid_to")
    )


def _saved_order() -> Column:
    return F.struct(F.col("batch_id"), F.col("updated_at"), F.col("country"))


def saved_lookup(state: DataFrame) -> DataFrame:
    """One saved country per user: greatest batch, then update time, then country."""
    return state.groupBy("user_id").agg(F.max_by("country", _saved_order()).alias("country"))


# Shared ordering for saved rows and init events in one aggregation: any init
# beats every saved row; saved rows order among themselves, inits likewise.
_MERGE_KEY = (
    "struct<from_events:boolean,has_time:boolean,batch_id:bigint,t1:timestamp,"
    "t2:timestamp,part:int,off:bigint,tie:string>"
)


def _state_rows(state: DataFrame) -> DataFrame:
    key = F.struct(
        F.lit(False).alias("from_events"),
        F.lit(True).alias("has_time"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("updated_at").alias("t1"),
        F.lit(None).cast("timestamp").alias("t2"),
        F.lit(None).cast("int").alias("part"),
        F.lit(None).cast("bigint").alias("off"),
        F.col("country").alias("tie"),
    )
    return state.select("user_id", "country", key.cast(_MERGE_KEY).alias("k"))


def _init_rows(events: DataFrame) -> DataFrame:
    key = F.struct(
        F.lit(True).alias("from_events"),
        F.col("event_time").isNotNull().alias("has_time"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.col("event_time").alias("t1"),
        F.col("broker_ts").alias("t2"),
        F.col("kafka_partition").alias("part"),
        F.col("kafka_offset").alias("off"),
        F.lit(None).cast("string").alias("tie"),
    )
    return usable_inits(events).select("user_id", "country", key.cast(_MERGE_KEY).alias("k"))


def merge_lookup(state: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert a saved lookup with init events: one row per user of either input."""
    rows = _state_rows(state).unionByName(_init_rows(events))
    return rows.groupBy("user_id").agg(F.max_by("country", "k").alias("country"))


def merge_state(state: DataFrame, events: DataFrame, batch_id: int, updated_at) -> DataFrame:
    """The next version of a saved lookup: ``merge_lookup`` keeping the saved columns.

    Users with a usable init in ``events`` take that batch's id and time;
    others keep their saved row (the latest one, when saved twice).
    """
    key_old = F.struct(
        F.lit(False).alias("from_events"), F.lit(True).alias("has_time"),
        F.col("batch_id").cast("bigint").alias("batch_id"), F.col("updated_at").alias("t1"),
        F.lit(None).cast("timestamp").alias("t2"), F.lit(None).cast("int").alias("part"),
        F.lit(None).cast("bigint").alias("off"), F.col("country").alias("tie"),
    ).cast(_MERGE_KEY)
    value_old = F.struct(
        F.col("country"), F.col("batch_id").cast("bigint").alias("batch_id"), F.col("updated_at")
    )
    inits = usable_inits(events)
    key_new = F.struct(
        F.lit(True).alias("from_events"), F.col("event_time").isNotNull().alias("has_time"),
        F.lit(None).cast("bigint").alias("batch_id"), F.col("event_time").alias("t1"),
        F.col("broker_ts").alias("t2"), F.col("kafka_partition").alias("part"),
        F.col("kafka_offset").alias("off"), F.lit(None).cast("string").alias("tie"),
    ).cast(_MERGE_KEY)
    value_new = F.struct(
        F.col("country"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(updated_at).cast("timestamp").alias("updated_at"),
    )
    rows = state.select("user_id", value_old.alias("v"), key_old.alias("k")).unionByName(
        inits.select("user_id", value_new.alias("v"), key_new.alias("k"))
    )
    merged = rows.groupBy("user_id").agg(F.max_by("v", "k").alias("v"))
    return merged.select("user_id", "v.country", "v.batch_id", "v.updated_at")


def with_changes(saved: DataFrame, changes: DataFrame) -> DataFrame:
    """A saved lookup with later changes applied: one row per user.

    Changes beat saved rows, and later batches' changes beat earlier ones. Saved rows
    of one user are ordered as in ``saved_lookup``.
    """
    order = F.struct(F.col("_changed"), F.col("batch_id"), F.col("updated_at"), F.col("country"))
    row = F.struct("country", "batch_id", "updated_at")
    rows = saved.withColumn("_changed", F.lit(False)).unionByName(changes.withColumn("_changed", F.lit(True)))
    return rows.groupBy("user_id").agg(F.max_by(row, order).alias("row")).select("user_id", "row.*")


def with_lookup_country(activity: DataFrame, lookup: DataFrame, user: str = "user_id") -> DataFrame:
    """Attach ``country`` from a one-row-per-user lookup; NULL or unlisted users are Unknown."""
    lk = lookup.select(F.col("user_id").alias("_lk_user"), F.col("country").alias("_lk_country"))
    joined = activity.join(lk, activity[user] == lk["_lk_user"], "left")
    return joined.withColumn(
        "country", F.coalesce(F.col("_lk_country"), F.lit(UNKNOWN_COUNTRY))
    ).drop("_lk_user", "_lk_country")


def activity_with_known_country(
    events: DataFrame,
    activity: Column,
    actor: Column,
    measures: dict[str, Column],
    bucket: Column | None = None,
    bucket_name: str = "bucket",
) -> DataFrame:
    """Per acting user (and bucket): activity measures and the last usable init's country.

    One pass over ``events`` feeds both sides, so the payloads behind them are
    parsed once: a row is either an activity row (``activity`` true, its user
    in ``actor``) or a usable init (its user in ``user_id``). Grouping by the
    user (and the bucket of the row's event time) gives ``_known``, the
    country of the group's last usable init, NULL when it has none,
    ``_acts``, the number of activity rows, and every measure, which should
    ignore init rows. Activity rows whose bucket is NULL are left out; inits
    with a NULL bucket form their own group, the oldest. The aggregation
    combines rows inside each task first, so a user with a large share of
    all events sends one partial row per task and group.
    """
    acts = activity if bucket is None else activity & bucket.isNotNull()
    rows = events.where(is_usable_init() | acts)
    # After the filter every init row is usable, so the cleaned country is
    # referenced once more only (each reference repeats the rule chain).
    init = F.col("event_type") == INIT
    keys = [F.when(init, F.col("user_id")).otherwise(actor).alias("user_id")]
    if bucket is not None:
        keys.append(bucket.alias(bucket_name))
    return rows.groupBy(*keys).agg(
        F.max_by(F.when(init, F.col("country")), F.when(init, arrival_order())).alias("_known"),
        F.count_if(acts).alias("_acts"),
        *[m.alias(n) for n, m in measures.items()],
    )


def locate_whole_input(per_user: DataFrame, state: DataFrame) -> DataFrame:
    """Activity rows of ``activity_with_known_country`` with the merged lookup's country.

    A user's own last usable init wins; else the saved country; else
    Unknown. Both sides hold one row per user, so the join moves no skew.
    """
    saved = saved_lookup(state).select(F.col("user_id").alias("_s_user"), F.col("country").alias("_saved"))
    acting = per_user.where(F.col("_acts") > 0)
    joined = acting.join(saved, acting["user_id"] == saved["_s_user"], "left")
    country = F.coalesce(F.col("_known"), F.col("_saved"), F.lit(UNKNOWN_COUNTRY))
    return joined.withColumn("country", country).drop("_s_user", "_saved", "_known")


def locate_per_bucket(
    per_bucket: DataFrame, state: DataFrame | None, bucket: str = "bucket"
) -> DataFrame:
    """Activity rows of ``activity_with_known_country`` with the country known at the bucket's end.

    The country is that of the user's last usable init in the same or an
    earlier bucket (NULL buckets oldest), else the saved country, else
    Unknown. The per-user scan holds one row per bucket the user is active
    in, however many events those buckets hold.
    """
    rows = per_bucket.withColumn("_side", F.lit(0))
    if state is not None:
        saved = saved_lookup(state).select(
            "user_id",
            F.lit(None).cast(per_bucket.schema[bucket].dataType).alias(bucket),
            F.col("country").alias("_known"),
            F.lit(-1).alias("_side"),
        )
        rows = rows.unionByName(saved, allowMissingColumns=True)
    w = (
        Window.partitionBy("user_id")
        .orderBy(F.col(bucket).asc_nulls_first(), F.col("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = F.last("_known", ignorenulls=True).over(w)
    out = rows.withColumn("country", F.coalesce(known, F.lit(UNKNOWN_COUNTRY)))
    return out.where((F.col("_side") == 0) & (F.col("_acts") > 0)).drop("_known", "_side")
