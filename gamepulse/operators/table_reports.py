"""Reports over the partitioned event table (the sample SQL, plus enriched forms)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.events import INIT, KNOWN_KINDS, MATCH, PURCHASE, UNKNOWN_COUNTRY, money, utc_date
from gamepulse.operators.decode import EVENT_COLUMNS

def _kind() -> Column:
    return F.col("event_type")


def row_count(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("row_count"))


def event_distribution(table: DataFrame) -> DataFrame:
    return table.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def cents(total: Column) -> Column:
    """An exact decimal total rounded half away from zero to cents, as a double."""
    return F.round(total, 2).cast("double")


def revenue_by_stored_country(table: DataFrame) -> DataFrame:
    """The sample query as written: purchases grouped by the country stored on them."""
    agg = table.where(_kind() == PURCHASE).groupBy("country").agg(
        F.sum(money(F.col("purchase_value"))).alias("_rev")
    )
    return agg.select("country", cents(F.col("_rev")).alias("revenue")).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first()
    )


def matches_by_stored_country(table: DataFrame) -> DataFrame:
    agg = table.where(_kind() == MATCH).groupBy("country").agg(F.count(F.lit(1)).alias("match_count"))
    return agg.orderBy(F.col("match_count").desc(), F.col("country").asc_nulls_first())


def latest_country_from_table(table: DataFrame) -> DataFrame:
    """Per user, the country of the init row with the greatest event time.

    NULL times count as oldest; ties go to the greatest country.
    """
    inits = table.where((_kind() == INIT) & F.col("user_id").isNotNull() & F.col("country").isNotNull())
    order = F.struct(F.col("event_time").isNotNull(), F.col("event_time"), F.col("country"))
    return inits.groupBy("user_id").agg(F.max_by("country", order).alias("country"))


def _attach_country(per_user: DataFrame, lookup: DataFrame) -> DataFrame:
    lk = lookup.select(F.col("user_id").alias("_u"), F.col("country").alias("_c"))
    j = per_user.join(lk, per_user["user_id"] == lk["_u"], "left")
    return j.withColumn("country", F.coalesce(F.col("_c"), F.lit(UNKNOWN_COUNTRY)))


def revenue_by_latest_country(table: DataFrame) -> DataFrame:
    per_user = table.where(_kind() == PURCHASE).groupBy("user_id").agg(
        F.sum(money(F.col("purchase_value"))).alias("_rev")
    )
    located = _attach_country(per_user, latest_country_from_table(table))
    agg = located.groupBy("country").agg(F.sum("_rev").alias("_rev"))
    return agg.select("country", cents(F.col("_rev")).alias("revenue")).orderBy(
        F.col("revenue").desc_nulls_last(), "country"
    )


def matches_by_latest_country(table: DataFrame) -> DataFrame:
    per_user = table.where(_kind() == MATCH).groupBy(F.col("user_a").alias("user_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    located = _attach_country(per_user, latest_country_from_table(table))
    agg = located.groupBy("country").agg(F.sum("_n").cast("bigint").alias("match_count"))
    return agg.orderBy(F.col("match_count").desc(), "country")


def partition_counts(table: DataFrame) -> DataFrame:
    return table.groupBy("event_type", utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def day_range(table: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose event time falls on a UTC day in ``[first, last]``.

    On a table partitioned by ``event_date`` the predicate on that column
    prunes partitions; the event-time range reaches the Parquet reader as a
    pushed filter in either layout.
    """
    start = dt.datetime.combine(first, dt.time(), tzinfo=dt.timezone.utc)
    stop = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    cond = (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(stop))
    if "event_date" in table.columns:
        cond = F.col("event_date").between(F.lit(first), F.lit(last)) & cond
    return table.where(cond).select(*EVENT_COLUMNS)


def daily_active_users(table: DataFrame) -> DataFrame:
    rows = table.where(_kind().isin(*KNOWN_KINDS) & F.col("event_time").isNotNull())
    actor = F.when(_kind() == MATCH, F.col("user_a")).otherwise(F.col("user_id"))
    rows = rows.select(utc_date(F.col("event_time")).alias("event_date"), actor.alias("_a"))
    return rows.where(F.col("_a").isNotNull()).groupBy("event_date").agg(
        F.count_distinct("_a").alias("active_users")
    )


def daily_counts(table: DataFrame) -> DataFrame:
    return table.groupBy(utc_date(F.col("event_time")).alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
