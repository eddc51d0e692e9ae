"""Player-metric jobs over cleaned events, the saved lookup and the event table."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import lookup as L
from gamepulse.operators import metrics as M
from gamepulse.operators import table_reports as TR
from gamepulse.operators.decode import EVENT_COLUMNS
from gamepulse.plans import inputs as I
from gamepulse.session import fresh_work_dir, prepare_session
from gamepulse.sinks import event_table as ET
from gamepulse.sources import tables as T


def daily_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """From the raw topic as decoded, without cleaning rules."""
    return M.daily_distinct_users(I.decoded(spark, base))


def daily_distinct_users_clean(spark: SparkSession, base: str) -> DataFrame:
    return M.daily_distinct_users(I.cleaned(spark, base))


def approx_daily_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    return M.approx_daily_distinct_users(I.decoded(spark, base))


def approx_minute_active_users(spark: SparkSession, base: str) -> DataFrame:
    return M.approx_minute_active_users(I.cleaned(spark, base))


def global_metrics(spark: SparkSession, base: str) -> DataFrame:
    return M.global_metrics(I.cleaned(spark, base))


def latest_user_country(spark: SparkSession, base: str) -> DataFrame:
    return L.latest_country(I.cleaned(spark, base))


def revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    return M.revenue_by_country_merged(I.cleaned(spark, base), I.saved_state(spark, base))


def matches_by_country(spark: SparkSession, base: str) -> DataFrame:
    return M.matches_by_country_merged(I.cleaned(spark, base), I.saved_state(spark, base))


def unknown_country_activity(spark: SparkSession, base: str) -> DataFrame:
    return M.unknown_country_activity(I.cleaned(spark, base), I.saved_state(spark, base))


def minute_global_metrics(spark: SparkSession, base: str) -> DataFrame:
    return M.minute_global_metrics(I.cleaned(spark, base))


def minute_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    return M.revenue_by_country_per_bucket(
        I.cleaned(spark, base), M.minute_start(F.col("event_time")), "window_start",
        I.saved_state(spark, base),
    )


def minute_matches_by_country(spark: SparkSession, base: str) -> DataFrame:
    return M.matches_by_country_per_bucket(
        I.cleaned(spark, base), M.minute_start(F.col("event_time")), "window_start",
        I.saved_state(spark, base),
    )


def daily_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    return M.revenue_by_country_per_bucket(
        I.cleaned(spark, base), M.day_end_bucket(), "event_date", I.saved_state(spark, base)
    )


def revenue_by_platform(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per platform of the buyers."""
    return M.daily_revenue_by_platform(I.cleaned(spark, base))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's play sessions, with their length and content."""
    return M.user_sessions(I.cleaned(spark, base))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return M.daily_active_users(I.cleaned(spark, base))


def daily_purchases_by_product(spark: SparkSession, base: str) -> DataFrame:
    return M.daily_purchases_by_product(I.cleaned(spark, base))


def daily_new_users(spark: SparkSession, base: str) -> DataFrame:
    return M.daily_new_users(I.cleaned(spark, base), I.saved_state(spark, base))


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return M.user_activity_summary(I.cleaned(spark, base))


def top_spenders(spark: SparkSession, base: str) -> DataFrame:
    return M.top_spenders(I.cleaned(spark, base), 100)


def users_multi_country(spark: SparkSession, base: str) -> DataFrame:
    return M.users_multi_country(I.cleaned(spark, base))


def match_tier_summary(spark: SparkSession, base: str) -> DataFrame:
    return M.match_tier_summary(I.cleaned(spark, base))


def player_win_rates(spark: SparkSession, base: str) -> DataFrame:
    """Matches, wins and win rate per player, on either side of a match."""
    return M.player_win_rates(I.cleaned(spark, base))


def latest_player_progress(spark: SparkSession, base: str) -> DataFrame:
    return M.latest_player_progress(I.cleaned(spark, base))


# Event table (landed events) reports.

EVENT_TABLES = "event_tables"


def event_table(spark: SparkSession, base: str) -> DataFrame:
    """The landed events as a table that the catalog finds by name."""
    prepare_session(spark)
    name = f"{EVENT_TABLES}.landed_{hashlib.sha256(base.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {EVENT_TABLES}")
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, T.table_path(base, "landed_events"), "parquet")
    return spark.table(name)


# DuckDB statements stating the event-table reports over ``landed_events``.
# Times are UTC instants; ``event_time AT TIME ZONE 'UTC'`` gives the UTC day.

TABLE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM landed_events"

TABLE_EVENT_DISTRIBUTION_SQL = (
    "SELECT event_type, count(*) AS events FROM landed_events GROUP BY event_type"
)

TABLE_REVENUE_BY_STORED_COUNTRY_SQL = """
SELECT country, CAST(round(sum(CAST(purchase_value AS DECIMAL(38,9))), 2) AS DOUBLE) AS revenue
FROM landed_events WHERE event_type = 'in-app-purchase'
GROUP BY country ORDER BY revenue DESC
"""

TABLE_MATCHES_BY_STORED_COUNTRY_SQL = """
SELECT country, count(*) AS match_count FROM landed_events
WHERE event_type = 'match' GROUP BY country ORDER BY match_count DESC
"""

LATEST_COUNTRY_FROM_TABLE_SQL = """
SELECT user_id, arg_max(country, (event_time IS NOT NULL, event_time, country)) AS country
FROM landed_events
WHERE event_type = 'init' AND user_id IS NOT NULL AND country IS NOT NULL
GROUP BY user_id
"""

TABLE_REVENUE_BY_LATEST_COUNTRY_SQL = f"""
WITH latest AS ({LATEST_COUNTRY_FROM_TABLE_SQL})
SELECT coalesce(l.country, 'Unknown') AS country,
       CAST(round(sum(CAST(p.purchase_value AS DECIMAL(38,9))), 2) AS DOUBLE) AS revenue
FROM landed_events p LEFT JOIN latest l ON p.user_id = l.user_id
WHERE p.event_type = 'in-app-purchase'
GROUP BY 1 ORDER BY revenue DESC
"""

TABLE_MATCHES_BY_LATEST_COUNTRY_SQL = f"""
WITH latest AS ({LATEST_COUNTRY_FROM_TABLE_SQL})
SELECT coalesce(l.country, 'Unknown') AS country, count(*) AS match_count
FROM landed_events m LEFT JOIN latest l ON m.user_a = l.user_id
WHERE m.event_type = 'match'
GROUP BY 1 ORDER BY match_count DESC
"""

TABLE_PARTITION_COUNTS_SQL = """
SELECT event_type, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS rows
FROM landed_events GROUP BY 1, 2
"""

TABLE_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(DISTINCT CASE WHEN event_type = 'match' THEN user_a ELSE user_id END) AS active_users
FROM landed_events
WHERE event_type IN ('init', 'in-app-purchase', 'match') AND event_time IS NOT NULL
  AND (CASE WHEN event_type = 'match' THEN user_a ELSE user_id END) IS NOT NULL
GROUP BY 1
"""

TABLE_DAY_RANGE_SQL = """
SELECT event_type, user_id, country, platform, user_a, user_b, winner, game_tier, duration,
       purchase_value, product_id, event_time
FROM landed_events
WHERE CAST(event_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-02-10' AND DATE '2026-02-16'
"""


def table_row_count(spark: SparkSession, base: str) -> DataFrame:
    return TR.row_count(event_table(spark, base))


def table_event_distribution(spark: SparkSession, base: str) -> DataFrame:
    return TR.event_distribution(event_table(spark, base))


def table_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    return TR.revenue_by_stored_country(event_table(spark, base))


def table_matches_by_country(spark: SparkSession, base: str) -> DataFrame:
    return TR.matches_by_stored_country(event_table(spark, base))


def table_revenue_by_country_enriched(spark: SparkSession, base: str) -> DataFrame:
    return TR.revenue_by_latest_country(event_table(spark, base))


def table_matches_by_country_enriched(spark: SparkSession, base: str) -> DataFrame:
    return TR.matches_by_latest_country(event_table(spark, base))


def latest_user_country_history(spark: SparkSession, base: str) -> DataFrame:
    return TR.latest_country_from_table(event_table(spark, base))


def table_partition_counts(spark: SparkSession, base: str) -> DataFrame:
    return TR.partition_counts(event_table(spark, base))


def table_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return TR.daily_active_users(event_table(spark, base))


def table_scan_day_range(
    spark: SparkSession, base: str,
    first: dt.date = dt.date(2026, 2, 10), last: dt.date = dt.date(2026, 2, 16),
) -> DataFrame:
    """Some days of the partitioned event table; the other days' partitions are not read."""
    name = f"{EVENT_TABLES}.days_{uuid.uuid4().hex[:12]}"
    ET.ensure_table(spark, name, fresh_work_dir(spark, "event-table"))
    ET.replace_partitions(spark, I.landed(spark, base), name)
    return TR.day_range(ET.read_table(spark, name), first, last)


def daily_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each day's new users come back, over the table's history and the raw topic."""
    history = event_table(spark, base).select(*EVENT_COLUMNS)
    return M.daily_retention(history.unionByName(I.cleaned(spark, base).select(*EVENT_COLUMNS)))


def user_country_periods(spark: SparkSession, base: str) -> DataFrame:
    """Each user's countries as dated periods, over the table's history and the raw topic."""
    history = event_table(spark, base).select(*EVENT_COLUMNS)
    return L.country_periods(history.unionByName(I.cleaned(spark, base).select(*EVENT_COLUMNS)))


def history_and_stream_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts per kind over the table's history plus the newly cleaned raw events."""
    history = event_table(spark, base).select(*EVENT_COLUMNS)
    fresh = I.cleaned(spark, base).select(*EVENT_COLUMNS)
    return TR.daily_counts(history.unionByName(fresh))
