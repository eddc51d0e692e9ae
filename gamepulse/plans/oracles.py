"""DuckDB SQL stating what the jobs return, for those SQL can state, keyed by job name.

Each statement is a DuckDB query over the input tables registered as views
under their file names; tests compare the Spark job with it.
"""

from __future__ import annotations

from gamepulse.plans import events as E
from gamepulse.plans import reports as R

ORACLE_SQL = {
    "rule_config_check": E.RULE_PROBLEMS_SQL,
    "table_row_count": R.TABLE_ROW_COUNT_SQL,
    "table_event_distribution": R.TABLE_EVENT_DISTRIBUTION_SQL,
    "table_revenue_by_country": R.TABLE_REVENUE_BY_STORED_COUNTRY_SQL,
    "table_matches_by_country": R.TABLE_MATCHES_BY_STORED_COUNTRY_SQL,
    "latest_user_country_history": R.LATEST_COUNTRY_FROM_TABLE_SQL,
    "table_revenue_by_country_enriched": R.TABLE_REVENUE_BY_LATEST_COUNTRY_SQL,
    "table_matches_by_country_enriched": R.TABLE_MATCHES_BY_LATEST_COUNTRY_SQL,
    "table_partition_counts": R.TABLE_PARTITION_COUNTS_SQL,
    "table_daily_active_users": R.TABLE_DAILY_ACTIVE_USERS_SQL,
    "table_scan_day_range": R.TABLE_DAY_RANGE_SQL,
}
