"""Event-table reports against the DuckDB SQL that states them, on the sf0.01 tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from gamepulse.plans import reports as R
from gamepulse.plans.oracles import ORACLE_SQL

JOBS = {
    "table_row_count": R.table_row_count,
    "table_event_distribution": R.table_event_distribution,
    "table_revenue_by_country": R.table_revenue_by_country,
    "table_matches_by_country": R.table_matches_by_country,
    "latest_user_country_history": R.latest_user_country_history,
    "table_revenue_by_country_enriched": R.table_revenue_by_country_enriched,
    "table_matches_by_country_enriched": R.table_matches_by_country_enriched,
    "table_partition_counts": R.table_partition_counts,
    "table_daily_active_users": R.table_daily_active_users,
    "table_scan_day_range": R.table_scan_day_range,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    base = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW landed_events AS SELECT * FROM read_parquet('{base}/landed_events.parquet')")
    return con, base


@pytest.mark.parametrize("name", sorted(JOBS))
def test_table_report_matches_sql(spark, duck, name):
    con, base = duck
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(ORACLE_SQL[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in JOBS[name](spark, base).collect()), key=repr)
    assert got == want


def test_day_range_reads_only_its_partitions(spark, duck):
    _, base = duck
    files = R.table_scan_day_range(spark, base).inputFiles()
    days = {file.partition("event_date=")[2].partition("/")[0] for file in files}
    assert days == {f"2026-02-{day}" for day in range(10, 17)}
