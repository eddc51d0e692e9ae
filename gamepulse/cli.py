"""Command-line entry points: ``python -m gamepulse <job> [options]``.

Every job is configured by where it reads (a raw-topic folder or a Kafka
topic), where its rules and contracts live, and where it writes. Folders may
be any path the cluster reaches; streaming jobs need a checkpoint folder of
their own, on shared storage, to resume after a stop.

Jobs:

* ``clean``: batch cleaning of the whole topic into a clean folder, with
  unparseable payloads in a reject folder.
* ``validate``: batch check against the contracts; valid, invalid and
  unparseable messages go to a folder each.
* ``backfill``: batch load of the whole topic into the partitioned event
  table, replacing the (kind, day) partitions it writes.
* ``report``: any batch report over a folder of input tables, written as
  Parquet or as one CSV file, or printed.
* ``stream-clean``: streaming cleaner, optionally publishing only events that
  pass their contracts.
* ``stream-ingest``: streaming loader appending cleaned events to the table.
* ``stream-reports``: per-micro-batch global and by-country reports with the
  durable user-to-country lookup.
* ``stream-minutes``: per-minute metrics on event time with a watermark.
* ``stream-countries``: revenue and matches per event-time minute and country.
* ``compact``, ``erase-user``: upkeep of the table that ``stream-ingest`` loads.
* ``stream-lateness``: late, early and dropped messages of each micro-batch.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import rules as R
from gamepulse.operators import validation as V
from gamepulse.plans import events as E
from gamepulse.plans import outputs as O
from gamepulse.plans import reports as Rp
from gamepulse.session import prepare_session
from gamepulse.sinks import live_table, lookup_table
from gamepulse.sinks import reports as SR
from gamepulse.sinks import topic as ST
from gamepulse.sources.raw_topic import read_raw_topic, stream_raw_topic

# Batch reports over a folder holding the input tables, by name.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "raw_event_distribution": E.raw_event_distribution,
    "unparseable_payloads": E.unparseable_payloads,
    "rule_config_check": E.rule_config_check,
    "validate_contracts": E.validate_contracts,
    "contract_violation_summary": E.contract_violation_summary,
    "audit_match_consistency": E.audit_match_consistency,
    "audit_activity_before_init": E.audit_activity_before_init,
    "duplicate_deliveries": E.duplicate_deliveries,
    "late_event_report": E.late_event_report,
    "daily_distinct_users": Rp.daily_distinct_users,
    "daily_distinct_users_clean": Rp.daily_distinct_users_clean,
    "approx_daily_distinct_users": Rp.approx_daily_distinct_users,
    "global_metrics": Rp.global_metrics,
    "latest_user_country": Rp.latest_user_country,
    "merge_user_country_state": O.merge_user_country_state,
    "revenue_by_country": Rp.revenue_by_country,
    "matches_by_country": Rp.matches_by_country,
    "unknown_country_activity": Rp.unknown_country_activity,
    "minute_global_metrics": Rp.minute_global_metrics,
    "minute_revenue_by_country": Rp.minute_revenue_by_country,
    "minute_matches_by_country": Rp.minute_matches_by_country,
    "approx_minute_active_users": Rp.approx_minute_active_users,
    "daily_revenue_by_country": Rp.daily_revenue_by_country,
    "daily_active_users": Rp.daily_active_users,
    "daily_purchases_by_product": Rp.daily_purchases_by_product,
    "daily_new_users": Rp.daily_new_users,
    "user_activity_summary": Rp.user_activity_summary,
    "top_spenders": Rp.top_spenders,
    "users_multi_country": Rp.users_multi_country,
    "match_tier_summary": Rp.match_tier_summary,
    "latest_player_progress": Rp.latest_player_progress,
    "revenue_by_platform": Rp.revenue_by_platform,
    "user_sessions": Rp.user_sessions,
    "daily_retention": Rp.daily_retention,
    "user_country_periods": Rp.user_country_periods,
    "player_ratings": O.player_ratings,
    "churn_scores": O.churn_scores,
    "active_users_by_span": O.active_users_by_span,
    "player_win_rates": Rp.player_win_rates,
    "table_row_count": Rp.table_row_count,
    "table_event_distribution": Rp.table_event_distribution,
    "table_revenue_by_country": Rp.table_revenue_by_country,
    "table_matches_by_country": Rp.table_matches_by_country,
    "table_revenue_by_country_enriched": Rp.table_revenue_by_country_enriched,
    "table_matches_by_country_enriched": Rp.table_matches_by_country_enriched,
    "latest_user_country_history": Rp.latest_user_country_history,
    "table_partition_counts": Rp.table_partition_counts,
    "table_daily_active_users": Rp.table_daily_active_users,
    "history_and_stream_daily_counts": Rp.history_and_stream_daily_counts,
}


def _options(pairs: list[str] | None) -> dict:
    out = {}
    for p in pairs or []:
        key, _, value = p.partition("=")
        out[key] = value
    return out


def _source_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--source", help="raw-topic folder (any file format) when --format is not kafka")
    p.add_argument("--format", default="parquet", help="parquet, json, ... or kafka")
    p.add_argument("--option", action="append", help="reader option key=value (kafka.bootstrap.servers=..., subscribe=...)")


def _rules(spark: SparkSession, location: str) -> list[R.Rule]:
    """Rules from a YAML file or a table folder; a bad rule fails here, before any output."""
    if location.endswith((".yaml", ".yml")):
        return R.load_rules_yaml(location)
    return R.load_rules(spark.read.parquet(location))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gamepulse")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("clean", help="batch cleaning of the whole raw topic")
    _source_args(p)
    p.add_argument("--rules", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--publish", action="append", help="also send the cleaned events to Kafka; writer option key=value")

    p = sub.add_parser("validate", help="sort the raw topic into valid, invalid and unparseable messages")
    _source_args(p)
    p.add_argument("--contracts", required=True, help="contract table folder")
    p.add_argument("--out", required=True, help="new folder; one subfolder for each outcome")

    p = sub.add_parser("backfill", help="load the whole raw topic into the event table")
    _source_args(p)
    p.add_argument("--rules", required=True)
    p.add_argument("--table", required=True, help="namespace.table or catalog.namespace.table")
    p.add_argument("--table-format", default="parquet", help="a format that the catalog takes")
    p.add_argument("--location", required=True)
    p.add_argument("--rejects", required=True)

    p = sub.add_parser("report", help="a batch report over a folder of input tables")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    p.add_argument("--out", help="output folder; without it the first 100 rows are printed")
    p.add_argument("--csv", action="store_true", help="one CSV file with a header instead of Parquet")

    for name, text in (
        ("compact", "move a streamed event table's loads into its partitioned part"),
        ("erase-user", "erase a user from a streamed event table and a saved lookup table"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("--table", required=True)
        if name == "erase-user":
            p.add_argument("--user", required=True)
            p.add_argument("--lookup", help="lookup table, replaced by a new version below --lookup-folder")
            p.add_argument("--lookup-folder")

    for name, text in (
        ("stream-clean", "streaming cleaner"),
        ("stream-ingest", "streaming table loader"),
        ("stream-reports", "per-micro-batch reports with the durable lookup"),
        ("stream-minutes", "per-minute metrics on event time"),
        ("stream-countries", "revenue and matches per event-time minute and country"),
        ("stream-lateness", "late, early and dropped messages per micro-batch"),
    ):
        p = sub.add_parser(name, help=text)
        _source_args(p)
        p.add_argument("--rules", required=True)
        p.add_argument("--checkpoint", required=True, help="shared folder for this query's progress")
        p.add_argument("--out", required=True, help="output root (the table location for stream-ingest)")
        p.add_argument("--trigger", default=None, help="processing-time interval, e.g. '30 seconds'")
        if name == "stream-clean":
            p.add_argument("--rejects", required=True)
            p.add_argument("--contracts", help="contract table folder: publish only valid events")
        if name == "stream-ingest":
            p.add_argument("--table", required=True)
            p.add_argument("--rejects", required=True)
        if name in ("stream-reports", "stream-countries"):
            p.add_argument("--saved-state", help="saved user-to-country lookup to seed the first batch")
        if name == "stream-minutes":
            p.add_argument("--lateness", default="10 minutes")
    return parser


def run(args: argparse.Namespace, spark: SparkSession):
    """Run one job; streaming jobs return their started queries."""
    from gamepulse.streaming import cleaner, ingest, lateness, lookup_reports, minute_countries, windows

    prepare_session(spark)
    opts = _options(getattr(args, "option", None))
    trigger = {"processingTime": args.trigger} if getattr(args, "trigger", None) else None
    if args.job == "report":
        df = REPORTS[args.name](spark, args.tables)
        if not args.out:
            SR.show_report(df)
        elif args.csv:
            SR.write_single_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
        return None
    if args.job == "validate":
        contracts = V.load_contracts(spark.read.parquet(args.contracts))
        O.validate_topic_batch(read_raw_topic(spark, args.source, args.format, opts), contracts, args.out)
        return None
    if args.job == "compact":
        live_table.compact(spark, args.table)
        return None
    if args.job == "erase-user":
        live_table.erase_user(spark, args.table, args.user)
        if args.lookup:
            lookup_table.erase_user(spark, args.lookup, args.user, args.lookup_folder)
        return None
    rules = _rules(spark, args.rules)
    if args.job == "clean":
        O.clean_topic_batch(spark, read_raw_topic(spark, args.source, args.format, opts), rules, args.out, args.rejects)
        if args.publish:
            ST.write_kafka(spark.read.parquet(args.out), _options(args.publish))
        return None
    if args.job == "backfill":
        raw = read_raw_topic(spark, args.source, args.format, opts)
        O.backfill(spark, raw, rules, args.table, args.location, args.rejects, args.table_format)
        return None
    source = stream_raw_topic(spark, args.source, args.format, opts)
    if args.job == "stream-clean":
        contracts = V.load_contracts(spark.read.parquet(args.contracts)) if args.contracts else None
        writer = cleaner.CleanWriter(rules, args.out, args.rejects, contracts)
        return cleaner.start(source, writer, args.checkpoint, trigger)
    if args.job == "stream-ingest":
        return ingest.start(spark, source, rules, args.table, args.out, args.rejects, args.checkpoint, trigger)
    saved = spark.read.parquet(args.saved_state) if getattr(args, "saved_state", None) else None
    if args.job == "stream-countries":
        report = minute_countries.MinuteCountries(args.out, saved)
        return minute_countries.start(source, rules, report, args.checkpoint, trigger)
    if args.job == "stream-reports":
        reporter = lookup_reports.LookupReporter(rules, f"{args.out}/state", f"{args.out}/reports", saved)
        return lookup_reports.start(source, reporter, args.checkpoint, trigger)
    if args.job == "stream-lateness":
        return lateness.start(source, lateness.LatenessMonitor(rules, args.out), args.checkpoint, trigger)
    return windows.start_minute_metrics(source, rules, args.out, args.checkpoint, args.lateness, trigger)


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"gamepulse-{args.job}").getOrCreate()
    started = run(args, spark)
    for q in started if isinstance(started, tuple) else ([started] if started else []):
        q.awaitTermination()
