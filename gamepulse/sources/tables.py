"""Readers for the event table and the configuration tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.sources.raw_topic import read_raw_topic


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def raw_events(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic as stored in ``<base>/raw_events.parquet``."""
    return read_raw_topic(spark, table_path(base, "raw_events"))


def landed_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_events")


def user_country_state(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_country_state")


def clean_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "clean_rules")


def contract_fields(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "contract_fields")
