"""The event table: twelve columns plus ``event_date``, partitioned by kind and UTC day.

These tables are loaded by batch runs. A stream loads a live table
(``gamepulse.sinks.live_table``). Keep history and stream in two tables and read them
with ``UNION ALL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.events import utc_date
from gamepulse.operators.decode import EVENT_COLUMNS

PARTITION_COLUMNS = ("event_type", "event_date")

TABLE_DDL = """
    user_id STRING, country STRING, platform STRING, user_a STRING, user_b STRING,
    winner STRING, game_tier BIGINT, duration BIGINT, purchase_value DOUBLE,
    product_id STRING, event_time TIMESTAMP, empty_kind BOOLEAN, event_type STRING, event_date DATE
"""


def ensure_table(spark: SparkSession, name: str, location: str, table_format: str = "parquet") -> None:
    """Create the namespace and table if missing; rerunning changes nothing.

    ``name`` may start with a catalog, and ``table_format`` is any format that
    catalog takes. Parquet tables cannot partition by a transform, so the UTC
    day is a column of its own (``event_date``), filled from ``event_time``.
    A partition folder cannot tell an empty kind from a missing one, so
    ``empty_kind`` does.
    """
    namespace = name.rpartition(".")[0]
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({TABLE_DDL}) USING {table_format} "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'"
    )


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """(namespace, table_name) of each table in a namespace, which may start with a catalog; no temporary views."""
    return spark.sql(f"SHOW TABLES IN {namespace}").where("NOT isTemporary").select(
        "namespace", F.col("tableName").alias("table_name")
    )


def table_location(spark: SparkSession, name: str) -> str:
    """The folder the catalog has registered for the table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type


def check_batch_load(spark: SparkSession, name: str) -> None:
    """Fail if a stream loads the table."""
    if spark.catalog.getTable(name).tableType == "VIEW":
        raise ValueError(f"{name} is loaded by a stream; use another table for batch loads")


def table_rows(events: DataFrame) -> DataFrame:
    """Event-table rows in table column order (partition columns last)."""
    cols = [c for c in EVENT_COLUMNS if c != "event_type"]
    return events.select(
        *cols, (F.col("event_type") == "").alias("empty_kind"), "event_type",
        utc_date(F.col("event_time")).alias("event_date"),
    )


def stored_events(table: DataFrame) -> DataFrame:
    """The events as they were before ``table_rows``, with ``event_date``."""
    kind = F.when(F.col("empty_kind"), "").otherwise(F.col("event_type"))
    return table.withColumn("event_type", kind).select(*EVENT_COLUMNS, "event_date")


def replace_partitions(spark: SparkSession, events: DataFrame, name: str) -> None:
    """Write the rows, replacing only the (kind, day) partitions they touch.

    Rows are gathered by partition first, so each partition gets few files; a
    partition with very many rows is split over tasks. The overwrite mode is a
    session setting, because ``insertInto`` ignores it as a writer option.
    """
    check_batch_load(spark, name)
    rows = table_rows(events).hint("rebalance", *PARTITION_COLUMNS)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return stored_events(spark.table(name))
