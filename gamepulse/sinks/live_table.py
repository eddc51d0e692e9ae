"""An event table that is read and appended to while it is packed or a user is erased.

Readers see a catalog view over two parts:

* *Packs*, a table partitioned by kind, UTC day and pack. The catalog holds a
  folder for each partition, so a new version of the table takes over the
  folders of all packs that did not change and adds new ones for those that did.
* *Loads*, a table with one partition for each micro-batch, of which the view shows
  those that came later than the packs.

``compact`` moves the loads into packs, and ``erase_user`` rewrites the packs that
name the user. Either writes its files and a new version first and then points
the view at it in one step. Readers see the old content or the new, a load that
arrives meanwhile stays visible, and a run that fails changes nothing. Only one
of these jobs may run at a time; a job that finds another version than it began
with fails. Files that no version needs any more are for the table's owner to
delete: ``unused_folders`` lists them.

A partition of up to ``PACK_ROWS`` rows is one pack. Larger ones are split by the
acting user's hash into 2, 4, 8 packs and so on, numbered like the nodes of a
binary tree: with ``n`` packs, a user's is ``n + hash % n``. One user's rows can
then be in some twenty pack numbers only, whatever the size of a partition, and
``read_user`` opens no others. ``MIXED_PACK`` holds the odd rows with two
different acting users. An empty kind, which a partition value cannot tell from a missing
one, has negative pack numbers.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.events import utc_date
from gamepulse.operators.decode import EVENT_COLUMNS
from gamepulse.operators.table_reports import day_range
from gamepulse.sinks.event_table import table_location

PACK_ROWS = 1_000_000
MOST_SPLITS = 20
MIXED_PACK = 1 << 30

VALUES = tuple(c for c in EVENT_COLUMNS if c != "event_type")
VALUES_DDL = (
    "user_id STRING, country STRING, platform STRING, user_a STRING, user_b STRING, winner STRING, "
    "game_tier BIGINT, duration BIGINT, purchase_value DOUBLE, product_id STRING, event_time TIMESTAMP"
)
PACK_KEY = ["event_type", "event_date", "pack"]
PACKS_SCHEMA = "event_type STRING, event_date DATE, pack INT, rows LONG, location STRING"


class Version(NamedTuple):
    """What the view of a table shows: a version of its packs and all loads after ``packed``."""

    packs: str
    packed: int


def _view_text(name: str, version: Version) -> str:
    values = ", ".join(VALUES)
    return (
        f"SELECT CASE WHEN pack < 0 THEN '' ELSE event_type END AS event_type, {values}, event_date, "
        f"abs(pack) AS pack FROM {version.packs} UNION ALL "
        f"SELECT event_type, {values}, to_date(event_time) AS event_date, {MIXED_PACK} AS pack "
        f"FROM {name}_loads WHERE load > {version.packed}"
    )


def current_version(spark: SparkSession, name: str) -> Version:
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").first()
    found = text and re.search(r"FROM (\S+) UNION ALL .* WHERE load > (-?\d+)$", text.data_type)
    if not found:
        raise ValueError(f"{name} is no table with packs and loads")
    return Version(found[1], int(found[2]))


def _folder(spark: SparkSession, name: str) -> str:
    return table_location(spark, f"{name}_loads").rpartition("/")[0]


def _add_version(spark: SparkSession, name: str, folder: str, packs: DataFrame) -> str:
    """Register a version made of the given packs; the view does not show it yet."""
    version = uuid.uuid4().hex[:12]
    packs.coalesce(1).write.parquet(f"{folder}/versions/{version}")
    table = f"{name}_version_{version}"
    spark.sql(
        f"CREATE TABLE {table} ({VALUES_DDL}, event_type STRING, event_date DATE, pack INT) USING parquet "
        f"PARTITIONED BY (event_type, event_date, pack) LOCATION '{folder}/packs'"
    )
    text = lambda s: "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    value = lambda v: "NULL" if v is None else f"DATE '{v}'" if isinstance(v, dt.date) else text(v)
    rows = spark.read.schema(PACKS_SCHEMA).parquet(f"{folder}/versions/{version}").collect()
    for first in range(0, len(rows), 500):
        added = " ".join(
            f"PARTITION (event_type = {value(r.event_type)}, event_date = {value(r.event_date)}, pack = {r.pack}) "
            f"LOCATION {text(r.location)}" for r in rows[first : first + 500]
        )
        spark.sql(f"ALTER TABLE {table} ADD {added}")
    return table


def _packs_of(spark: SparkSession, version: Version, folder: str) -> DataFrame:
    number = version.packs.rpartition("_version_")[2]
    return spark.read.schema(PACKS_SCHEMA).parquet(f"{folder}/versions/{number}")


def _switch(spark: SparkSession, name: str, before: Version, after: Version) -> None:
    if current_version(spark, name) != before:
        raise RuntimeError(f"another job has changed {name} meanwhile; run this one again")
    spark.sql(f"ALTER VIEW {name} AS {_view_text(name, after)}")


def create_table(spark: SparkSession, name: str, folder: str) -> None:
    """Create the namespace and the empty table if missing; rerunning changes nothing."""
    namespace = name.rpartition(".")[0]
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    if spark.catalog.tableExists(name):
        current_version(spark, name)
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_loads (event_type STRING, {VALUES_DDL}, load BIGINT) USING parquet "
        f"PARTITIONED BY (load) LOCATION '{folder}/loads'"
    )
    packs = _add_version(spark, name, folder, spark.createDataFrame([], PACKS_SCHEMA))
    spark.sql(f"CREATE VIEW {name} AS {_view_text(name, Version(packs, -1))}")


def load_numbers(spark: SparkSession, name: str) -> list[int]:
    """Numbers of the loads that the catalog still lists, packed or not."""
    return sorted(int(r.partition.removeprefix("load=")) for r in spark.sql(f"SHOW PARTITIONS {name}_loads").collect())


def append_load(spark: SparkSession, events: DataFrame, name: str, number: int) -> None:
    """Append the events as load ``number``, from 0 on, greater than those before.

    The load appears as a whole once its files are written. A number that has been
    loaded is a replay, and is left as it is.
    """
    if number <= current_version(spark, name).packed or number in load_numbers(spark, name):
        return
    place = f"{_folder(spark, name)}/loads/{number}-{uuid.uuid4().hex}"
    events.select(*EVENT_COLUMNS).write.parquet(place)
    spark.sql(f"ALTER TABLE {name}_loads ADD PARTITION (load = {number}) LOCATION '{place}'")


def _user_hash(user: Column) -> Column:
    return F.xxhash64(user)


def _with_packs(rows: DataFrame, pack_rows: int) -> DataFrame:
    """The rows with the number of the pack that each belongs to."""
    keys = ["event_type", "event_date"]
    splits = F.least(F.lit(MOST_SPLITS), F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / pack_rows)))).cast("int")
    counts = rows.groupBy(*keys).agg(splits.alias("splits")).select(*[F.col(k).alias(f"_{k}") for k in keys], "splits")
    same = F.col("event_type").eqNullSafe(F.col("_event_type")) & F.col("event_date").eqNullSafe(F.col("_event_date"))
    packs = F.expr("shiftleft(1, splits)")
    node = packs + F.pmod(_user_hash(F.coalesce("user_a", "user_id")), packs)
    pack = F.when((F.col("splits") > 0) & (F.col("user_a") != F.col("user_id")), MIXED_PACK).otherwise(node)
    return rows.join(counts, same).withColumn("pack", pack.cast("int")).drop("splits", "_event_type", "_event_date")


def _write_packs(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write rows that have a pack number; returns the packs written, with their folders."""
    empty = F.col("event_type") == ""
    rows = rows.select(
        *VALUES, F.when(~empty, F.col("event_type")).alias("event_type"), "event_date",
        F.when(empty, -F.col("pack")).otherwise(F.col("pack")).alias("pack"),
    )
    place = f"{folder}/packs/{uuid.uuid4().hex}"
    part = F.md5(F.to_json(F.struct("event_type", "event_date")))
    rows = rows.withColumn("part", part).withColumn("node", F.col("pack"))
    rows.hint("rebalance", "part", "node").write.partitionBy("part", "node").parquet(place)
    schema = "event_type STRING, event_date DATE, pack INT, part STRING, node INT"
    written = spark.read.schema(schema).parquet(place).groupBy(*PACK_KEY, "part", "node").agg(F.count("*").alias("rows"))
    return written.select(*PACK_KEY, "rows", F.concat(F.lit(f"{place}/part="), "part", F.lit("/node="), "node").alias("location"))


def _same_key(left: DataFrame, right: DataFrame, keys) -> Column:
    same = F.lit(True)
    for key in keys:
        same &= left[key].eqNullSafe(right[key])
    return same


def compact(spark: SparkSession, name: str, pack_rows: int = PACK_ROWS) -> None:
    """Move all loads into packs; only partitions that the loads have rows of are rewritten."""
    before, folder = current_version(spark, name), _folder(spark, name)
    numbers = load_numbers(spark, name)
    loads = [n for n in numbers if n > before.packed]
    if not loads:
        return
    new = spark.table(f"{name}_loads").where(F.col("load").between(loads[0], loads[-1])).select(
        *EVENT_COLUMNS, utc_date(F.col("event_time")).alias("event_date")
    )
    kind = F.when(F.col("event_type") != "", F.col("event_type"))
    touched = new.select(kind.alias("event_type"), "event_date").distinct()
    packs, old = _packs_of(spark, before, folder), spark.table(before.packs)
    keys = ["event_type", "event_date"]
    old = old.join(touched, _same_key(old, touched, keys), "left_semi").withColumn(
        "event_type", F.when(F.col("pack") < 0, "").otherwise(F.col("event_type"))
    ).select(new.columns)
    written = _write_packs(spark, _with_packs(old.unionByName(new), pack_rows), folder)
    kept = packs.join(touched, _same_key(packs, touched, keys), "left_anti")
    version = _add_version(spark, name, folder, kept.unionByName(written))
    _switch(spark, name, before, Version(version, loads[-1]))
    # Readers that began before this run still need its loads, but none from before the last run.
    over = ", ".join(f"PARTITION (load = {n})" for n in numbers if n <= before.packed)
    if over:
        spark.sql(f"ALTER TABLE {name}_loads DROP IF EXISTS {over}")


def erase_user(spark: SparkSession, name: str, user: str, pack_rows: int = PACK_ROWS) -> None:
    """Delete every row that names the user on either side of a match or anywhere else.

    Loads are moved into packs first. Then only packs that name the user are rewritten.
    """
    compact(spark, name, pack_rows)
    before, folder = current_version(spark, name), _folder(spark, name)
    rows, packs = spark.table(before.packs), _packs_of(spark, before, folder)
    names = F.lit(False)
    for column in ("user_id", "user_a", "user_b", "winner"):
        names |= F.col(column).eqNullSafe(F.lit(user))
    found = spark.createDataFrame(rows.where(names).select(*PACK_KEY).distinct().collect(), rows.select(*PACK_KEY).schema)
    if found.isEmpty():
        return
    left = rows.join(F.broadcast(found), _same_key(rows, found, PACK_KEY), "left_semi").where(~names)
    left = left.withColumn("event_type", F.when(F.col("pack") < 0, "").otherwise(F.col("event_type")))
    written = _write_packs(spark, left.withColumn("pack", F.abs("pack")), folder)
    kept = packs.join(found, _same_key(packs, found, PACK_KEY), "left_anti")
    version = _add_version(spark, name, folder, kept.unionByName(written))
    _switch(spark, name, before, before._replace(packs=version))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All events, with ``event_date``."""
    return spark.table(name).select(*EVENT_COLUMNS, "event_date")


def read_user(spark: SparkSession, name: str, user: str, first: dt.date, last: dt.date) -> DataFrame:
    """What the user did on the given days; opens only packs that can hold their rows."""
    table = spark.table(name)
    number = spark.range(1).select(_user_hash(F.lit(user))).first()[0]
    nodes = [MIXED_PACK] + [(1 << splits) + number % (1 << splits) for splits in range(MOST_SPLITS + 1)]
    theirs = (F.col("user_id") == user) | (F.col("user_a") == user)
    return day_range(table.where(F.col("pack").isin(nodes) & theirs), first, last)


def unused_folders(spark: SparkSession, name: str) -> list[str]:
    """Folders of loads and packs that the table no longer shows; old readers may still need them."""
    now, folder = current_version(spark, name), _folder(spark, name)
    used = {r.location.rpartition("/packs/")[2] for r in _packs_of(spark, now, folder).select("location").collect()}

    def found(pattern: str) -> list[str]:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
        return [f.getPath().toString() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)]

    loads = [path for path in found("loads/*-*") if int(path.rpartition("/")[2].partition("-")[0]) <= now.packed]
    return loads + [path for path in found("packs/*/part=*/node=*") if path.rpartition("/packs/")[2] not in used]
