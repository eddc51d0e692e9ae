"""The saved user-to-country lookup as a catalog table that is replaced as a whole.

Each version is a folder of its own. The table is pointed at a new version once
that is complete, so readers see the old lookup or the new one, and a failed run
leaves the table as it was. Old versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP_DDL = "user_id STRING, country STRING, batch_id BIGINT, updated_at TIMESTAMP"


def replace_lookup(spark: SparkSession, lookup: DataFrame, name: str, folder: str) -> None:
    """Write ``lookup`` as a new version below ``folder`` and point table ``name`` at it."""
    version = f"{folder}/version-{uuid.uuid4().hex}"
    lookup.select("user_id", "country", "batch_id", "updated_at").write.parquet(version)
    namespace = name.rpartition(".")[0]
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LOOKUP_DDL}) USING parquet LOCATION '{version}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")


def erase_user(spark: SparkSession, name: str, user: str, folder: str) -> None:
    """Replace lookup table ``name`` by a version without the user."""
    lookup = spark.table(name)
    replace_lookup(spark, lookup.where(~F.col("user_id").eqNullSafe(F.lit(user))), name, folder)
