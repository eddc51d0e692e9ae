"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table ends the lineage of what follows: executors that are lost
later cost a read of that table, not the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamepulse.session import fresh_work_dir


class Workspace:
    """The intermediate tables of one run, in a new folder of their own."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = fresh_work_dir(spark, name)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and read it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables this run has written and no longer reads."""
        for name in names:
            path = f"{self.folder}/{name}"
            if path in self._made:
                self._made.remove(path)
                jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                files = jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
                files.delete(jvm_path, True)
