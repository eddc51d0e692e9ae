"""Folder helpers for batch-scoped outputs and state.

Micro-batch outputs live in ``<folder>/batch_id=<n>`` and are overwritten when
a batch is replayed, so a replay never duplicates rows. Listing uses the
Hadoop file system of the session, so any shared store works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def last_complete_batch(spark: SparkSession, root: str) -> int | None:
    """The newest batch below ``root`` whose write finished (a ``_SUCCESS`` marker exists)."""
    fs, jroot = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(jroot)] if fs.exists(jroot) else []
    batches = sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")), reverse=True)
    return next((n for n in batches if exists(spark, f"{batch_folder(root, n)}/_SUCCESS")), None)


class BatchFolders:
    """Writes batch folders and removes those of this run that are no longer needed."""

    def __init__(self):
        self._written: set[tuple[str, int]] = set()

    def write(self, df: DataFrame, root: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(root, batch_id))
        self._written.add((root, batch_id))

    def expire(self, spark: SparkSession, root: str, before: int) -> None:
        """Remove what this run has written for batches below ``before``."""
        for old in [w for w in self._written if w[0] == root and w[1] < before]:
            fs, jpath = _fs(spark, batch_folder(*old))
            fs.delete(jpath, True)
            self._written.remove(old)
