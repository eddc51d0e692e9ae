"""Report sinks: print untruncated, or export as one CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows printed by the batch report.
REPORT_ROWS = 100

KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def show_report(df: DataFrame, n: int = REPORT_ROWS) -> None:
    df.show(n, truncate=False)


def write_single_csv(df: DataFrame, folder: str) -> None:
    """One CSV data file with a header, replacing whatever ``folder`` held.

    NULL and empty text are both written as an empty field. Other text is kept
    as it is; values holding commas, quotes or line breaks are quoted. Reports are small, so one output task is
    enough; row order is kept.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .options(**KEEP_SPACE)
        .csv(folder)
    )


def read_csv_report(spark, folder: str, schema: str) -> DataFrame:
    return spark.read.option("header", True).option("multiLine", True).options(**KEEP_SPACE).schema(schema).csv(folder)
