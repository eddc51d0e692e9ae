"""The command line on the smallest tables: a CSV report and a batch clean."""

import glob
import json
import os

from gamepulse.cli import build_parser, run


def test_report_without_a_folder_is_printed_in_full(spark, data_dir, capsys):
    base = os.path.join(data_dir, "sf0.001")
    run(build_parser().parse_args(["report", "table_partition_counts", "--tables", base]), spark)
    printed = capsys.readouterr().out
    assert "|in-app-purchase|" in printed and printed.count("\n|") > 21  # Spark's own default prints 20 rows


def test_report_csv_and_clean(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "dau")
    run(build_parser().parse_args(["report", "daily_distinct_users", "--tables", base, "--out", out, "--csv"]), spark)
    files = glob.glob(f"{out}/part-*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "event_date,country,platform,distinct_users"

    clean, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    args = build_parser().parse_args([
        "clean", "--source", f"{base}/raw_events.parquet", "--rules", f"{base}/clean_rules.parquet",
        "--out", clean, "--rejects", rejects,
    ])
    run(args, spark)
    cleaned = spark.read.parquet(clean)
    rejected = spark.read.parquet(rejects)
    assert cleaned.count() + rejected.count() == spark.read.parquet(f"{base}/raw_events.parquet").count()
    sample = json.loads(cleaned.select("payload").first().payload.decode("utf-8"))
    assert isinstance(sample, dict)
