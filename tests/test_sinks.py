"""The event table keeps days it does not write; CSV reports keep text as it is."""

import json
import uuid

import pytest

from gamepulse.operators import decode as D
from gamepulse.sinks import event_table as ET
from gamepulse.sinks import live_table
from gamepulse.sinks.reports import read_csv_report, write_single_csv
from gamepulse.sources.raw_topic import stream_raw_topic
from gamepulse.streaming import ingest
from tests.conftest import T0, raw_frame


def _day(spark, day, users):
    # Made-up events: one init for each user.
    payloads = [json.dumps({"event-type": "init", "time": T0 + 86400 * day, "user-id": u}) for u in users]
    return D.decode_wide(raw_frame(spark, payloads))


def test_two_backfills_keep_both_days(spark, tmp_path):
    table = f"spark_catalog.loads_{uuid.uuid4().hex[:8]}.events"
    ET.ensure_table(spark, table, str(tmp_path / "events"))
    ET.replace_partitions(spark, _day(spark, 0, ["a", "b"]), table)
    ET.replace_partitions(spark, _day(spark, 1, ["c"]), table)
    ET.replace_partitions(spark, _day(spark, 0, ["d"]), table)
    assert sorted(r.user_id for r in ET.read_table(spark, table).collect()) == ["c", "d"]


def test_stream_load_restarts_and_never_shares_a_table_with_batch_loads(spark, tmp_path):
    topic, space = str(tmp_path / "topic"), f"loads_{uuid.uuid4().hex[:8]}"

    def publish(users, offset):
        # Made-up events, and one payload that is no JSON.
        payloads = [json.dumps({"event-type": "init", "time": T0, "user-id": u}) for u in users] + ["{broken"]
        raw_frame(spark, payloads, offset).write.mode("append").parquet(topic)

    def load(table, checkpoint):
        source = stream_raw_topic(spark, topic)
        started = ingest.start(
            spark, source, [], f"{space}.{table}", str(tmp_path / table), str(tmp_path / "rejects"),
            str(tmp_path / checkpoint), {"availableNow": True},
        )
        started.awaitTermination()

    publish(["a", "b"], 0)
    load("streamed", "checkpoint")
    publish(["b"], 10)
    load("streamed", "checkpoint")
    load("streamed", "checkpoint")
    live_table.compact(spark, f"{space}.streamed")
    publish(["c"], 20)
    load("streamed", "checkpoint")
    rows = live_table.read_table(spark, f"{space}.streamed").collect()
    assert sorted(r.user_id for r in rows) == ["a", "b", "b", "c"]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 3

    with pytest.raises(ValueError, match="loaded by a stream"):
        ET.replace_partitions(spark, _day(spark, 1, ["c"]), f"{space}.streamed")
    with pytest.raises(ValueError, match="another checkpoint"):
        load("streamed", "new-checkpoint")
    ET.ensure_table(spark, f"{space}.batch", str(tmp_path / "batch"))
    ET.replace_partitions(spark, _day(spark, 1, ["c"]), f"{space}.batch")
    with pytest.raises(ValueError, match="no table with packs"):
        load("batch", "third-checkpoint")


def test_csv_report_round_trip(spark, tmp_path):
    rows = [(" PT", 1), ("PT", 2), ('a "b", c\nd', 3), (None, 4)]
    write_single_csv(spark.createDataFrame(rows, "country string, users int"), str(tmp_path / "csv"))
    back = read_csv_report(spark, str(tmp_path / "csv"), "country string, users int")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows
