"""The per-minute stream drops rows whose window closed before the current watermark."""

import datetime as dt
import json
import os

from gamepulse.operators import rules as R
from gamepulse.sources.raw_topic import RAW_SCHEMA, stream_raw_topic
from gamepulse.streaming import lateness, windows

BASE = 1772409600  # 2026-03-02 00:00:00 UTC


def _purchase(t, user="u1"):
    return json.dumps({"event-type": "in-app-purchase", "time": t, "user-id": user, "purchase_value": 1.0})


BATCHES = [
    [_purchase(BASE + 3600)],        # watermark afterwards: 00:50
    [_purchase(BASE + 3000 - 60)],   # window 00:49-00:50 ends at the watermark: dropped
    [_purchase(BASE + 3000 + 5)],    # window 00:50-00:51 is still open: kept
]


def _publish(spark, topic, batches, first=0):
    """Write one file for each batch; the broker gets batch ``i`` at 02:00 plus ``i`` minutes."""
    os.makedirs(topic, exist_ok=True)
    offset = 100 * first
    for i, payloads in enumerate(batches, first):
        rows = []
        for p in payloads:
            rows.append((0, offset, dt.datetime(2026, 3, 2, 2, i, tzinfo=dt.timezone.utc), bytearray(p.encode())))
            offset += 1
        path = str(topic / f"unit-{i}.parquet")
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(path)
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        os.utime(os.path.join(path, files[0]), (BASE + i, BASE + i))


def test_watermark_of_earlier_triggers(spark, tmp_path):
    topic = tmp_path / "topic"
    _publish(spark, topic, BATCHES)
    # One folder per trigger: read each folder's file as one micro-batch.
    source = stream_raw_topic(spark, str(topic / "*"), options={"maxFilesPerTrigger": 1})
    q = windows.start_minute_metrics(
        source, R.rules_from_configs([]), str(tmp_path / "out"), str(tmp_path / "ckpt"),
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    got = sorted(r.window_start for r in windows.read_minute_metrics(spark, str(tmp_path / "out")).collect())
    starts = [int(w.replace(tzinfo=dt.timezone.utc).timestamp()) - BASE for w in got]
    assert starts == [3000, 3600]


def test_lateness_monitor_keeps_the_watermark_over_a_restart(spark, tmp_path):
    topic, out = tmp_path / "topic", str(tmp_path / "out")
    # Made-up events of another kind: one ahead of time, which moves no watermark, and one without a time.
    ahead, timeless = (json.dumps({"event-type": "tour", "time": t}) for t in (BASE + 9000, None))
    for first, batches in ((0, [BATCHES[0] + [ahead]]), (1, [BATCHES[1], BATCHES[2] + [timeless]]), (3, [[timeless]])):
        _publish(spark, topic, batches, first)
        source = stream_raw_topic(spark, str(topic / "*"), options={"maxFilesPerTrigger": 1})
        monitor = lateness.LatenessMonitor([], out)
        lateness.start(source, monitor, str(tmp_path / "ckpt"), {"availableNow": True}).awaitTermination()
    assert sorted(map(tuple, lateness.read_lateness(spark, out).collect())) == [
        (0, 2, 1, 1, 0), (1, 1, 1, 0, 1), (2, 1, 1, 0, 0), (3, 0, 0, 0, 0),
    ]


def test_lateness_monitor_gets_its_batches_decoded(spark, tmp_path):
    _publish(spark, tmp_path / "topic", BATCHES[:1])
    columns = []
    monitor = lateness.LatenessMonitor([], str(tmp_path / "out"))

    class Watched(lateness.LatenessMonitor):
        def __call__(self, batch, batch_id):
            columns.append(batch.columns)
            monitor(batch, batch_id)

    source = stream_raw_topic(spark, str(tmp_path / "topic" / "*"))
    lateness.start(source, Watched([], monitor.root), str(tmp_path / "ckpt"), {"availableNow": True}).awaitTermination()
    assert columns == [["delay", "event_time", "known"]]


def test_minute_state_has_at_most_one_partition_per_core(spark, tmp_path):
    _publish(spark, tmp_path / "topic", BATCHES[:1])
    source = stream_raw_topic(spark, str(tmp_path / "topic" / "*"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        q = windows.start_minute_metrics(
            source, [], str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger={"availableNow": True}
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
        q.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in os.listdir(tmp_path / "ckpt" / "state" / "0") if p.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism
