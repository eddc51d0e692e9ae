"""Minutes by country on the stream against a plain simulation of watermark and lookup. All events are made up."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest

from gamepulse.sources.raw_topic import RAW_SCHEMA, stream_raw_topic
from gamepulse.streaming import minute_countries

BASE = 1772409600  # 2026-03-02 00:00:00 UTC
SAVED = [("a", "Peru", 3, None), ("a", "Mali", 4, None), ("b", "Chile", 1, None), ("z", "Cuba", 1, None)]


def _batches():
    draw = random.Random(3)
    batches = []
    for n in range(9):
        events = []
        for _ in range(40):
            when = BASE + 240 * n + draw.choice([0, 30, 59, 60, 200, -120, -500, -900])
            user = draw.choice(["a", "a", "b", "c", "d", None])
            init = {"event-type": "init", "user-id": user, "country": draw.choice(["Fiji", "Iran", "", None])}
            buy = {"event-type": "in-app-purchase", "user-id": user, "purchase_value": draw.choice([1.5, None, 2])}
            match = {"event-type": "match", "user-a": user, "user-b": "b"}
            events.append(draw.choice([init, buy, buy, match, match | {"event-type": "MATCH", "time": BASE + 10**6}]) | {"time": when})
        events.append({"event-type": "init", "user-id": "a", "country": "Togo", "time": None})
        batches.append(events)
    return batches


def _simulate(batches):
    kept, newest, offset = [], None, 0
    for events in batches:
        before = newest
        for e in events:
            offset += 1
            if e["time"] is None or e["event-type"] == "MATCH":
                continue
            minute = e["time"] // 60 * 60
            if before is None or minute + 60 > before - 600:
                kept.append((minute, e["time"], offset, e))
            newest = max(newest or 0, e["time"])
    saved = {"a": "Mali", "b": "Chile", "z": "Cuba"}
    rows = defaultdict(lambda: [[], 0, 0])
    for minute, _, _, e in kept:
        if e["event-type"] == "init":
            continue
        user = e.get("user-a") or e.get("user-id")
        inits = [(t, o, i["country"]) for _, t, o, i in kept if user and i["event-type"] == "init" and i["user-id"] == user and i["country"] is not None and t < minute + 60]
        country = max(inits)[2] if inits else saved.get(user, "Unknown")
        row = rows[minute, country]
        if e["event-type"] == "match":
            row[1] += 1
        else:
            row[2] += 1
            row[0] += [e["purchase_value"]] if e["purchase_value"] is not None else []
    return {(m, c, sum(v) if v else None if p else 0.0, n) for (m, c), (v, n, p) in rows.items()}


@pytest.mark.parametrize("fold", [2, 20])
def test_same_as_a_simulation_with_a_restart(spark, tmp_path, monkeypatch, fold):
    monkeypatch.setattr(minute_countries, "FOLD", fold)
    topic, out, offset = tmp_path / "topic", str(tmp_path / "out"), 0
    topic.mkdir()
    batches = _batches()
    saved = spark.createDataFrame(SAVED, "user_id string, country string, batch_id bigint, updated_at timestamp")
    frozen = {}
    for first, last in ((0, 4), (4, 9)):
        for n in range(first, last):
            rows = []
            for event in batches[n]:
                offset += 1
                rows.append((0, offset, dt.datetime(2026, 3, 2, 2, n, tzinfo=dt.timezone.utc), bytearray(json.dumps(event).encode())))
            path = topic / f"unit-{n}.parquet"
            spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(str(path))
            for file in path.glob("*.parquet"):
                os.utime(file, (BASE + n, BASE + n))
        source = stream_raw_topic(spark, str(topic / "*"), options={"maxFilesPerTrigger": 1})
        report = minute_countries.MinuteCountries(out, saved)
        minute_countries.start(source, [], report, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
        rows = minute_countries.read_minute_countries(spark, out).collect()
        final = {tuple(r) for r in rows if r.is_final}
        assert frozen.items() <= {r: 1 for r in final}.items()
        frozen = {r: 1 for r in final}
    assert 0 < len(frozen) < len(rows)
    got = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.country, r.revenue, r.match_count) for r in rows}
    assert len(got) == len(rows) and got == _simulate(batches)
