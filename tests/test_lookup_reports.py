"""Reports per micro-batch and the durable lookup against a plain simulation with a restart. All events are made up."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

from gamepulse.sources.raw_topic import RAW_SCHEMA, stream_raw_topic
from gamepulse.streaming import lookup_reports

BASE = 1772409600  # 2026-03-02 00:00:00 UTC


def _events(seed):
    draw, events = random.Random(seed), []
    for _ in range(25):
        user, when = draw.choice(["a", "b", "u1", "u2", None]), BASE + draw.randrange(90000)
        init = {"event-type": "init", "user-id": user, "country": draw.choice(["Fiji", "Iran", None])}
        buy = {"event-type": "in-app-purchase", "user-id": user, "purchase_value": draw.choice([1.5, None, 2])}
        events.append(draw.choice([init, buy, {"event-type": "match", "user-a": user, "user-b": "x"}]) | {"time": when})
    return events


def _simulate(batches, lookup):
    revenue, matches, totals = {}, {}, {}
    for n, events in enumerate(batches):
        inits = [(e["time"], i, e) for i, e in enumerate(events) if e["event-type"] == "init" and e["user-id"] and e["country"]]
        lookup |= {e["user-id"]: e["country"] for _, _, e in sorted(inits, key=lambda x: x[:2])}
        values, counts, users = defaultdict(list), defaultdict(int), set()
        for e in events:
            user = e.get("user-id") or e.get("user-a")
            users |= {user} - {None}
            country = lookup.get(user, "Unknown")
            if e["event-type"] == "match":
                counts[country] += 1
            elif e["event-type"] != "init":
                values[country].append(e["purchase_value"])
        known = lambda v: [x for x in v if x is not None]
        revenue |= {(n, c): sum(known(v)) if known(v) else None for c, v in values.items()}
        matches |= {(n, c): k for c, k in counts.items()}
        bought = [x for v in values.values() for x in v]
        totals[n] = (len(bought), sum(known(bought)) if known(bought) else None if bought else 0.0, len(users))
    return lookup, revenue, matches, totals


def test_reports_and_lookup_over_a_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookup_reports, "FOLD", 3)
    topic, state, reports = tmp_path / "topic", tmp_path / "state", str(tmp_path / "reports")
    topic.mkdir()
    many = [(f"u{i}", "Peru", 9, dt.datetime(2026, 3, 1)) for i in range(20000)]
    saved = spark.createDataFrame(many + [("u1", "Chad", 9, dt.datetime(2026, 3, 2))], lookup_reports.LOOKUP)
    batches = [_events(seed) for seed in range(10)]
    for first, last in ((0, 3), (3, 10)):
        for n in range(first, last):
            rows = [(0, 100 * n + i, dt.datetime(2026, 3, 2, n), bytearray(json.dumps(e).encode())) for i, e in enumerate(batches[n])]
            spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(str(topic / f"unit-{n}.parquet"))
            for file in (topic / f"unit-{n}.parquet").glob("*.parquet"):
                os.utime(file, (BASE + n, BASE + n))
        source = stream_raw_topic(spark, str(topic / "*"), options={"maxFilesPerTrigger": 1})
        reporter = lookup_reports.LookupReporter([], str(state), reports, saved)
        lookup_reports.start(source, reporter, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()

    before = {f"u{i}": "Peru" for i in range(20000)} | {"u1": "Chad"}
    lookup, revenue, matches, totals = _simulate(batches, before)
    got = lookup_reports.read_state(spark, str(state)).collect()
    assert len(got) == len(lookup) and {r.user_id: r.country for r in got} == lookup
    report = lambda name: lookup_reports.read_report(spark, reports, name).collect()
    assert {(r.batch_id, r.country): r.revenue for r in report("revenue_by_country")} == revenue
    assert {(r.batch_id, r.country): r.match_count for r in report("matches_by_country")} == matches
    assert {r.batch_id: (r.purchase_count, r.total_revenue, r.distinct_users) for r in report("global_metrics")} == totals

    size = lambda folder: sum(f.stat().st_size for f in folder.glob("*.parquet"))
    assert max(map(size, (state / "changes").iterdir())) < 0.1 * min(map(size, (state / "whole").iterdir()))
    assert {f.name for f in (state / "whole").iterdir()} == {"batch_id=0", "batch_id=6", "batch_id=9"}  # 0 is the first run's
