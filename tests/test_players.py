"""Ratings, churn and users over spans of days against direct computations. All events are made up."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from gamepulse.operators import active_spans, churn

SCHEMA = "event_type string, user_id string, user_a string, user_b string, winner string, event_time timestamp"
START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _matches():
    draw, rows = random.Random(2), []
    for _ in range(900):
        a, b = draw.choices([f"p{i}" for i in range(25)] + ["hot"] * 15 + [None], k=2)
        winner = draw.choice([a, a, b, None, "other"])
        rows.append((draw.choice(["match", "match", "match", "MATCH"]), None, a, b, winner, START))
    return rows + [("match", None, "only", "loser", "loser", START), ("init", "p1", None, None, None, None)]


def test_users_over_spans_of_days(spark, tmp_path):
    draw, exact, loads = random.Random(5), defaultdict(set), []
    for load in range(2):
        rows = []
        for _ in range(6000):
            day, user = draw.choice([0, 1, 2, 9, 10, 33]), f"u{int(draw.random() ** 3 * 3000)}"
            rows.append(("init", user, None, None, None, START + dt.timedelta(days=day, hours=draw.randrange(24))))
            exact[START.date() + dt.timedelta(days=day)].add(user)
        rows += [("init", None, None, None, None, START), ("tour", "x", None, None, None, START), ("init", "x", None, None, None, None)]
        loads.append(rows)
    for rows in loads:
        active_spans.add_events(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/days")
    got = {(r.end_date, r.days): r.active_users for r in active_spans.active_users(spark, f"{tmp_path}/days").collect()}
    assert set(got) == {(day, days) for day in exact for days in (7, 30)}
    for (end, days), users in got.items():
        real = len(set().union(*(u for day, u in exact.items() if 0 <= (end - day).days < days)))
        assert abs(users - real) <= max(2, 0.05 * real)


def test_churn_is_foreseen_from_earlier_days_only(spark):
    draw, rows = random.Random(7), []
    for i in range(500):
        # Players slow down before they leave; some leave before the cut-off, on day 30, and some after.
        rate, last = draw.choice([0.3, 0.9]), draw.choice([99, 99, draw.randrange(3, 40)])
        for day in range(40):
            if day <= last and draw.random() < (rate if day < last - 4 else 0.25 * rate):
                when = START + dt.timedelta(days=day, seconds=draw.randrange(86400))
                rows.append(("match", None, f"u{i}", "b", None, when) if day % 2 else ("init", f"u{i}", None, None, None, when))
    cut_off = START + dt.timedelta(days=30)
    score = lambda rows: dict(map(tuple, churn.churn_scores(spark.createDataFrame(rows, SCHEMA).coalesce(1), cut_off).collect()))
    before = [r for r in rows if r[5] < cut_off]
    scores = score(rows)
    assert scores == score(before)
    user = lambda r: r[1] or r[2]
    assert set(scores) == {user(r) for r in before if r[5] >= cut_off - dt.timedelta(days=14)}
    stayed = {user(r) for r in rows if cut_off <= r[5] < cut_off + dt.timedelta(days=7)}
    left, here = ([p for u, p in scores.items() if (u in stayed) == stays] for stays in (False, True))
    assert sum((a > b) + (a == b) / 2 for a in left for b in here) > 0.65 * len(left) * len(here)
    assert abs(sum(scores.values()) / len(scores) - len(left) / len(scores)) < 0.1
    assert score([("init", "new", None, None, None, cut_off - dt.timedelta(hours=1))]) == {"new": 0.5}
