"""Revenue by cohort against a direct computation. All events are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from gamepulse.operators.cohorts import cohort_revenue

SCHEMA = "event_type string, user_id string, purchase_value double, event_time timestamp"
START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def test_cohort_revenue_is_that_of_a_direct_computation(spark):
    draw, rows = random.Random(6), []
    for _ in range(1500):
        kind = draw.choice(["init", "in-app-purchase", "in-app-purchase", "INIT", "match", None])
        when = draw.choice([None] + [START + dt.timedelta(seconds=draw.randrange(12 * 86400))] * 9)
        rows.append((kind, draw.choice([None, "hot", "hot"] + [f"u{i}" for i in range(300)]), draw.choice([None, -2.5, 0.99, 10.0]), when))
    first, spent = {}, defaultdict(list)
    for kind, user, _, when in rows:
        if kind == "init" and user and when:
            first[user] = min(first.get(user, when.date()), when.date())
    for kind, user, value, when in rows:
        if kind == "in-app-purchase" and user in first and when and value is not None:
            spent[first[user], (when.date() - first[user]).days].append(value)
    got = {(r.cohort_date, r.day_number): r for r in cohort_revenue(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(spent) and min(day for _, day in spent) < 0
    for (cohort, day), values in spent.items():
        row, users = got[cohort, day], list(first.values()).count(cohort)
        total = sum(sum(v) for (c, d), v in spent.items() if c == cohort and d <= day)
        assert row.new_users == users
        assert (row.revenue, row.cumulative_revenue, row.revenue_per_user) == pytest.approx((sum(values), total, total / users), abs=1e-6)
    assert cohort_revenue(spark.createDataFrame(rows[:0], SCHEMA)).count() == 0
