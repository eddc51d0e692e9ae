"""Metric operators on small event sets: basic cases, skew, ties and late inits."""

import datetime as dt
import json

from pyspark.sql import functions as F

from gamepulse.operators import decode as D
from gamepulse.operators import lookup as L
from gamepulse.operators import metrics as M
from gamepulse.operators.audits import unusable_prices
from tests.conftest import T0, raw_frame

DAY0 = 1704067200  # 2024-01-01 00:00:00 UTC


def events(spark, *evs):
    return D.decode_wide(raw_frame(spark, [json.dumps(e) for e in evs]))


def init(u, t=T0, country="PT", platform="ios"):
    return {"event-type": "init", "time": t, "user-id": u, "country": country, "platform": platform}


def buy(u, v, t=T0):
    return {"event-type": "in-app-purchase", "time": t, "user-id": u, "purchase_value": v, "product-id": "coins_100"}


def match(a, b, t=T0):
    return {"event-type": "match", "time": t, "user-a": a, "user-b": b, "winner": a}


def _launch_weekend():
    """Made-up telemetry over midnight UTC: a redelivery, a null user, a refund, a missing and an absurd price."""
    eve = DAY0 + 86400 - 30
    return [
        init("ana", eve, "Norway", "IOS"), init("ana", eve, "Norway", "IOS"), init("ana", DAY0 + 86400, "Chile", "IOS"),
        init("bo", eve, "Norway", "IOS"), init(None, eve, "Norway", "IOS"), init("cy", eve, None, "ANDROID"),
        buy("ana", 12.25, eve + 1), buy("ana", 12.25, eve + 1), buy("bo", -2.5, eve + 2), buy("bo", None, eve + 3),
        buy("bo", 1e30, eve + 4), buy(None, 7.0, eve + 5), buy("dee", 3.0, eve + 6),
        match("bo", "ana", eve + 7), match("cy", "bo", eve + 8), match("dee", "dee", eve + 9),
    ]


def test_distinct_users_of_a_day_by_country_and_platform(spark):
    rows = M.daily_distinct_users(events(spark, *_launch_weekend())).collect()
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert sorted(map(tuple, rows), key=str) == sorted([
        (first, "Norway", "IOS", 2), (first, None, "ANDROID", 1), (second, "Chile", "IOS", 1),
    ], key=str)


def test_totals_count_every_purchase_and_leave_out_absurd_prices(spark):
    seen = events(spark, *_launch_weekend())
    assert tuple(M.global_metrics(seen).first()) == (7, 12.25 * 2 - 2.5 + 7.0 + 3.0, 4)
    assert [(r.product_id, r.purchases) for r in unusable_prices(seen).collect()] == [("coins_100", 1)]
    assert tuple(M.global_metrics(seen.where("false")).first()) == (0, 0.0, 0)
    assert M.global_metrics(seen.where("purchase_value > 1e20")).first().total_revenue is None


def test_activity_goes_to_the_country_of_the_lookup(spark):
    seen = events(spark, *_launch_weekend())
    lookup = spark.createDataFrame([("ana", "Chile"), ("bo", "Norway"), ("eve", "Kenya")], "user_id string, country string")
    assert dict(map(tuple, M.revenue_by_country(seen, lookup).collect())) == {"Chile": 24.5, "Norway": -2.5, "Unknown": 10.0}
    assert dict(map(tuple, M.matches_by_country(seen, lookup).collect())) == {"Norway": 1, "Unknown": 2}


def test_lookup_follows_the_newest_country_over_batches(spark):
    state = spark.createDataFrame([], "user_id string, country string, batch_id bigint, updated_at timestamp")
    for batch, evs in enumerate([_launch_weekend(), [buy("bo", 1.0)], [init("bo", DAY0 + 99_999, "Peru"), init("fay", DAY0, "Mali")]]):
        state = L.merge_state(state, events(spark, *evs), batch, dt.datetime(2024, 1, 1 + batch))
    assert sorted((r.user_id, r.country, r.batch_id) for r in state.collect()) == [("ana", "Chile", 0), ("bo", "Peru", 2), ("fay", "Mali", 2)]


def test_saved_lookup_tie_break(spark):
    ts = dt.datetime(2026, 1, 1)
    saved = spark.createDataFrame(
        [("u1", "Spain", 3, ts), ("u1", "Brazil", 3, ts), ("u2", "Italy", 1, ts), ("u2", "France", 2, ts)],
        "user_id string, country string, batch_id bigint, updated_at timestamp",
    )
    got = dict(map(tuple, L.saved_lookup(saved).collect()))
    assert got == {"u1": "Spain", "u2": "France"}


def test_ordering_and_late_init_per_minute(spark):
    # Made-up events: u1 buys before either of its inits; two inits at one time.
    evs = [
        buy("u1", 10.0, DAY0 + 5), init("u1", DAY0 + 10, "Portugal"), init("u1", DAY0 + 10, "Spain"),
        match("u2", "u3", DAY0 + 20), init("u2", DAY0 + 60, "Brazil"), match("u2", "u1", DAY0 + 70),
    ]
    ev = events(spark, *evs)
    g = {r.window_start.timestamp(): (r.purchase_count, r.total_revenue, r.distinct_users)
         for r in M.minute_global_metrics(ev).collect()}
    assert g == {DAY0: (1, 10.0, 2), DAY0 + 60: (0, 0.0, 1)}
    bucket = M.minute_start(F.col("event_time"))
    rev = [(r.window_start.timestamp(), r.country, r.revenue)
           for r in M.revenue_by_country_per_bucket(ev, bucket, "window_start").collect()]
    assert rev == [(DAY0, "Spain", 10.0)]
    mat = sorted((r.window_start.timestamp(), r.country, r.match_count)
                 for r in M.matches_by_country_per_bucket(ev, bucket, "window_start").collect())
    assert mat == [(DAY0, "Unknown", 1), (DAY0 + 60, "Brazil", 1)]


def test_country_totals_add_up(spark, data_dir):
    from gamepulse.plans import reports as R

    base = f"{data_dir}/sf0.01"
    total = R.global_metrics(spark, base).first().total_revenue
    by_country = R.revenue_by_country(spark, base).agg(F.sum("revenue")).first()[0]
    assert abs(total - by_country) < 0.01
    minute_total = R.minute_global_metrics(spark, base).agg(F.sum("total_revenue")).first()[0]
    minute_by_country = R.minute_revenue_by_country(spark, base).agg(F.sum("revenue")).first()[0]
    assert abs(minute_total - minute_by_country) < 0.01
    from gamepulse.plans import inputs as I

    n_matches = I.cleaned(spark, base).where("event_type = 'match'").count()
    assert R.matches_by_country(spark, base).agg(F.sum("match_count")).first()[0] == n_matches


def test_player_win_rates(spark):
    ev = events(
        spark,
        {"event-type": "match", "time": T0, "user-a": "a", "user-b": "b", "winner": "a"},
        {"event-type": "match", "time": T0, "user-a": "b", "user-b": "a", "winner": "b"},
        {"event-type": "match", "time": T0, "user-a": "a", "user-b": "a", "winner": "a"},
        {"event-type": "match", "time": T0, "user-a": "c", "user-b": None, "winner": "x"},
        {"event-type": "MATCH", "time": T0, "user-a": "a", "user-b": "b", "winner": "a"},
        init("a"),
    )
    got = {r.user_id: (r.matches, r.wins, round(r.win_rate, 4)) for r in M.player_win_rates(ev).collect()}
    assert got == {"a": (3, 2, 0.6667), "b": (2, 1, 0.5), "c": (1, 0, 0.0)}


def test_lookup_with_changes_equals_full_merge(spark):
    prev = spark.createDataFrame(
        [("u1", "PT", 3, dt.datetime(2026, 3, 1)), ("u2", "US", 3, dt.datetime(2026, 3, 1)),
         ("u3", "DE", 2, dt.datetime(2026, 2, 28))],
        "user_id string, country string, batch_id bigint, updated_at timestamp",
    )
    ev = events(spark, init("u1", country="Norway"), init("u1", t=T0 - 5, country="Spain"), init("u4", country="Italy"),
                buy("u2", 1.0), init("u3", country=None), init(None, country="France"))
    now = dt.datetime(2026, 3, 2)
    full = sorted(tuple(r) for r in L.merge_state(prev, ev, 4, now).collect())
    inc = sorted(tuple(r) for r in L.with_changes(prev, L.merge_state(prev.limit(0), ev, 4, now)).collect())
    assert inc == full
    assert [(r[0], r[1], r[2]) for r in inc] == [
        ("u1", "Norway", 4), ("u2", "US", 3), ("u3", "DE", 2), ("u4", "Italy", 4)]
