"""Reports about users, on one small made-up set of events over three days."""

import datetime as dt

from gamepulse.operators import lookup as L
from gamepulse.operators import metrics as M
from tests.test_metrics import DAY0, buy, events, init, match

DAY = 86400
FIRST, SECOND, THIRD = (dt.date(2024, 1, d) for d in (1, 2, 3))
STATE = "user_id string, country string"


def _three_days(spark):
    return events(
        spark,
        init("ana", DAY0, "Norway", "IOS"), buy("ana", 5.0, DAY0 + 1800), buy("ana", 2.5, DAY0 + 3601),
        buy("bo", 7.5, DAY0), buy(None, 4.0, DAY0),
        match("ana", "bo", DAY0 + DAY), init("ana", DAY0 + DAY + 10, "Chile", "ANDROID"), buy("ana", 1.0, DAY0 + DAY + 20),
        init("bo", DAY0 + DAY, "Norway", "IOS"), buy("bo", 1.0, DAY0 + 2 * DAY),
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _seconds(df, *columns):
    """Rows with the named times as seconds after the first day's start."""
    return sorted(tuple(v.timestamp() - DAY0 if c in columns else v for c, v in r.asDict().items()) for r in df.collect())


def test_activity_and_spending(spark):
    seen = _three_days(spark)
    assert _seconds(M.user_activity_summary(seen), "first_event_time", "last_event_time") == [
        ("ana", 2, 3, 1, 8.5, 0, DAY + 20), ("bo", 1, 2, 0, 8.5, 0, 2 * DAY),
    ]
    assert _rows(M.top_spenders(seen)) == [(1, "ana", 8.5), (2, "bo", 8.5)]
    assert _rows(M.top_spenders(seen, 1)) == [(1, "ana", 8.5)]
    assert _rows(M.users_multi_country(seen)) == [("ana", 2)]


def test_daily_reports(spark):
    seen = _three_days(spark)
    assert _rows(M.daily_active_users(seen)) == [(FIRST, 2), (SECOND, 2), (THIRD, 1)]
    assert _rows(M.daily_new_users(seen, spark.createDataFrame([("ana", "Peru")], STATE))) == [(SECOND, 1)]
    assert _rows(M.daily_purchases_by_product(seen)) == [
        (FIRST, "coins_100", 4, 19.0), (SECOND, "coins_100", 1, 1.0), (THIRD, "coins_100", 1, 1.0),
    ]
    assert _rows(M.daily_revenue_by_platform(seen)) == [
        (FIRST, "IOS", 7.5), (FIRST, "Unknown", 11.5), (SECOND, "ANDROID", 1.0), (THIRD, "IOS", 1.0),
    ]
    assert _rows(M.daily_retention(seen)) == [(FIRST, 1, 1, 0, 0), (SECOND, 1, 1, 0, 0)]


def test_sessions_break_after_more_than_half_an_hour(spark):
    assert _seconds(M.user_sessions(_three_days(spark)), "session_start", "session_end") == [
        ("ana", 0, 1800, 2, 1, 0), ("ana", 3601, 3601, 1, 1, 0), ("ana", DAY, DAY + 20, 3, 1, 1),
        ("bo", 0, 0, 1, 1, 0), ("bo", DAY, DAY, 1, 0, 0), ("bo", 2 * DAY, 2 * DAY, 1, 1, 0),
    ]


def test_country_periods(spark):
    moves = [("Norway", 0), ("Norway", 50), ("Chile", 60), ("Chile", DAY), ("Norway", DAY + 5), ("Norway", 3 * DAY), ("Peru", 3 * DAY)]
    seen = events(
        spark, *[init("ana", DAY0 + t, c) for c, t in reversed(moves + moves[:3])],
        init("bo", DAY0, ""), init("bo", DAY0 + 1, None), init("bo", None, "Chile"), init(None), buy("cy", 1.0),
    )
    rows = L.country_periods(seen).collect()
    assert sorted((r.user_id, r.valid_from.timestamp() - DAY0, r.country, r.valid_to and r.valid_to.timestamp() - DAY0) for r in rows) == [
        ("ana", 0, "Norway", 60), ("ana", 60, "Chile", DAY + 5), ("ana", DAY + 5, "Norway", 3 * DAY), ("ana", 3 * DAY, "Peru", None),
        ("bo", 0, "", None),
    ]


def test_activity_without_a_known_country(spark):
    seen = events(spark, init("ana"), buy("ana", 1.0), buy("dee", 1.0), buy("dee", 1.0), match("dee", "ana"), match("eve", "fay"))
    assert _rows(M.unknown_country_activity(seen, spark.createDataFrame([("eve", "Peru")], STATE))) == [("dee", 2, 1)]


def test_tiers_and_player_progress(spark):
    def after(level):
        return {"coin-balance-after-match": 10 * level, "level-after-match": level, "device": "phone", "platform": "IOS"}

    def played(a, b, t, level_a, level_b, **more):
        sides = {"user-a-postmatch-info": level_a and after(level_a), "user-b-postmatch-info": level_b and after(level_b)}
        return match(a, b, DAY0 + t) | sides | more

    seen = events(
        spark,
        played("bo", "ana", 2, None, 3, **{"game-tier": 3, "duration": 90, "winner": "ana"}),
        played("ana", "bo", 1, 2, 5, **{"game-tier": 3, "duration": 30}),
        played("cy", "cy", 1, 7, 8, **{"game-tier": 3}),
        match("bo", None, DAY0),
    )
    assert _rows(M.match_tier_summary(seen)) == [(3, 3, 60.0, 2), (None, 1, None, 1)]
    assert {r.user_id: (r.coin_balance, r.level) for r in M.latest_player_progress(seen).collect()} == {
        "ana": (30, 3), "bo": (50, 5), "cy": (70, 7),
    }
