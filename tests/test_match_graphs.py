"""Win trading and matches at the same time against direct computations. All matches are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

from gamepulse.operators.concurrency import peak_concurrent_matches
from gamepulse.operators.win_trading import win_trading_groups

SCHEMA = "event_type string, user_a string, user_b string, winner string, duration long, event_time timestamp"
START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _trades():
    draw, pairs = random.Random(4), []
    for ring in range(4):  # rings in which everyone trades with the two next ones: a long way round
        names = [f"r{ring}-{draw.randrange(10**6)}" for _ in range(30)]
        pairs += [(names[i], names[(i + step) % 30]) for i in range(30) for step in (1, 2)]
    pairs += [(f"tail{i}", f"tail{i + 1}") for i in range(12)]
    pairs += [(f"tail{i}", f"tail{i + 2}") for i in range(12)]  # unravels from its ends
    pairs += [(f"x{draw.randrange(40)}", f"x{draw.randrange(40)}") for _ in range(120)]
    rows = []
    for a, b in pairs:
        for winner in [a, b] * 2:
            one, other = draw.sample([a, b], 2)
            rows.append(("match", one, other, winner, 60, START))
    rows += [("match", "hot", f"x{i % 40}", "hot", 60, START) for i in range(400)]
    rows += [("match", "x1", None, "x1", 60, START), ("match", None, None, None, 60, None), ("MATCH", "a", "b", "a", 60, START)]
    draw.shuffle(rows)
    return rows


def test_win_trading_groups_are_those_of_direct_peeling(spark, tmp_path):
    rows, wins, partners = _trades(), Counter(), defaultdict(set)
    for kind, a, b, winner, *_ in rows:
        if kind == "match" and a and b and a != b and winner in (a, b):
            wins[winner, b if winner == a else a] += 1
    for a, b in wins:
        if wins[a, b] >= 2 and wins[b, a] >= 2:
            partners[a].add(b)
    while few := {p for p, others in partners.items() if len(others) < 3}:
        partners = {p: others - few for p, others in partners.items() if p not in few}
    expected = {}
    for player in partners:
        group, todo = {player}, [player]
        while todo:
            new = partners[todo.pop()] - group
            group |= new
            todo += new
        expected[player] = (min(group), len(partners[player]))
    got = win_trading_groups(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/a").collect()
    assert len(set(g for g, _ in expected.values())) >= 5
    assert len(got) == len(expected) and {r.user_id: (r.group_id, r.partners) for r in got} == expected
    assert win_trading_groups(spark.createDataFrame(rows[:0], SCHEMA), f"{tmp_path}/b").count() == 0


def test_peaks_are_those_of_a_direct_count(spark, tmp_path):
    draw = random.Random(8)
    rows = [
        (draw.choice(["match", "match", "match", "init"]), "a", "b", "a", draw.choice([None, 0, -5, 30, 600, 3600, 9000, 10**6]),
         START + dt.timedelta(seconds=draw.choice([0, 3600, draw.randrange(40_000), 90_000 + draw.randrange(100)])))
        for _ in range(400)
    ] + [("match", "a", "b", "a", 2**62, START + dt.timedelta(days=3, minutes=5)), ("match", "a", "b", "a", 9, None)]
    runs = [(when.timestamp() - seconds, when.timestamp()) for kind, _, _, _, seconds, when in rows if kind == "match" and when and (seconds or 0) > 0]
    expected = {}
    for hour in {end // 3600 * 3600 for _, end in runs}:
        instants = {hour} | {t for run in runs for t in run if hour <= t < hour + 3600}
        expected[hour] = max((sum(start <= t < end for start, end in runs), -t) for t in instants)
    got = peak_concurrent_matches(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/a").collect()
    seconds = lambda when: when.astimezone(dt.timezone.utc).timestamp()
    assert {seconds(r.hour_start): (r.peak_matches, -seconds(r.peak_time)) for r in got} == expected
    assert peak_concurrent_matches(spark.createDataFrame(rows[:0], SCHEMA), f"{tmp_path}/b").count() == 0
