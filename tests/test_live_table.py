"""The event table while it is appended to, packed, read by user and cleared of a user. All rows are made up."""

import datetime as dt
import random
import uuid
from collections import Counter

import pytest

from gamepulse.operators.decode import EVENT_COLUMNS
from gamepulse.sinks import live_table as LT

SCHEMA = f"event_type STRING, {LT.VALUES_DDL}"
KINDS = ["init", "match", "MATCH", " init", "", None, "it's \\ odd/é", "7"]


def _rows(count, seed):
    draw = random.Random(seed)
    user = lambda: draw.choice([None, "", "hot", "hot", *(f"u{i}" for i in range(40))])
    rows = []
    for _ in range(count):
        when = draw.choice([None, dt.datetime(2026, 2, draw.randrange(1, 12), draw.randrange(24))])
        rows.append((draw.choice(KINDS), user(), draw.choice([None, "", "Peru"]), None, user(), user(), user(), 3, None, 1.5, None, when))
    return rows + rows[:5]


def _content(frame):
    return Counter(tuple(r) for r in frame.select(*EVENT_COLUMNS).collect())


@pytest.fixture
def table(spark, tmp_path):
    name = f"live_{uuid.uuid4().hex[:8]}.events"
    for _ in range(2):
        LT.create_table(spark, name, f"{tmp_path}/events")
    assert LT.read_table(spark, name).count() == 0
    return name


def _append(spark, table, number, rows):
    LT.append_load(spark, spark.createDataFrame(rows, SCHEMA), table, number)


def test_packing_keeps_all_rows_and_merges_files(spark, table):
    loads = [_rows(60, seed) for seed in range(5)]
    for number, rows in enumerate(loads):
        _append(spark, table, number, rows)
    _append(spark, table, 4, _rows(9, 99))  # a replay
    everything = _content(spark.createDataFrame(sum(loads, []), SCHEMA))
    assert _content(LT.read_table(spark, table)) == everything
    old = LT.read_table(spark, table)
    LT.compact(spark, table)
    files = spark.table(table).inputFiles()
    partitions = spark.createDataFrame(sum(loads, []), SCHEMA).selectExpr("event_type", "date(event_time)").distinct().count()
    assert len(files) == partitions
    assert _content(LT.read_table(spark, table)) == everything == _content(old)
    LT.compact(spark, table)
    assert sorted(spark.table(table).inputFiles()) == sorted(files)

    late = [next(r for r in loads[0] if r[0])]
    _append(spark, table, 5, late)
    LT.compact(spark, table)
    assert len(set(files) - set(spark.table(table).inputFiles())) == 1
    assert _content(LT.read_table(spark, table)) == everything + _content(spark.createDataFrame(late, SCHEMA))


def test_appends_and_failures_during_a_run(spark, table, monkeypatch):
    first, second = _rows(50, 1), _rows(50, 2)
    _append(spark, table, 0, first)
    add_version = LT._add_version

    def fail(*args):
        add_version(*args)
        raise OSError("made up for the test")

    monkeypatch.setattr(LT, "_add_version", fail)
    with pytest.raises(OSError):
        LT.compact(spark, table)
    assert _content(LT.read_table(spark, table)) == _content(spark.createDataFrame(first, SCHEMA))

    def append_meanwhile(*args):
        _append(spark, table, 1, second)
        return add_version(*args)

    monkeypatch.setattr(LT, "_add_version", append_meanwhile)
    LT.compact(spark, table)
    everything = _content(spark.createDataFrame(first + second, SCHEMA))
    assert _content(LT.read_table(spark, table)) == everything

    def compact_meanwhile(*args):
        monkeypatch.setattr(LT, "_add_version", add_version)
        LT.compact(spark, table)
        return add_version(*args)

    monkeypatch.setattr(LT, "_add_version", compact_meanwhile)
    with pytest.raises(RuntimeError, match="another job"):
        LT.compact(spark, table)
    assert _content(LT.read_table(spark, table)) == everything


def test_erased_user_is_in_no_current_file(spark, table):
    rows = _rows(300, 3) + [("init", "once", None, None, None, None, None, None, None, None, None, dt.datetime(2026, 2, 3))]
    _append(spark, table, 0, rows[:200])
    LT.compact(spark, table)
    _append(spark, table, 1, rows[200:])
    LT.compact(spark, table)
    before = spark.table(table).inputFiles()
    LT.erase_user(spark, table, "once")
    assert len(set(before) - set(spark.table(table).inputFiles())) == 1
    for user in ("hot", "nobody", "hot"):
        LT.erase_user(spark, table, user)
        left = [r for r in rows if "hot" not in (r[1], *r[4:7]) and r[1] != "once"]
        if user == "hot":
            assert _content(LT.read_table(spark, table)) == _content(spark.createDataFrame(left, SCHEMA))
    used = spark.table(table).inputFiles()
    assert not any(b"hot" in open(path.removeprefix("file://"), "rb").read() for path in used)
    unused = LT.unused_folders(spark, table)
    assert unused and not any(folder.removeprefix("file:") in path for folder in unused for path in used)


def test_one_users_week_opens_few_files(spark, table):
    rows = [r if i % 40 == 0 else (*r[:4], None, *r[5:]) if i % 2 else (r[0], None, *r[2:]) for i, r in enumerate(_rows(3000, 4))]
    _append(spark, table, 0, rows)
    LT.compact(spark, table, pack_rows=4)
    everything = spark.table(table)
    assert _content(everything) == _content(spark.createDataFrame(rows, SCHEMA))
    first, last = dt.date(2026, 2, 2), dt.date(2026, 2, 4)
    for user in ("hot", "u7", "", "nobody"):
        got = LT.read_user(spark, table, user, first, last)
        theirs = [r for r in rows if user in (r[1], r[4]) and r[-1] and first <= r[-1].date() <= last]
        assert _content(got) == _content(spark.createDataFrame(theirs, SCHEMA))
        assert len(got.inputFiles()) < 0.1 * len(everything.inputFiles())
