"""Decoding checked against a plain-Python reading of the same payloads."""

import json

import pytest

from gamepulse.operators import decode as D
from gamepulse.sources import tables as T
from tests.conftest import raw_frame


def _py_object(payload: bytes):
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        text = text[1:]
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _py_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return None


def _py_long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decode_matches_python(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    raw = T.raw_events(spark, base)
    expected = {}
    bad = 0
    for r in raw.collect():
        doc = None if r.payload is None else _py_object(bytes(r.payload))
        if doc is None:
            bad += 1
            continue
        t = doc.get("time")
        expected[(r.kafka_partition, r.kafka_offset)] = (
            _py_text(doc.get("event-type")),
            _py_text(doc.get("user-id")),
            _py_text(doc.get("country")),
            _py_text(doc.get("user-a")),
            _py_long(doc.get("game-tier")),
            t if isinstance(t, int) and not isinstance(t, bool) else None,
        )
    got = {
        (r.kafka_partition, r.kafka_offset): (r.event_type, r.user_id, r.country, r.user_a, r.game_tier, r.time)
        for r in D.decode_wide(raw)
        .join(D.decode_init(raw).select("kafka_partition", "kafka_offset", "time"), ["kafka_partition", "kafka_offset"])
        .collect()
    }
    assert got == expected
    assert D.unparseable(raw).count() == bad
    assert raw.count() == len(got) + bad


def test_dirty_payloads(spark):
    # Made-up payloads for the test, deliberately broken in the ways the topic can be.
    payloads = [
        '{"event-type":"init","time":7,"user-id":42,"country":"PT","platform":"ios"}',
        '{"event-type":"match","time":"7","game-tier":5.0,"duration":1.5,"user-a":42}',
        '﻿{"event-type":"init","time":1}',
        '{"event-type":"init","time":1,"time":2}',
        '{"event-type": "init", "time"',
        '[{"event-type":"init"}]',
        "null",
        "ping",
        "",
        "{}",
        '{"a":1} trailing',
        '{"event-type":"match","time":99999999999999,"user-a-postmatch-info":{"device":"x","level-after-match":3}}',
    ]
    raw = raw_frame(spark, payloads)
    rows = {r.kafka_offset: r for r in D.decode_wide(raw).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 9, 11]
    assert rows[0].user_id == "42" and rows[0].event_time is not None
    assert rows[1].event_time is None and rows[1].game_tier is None and rows[1].duration is None
    assert rows[1].user_a == "42"
    assert rows[2].event_type == "init"
    assert rows[3].event_time.timestamp() == 2
    assert rows[9].event_type is None
    assert rows[11].event_time is None  # beyond year 9999
    info = rows[11].user_a_postmatch_info
    assert info.device == "x" and info.level_after_match == 3 and info.coin_balance_after_match is None
    assert rows[11].user_b_postmatch_info is None
    rejected = {r.kafka_offset: r.payload_text for r in D.unparseable(raw).collect()}
    assert sorted(rejected) == [4, 5, 6, 7, 8, 10]


def test_normalize_user_id(spark):
    payloads = [
        '{"user-id": 42}', '{"user-id": -1}', '{"user-id": "Ab "}', '{"user-id": null}',
        '{}', '{"user-id": 1.5}', '{"user-id": {"a": 1}}', '{"event-type": "x", "user-id": true}',
        '{"user-id": 5.0}', '{"user-id": 100.00}', '{"user-id": 12345678901234567890}',
    ]
    got = [r.user_id for r in D.user_id_text(raw_frame(spark, payloads)).orderBy("kafka_offset").collect()]
    assert got == ["42", "-1", "Ab ", None, None, "1.5", '{"a":1}', "true", "5.0", "100.0", "12345678901234567890"]


def test_text_after_the_object_is_refused(spark):
    # Deliberately malformed payloads.
    payloads = ['{"event-type":"init"} {"b":2}', '{"event-type":"init"} x}', '{"event-type":"init"},{}', '{"a":1},5],{}', ' {"event-type":"init"} \n']
    assert [r.event_type for r in D.decode_wide(raw_frame(spark, payloads)).collect()] == ["init"]
    assert D.unparseable(raw_frame(spark, payloads)).count() == 4


def test_event_columns_need_no_variant_of_the_whole_payload(spark):
    # Made-up payloads; the last value of a repeated key counts, whatever its type.
    payloads = [
        '{"user-a-postmatch-info":{"device":"x"},"user-a-postmatch-info":5,"other":[1]}',
        '{"user-a-postmatch-info":[1],"user-b-postmatch-info":{"device":"y"}}',
    ]
    events = D.decode_wide(raw_frame(spark, payloads))
    assert "parseJson" not in events._jdf.queryExecution().executedPlan().toString()
    rows = events.orderBy("kafka_offset").collect()
    assert [r.user_a_postmatch_info for r in rows] == [None, None]
    assert [r.user_b_postmatch_info and r.user_b_postmatch_info.device for r in rows] == [None, "y"]


def test_event_columns_need_no_variants(spark):
    # Made-up payloads with values at the edges of the column types.
    payloads = [
        '{"user-id":12345678901234567890,"country":true,"winner":"\\ud800x","time":9223372036854775808,"purchase_value":-0.0}',
        '{"user-id":"a","time":1,"time":2.0,"purchase_value":1e400,"duration":9223372036854775807}',
        '{"purchase_value":NaN}',
    ]
    events = D.decode_wide(raw_frame(spark, payloads))
    assert "variant" not in events._jdf.queryExecution().executedPlan().toString().lower()
    rows = events.orderBy("kafka_offset").collect()
    assert [(r.user_id, r.country, r.winner) for r in rows] == [("12345678901234567890", None, "?x"), ("a", None, None)]
    assert [(r.event_time, r.duration) for r in rows] == [(None, None), (None, 2**63 - 1)]
    assert [str(r.purchase_value) for r in rows] == ["0.0", "inf"]
