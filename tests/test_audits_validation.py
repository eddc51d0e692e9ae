"""Contract checks and raw-topic audits on small, deliberately dirty messages."""

import json

from gamepulse.operators import audits as A
from gamepulse.operators import decode as D
from gamepulse.operators import validation as V
from tests.conftest import raw_frame

CONTRACT_SCHEMA = (
    "event_type string, field_path string, json_types array<string>, required boolean, "
    "enum_values array<string>, min_length int, max_length int, minimum double, closed boolean"
)

CONTRACT = [
    ("init", "", ["object"], True, None, None, None, None, True),
    ("init", "event-type", ["string"], True, ["init"], None, None, None, None),
    ("init", "time", ["integer"], True, None, None, None, 0.0, None),
    ("init", "user-id", ["string", "integer"], True, None, 1, 5, 0.0, None),
    ("match", "", ["object"], True, None, None, None, None, True),
    ("match", "event-type", ["string"], True, ["match"], None, None, None, None),
    ("match", "info", ["object"], False, None, None, None, None, True),
    ("match", "info.level", ["integer"], True, None, None, None, 0.0, None),
    ("match", "score", ["number"], False, None, None, None, 1.0, None),
]


def test_validation_reasons(spark):
    contracts = V.load_contracts(spark.createDataFrame(CONTRACT, CONTRACT_SCHEMA))
    # Made-up events for the test, each breaking the contract in its own way.
    payloads = [
        '{"event-type":"init","time":1,"user-id":"abc"}',
        '{"event-type":"init","time":-1,"user-id":""}',
        '{"event-type":"init","time":1.0,"user-id":-3,"extra":1}',
        '{"event-type":"init","user-id":"abcdef"}',
        '{"event-type":"init","time":null,"user-id":null}',
        '{"event-type":"match","info":{"lvl":1}}',
        '{"event-type":"match","info":"x","score":0.5}',
        '{"event-type":"match","score":3}',
        '{"event-type":"MATCH"}',
        "{}",
        "[1]",
    ]
    rows = V.validate(raw_frame(spark, payloads), contracts).orderBy("kafka_offset").collect()
    got = [(r.is_valid, list(r.reasons)) for r in rows]
    assert got == [
        (True, []),
        (False, ["min_length:user-id", "minimum:time"]),
        (False, ["minimum:user-id", "type:time", "undeclared:extra"]),
        (False, ["max_length:user-id", "required:time"]),
        (False, ["type:time", "type:user-id"]),
        (False, ["required:info.level", "undeclared:info.lvl"]),
        (False, ["minimum:score", "type:info"]),
        (True, []),
        (False, ["unknown_kind"]),
        (False, ["unknown_kind"]),
    ]


def test_validation_needs_no_variants(spark):
    contracts = V.load_contracts(spark.createDataFrame(CONTRACT, CONTRACT_SCHEMA))
    report = V.validate(raw_frame(spark, ["{}"]), contracts)
    assert "variant" not in report._jdf.queryExecution().executedPlan().toString().lower()
    assert [r.reasons for r in report.collect()] == [["unknown_kind"]]


def _match(a, b, winner, t=100):
    return json.dumps({"event-type": "match", "time": t, "user-a": a, "user-b": b, "winner": winner})


def test_match_consistency(spark):
    payloads = [_match("a", "b", "a"), _match("a", "b", "c"), _match("a", "a", "a"), _match("a", "a", None),
                _match(None, "b", None), '{"event-type":"MATCH","user-a":"a","user-b":"a"}']
    events = D.decode_wide(raw_frame(spark, payloads))
    got = sorted((r.kafka_offset, r.problem) for r in A.match_consistency(events).collect())
    assert got == [(1, "winner_not_player"), (2, "same_players"), (3, "same_players"),
                   (3, "winner_not_player"), (4, "winner_not_player")]


def test_activity_before_init(spark):
    payloads = [
        json.dumps({"event-type": "in-app-purchase", "time": 10, "user-id": "u1", "purchase_value": 1}),
        json.dumps({"event-type": "init", "time": 20, "user-id": "u1", "country": "PT"}),
        json.dumps({"event-type": "in-app-purchase", "time": 30, "user-id": "u1", "purchase_value": 1}),
        _match("u1", "u2", "u1", t=40),
        json.dumps({"event-type": "in-app-purchase", "time": 20, "user-id": "u1"}),
        json.dumps({"event-type": "in-app-purchase", "user-id": "u3"}),
    ]
    events = D.decode_wide(raw_frame(spark, payloads))
    got = sorted(tuple(r) for r in A.activity_before_init(events).collect())
    # Offset 4 has the init's event time but arrives later, so it comes after the init.
    assert got == [(0, 0, "actor", "u1"), (0, 3, "opponent", "u2")]


def test_duplicates_and_lateness(spark):
    same = '{"event-type":"init","time":1772409600}'
    payloads = [same, same, '{"event-type": "init", "time":1772409600}', same, "x", "x"]
    raw = raw_frame(spark, payloads)
    dups = sorted((r.payload_text, r.deliveries) for r in A.duplicate_deliveries(raw).collect())
    assert dups == sorted([(same, 3), ("x", 2)])
    late = A.late_event_report(D.decode_wide(raw)).collect()
    assert [(r.messages, r.late, r.early) for r in late] == [(4, 0, 0)]
    assert abs(late[0].max_lag_seconds - 3.0) < 1e-9
