"""Cleaning rules on small frames: typed columns, whole payloads and rule checks."""

import json

import pytest

from gamepulse.operators import decode as D
from gamepulse.operators import rules as R
from gamepulse.plans.events import clean_payloads
from tests.conftest import raw_frame

RULES = [
    {"rule_pos": 1, "rule_type": "uppercase", "field": "platform", "event_types": ["init"], "mapping": None},
    {"rule_pos": 2, "rule_type": "uppercase", "field": "country", "event_types": ["init"], "mapping": None},
    {"rule_pos": 3, "rule_type": "map_id", "field": "country", "event_types": ["init"],
     "mapping": [{"from_value": "PT", "to_value": "Portugal"}, {"from_value": "NO", "to_value": "Norway"}]},
]

RULES_SCHEMA = (
    "rule_pos int, rule_type string, field string, event_types array<string>, "
    "mapping array<struct<from_value:string,to_value:string>>"
)


def _init(country, platform="ios", kind="init"):
    return json.dumps({"event-type": kind, "time": 1, "user-id": "u", "country": country, "platform": platform})


def test_rule_chain_on_typed_frame(spark):
    payloads = [_init("pt"), _init(" pt"), _init("Portugal"), _init("no", "Straße"), _init(None, None),
                _init("pt", kind="INIT"), _init("PT", kind="in-app-purchase")]
    events = R.apply_rules(D.decode_wide(raw_frame(spark, payloads)), R.rules_from_configs(RULES))
    got = [(r.country, r.platform) for r in events.orderBy("kafka_offset").collect()]
    assert got == [("Portugal", "IOS"), (" PT", "IOS"), ("PORTUGAL", "IOS"), ("Norway", "STRASSE"),
                   (None, None), ("pt", "ios"), ("PT", "ios")]


def test_single_rules_are_idempotent(spark):
    events = D.decode_wide(raw_frame(spark, [_init("pt", "Android"), _init("PT", None)]))
    upper = R.rules_from_configs(RULES[:1])
    once = R.apply_rules(events, upper)
    twice = R.apply_rules(once, upper)
    assert once.select("platform").collect() == twice.select("platform").collect()
    mapped = R.apply_rules(events, R.rules_from_configs(RULES[2:]))
    assert [r.country for r in mapped.orderBy("kafka_offset").collect()] == ["pt", "Portugal"]


def test_clean_payload_keeps_other_keys(spark):
    # Made-up payloads for the test; the last one is deliberately not JSON.
    payloads = [
        '{"event-type":"init","time":1,"user-id":42,"country":"pt","platform":"ios","client-version":"1.2","x":{"y":[1,2]}}',
        '{"event-type":"init","time":1,"user-id":null,"country":null}',
        '{"event-type":"match","user-a":7,"country":"pt"}',
        '{"event-type":"init","country":"a","country":"pt"}',
        "not json",
    ]
    rows = clean_payloads(raw_frame(spark, payloads), R.rules_from_configs(RULES)).orderBy("kafka_offset").collect()
    got = [json.loads(r.clean_payload) for r in rows]
    assert got[0] == {"event-type": "init", "time": 1, "user-id": "42", "country": "Portugal",
                      "platform": "IOS", "client-version": "1.2", "x": {"y": [1, 2]}}
    assert got[1] == {"event-type": "init", "time": 1, "user-id": None, "country": None}
    assert got[2] == {"event-type": "match", "user-a": 7, "country": "pt"}
    assert got[3] == {"event-type": "init", "country": "Portugal"}
    assert len(rows) == 4


def test_clean_payload_keeps_all_digits(spark):
    # Made-up payloads; a float holds only some of these digits.
    digits = "0.1234567890123456789012345678901234567890123"
    payloads = [f'{{"x":[{{"y":{digits}}}],"price":1.50,"user-id":5.0,"country":"pt","zone":1}}', "{}"]
    rows = clean_payloads(raw_frame(spark, payloads), R.rules_from_configs(RULES)).orderBy("kafka_offset").collect()
    want = f'{{"country":"pt","price":1.5,"user-id":"5.0","x":[{{"y":{digits}}}],"zone":1}}'
    assert [r.clean_payload for r in rows] == [want, "{}"]


def test_rule_problems(spark):
    rows = [
        (1, "uppercase", "platform", ["init"], None),
        (2, "lowercase", "country", None, None),
        (3, "map_id", "", [], []),
        (4, "map_id", "country", None, [("PT", "Portugal"), ("PT", "Portugal"), (None, "x")]),
        (5, "map_id", "country", None, [("PT", "Portugal"), ("PT", "Portugal (PT)")]),
    ]
    table = spark.createDataFrame(rows, RULES_SCHEMA)
    got = sorted(tuple(r) for r in R.rule_problems(table).collect())
    assert got == [(2, "unknown_type"), (3, "no_field"), (3, "no_mapping"), (4, "bad_mapping"), (5, "bad_mapping")]
    assert R.rule_problems(spark.createDataFrame(RULES, RULES_SCHEMA)).count() == 0


def test_bad_rules_fail_before_use():
    with pytest.raises(ValueError):
        R.rules_from_configs([{"rule_pos": 1, "rule_type": "lowercase", "field": "country"}])
    with pytest.raises(ValueError):
        R.rules_from_configs([{"rule_pos": 1, "rule_type": "uppercase", "field": ""}])


def test_rule_problems_match_sql(spark, tmp_path):
    import duckdb

    from gamepulse.plans.events import RULE_PROBLEMS_SQL

    rows = [
        (1, "uppercase", "platform", ["init"], None),
        (2, "lowercase", "", None, None),
        (3, "map_id", "country", None, None),
        (4, "map_id", "country", None, [("PT", "Portugal"), (None, "x")]),
        (5, "map_id", "country", None, [("PT", "Portugal"), ("PT", "Portugal"), ("PT", "Portugal (PT)")]),
        (6, "map_id", "country", ["init"], [("PT", "Portugal"), ("NO", "Norway")]),
    ]
    table = spark.createDataFrame(rows, RULES_SCHEMA)
    path = str(tmp_path / "clean_rules.parquet")
    table.coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW clean_rules AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = sorted(con.execute(RULE_PROBLEMS_SQL).fetchall())
    assert sorted(tuple(r) for r in R.rule_problems(table).collect()) == want
    assert want == [(2, "no_field"), (2, "unknown_type"), (3, "no_mapping"), (4, "bad_mapping"), (5, "bad_mapping")]
