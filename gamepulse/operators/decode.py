"""Decoding raw messages into the canonical event frame.

A payload is parsed once. The event columns are read from it in Python, and it becomes a
variant where jobs need a few members of any type. Messages whose payload is not one JSON
object are split off to a reject output rather than decoded into empty rows.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import json_objects as O
from gamepulse.functions import json_values as J
from gamepulse.functions.events import epoch_to_timestamp, looks_like_object, payload_text

POSITION = ("kafka_partition", "kafka_offset")

POSTMATCH_TYPE = (
    "struct<coin_balance_after_match:bigint,level_after_match:bigint,"
    "device:string,platform:string>"
)

# Canonical frame: wire key, column, type family.
TEXT_FIELDS = (
    ("event-type", "event_type"),
    ("user-id", "user_id"),
    ("country", "country"),
    ("platform", "platform"),
    ("user-a", "user_a"),
    ("user-b", "user_b"),
    ("winner", "winner"),
)

EVENT_COLUMNS = (
    "event_type", "user_id", "country", "platform", "user_a", "user_b", "winner",
    "game_tier", "duration", "purchase_value", "product_id", "event_time",
)

WIDE_COLUMNS = (
    ("kafka_partition", "kafka_offset", "broker_ts")
    + EVENT_COLUMNS
    + ("user_a_postmatch_info", "user_b_postmatch_info")
)


def _doc_expr() -> Column:
    """The payload as a variant, NULL unless it is one JSON object and nothing else.

    The JSON parser stops after the first value. So the text is parsed as the
    first element of an array that ends with the text's own hash: with anything
    after the object, the array is malformed or its second element another.
    """
    text = payload_text(F.col("payload"))
    mark = F.xxhash64(text)
    pair = F.when(looks_like_object(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    whole = lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(pair), whole)[0]  # a lambda, so that the text is parsed once


def parse_messages(raw: DataFrame) -> DataFrame:
    """Add ``doc``, the payload as a variant, NULL unless it is one JSON object."""
    return raw.withColumn("doc", _doc_expr())


def parsed_objects(raw: DataFrame) -> DataFrame:
    """Messages holding one JSON object, with ``doc`` parsed exactly once.

    A filter on the parsed value would be pushed below the projection that
    parses it, parsing every payload twice; exploding a zero-or-one element
    array drops unparseable messages in the same step that parses them.
    """
    return raw.select(
        *raw.columns, F.explode(F.array_compact(F.array(_doc_expr()))).alias("doc")
    )


def slot(path: tuple[str, ...]) -> str:
    return "_" + "__".join(k.replace("-", "_") for k in path)


def with_members(parsed: DataFrame, paths, keep=()) -> DataFrame:
    """Extract each path's value and its type tag, once, as columns.

    ``<slot>`` holds the value as a variant and ``<slot>_t`` its tag. Three
    projections keep Spark from re-extracting a value for every typed view
    derived from it.
    """
    doc = F.col("doc")
    paths = list(dict.fromkeys(paths))
    values = parsed.select(*keep, *[(J.member(doc, *p) if p else doc).alias(slot(p)) for p in paths])
    return values.select(
        "*", *[J.type_tag(F.col(slot(p))).alias(slot(p) + "_t") for p in paths]
    )


def _m(path: tuple[str, ...]) -> tuple[Column, Column]:
    return F.col(slot(path)), F.col(slot(path) + "_t")


def _text(*path: str) -> Column:
    return J.text_of(*_m(path))


def _long(*path: str) -> Column:
    return J.long_of(*_m(path))


POSTMATCH_FIELDS = (
    ("user-a-postmatch-info", "user_a_postmatch_info"),
    ("user-b-postmatch-info", "user_b_postmatch_info"),
)
EVENT_TYPE = (
    "event_type string, user_id string, country string, platform string, user_a string, user_b string, winner string, "
    "game_tier bigint, duration bigint, purchase_value double, product_id string, time bigint, "
    f"user_a_postmatch_info {POSTMATCH_TYPE}, user_b_postmatch_info {POSTMATCH_TYPE}"
)


def _postmatch(docs: list[dict], key: str) -> pa.Array:
    """The post-match structs, NULL where the member is not an object."""
    infos = [doc.get(key) for doc in docs]
    found = [info for info in infos if type(info) is dict]
    fields = {
        "coin_balance_after_match": O.longs(found, "coin-balance-after-match"),
        "level_after_match": O.longs(found, "level-after-match"),
        "device": O.texts(found, "device"),
        "platform": O.texts(found, "platform"),
    }
    place = count()
    places = pa.array([next(place) if type(info) is dict else None for info in infos], pa.int64())
    return pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(places)


def _event_members(payloads: list[bytes | None]) -> dict[str, pa.Array]:
    """The columns of ``EVENT_TYPE``, and whether each payload is one JSON object."""
    parsed = [O.parse_object(payload) for payload in payloads]
    docs = [doc or {} for doc in parsed]
    return {
        **{name: O.texts(docs, key) for key, name in TEXT_FIELDS},
        "game_tier": O.longs(docs, "game-tier"),
        "duration": O.longs(docs, "duration"),
        "purchase_value": pa.array([O.double_of(doc.get("purchase_value")) for doc in docs], pa.float64()),
        "product_id": O.texts(docs, "product-id"),
        "time": O.longs(docs, "time"),
        **{name: _postmatch(docs, key) for key, name in POSTMATCH_FIELDS},
        "is_object": pa.array([doc is not None for doc in parsed], pa.bool_()),
    }


def read_events(raw: DataFrame, keep=("kafka_partition", "kafka_offset", "broker_ts", "payload")) -> DataFrame:
    """``keep`` and the event members of every message; ``is_object`` tells whether its payload is one JSON object."""
    return O.with_payload_columns(raw, keep, f"{EVENT_TYPE}, is_object boolean", _event_members)


def decode_read(read: DataFrame, keep=("kafka_partition", "kafka_offset", "broker_ts")) -> DataFrame:
    """Typed event columns of those messages from ``read_events`` that hold one JSON object."""
    event_time = epoch_to_timestamp(F.col("time")).alias("event_time")
    columns = [event_time if name == "event_time" else F.col(name) for name in WIDE_COLUMNS[3:]]
    return read.where("is_object").select(*keep, *columns)


def decode_wide(raw: DataFrame) -> DataFrame:
    """One typed row per message holding one JSON object; other messages drop out."""
    keep = ("kafka_partition", "kafka_offset", "broker_ts")
    return decode_read(read_events(raw, keep), keep)


INIT_PATHS = [("event-type",), ("time",), ("user-id",), ("country",), ("platform",)]


def decode_init(raw: DataFrame) -> DataFrame:
    """The narrow init frame: kind, raw integer time, user, country, platform."""
    members = with_members(parsed_objects(raw), INIT_PATHS, POSITION)
    return members.select(
        *POSITION,
        _text("event-type").alias("event_type"),
        _long("time").alias("time"),
        _text("user-id").alias("user_id"),
        _text("country").alias("country"),
        _text("platform").alias("platform"),
    )


def _is_object(payloads: list[bytes | None]) -> dict[str, pa.Array]:
    return {"is_object": pa.array([O.parse_object(payload) is not None for payload in payloads], pa.bool_())}


def unparseable(raw: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object, with their text for inspection."""
    columns = ("kafka_partition", "kafka_offset", "broker_ts", "payload")
    return rejected(O.with_payload_columns(raw, columns, "is_object boolean", _is_object))


def rejected(read: DataFrame) -> DataFrame:
    """The messages without one JSON object, of those whose ``is_object`` is known."""
    return read.where("NOT is_object").select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("payload_text"),
    )


def user_id_text(raw: DataFrame) -> DataFrame:
    """``user-id`` of every parseable message as text, on every kind.

    Strings stay as sent, integers become decimal text, other values their
    compact JSON text; absent and JSON null stay NULL.
    """
    members = with_members(parsed_objects(raw), [("user-id",)], POSITION)
    x, t = _m(("user-id",))
    return members.select(*POSITION, F.when(t != "VOID", J.json_text_of(x, t)).alias("user_id"))
