"""Contract checks for raw events.

The contracts are a small configuration table: one row per field of each event
kind (dotted paths for nested keys, the empty path for the event object). It
is read once on the driver and goes to the tasks with the checks, so validating a
message is a narrow, shuffle-free step over its parsed payload.

Reasons are ``check:path`` strings: ``required``, ``type``, ``enum``,
``minimum``, ``min_length``, ``max_length`` and ``undeclared`` (a key not
listed under a closed object; the path is the key's own). Checks other than
``required`` and ``type`` run only on values of an allowed type. A kind
without a contract gives ``unknown_kind``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from types import NoneType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import json_objects as O

UNKNOWN_KIND = "unknown_kind"


@dataclass(frozen=True)
class FieldRule:
    path: tuple[str, ...]
    json_types: tuple[str, ...]
    required: bool
    enum_values: tuple[str, ...] | None
    min_length: int | None
    max_length: int | None
    minimum: float | None
    closed: bool

    @property
    def dotted(self) -> str:
        return ".".join(self.path)


def load_contracts(contract_table: DataFrame) -> dict[str, list[FieldRule]]:
    rows = contract_table.collect()
    contracts: dict[str, dict[str, FieldRule]] = defaultdict(dict)
    for r in rows:
        path = tuple(p for p in (r["field_path"] or "").split(".") if p)
        contracts[r["event_type"]][r["field_path"] or ""] = FieldRule(
            path=path,
            json_types=tuple(r["json_types"] or ()),
            required=bool(r["required"]),
            enum_values=tuple(r["enum_values"]) if r["enum_values"] is not None else None,
            min_length=r["min_length"],
            max_length=r["max_length"],
            minimum=r["minimum"],
            closed=bool(r["closed"]),
        )
    return {k: sorted(v.values(), key=lambda f: f.path) for k, v in contracts.items()}


ABSENT = object()
_TYPE_NAMES = {str: "string", int: "integer", float: "number", bool: "boolean", NoneType: "null", dict: "object", list: "array"}


def _value_at(doc, path: tuple[str, ...]):
    for key in path:
        doc = doc.get(key, ABSENT) if type(doc) is dict else ABSENT
    return doc


def _field_reasons(rule: FieldRule, listed: frozenset[str], doc: dict) -> Iterator[str]:
    """What is wrong with one field of an event; ``listed`` are the keys declared below it."""
    value, dotted = _value_at(doc, rule.path), rule.dotted
    if value is ABSENT:
        if rule.required and type(_value_at(doc, rule.path[:-1])) is dict:
            yield f"required:{dotted}"
        return
    if rule.closed and type(value) is dict:
        for key in value.keys() - listed:
            yield f"undeclared:{dotted}.{key}" if dotted else f"undeclared:{key}"
    if not rule.path:
        return
    kind = _TYPE_NAMES[type(value)]
    if rule.json_types and kind not in rule.json_types and not (kind == "integer" and "number" in rule.json_types):
        yield f"type:{dotted}"
        return
    if rule.enum_values is not None and value is not None:
        if (value if kind == "string" else O.write_json(value)) not in rule.enum_values:
            yield f"enum:{dotted}"
    if rule.minimum is not None and kind in ("integer", "number") and O.double_of(value) < rule.minimum:
        yield f"minimum:{dotted}"
    if kind == "string":
        if rule.min_length is not None and len(value) < rule.min_length:
            yield f"min_length:{dotted}"
        if rule.max_length is not None and len(value) > rule.max_length:
            yield f"max_length:{dotted}"


def _judge(contracts: dict[str, list[FieldRule]]):
    """A function from payloads to the columns ``event_type`` and ``reasons``, which is NULL if there is no event."""
    below = {
        kind: [(f, frozenset(g.path[-1] for g in fields if g.path and g.path[:-1] == f.path)) for f in fields]
        for kind, fields in contracts.items()
    }

    def reasons(doc: dict) -> list[str]:
        fields = below.get(O.text_of(doc.get("event-type")))
        if fields is None:
            return [UNKNOWN_KIND]
        return sorted({reason for rule, listed in fields for reason in _field_reasons(rule, listed, doc)})

    def judge(payloads: list[bytes | None]) -> dict[str, pa.Array]:
        docs = [O.parse_object(payload) for payload in payloads]
        found = [None if doc is None else reasons(doc) for doc in docs]
        ends = [0, *accumulate(len(f or ()) for f in found)]
        starts = [None if f is None else start for f, start in zip(found, ends)] + ends[-1:]
        return {
            "event_type": O.texts([doc or {} for doc in docs], "event-type"),
            "reasons": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), O.strings([r for f in found for r in f or ()])),
        }

    return judge


def judged(
    raw: DataFrame, contracts: dict[str, list[FieldRule]], keep=("kafka_partition", "kafka_offset", "broker_ts", "payload")
) -> DataFrame:
    """``keep``, ``event_type`` and sorted ``reasons`` of every message; no reasons, but NULL, if it is not one JSON object."""
    return O.with_payload_columns(raw, keep, "event_type string, reasons array<string>", _judge(contracts))


def validate(raw: DataFrame, contracts: dict[str, list[FieldRule]]) -> DataFrame:
    """One row per parseable message: position, kind, validity and sorted reasons."""
    position = ("kafka_partition", "kafka_offset")
    return judged(raw, contracts, position).where("reasons IS NOT NULL").select(
        *position, "event_type", (F.size("reasons") == 0).alias("is_valid"), "reasons"
    )


def sort_by_outcome(raw: DataFrame, contracts: dict[str, list[FieldRule]]) -> DataFrame:
    """Every message with its payload, reasons and ``outcome``: valid, invalid or unparseable."""
    unparseable = F.col("reasons").isNull()
    return judged(raw, contracts).select(
        "kafka_partition", "kafka_offset", "broker_ts", "payload", "event_type",
        F.when(unparseable, F.array(F.lit("unparseable"))).otherwise(F.col("reasons")).alias("reasons"),
        F.when(unparseable, "unparseable").when(F.size("reasons") == 0, "valid").otherwise("invalid").alias("outcome"),
    )


def violation_summary(report: DataFrame) -> DataFrame:
    """Messages per (event kind, reason) from a validation report."""
    return (
        # explode_outer: a plain explode makes the optimizer infer a
        # non-empty filter and recompute the reasons below the projection.
        report.select("event_type", F.explode_outer("reasons").alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("event_type", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
