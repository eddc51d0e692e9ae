"""Configurable cleaning rules.

A rule rewrites one top-level field of the events whose kind it lists (an
empty or missing list means every kind). Rules run in configured order and
each sees the result of the ones before it. The same rule object rewrites a
typed column of the canonical frame and a value inside the JSON payload, so
batch, streaming, typed and lossless cleaning agree.

New rule types are registered by name with :func:`register_rule`; the other
keys of a rule's configuration become the factory's keyword arguments. A
rule's expressions may wrap a ``pandas_udf`` when built-in functions cannot
express it.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import json_objects as O
from gamepulse.functions import json_values as J


@dataclass(frozen=True)
class Rule:
    """Base class: a field, the kinds it applies to, and two rewrites."""

    field: str
    event_types: tuple[str, ...] = ()
    position: int = 0
    rule_type: str = ""

    @property
    def column(self) -> str:
        """The canonical-frame column of the field (hyphens become underscores)."""
        return self.field.replace("-", "_")

    def applies(self, kind: Column) -> Column:
        if not self.event_types:
            return F.lit(True)
        return kind.isin(list(self.event_types))

    def value(self, col: Column) -> Column:
        """New value of a typed column; NULL must stay NULL."""
        raise NotImplementedError

    def json_value(self, x: Column) -> Column:
        """New value of a JSON value held as a variant; JSON null must stay null."""
        raise NotImplementedError


@dataclass(frozen=True)
class Uppercase(Rule):
    """Full Unicode upper case of a text value, or of a number's text."""

    def value(self, col: Column) -> Column:
        return F.upper(col.cast("string"))

    def json_value(self, x: Column) -> Column:
        text = F.try_variant_get(x, "$", "string")
        changes = J.is_string(x) | J.is_number(x)
        return F.when(changes, J.text_variant(F.upper(text))).otherwise(x)


@dataclass(frozen=True)
class MapId(Rule):
    """Replace a value equal exactly to a mapping key with the key's value."""

    mapping: tuple[tuple[str, str | None], ...] = field(default=())

    def _map(self) -> Column:
        pairs = []
        for key, val in self.mapping:
            pairs += [F.lit(key), F.lit(val).cast("string")]
        return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")

    def value(self, col: Column) -> Column:
        m = self._map()
        text = col.cast("string")
        return F.when(F.map_contains_key(m, text), F.element_at(m, text)).otherwise(text)

    def json_value(self, x: Column) -> Column:
        m = self._map()
        text = F.try_variant_get(x, "$", "string")
        hit = (J.is_string(x) | J.is_number(x)) & F.map_contains_key(m, text)
        return F.when(hit, J.text_variant(F.element_at(m, text))).otherwise(x)


RuleFactory = Callable[..., Rule]

_REGISTRY: dict[str, RuleFactory] = {}


def register_rule(name: str, factory: RuleFactory | None = None):
    """Register a rule type; usable as ``@register_rule("name")`` on a factory."""

    def add(f: RuleFactory) -> RuleFactory:
        _REGISTRY[name] = f
        return f

    return add(factory) if factory is not None else add


def registered_rule_types() -> list[str]:
    return sorted(_REGISTRY)


def _mapping_pairs(mapping) -> tuple[tuple[str, str | None], ...]:
    """Mapping entries as text pairs; a key that is not text is a configuration error."""
    if mapping is None:
        return ()
    if isinstance(mapping, dict):
        items = list(mapping.items())
    else:
        items = []
        for entry in mapping:
            if isinstance(entry, dict):
                items.append((entry.get("from_value"), entry.get("to_value")))
            else:
                items.append((entry["from_value"], entry["to_value"]))
    seen: dict[str, str | None] = {}
    for key, val in items:
        if not isinstance(key, str):
            # YAML reads an unquoted NO as false and 1 as an integer.
            raise ValueError(f"map_id key {key!r} is not text; quote it in the configuration")
        if val is not None and not isinstance(val, str):
            val = str(val)
        if key in seen and seen[key] != val:
            raise ValueError(f"map_id key {key!r} maps to both {seen[key]!r} and {val!r}")
        seen[key] = val
    return tuple(seen.items())


register_rule("uppercase", lambda **kw: Uppercase(**kw))
register_rule(
    "map_id", lambda mapping=None, **kw: MapId(mapping=_mapping_pairs(mapping), **kw)
)


def build_rule(config: dict) -> Rule:
    """One rule from its configuration: ``type`` or ``rule_type``, ``field``,
    ``event_types``, and options for the rule type."""
    config = dict(config)
    rule_type = config.pop("rule_type", None) or config.pop("type", None)
    if rule_type not in _REGISTRY:
        raise ValueError(f"unknown rule type {rule_type!r}; known: {registered_rule_types()}")
    target = config.pop("field", None)
    if not target:
        raise ValueError(f"rule {rule_type!r} names no field")
    kinds = config.pop("event_types", None) or ()
    position = config.pop("rule_pos", None) or config.pop("position", 0) or 0
    options = {k: v for k, v in config.items() if v is not None}
    return _REGISTRY[rule_type](
        field=target,
        event_types=tuple(kinds),
        position=int(position),
        rule_type=rule_type,
        **options,
    )


def rules_from_configs(configs: Iterable[dict]) -> list[Rule]:
    """Rules in application order; every rule is checked before any is used."""
    configs = list(configs)
    if any("rule_pos" in c for c in configs):
        configs.sort(key=lambda c: c.get("rule_pos") or 0)
    return [build_rule(c) for c in configs]


def load_rules(rules_table: DataFrame) -> list[Rule]:
    """Read the rule table once, on the driver, into ordered rules."""
    rows = rules_table.orderBy("rule_pos").collect()
    return rules_from_configs(r.asDict(recursive=True) for r in rows)


def load_rules_yaml(path: str) -> list[Rule]:
    """Rules from a YAML file with a top-level ``rules:`` list; no list means no rules."""
    import yaml

    with open(path, encoding="utf-8") as fh:
        doc = yaml.safe_load(fh) or {}
    return rules_from_configs(doc.get("rules") or [])


def apply_rules(events: DataFrame, rules: Sequence[Rule], kind: str = "event_type") -> DataFrame:
    """Fold the rules over a typed frame, one projection per rule.

    A rule whose field is not a column of the frame changes nothing, like a
    rule on an absent key.
    """
    out = events
    for rule in rules:
        if rule.column not in out.columns:
            continue
        # A rewritten column is text, whatever type it had before.
        current = F.col(rule.column).cast("string")
        applies = rule.applies(F.col(kind)) & current.isNotNull()
        out = out.withColumn(
            rule.column, F.when(applies, rule.value(current)).otherwise(current)
        )
    return out


def _normalise_user_id(x: Column) -> Column:
    """A non-null ``user-id`` that is not a string becomes its JSON text."""
    tag = J.type_tag(x)
    retype = x.isNotNull() & (tag != "STRING") & (tag != "VOID")
    return F.when(retype, J.text_variant(J.json_text_of(x, tag))).otherwise(x)


USER_ID_KEY = "user-id"


def _split(fields: list[str]):
    """A function from payloads to their event kind, the JSON text of each of the sorted fields, and the other members.

    The others come as JSON text too, in one column for those before each field and one for the rest.
    """

    def field_text(doc: dict, field: str) -> str | None:
        value = doc.get(field)
        if type(value) is Decimal:
            return str(value)  # 5.0 is not 5 once it becomes text
        return O.write_json(value) if field in doc else None

    def others(doc: dict) -> list[str | None]:
        groups = [{} for _ in range(len(fields) + 1)]
        for key, value in doc.items():
            if key not in fields:
                groups[bisect(fields, key)][key] = value
        return [O.write_json(group)[1:-1] if group else None for group in groups]

    def split(payloads: list[bytes | None]) -> dict[str, pa.Array]:
        parsed = [O.parse_object(payload, O.EXACT_READER) for payload in payloads]
        docs = [doc or {} for doc in parsed]
        return {
            "is_object": pa.array([doc is not None for doc in parsed], pa.bool_()),
            "_clean_kind": O.texts(docs, "event-type"),
            **{f"_clean_{i}": O.strings([field_text(doc, f) for doc in docs]) for i, f in enumerate(fields)},
            **{f"_others_{i}": O.strings(list(texts)) for i, texts in enumerate(zip(*map(others, docs)))},
        }

    return split


def with_clean_json(messages: DataFrame, rules: Sequence[Rule], name: str = "clean_payload") -> DataFrame:
    """Add the cleaned event object as JSON text, every other key kept as sent.

    Also adds ``is_object``, whether the payload is one JSON object; the text means
    nothing where it is not. Only the fields that the rules touch become variants, which
    are rewritten step by step in their own projections (one per rule, so each step reads
    the previous value as a column). Keys absent from a message stay absent.
    """
    fields = sorted({USER_ID_KEY, *[r.field for r in rules]})
    slots = {f: f"_clean_{i}" for i, f in enumerate(fields)}
    others = [f"_others_{i}" for i in range(len(fields) + 1)]
    schema = ", ".join(["is_object boolean", *[f"{c} string" for c in ("_clean_kind", *slots.values(), *others)]])
    out = O.with_payload_columns(messages, messages.columns, schema, _split(fields))
    out = out.withColumns({slot: F.try_parse_json(F.col(slot)) for slot in slots.values()})
    out = out.withColumn(slots[USER_ID_KEY], _normalise_user_id(F.col(slots[USER_ID_KEY])))
    for rule in rules:
        x = F.col(slots[rule.field])
        applies = rule.applies(F.col("_clean_kind")) & x.isNotNull()
        out = out.withColumn(slots[rule.field], F.when(applies, rule.json_value(x)).otherwise(x))
        if rule.field == "event-type":
            out = out.withColumn("_clean_kind", J.as_text(F.col(slots[rule.field])))
    members = [F.concat(F.lit(json.dumps(f, ensure_ascii=False) + ":"), F.to_json(F.col(slot))) for f, slot in slots.items()]
    in_order = [F.col(others[0]), *[part for pair in zip(members, map(F.col, others[1:])) for part in pair]]
    cleaned = F.concat(F.lit("{"), F.concat_ws(",", *in_order), F.lit("}"))
    return out.withColumn(name, cleaned).drop("_clean_kind", *slots.values(), *others)


BUILT_IN_TYPES = ("uppercase", "map_id")


def rule_problems(rules_table: DataFrame) -> DataFrame:
    """Every unusable rule of a rule table, as ``(rule_pos, problem)`` rows.

    Problems: ``unknown_type`` (not one of the built-in types), ``no_field``, ``no_mapping`` (a map_id rule
    without entries), ``bad_mapping`` (an entry without a key, or a key mapped
    to two different values).
    """
    r = rules_table
    is_map = F.col("rule_type") == "map_id"
    entries = F.coalesce(F.col("mapping"), F.array())
    null_key = F.exists(entries, lambda e: e["from_value"].isNull())
    keys = F.transform(F.filter(entries, lambda e: e["from_value"].isNotNull()), lambda e: e["from_value"])
    pairs = F.array_distinct(F.filter(entries, lambda e: e["from_value"].isNotNull()))
    conflicting = F.size(F.array_distinct(keys)) < F.size(pairs)
    checks = [
        ("unknown_type", ~F.coalesce(F.col("rule_type").isin(*BUILT_IN_TYPES), F.lit(False))),
        ("no_field", F.col("field").isNull() | (F.col("field") == "")),
        ("no_mapping", is_map & (F.col("mapping").isNull() | (F.size(entries) == 0))),
        ("bad_mapping", is_map & (null_key | conflicting)),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )
    return r.select(F.col("rule_pos").cast("int").alias("rule_pos"), F.explode(problems).alias("problem"))
