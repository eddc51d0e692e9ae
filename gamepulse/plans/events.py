"""Jobs over the raw topic: decoding, cleaning, rules and raw-message audits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions import json_values as J
from gamepulse.operators import audits as A
from gamepulse.operators import decode as D
from gamepulse.operators import rules as R
from gamepulse.operators import validation as V
from gamepulse.operators.metrics import filter_kinds
from gamepulse.plans import inputs as I
from gamepulse.session import prepare_session
from gamepulse.sources import tables as T


def decode_wide_events(spark: SparkSession, base: str) -> DataFrame:
    return I.decoded(spark, base)


def decode_init_events(spark: SparkSession, base: str) -> DataFrame:
    return D.decode_init(I.raw(spark, base))


def unparseable_payloads(spark: SparkSession, base: str) -> DataFrame:
    return D.unparseable(I.raw(spark, base))


def normalize_user_id(spark: SparkSession, base: str) -> DataFrame:
    return D.user_id_text(I.raw(spark, base))


def raw_event_distribution(spark: SparkSession, base: str) -> DataFrame:
    return A.raw_event_distribution(I.raw(spark, base))


def filter_event_kinds(spark: SparkSession, base: str, kinds=("in-app-purchase", "match")) -> DataFrame:
    return filter_kinds(I.decoded(spark, base), kinds).select(
        "kafka_partition", "kafka_offset", "event_type"
    )


def _rule_at(rules: list[R.Rule], rule_type: str) -> R.Rule:
    for r in rules:
        if r.rule_type == rule_type:
            return r
    raise ValueError(f"no {rule_type} rule configured")


def rule_uppercase(spark: SparkSession, base: str) -> DataFrame:
    """The first configured rule (upper-case platform on inits), applied alone."""
    first = I.rules(spark, base)[0]
    out = R.apply_rules(I.decoded(spark, base), [first])
    return out.select("kafka_partition", "kafka_offset", "event_type", "platform")


def rule_map_id(spark: SparkSession, base: str) -> DataFrame:
    """The country mapping rule applied alone, without the upper-casing before it."""
    mapping = _rule_at(I.rules(spark, base), "map_id")
    out = R.apply_rules(I.decoded(spark, base), [mapping])
    return out.select("kafka_partition", "kafka_offset", "event_type", "country")


def clean_typed_events(spark: SparkSession, base: str) -> DataFrame:
    return I.cleaned(spark, base)


def table_projection(spark: SparkSession, base: str) -> DataFrame:
    return I.cleaned(spark, base).select("kafka_partition", "kafka_offset", *D.EVENT_COLUMNS)


def rule_config_check(spark: SparkSession, base: str) -> DataFrame:
    """Every unusable rule of the configured rule table; no rows means usable."""
    prepare_session(spark)
    return R.rule_problems(T.clean_rules(spark, base))


# DuckDB statement of the rule check over ``clean_rules``, for the two
# built-in rule types.
RULE_PROBLEMS_SQL = """
SELECT rule_pos, 'unknown_type' AS problem FROM clean_rules
WHERE rule_type IS NULL OR rule_type NOT IN ('uppercase', 'map_id')
UNION ALL
SELECT rule_pos, 'no_field' FROM clean_rules WHERE field IS NULL OR field = ''
UNION ALL
SELECT rule_pos, 'no_mapping' FROM clean_rules
WHERE rule_type = 'map_id' AND (mapping IS NULL OR len(mapping) = 0)
UNION ALL
SELECT rule_pos, 'bad_mapping' FROM (
    SELECT rule_pos, unnest(mapping) AS e FROM clean_rules WHERE rule_type = 'map_id'
)
GROUP BY rule_pos
HAVING bool_or(e.from_value IS NULL)
    OR count(DISTINCT e.from_value) < count(DISTINCT e) FILTER (WHERE e.from_value IS NOT NULL)
"""


def clean_payloads(raw: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """Cleaned JSON text of every parseable message, every other key kept as sent."""
    cleaned = R.with_clean_json(raw, rules).where("is_object")
    return cleaned.select("kafka_partition", "kafka_offset", "broker_ts", "clean_payload")


def validate_contracts(spark: SparkSession, base: str) -> DataFrame:
    contracts = V.load_contracts(T.contract_fields(spark, base))
    return V.validate(I.raw(spark, base), contracts)


def contract_violation_summary(spark: SparkSession, base: str) -> DataFrame:
    return V.violation_summary(validate_contracts(spark, base))


def audit_match_consistency(spark: SparkSession, base: str) -> DataFrame:
    return A.match_consistency(I.decoded(spark, base))


def audit_activity_before_init(spark: SparkSession, base: str) -> DataFrame:
    return A.activity_before_init(I.decoded(spark, base))


def unusable_prices(spark: SparkSession, base: str) -> DataFrame:
    return A.unusable_prices(I.decoded(spark, base))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return A.duplicate_deliveries(I.raw(spark, base))


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    return A.late_event_report(I.decoded(spark, base))


@dataclass(frozen=True)
class NormalisedMapId(R.MapId):
    """A user-defined rule: look a value up after trimming spaces and upper-casing.

    ``" pt"`` and ``"pt"`` then map like ``"PT"``; values with no entry are
    kept as sent.
    """

    def value(self, col: Column) -> Column:
        m = self._map()
        key = F.upper(F.trim(col.cast("string")))
        return F.when(F.map_contains_key(m, key), F.element_at(m, key)).otherwise(col.cast("string"))

    def json_value(self, x: Column) -> Column:
        m = self._map()
        key = F.upper(F.trim(F.try_variant_get(x, "$", "string")))
        hit = J.is_string(x) & F.map_contains_key(m, key)
        return F.when(hit, J.text_variant(F.element_at(m, key))).otherwise(x)


R.register_rule(
    "normalised_map_id",
    lambda mapping=None, **kw: NormalisedMapId(mapping=R._mapping_pairs(mapping), **kw),
)


def rule_custom(spark: SparkSession, base: str) -> DataFrame:
    """The configured map_id rule row, run as the user-defined ``normalised_map_id`` type."""
    I.raw(spark, base)
    rows = T.clean_rules(spark, base).where(F.col("rule_type") == "map_id").orderBy("rule_pos").collect()
    if not rows:
        raise ValueError("no map_id rule configured")
    config = rows[0].asDict(recursive=True)
    config["rule_type"] = "normalised_map_id"
    rule = R.build_rule(config)
    out = R.apply_rules(I.decoded(spark, base), [rule])
    return out.select("kafka_partition", "kafka_offset", "event_type", "country")
