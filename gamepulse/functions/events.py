"""Event-level column expressions: payload text, times, acting user, money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamepulse.functions.json_values import JSON_SPACE

INIT = "init"
PURCHASE = "in-app-purchase"
MATCH = "match"
KNOWN_KINDS = (INIT, PURCHASE, MATCH)
UNKNOWN_COUNTRY = "Unknown"

# Seconds from 1970-01-01 to 0001-01-01 and to 9999-12-31 23:59:59 (UTC).
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799

# Money is summed exactly as decimals; doubles come in and go out.
MONEY_DECIMAL = "decimal(38,9)"
MONEY_PLACES = 6
# Larger prices are no money; below it, sums of any number of rows fit the decimal.
MONEY_LIMIT = 1e18

_BOM = "﻿"


def payload_text(payload: Column) -> Column:
    """The payload bytes as UTF-8 text, without a leading byte-order mark."""
    text = payload.cast("string")
    return F.when(text.startswith(_BOM), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def looks_like_object(text: Column) -> Column:
    """Valid UTF-8 whose first and last non-space characters are braces."""
    trimmed = F.trim(text, F.lit(JSON_SPACE))
    return F.is_valid_utf8(text) & trimmed.startswith("{") & trimmed.endswith("}")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a UTC timestamp; NULL outside years 1 to 9999."""
    return F.when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds)
    )


def utc_date(ts: Column) -> Column:
    """The UTC day of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def acting_user(kind: Column | None = None) -> Column:
    """``user_a`` of a match, ``user_id`` of an init or purchase; the opponent never acts."""
    kind = F.col("event_type") if kind is None else kind
    return (
        F.when(kind == MATCH, F.col("user_a"))
        .when(kind.isin(INIT, PURCHASE), F.col("user_id"))
    )


def money(value: Column) -> Column:
    """A price as an exact decimal; NULL if it is not a number below MONEY_LIMIT."""
    return F.when(F.abs(value) < MONEY_LIMIT, value.try_cast(MONEY_DECIMAL))


def money_out(total: Column, places: int = MONEY_PLACES) -> Column:
    """An exact decimal total rounded half away from zero, as a double."""
    return F.round(total, places).cast("double")


def arrival_order() -> Column:
    """Total order of messages: event time (NULL oldest), then arrival."""
    return F.struct(
        F.col("event_time").isNotNull().alias("has_time"),
        F.col("event_time"),
        F.col("broker_ts"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
    )
