"""Typed access to JSON values held as Spark variants.

Spark parses a payload once into a variant; every field is then read from it
without parsing the text again. JSON types are told apart by the value's type
tag (``schema_of_variant``): integers are ``BIGINT`` (``DECIMAL(p,0)`` beyond
64 bits), a number written with a fraction is ``DECIMAL(p,s)`` even when the
fraction is zero (``5.0`` is ``DECIMAL(1,0)``), exponent forms are ``DOUBLE``,
JSON null is ``VOID`` and an absent key is SQL NULL.

Reading a tag costs about as much as extracting the value, and Spark does
not share work between the branches of a conditional, so callers extract a
member and its tag once, in one projection, and derive every typed view from
those two columns (the ``*_of(x, s)`` functions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON whitespace around a document.
JSON_SPACE = " \t\n\r"


def key_path(*keys: str) -> str:
    """A variant path selecting nested object keys, hyphens allowed."""
    return "$" + "".join(f"['{k}']" for k in keys)


def member(v: Column, *keys: str) -> Column:
    """The value at ``keys`` as a variant; NULL when a key is absent."""
    return F.try_variant_get(v, key_path(*keys), "variant")


def type_tag(x: Column) -> Column:
    return F.schema_of_variant(x)


def _wide_integer(s: Column) -> Column:
    # Integers too wide for 64 bits keep scale 0 and have 19 to 38 digits.
    return (
        s.startswith("DECIMAL(") & s.endswith(",0)") & (F.length(s) == 13)
        & (s >= F.lit("DECIMAL(19,0)"))
    )


def tag_is_integer(s: Column) -> Column:
    return (s == "BIGINT") | _wide_integer(s)


def tag_is_number(s: Column) -> Column:
    return (s == "BIGINT") | s.startswith("DECIMAL") | (s == "DOUBLE") | (s == "FLOAT")


def is_object_tag(s: Column) -> Column:
    return s.startswith("OBJECT")


def json_type_of(x: Column, s: Column) -> Column:
    """JSON type name from a value and its tag; NULL when the value is absent.

    One of: string, integer, number, boolean, null, object, array. An
    integer is a number written without fraction or exponent and is reported
    as ``integer`` only, so "number" checks must accept both.
    """
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", "string")
        .when(tag_is_integer(s), "integer")
        .when(tag_is_number(s), "number")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(is_object_tag(s), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def text_of(x: Column, s: Column) -> Column:
    """A JSON string as is, a JSON integer as its decimal text, else NULL."""
    return F.when((s == "STRING") | tag_is_integer(s), F.try_variant_get(x, "$", "string"))


def long_of(x: Column, s: Column) -> Column:
    """A JSON integer that fits 64 bits, else NULL (5.0 and 1.5 are not integers)."""
    return F.when(s == "BIGINT", F.try_variant_get(x, "$", "bigint"))


def double_of(x: Column, s: Column) -> Column:
    """Any JSON number as a double, else NULL."""
    return F.when(tag_is_number(s), F.try_variant_get(x, "$", "double"))


def json_type(x: Column) -> Column:
    return json_type_of(x, type_tag(x))


def is_number(x: Column) -> Column:
    return tag_is_number(type_tag(x))


def is_string(x: Column) -> Column:
    return type_tag(x) == "STRING"


def is_object(x: Column) -> Column:
    return is_object_tag(type_tag(x))


def as_text(x: Column) -> Column:
    return text_of(x, type_tag(x))


def json_text_of(x: Column, s: Column) -> Column:
    """Compact JSON text of a value: a string as is, anything else serialised.

    Spark writes ``5.0`` as ``5``. The tag tells them apart, so the fraction is
    put back, for numbers of up to 18 digits.
    """
    zero_fraction = s.startswith("DECIMAL(") & s.endswith(",0)") & ~_wide_integer(s)
    return F.when(s == "STRING", F.try_variant_get(x, "$", "string")).otherwise(
        F.concat(F.to_json(x), F.when(zero_fraction, ".0").otherwise(""))
    )


def as_object_map(x: Column) -> Column:
    """A JSON object as ``map<string, variant>``; NULL for any other value."""
    return F.try_variant_get(x, "$", "map<string,variant>")


def text_variant(s: Column) -> Column:
    """A string column as a JSON string variant."""
    return s.cast("variant")
