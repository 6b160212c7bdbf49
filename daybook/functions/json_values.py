"""Typed accessors for parsed JSON stored as Spark variants.

Spark's built-in casts are lenient: they coerce `"12.5"` to a number and `12.5` to a string. These
accessors return null on a type mismatch instead, so provider schema drift is detected.

Variants have limited numeric precision and nesting depth. A value beyond those limits is stored
as its raw JSON text prefixed with `VERBATIM_MARKER`, which these accessors handle transparently.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.money import PRICE_DIGITS, to_money

# Randomly generated per process, so it cannot collide with response content.
VERBATIM_MARKER = uuid.uuid4().hex
# Placeholders used in verbatim text for characters that JSON would escape.
ESCAPE_PLACEHOLDERS = {'"': f"<{VERBATIM_MARKER}q>", "\\": f"<{VERBATIM_MARKER}b>"}


def json_field(value: Column, path: str) -> Column:
    """Extract the value at a path like `$.rates.THB`, keeping JSON nulls; SQL null if missing."""
    return F.try_variant_get(value, path, "variant")


def json_members(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return value.try_cast("map<string,variant>")


def json_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def is_json_number(value: Column) -> Column:
    """Check whether the value is a JSON number; false for quoted numbers and missing values."""
    return value.isNotNull() & (
        _is_plain_number(value) | _extract_verbatim_text(value).isNotNull()
    )


def json_number(value: Column) -> Column:
    """Return a JSON number as the nearest double, or null for any other type."""
    verbatim_number = _extract_verbatim_text(value).try_cast("double")
    return F.when(_is_plain_number(value), value.try_cast("double")).otherwise(
        verbatim_number
    )


def json_money(value: Column, scale: int) -> Column:
    """Round a JSON number's exact value with `to_money`; return null for any other type."""
    text = _extract_verbatim_text(value)
    # Check the magnitude first to avoid expanding an extreme exponent into digits.
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(_is_plain_number(value), to_money(value, scale))
        .when(magnitude < 10.0**-PRICE_DIGITS, to_money(F.lit(0), scale))
        .when(magnitude < 10.0**PRICE_DIGITS, to_money(text, scale))
    )


def json_string(value: Column) -> Column:
    """Return a decoded JSON string, or null for any other type."""
    text = value.try_cast("string")
    return F.when(
        (F.schema_of_variant(value) == "STRING") & ~text.startswith(VERBATIM_MARKER),
        text,
    )


def json_text(value: Column) -> Column:
    """Serialize any value to JSON without losing numeric precision."""
    text = F.regexp_replace(F.to_json(value), f'"{VERBATIM_MARKER}([^"]*)"', "$1")
    for character, placeholder in ESCAPE_PLACEHOLDERS.items():
        text = F.replace(text, F.lit(placeholder), F.lit(character))
    return text


def json_type(value: Column) -> Column:
    """Return the JSON type: `object`, `array`, `string`, `number`, `boolean` or `null`."""
    name = F.lower(F.substring_index(_spark_type(value), "<", 1))
    return (
        F.when(is_json_number(value), "number")
        .when(name == "void", "null")
        .otherwise(name)
    )


def _spark_type(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1)


def _is_plain_number(value: Column) -> Column:
    return _spark_type(value).isin("BIGINT", "DECIMAL", "DOUBLE")


def _extract_verbatim_text(value: Column) -> Column:
    text = value.try_cast("string")
    return F.when(
        text.startswith(VERBATIM_MARKER),
        F.substr(text, F.lit(len(VERBATIM_MARKER) + 1)),
    )
