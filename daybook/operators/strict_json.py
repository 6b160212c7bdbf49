"""Strict parsing of text as exactly one RFC 8259 JSON value.

Spark's native parser runs first. Besides malformed JSON, it rejects very long keys and strings and
very deep nesting, so only the long inputs that it rejects fall back to a Python parser.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

from daybook.functions.json_values import (
    ESCAPE_PLACEHOLDERS,
    VERBATIM_MARKER,
    json_field,
)
from daybook.session import ALLOW_DUPLICATE_JSON_KEYS_CONF

# Spark's parser accepts some non-ASCII characters as hex digits in Unicode escapes.
_BAD_UNICODE_ESCAPE = r"(?<!\\)(?:\\\\)*+\\u(?![0-9a-fA-F]{4})"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Spark reads a number as a double if it has an exponent or more than 38 digits.
_EXACT_NUMBER = r"[-0-9.]{1,38}+(?![-0-9.eE])"
_NEXT_INEXACT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING}|{_EXACT_NUMBER})*+)({_NUMBER})(?=[ \t\r\n]*+(?:[,\]}}]|\z))'

# Shorter inputs cannot hit any of Spark's parser limits; the lowest is 1,000 nesting levels.
_MIN_OVERSIZED_LENGTH = 1900
_MAX_DEPTH_PER_PASS = 50
_STRING_OR_BRACKET = re.compile(rf"{_STRING}?|[][{{}}]")
_COLON = re.compile(r"[ \t\r\n]*:")


def with_json(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add `text` parsed as a variant, or null if it is not strict JSON.

    Duplicate keys keep the last value. Spark only supports this through a session config, which
    this function enables if needed. Spark's parser also ignores trailing content, so the text is
    parsed as `[text, checksum]` and accepted only if the second element equals the checksum.
    """
    conf = df.sparkSession.conf
    if conf.get(ALLOW_DUPLICATE_JSON_KEYS_CONF) != "true":
        conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "true")
    checksum = F.xxhash64(text)
    lossless_text = F.regexp_replace(
        text, _NEXT_INEXACT_NUMBER, f'$1"{VERBATIM_MARKER}$2"'
    )
    wrapped = F.concat(
        F.lit("["), lossless_text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    checksum_matches = F.try_variant_get("_sealed", "$[1]", "bigint") == checksum
    has_invalid_escape = text.contains("\\u") & text.rlike(_BAD_UNICODE_ESCAPE)
    needs_fallback = F.col("_sealed").isNull() & (
        F.octet_length(text) >= _MIN_OVERSIZED_LENGTH
    )
    fallback = F.arrow_udf(_parse_oversized, VariantType())(
        F.when(needs_fallback, text)
    )
    value = F.when(checksum_matches, json_field(F.col("_sealed"), "$[0]")).otherwise(
        fallback
    )
    return (
        df.withColumn(
            "_sealed",
            _prevent_inlining(F.when(~has_invalid_escape, F.try_parse_json(wrapped))),
        )
        .withColumn(output_col, _prevent_inlining(value))
        .drop("_sealed")
    )


def _prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter using it."""
    return F.explode(F.array(value))


class _LargeVariantBuilder(VariantBuilder):
    """Builder using the four-byte offsets the variant format allows; the base limit is three."""

    def _get_integer_size(self, value: int) -> int:
        return 4


def _parse_oversized(texts: pa.Array) -> pa.Array:
    def parse_variant(text: str) -> dict[str, bytes] | None:
        try:
            shallow_json = json.dumps(
                _parse_strict_json(_stringify_deep_values(text)), ensure_ascii=False
            )
        except ValueError:
            return None
        value, metadata = _LargeVariantBuilder(sys.maxsize).build(
            shallow_json.encode(errors="replace")
        )
        return {"value": value, "metadata": metadata}

    variants = [text and parse_variant(text) for text in texts.to_pylist()]
    return pa.array(variants, to_arrow_type(VariantType()))


def _parse_strict_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    mark_verbatim = VERBATIM_MARKER.__add__
    return json.loads(
        text,
        parse_int=mark_verbatim,
        parse_float=mark_verbatim,
        parse_constant=reject_constant,
    )


def _stringify_deep_values(text: str) -> str:
    """Encode deeply nested values as verbatim strings, validating them in depth-limited chunks."""
    chunk_stack = [[]]
    start_offsets = []
    depth = 0
    cursor = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            depth += 1
            if depth % _MAX_DEPTH_PER_PASS == 0:
                chunk_stack[-1].append(text[cursor : token.start()])
                chunk_stack.append([])
                start_offsets.append(cursor := token.start())
        elif token[0] in "]}":
            if start_offsets and depth % _MAX_DEPTH_PER_PASS == 0:
                _parse_strict_json(
                    "".join([*chunk_stack.pop(), text[cursor : token.end()]])
                )
                start, cursor = start_offsets.pop(), token.end()
                if _COLON.match(text, cursor):
                    raise ValueError("only a string can be a key")
                chunk_stack[-1].append(
                    "[]" if start_offsets else _encode_verbatim(text[start:cursor])
                )
            depth -= 1
    if start_offsets:
        raise ValueError("a bracket is never closed")
    return "".join([*chunk_stack[0], text[cursor:]])


def _encode_verbatim(value: str) -> str:
    escaped = value.translate(
        str.maketrans(ESCAPE_PLACEHOLDERS | dict.fromkeys("\t\r\n", " "))
    )
    return f'"{VERBATIM_MARKER}{escaped}"'
