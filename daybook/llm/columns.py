"""Text and array column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that `\s` matches in a Java regex.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    """Return the named column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `func`.

    A named column does not guarantee this: the optimizer may inline its expression into a filter
    or an array function's lambda, which could, for example, re-split a text for every word.
    """
    return F.transform(F.array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return the indices from 0 to `count - 1`, or an empty array unless `count` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(window, start)` to each sliding window of `width` items; `start` is zero-based.

    `items` is evaluated once per window, so bind it with `bind_once` first.
    """
    starts = index_range(F.size(items) - (width - 1))
    return F.transform(
        starts, lambda start: func(F.slice(items, start + 1, width), start)
    )


def hash128(value: Column) -> Column:
    """Compute a 128-bit hash as two longs. A 64-bit hash would collide over trillions of values."""
    return F.struct(
        F.xxhash64(F.lit(1), value).alias("high"),
        F.xxhash64(F.lit(2), value).alias("low"),
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal in a single JVM call rather than one call per element.

    Spark normally parses it once at planning time, but re-parses it on every use over a local
    relation. Bind it with `bind_once` before using it in a lambda.
    """
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
