"""Declarative table constraints, validated before writing because Parquet does not enforce them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.keyed import join_summary


@dataclass(frozen=True)
class Rule:
    """A named column constraint. The `broken` predicate is true for rows that violate it."""

    name: str
    column: str
    broken: Column


def not_null(column: str, name: str = "not_null") -> Rule:
    """Return a rule requiring the column to be non-null."""
    return Rule(name, column, F.col(column).isNull())


def max_length(column: str, length: int, name: str = "too_long") -> Rule:
    """Return a rule limiting the column to `length` code points."""
    return Rule(name, column, F.char_length(column) > length)


def satisfies(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes all rules. As in SQL, a null result is not a violation."""
    return F.coalesce(*[F.when(rule.broken, False) for rule in rules], F.lit(True))


def check_constraints(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per violation: the input row plus `column_name`, `rule` and `bad_value`."""
    violations = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.name).alias("rule"),
                F.col(rule.column).cast("string").alias("bad_value"),
            ),
        )
        for rule in rules
    ]
    return df.filter(~satisfies(rules)).select(
        "*", F.inline(F.array_compact(F.array(*violations)))
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add the flag `output_col`, true if a row with a lower `order_by` has the same non-null key."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(order_by).alias("_first"), F.max(order_by).alias("_last"))
        .filter(F.col("_first") < F.col("_last"))
    )
    is_duplicate = F.coalesce(F.col(order_by) > F.col("_first"), F.lit(False))
    return join_summary(df, duplicate_keys, keys, "left").select(
        *df.columns, is_duplicate.alias(output_col)
    )
