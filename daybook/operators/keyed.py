"""Deduplicate, join and update rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 250_000


def first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key. Rows that tie on `order_by` must be exact duplicates.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key; see `first_by`."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary with one row per key, allowing Spark's skew join optimisation.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate on the join keys would have its partitioning reused, so the join uses a struct of
    the keys instead. As in a regular join, null keys never match.
    """
    join_key = F.struct(*keys).alias("_key")
    value_cols = [name for name in summary_df.columns if name not in keys]
    lookup_df = summary_df.dropna(subset=list(keys)).select(join_key, *value_cols)
    return df.select("*", join_key).join(lookup_df, "_key", how).drop("_key")


def anti_join_by_key(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`.

    Keys compress so well that Spark's file size estimate would let it broadcast millions of them.
    To prevent this, `other_df` is counted first, so it should be a plain scan.
    """
    excluded_keys = other_df.select(*keys)
    if excluded_keys.count() > MAX_BROADCAST_KEYS:
        excluded_keys = excluded_keys.hint("merge")
    return df.join(excluded_keys, list(keys), "left_anti")


def update_by_key(
    target_df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    only_changed: bool = False,
) -> DataFrame:
    """Overwrite the columns present in `updates` on rows with a matching key, even with nulls.

    Updates for unmatched keys are ignored, and multiple updates for one row fail the job.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    duplicate_key_error = F.raise_error(
        F.concat(F.lit("several changes for "), F.to_json(F.struct(*keys)))
    )
    updates_by_key = updates.groupBy(*keys).agg(
        F.count("*").alias("_changes"),
        *[F.first(name).alias(f"_new_{name}") for name in update_cols],
    )

    def apply_update(name: str) -> Column:
        if name not in update_cols:
            return F.col(name)
        new_value = F.when(F.col("_changes") > 1, duplicate_key_error)
        new_value = new_value.when(F.col("_changes") == 1, F.col(f"_new_{name}"))
        return new_value.otherwise(F.col(name)).alias(name)

    joined_df = target_df.join(
        updates_by_key, list(keys), "inner" if only_changed else "left"
    )
    return joined_df.select(*map(apply_update, target_df.columns))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str, Column], Column],
) -> DataFrame:
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
