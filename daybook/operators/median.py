"""Exact sort-based medians that never hold a whole group in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.keyed import join_summary
from daybook.operators.ordered import (
    with_ordered_folds,
    has_skewed_keys,
    count_other_rows,
    rows_before,
    unbounded_window,
)
from daybook.session import materialize


def with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    *,
    skewed: bool | None = None,
) -> DataFrame:
    """Add the column `name` with the median of `value` in each row's group.

    Even-sized groups use the mean of the two middle values. Keys and values must not be null. The
    median of decimals is an exact decimal. `skewed` indicates whether any group is too large for
    one task; pass it to avoid repeating skew detection on the same groups.
    """
    if skewed is None:
        skewed = has_skewed_keys(rows, keys)
    values_df = rows.withColumn("_value", value).drop(name)
    add_median = _with_distributed_median if skewed else _with_window_median
    return add_median(values_df, keys, name).drop("_value")


def group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    tiebreak: str,
    *,
    skewed: bool | None = None,
) -> DataFrame:
    """Return one row per group with the `median` and `count` of `value`; see `with_median`.

    The `tiebreak` column must be unique within a group, so that runs of equal values can also be
    split across partitions.
    """
    if skewed is None:
        skewed = has_skewed_keys(rows, keys)
    values_df = rows.select(*keys, tiebreak, value.alias("_value"))
    if skewed:
        order_by = ["_value", tiebreak]
        ranked_df = with_ordered_folds(
            values_df, keys, order_by, _before=rows_before(), _others=count_other_rows()
        )
    else:
        ranked_df = values_df.withColumns(_window_position_columns(keys))
    return (
        ranked_df.filter(_is_median_row())
        .groupBy(*keys)
        .agg(F.avg("_value").alias("median"), (F.max("_others") + 1).alias("count"))
    )


def _window_position_columns(keys: Sequence[str]) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy("_value")
    return {
        "_before": F.row_number().over(window) - 1,
        "_others": F.count("*").over(unbounded_window(window)) - 1,
    }


def _with_window_median(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    median = F.avg(F.when(_is_median_row(), F.col("_value"))).over(
        Window.partitionBy(*keys)
    )
    return rows.withColumns(_window_position_columns(keys)).select(
        *rows.columns, median.alias(name)
    )


def _with_distributed_median(
    rows: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    indexed_df = rows.select(
        *keys, "_value", F.monotonically_increasing_id().alias("_row")
    )
    medians = group_medians(
        materialize(indexed_df), keys, F.col("_value"), "_row", skewed=True
    )
    return join_summary(rows, medians.select(*keys, F.col("median").alias(name)), keys)


def _is_median_row() -> Column:
    return F.abs(F.col("_before") * 2 - F.col("_others")) <= 1
