"""Sort keys, sequential ids and ranks that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import epoch_micros
from daybook.operators.ordered import (
    with_ordered_folds,
    has_skewed_keys,
    rows_before,
    sum_before,
)
from daybook.session import materialize


def oldest_first(time_col: str) -> list[Column]:
    """Return ascending sort keys that order dates or timestamps earliest first, with nulls last."""
    return [F.col(time_col).isNull(), F.col(time_col)]


def newest_first(time_col: str, tiebreak: str | None = None) -> list[Column]:
    """Return ascending sort keys that put nulls first, then the latest timestamps.

    Ties are ordered by highest `tiebreak` first.
    """
    sort_keys = [epoch_micros(F.col(time_col))] + (
        [F.col(tiebreak)] if tiebreak else []
    )
    return [F.bitwise_not(sort_key) for sort_key in sort_keys]


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str = "id",
    after: int = 0,
) -> DataFrame:
    """Assign consecutive ids to all rows in the given order, starting at `after + 1`."""
    indexed_df = with_ordered_folds(df, [], order_by, _before=rows_before())
    return indexed_df.select(
        (F.col("_before") + after + 1).alias(output_col), *df.columns
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str = "position",
) -> DataFrame:
    """Add each row's 1-based rank within its key. As with SQL `RANK`, ties share a rank.

    If a key is too large for one task, tied rows are first aggregated to counts and ranked by the
    running total, so even a very large group of ties is never processed by a single task.
    """
    if not has_skewed_keys(df, keys):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(output_col, F.rank().over(window).cast("bigint"))

    keyed_df = df.withColumn(
        "_tie", F.struct(*keys, F.struct(*order_by).alias("place"))
    )
    tie_counts = materialize(keyed_df.groupBy("_tie").count())
    running_counts = with_ordered_folds(
        tie_counts.select("*", *[f"_tie.{key}" for key in keys]),
        keys,
        ["_tie.place"],
        before=sum_before(F.col("count")),
    )
    ranks = running_counts.select("_tie", (F.col("before") + 1).alias(output_col))
    return keyed_df.join(ranks, "_tie").drop("_tie")
