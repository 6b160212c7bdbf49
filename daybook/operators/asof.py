"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.ordered import with_ordered_folds, last_before


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its `time_col`.

    The struct `output_col` holds the right row's non-key columns, and is null if the left row has
    a null time or no match. Among right rows with equal times, the highest `tiebreak` is selected.
    Both sides are unioned into one series per key, which takes one sort instead of a range join.
    """
    right_values = F.struct(
        *[column for column in right_df.columns if column not in keys]
    )
    timestamped_df = right_df.filter(F.col(time_col).isNotNull()).select(
        *keys, time_col, *tiebreak, right_values.alias("_fact")
    )
    union_df = left_df.unionByName(timestamped_df, allowMissingColumns=True)
    is_left_row = F.col("_fact").isNull()
    forward_filled_df = with_ordered_folds(
        union_df,
        keys,
        [time_col, is_left_row, *tiebreak],
        **{output_col: last_before(F.col("_fact"))}
    )
    return forward_filled_df.filter(is_left_row).select(*left_df.columns, output_col)
