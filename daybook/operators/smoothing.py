"""Exponentially weighted moving averages computed with window sums."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weights within a block span this many orders of magnitude: well within the range of a double, but
# far enough beyond its precision that a value two blocks back cannot affect the result.
_DECADES_PER_BLOCK = 150


def with_exponential_average(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    weight: float,
    output_col: str,
) -> DataFrame:
    """Add an exponential moving average with smoothing factor `weight`, seeded by the first value.

    `df` holds one positive value per key and calendar period, which bounds the length of a
    series. The recurrence unrolls into a running sum of values divided by powers of the decay;
    that sum restarts in blocks so the powers cannot overflow.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    decay = 1 - weight
    block_size = int(_DECADES_PER_BLOCK / -math.log10(decay))
    series_window = Window.partitionBy(*keys).orderBy(period_col)
    block_window = Window.partitionBy(
        *keys, F.floor(F.col("_index") / block_size)
    ).orderBy(period_col)

    offset = F.col("_index") % block_size
    decay_power = F.pow(F.lit(decay), offset)
    term = (
        F.col(value_col)
        * F.when(F.col("_index") == 0, 1.0).otherwise(weight)
        / decay_power
    )
    block_sum = decay_power * F.sum(term).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    block_total = F.when(offset == block_size - 1, F.col("_own"))
    carry = F.last(block_total, True).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_index", F.row_number().over(series_window) - 1)
        .withColumn("_own", block_sum)
        .withColumn(
            output_col,
            F.col("_own") + F.coalesce(carry, F.lit(0.0)) * decay_power * decay,
        )
        .drop("_index", "_own")
    )
