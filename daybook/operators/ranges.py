"""Batch range queries that avoid a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.ordered import with_ordered_folds, sum_before
from daybook.session import materialize


def count_contained(intervals_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Count the intervals fully contained in each distinct range.

    Both inputs have inclusive, non-null integer bounds `low` and `high`. The result has `low`,
    `high` and `contained`.

    Sorting by `high` turns the upper-bound check into a running sum. The lower-bound check uses
    a Fenwick (binary indexed) tree over `low`: each interval belongs to a logarithmic number
    of nodes, and each range sums a logarithmic number of nodes.
    """
    entries_df = materialize(
        intervals_df.select("low", "high", F.lit(False).alias("is_range"))
        .unionByName(ranges_df.select("low", "high", F.lit(True).alias("is_range")))
        .groupBy("low", "high", "is_range")
        .agg(F.count_if(~F.col("is_range")).alias("weight"))
    )
    min_low, max_low = entries_df.agg(F.min("low"), F.max("low")).first()
    if min_low is None:
        return entries_df.select("low", "high", F.col("weight").alias("contained"))

    # An interval satisfies a range's lower bound if its tree index is less than the range's.
    tree_index = (
        F.lit(max_low).cast("bigint") - F.col("low") + F.col("is_range").cast("int")
    )
    num_levels = (max_low - min_low + 1).bit_length()
    nodes_df = entries_df.withColumn(
        "node", F.explode(_fenwick_nodes(tree_index, F.col("is_range"), num_levels))
    )
    return (
        with_ordered_folds(
            nodes_df,
            ["node"],
            ["high", "is_range", "low"],
            seen=sum_before(F.col("weight")),
        )
        .filter("is_range")
        .groupBy("low", "high")
        .agg(F.sum("seen").alias("contained"))
    )


def _fenwick_nodes(tree_index: Column, is_range: Column, num_levels: int) -> Column:
    """Return the Fenwick tree nodes for an interval or range.

    An interval shares exactly one node with a range that has a greater index, and none otherwise.
    The smaller of two numbers has a 0 at their most significant differing bit. A node encodes
    that bit and the common prefix above it.
    """
    nodes = [
        F.when(
            F.getbit(tree_index, F.lit(level)).cast("boolean") == is_range,
            F.shiftleft(F.shiftright(tree_index, level).bitwiseOR(1), level),
        )
        for level in range(num_levels)
    ]
    return F.array_compact(F.array(*nodes))
