"""Skew-tolerant window computations over ordered series.

A standard window sends all rows for a key to one task. `with_ordered_folds` first detects skewed
series and splits them into slices of consecutive rows at sampled boundaries. Each slice is its own
window partition, and cross-slice state (a running total, the previous slice's last row) comes
from a one-row summary per slice. The input is read twice and shuffled once. The result matches a
standard window: sampling only affects the slice boundaries.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MIN_SLICE_ROWS_SETTING = "spark.daybook.minSliceRows"
TASK_ROWS_SETTING = "spark.daybook.taskRows"

_DEFAULT_MIN_SLICE_ROWS = 10_000
_DEFAULT_TASK_ROWS = 500_000
_SLICES_PER_PARTITION = 8
# A series is split only if it fills this many slices, which is at least half a shuffle partition.
_LONG_SERIES_SLICES = 4
_SAMPLES_PER_SLICE = 16
# Each task samples every row up to this count, then samples with decreasing probability.
_FULLY_SAMPLED_ROWS = 2048
# The low bits of monotonically_increasing_id hold the row index within the partition.
_ROW_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Fold:
    """A window computation over `value` that can be evaluated per slice and then combined."""

    value: Column
    # (value, ordered window): the contribution of the other rows in that window.
    over: Callable[[Column, WindowSpec], Column]
    # (value, sort key): the partial aggregate for an entire slice.
    summarize: Callable[[Column, Column], Column]
    # (result within the current slice, carry from the other slices): the final result.
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> Fold:
    """Sum an integer column over all preceding rows; zero for the first row."""
    return Fold(
        value,
        lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_window(window)), F.lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def rows_before() -> Fold:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def count_before_slice() -> Fold:
    """Count the rows preceding the current slice. A slice never spans partitions."""
    return replace(rows_before(), combine=lambda _, carry: F.coalesce(carry, F.lit(0)))


def count_other_rows() -> Fold:
    """Count all rows in the series except the current row."""
    return replace(
        rows_before(),
        over=lambda v, window: F.sum(v).over(unbounded_window(window)) - v,
    )


def max_before(value: Column) -> Fold:
    """Compute the maximum value over the preceding rows."""
    return Fold(
        value,
        lambda v, window: F.max(v).over(_preceding_window(window)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def last_before(value: Column) -> Fold:
    """Get the last non-null value from the preceding rows."""
    return Fold(
        value,
        lambda v, window: F.last(v, ignorenulls=True).over(_preceding_window(window)),
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        F.coalesce,
    )


def lag_value(value: Column) -> Fold:
    """Get the previous row's value. It must be non-null; wrap nullable values in a struct."""
    return Fold(value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce)


def lead_value(value: Column) -> Fold:
    """Get the next row's value. It must be non-null; wrap nullable values in a struct."""
    return Fold(value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce)


def with_ordered_folds(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], **folds: Fold
) -> DataFrame:
    """Add one column per fold, computed over the ordered series for each key.

    `order` sorts ascending with nulls first and must be unique within a series. If `keys` is
    empty, the whole table is one series. `df` is read twice, so materialize it first unless it is
    a simple scan.
    """
    boundaries = _find_slice_boundaries(df, keys, order)
    if boundaries is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                name: f.combine(f.over(f.value, window), F.lit(None))
                for name, f in folds.items()
            }
        )

    sort_columns = _series_sort_columns(keys, order)
    assigned_df = _assign_slices(df.withColumns(sort_columns), keys, boundaries)
    shuffled_df = _repartition_for_reuse(
        assigned_df.select(*df.columns, "_slice"), ["_slice", *keys]
    )
    sliced_df = shuffled_df.withColumns(sort_columns)
    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    # Safe to broadcast: one row per slice, and the slice count does not grow with the data.
    carries_df = F.broadcast(_compute_slice_carries(sliced_df, folds))
    return sliced_df.join(carries_df, ["_series", "_slice"], "left").select(
        *df.columns,
        *[
            fold.combine(fold.over(fold.value, window), F.col(f"_carry_{name}")).alias(
                name
            )
            for name, fold in folds.items()
        ],
    )


def has_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> bool:
    """Return whether any key has too many rows for a single task.

    If given, `weight_col` holds the number of rows that each input row represents.
    """
    return _estimate_slice_size(df, keys, weight_col) is not None


def repartition_by_series(
    df: DataFrame, keys: Sequence[str | Column], row_count: int
) -> DataFrame:
    """Repartition by key so that partition size does not grow with the number of keys.

    Spark chooses the partition count while `row_count` is within `spark.daybook.taskRows` per core.
    Above that it would coalesce by compressed size, so the count is derived from `row_count`.
    """
    conf = df.sparkSession.conf
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        row_count / int(conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= min(num_cores, int(conf.get("spark.sql.shuffle.partitions"))):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to the whole partition, reusing the original sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _SliceBoundaries:
    # One row per skewed series, with the ordered sort keys at which its slices begin.
    table: DataFrame
    most_per_series: int


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _series_sort_columns(
    keys: Sequence[str], order: Sequence[str | Column]
) -> dict[str, Column]:
    order_columns = [F.col(col) if isinstance(col, str) else col for col in order]
    return {
        "_series": F.struct(*keys) if keys else F.lit(0),
        "_place": F.struct(
            *[col.alias(f"part{index}") for index, col in enumerate(order_columns)]
        ),
    }


def _estimate_slice_size(
    df: DataFrame, keys: Sequence[str], weight_col: str | None
) -> float | None:
    """Return the target rows per slice, or None if no series is long enough to split.

    Keys are hashed into a fixed number of buckets. A bucket's size bounds the length of its series.
    """
    conf = df.sparkSession.conf
    num_slices = int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION
    min_slice_size = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    buckets = (
        df.groupBy(F.pmod(F.xxhash64(*keys), num_slices)) if keys else df.groupBy()
    )
    sizes = [
        bucket[-1] or 0
        for bucket in buckets.agg(F.sum(weight_col or F.lit(1))).collect()
    ]
    slice_size = max(sum(sizes) / num_slices, min_slice_size)
    return (
        slice_size
        if max(sizes, default=0) >= _LONG_SERIES_SLICES * slice_size
        else None
    )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> _SliceBoundaries | None:
    """Estimate series lengths and select slice boundaries from a single weighted sample."""
    row_index = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION
    sample_df = (
        df.withColumn(
            "_weight", F.greatest(row_index / _FULLY_SAMPLED_ROWS, F.lit(1.0))
        )
        .filter(F.rand(0) * F.col("_weight") < 1)
        .withColumns(_series_sort_columns(keys, order))
        .select("_series", "_place", "_weight")
        .persist()
    )
    try:
        slice_size = _estimate_slice_size(
            sample_df, ["_series"] if keys else [], "_weight"
        )
        return (
            None
            if slice_size is None
            else _select_boundaries_from_sample(sample_df, slice_size)
        )
    finally:
        sample_df.unpersist()


def _select_boundaries_from_sample(
    sample_df: DataFrame, slice_size: float
) -> _SliceBoundaries | None:
    """Select boundaries from a uniform resample bounded by the shuffle partition count alone."""
    stride = min(_SAMPLES_PER_SLICE, int(slice_size))
    num_draws = F.floor(F.col("_weight") * stride / slice_size + F.rand(2**32)).cast(
        "int"
    )
    boundaries_df = (
        sample_df.withColumn("_draws", num_draws)
        .select(
            "_series",
            F.explode(F.array_repeat("_place", F.col("_draws"))).alias("_place"),
        )
        .groupBy("_series")
        .agg(F.sort_array(F.collect_list("_place")).alias("places"))
        .filter(F.size("places") >= _LONG_SERIES_SLICES * stride)
        .select(
            "_series",
            F.filter("places", lambda _, i: (i + 1) % stride == 0).alias("_cuts"),
        )
    )
    arrow_table = boundaries_df.toArrow()
    if arrow_table.num_rows == 0:
        return None
    max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
    return _SliceBoundaries(
        sample_df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema),
        max_boundaries,
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], boundaries: _SliceBoundaries
) -> DataFrame:
    """Assign slice indexes by binary search over each series' boundaries; null if not split."""
    if keys:
        df = df.join(F.broadcast(boundaries.table), "_series", "left")
    else:
        df = df.withColumn("_cuts", boundaries.table.select("_cuts").scalar())
    df = df.withColumn("_slice", F.lit(0))
    for power in reversed(range(boundaries.most_per_series.bit_length())):
        candidate = F.col("_slice") + 2**power
        reaches_boundary = F.get("_cuts", candidate - 1) <= F.col("_place")
        df = df.withColumn(
            "_slice", F.when(reaches_boundary, candidate).otherwise(F.col("_slice"))
        )
    return df.withColumn("_slice", F.when(F.col("_cuts").isNotNull(), F.col("_slice")))


def _repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition so that multiple consumers share a single shuffle.

    Spark reuses an exchange only if its consumers need the same rows and columns. Observing whole
    rows blocks per-consumer predicate pushdown and column pruning below this exchange.
    """
    return df.repartition(*keys).observe(
        uuid.uuid4().hex, F.first(F.struct(*df.columns))
    )


def _compute_slice_carries(sliced_df: DataFrame, folds: dict[str, Fold]) -> DataFrame:
    """For each slice of a skewed series, compute the other slices' contribution to each fold."""
    series_window = Window.partitionBy("_series").orderBy("_slice")
    return (
        sliced_df.filter(F.col("_slice").isNotNull())
        .groupBy("_series", "_slice")
        .agg(
            *[
                f.summarize(f.value, F.col("_place")).alias(name)
                for name, f in folds.items()
            ]
        )
        .select(
            "_series",
            "_slice",
            *[
                f.over(F.col(name), series_window).alias(f"_carry_{name}")
                for name, f in folds.items()
            ],
        )
    )
