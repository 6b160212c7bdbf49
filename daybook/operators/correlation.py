"""Correlation matrices of time series, computed in tiles.

A self-join on time would produce a row for every pair of series in a group at every timestamp.
Instead, the series are collected into arrays and hash-partitioned into blocks. Each task computes
the matrix tile for a pair of blocks, so a group with many series is distributed over many tasks of
bounded size, and only the final coefficients are emitted as rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.keyed import join_summary
from daybook.session import materialize

SERIES_PER_BLOCK = 128


def correlation_matrix(
    points: DataFrame,
    min_overlap: int,
    min_correlation: float | None = None,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Compute pairwise Pearson correlations between each group's series over their shared periods.

    `points` has one `value` per `group` (bigint), `series` (string) and `period`, such as an
    hour, so series length is bounded by the time range. The result has `group`, `series_a`,
    `series_b`, `overlap` and `correlation` for pairs sharing at least `min_overlap` periods, with
    `series_a < series_b`. The correlation is null if either series is constant over those periods.
    """
    series_df = materialize(
        points.groupBy("group", "series")
        .agg(F.collect_list(F.struct("period", "value")).alias("points"))
        .where(F.size("points") >= min_overlap)
        .select("group", "series", "points.period", "points.value")
    )
    block_counts = series_df.groupBy("group").agg(
        F.ceil(F.count("*") / series_per_block).alias("blocks")
    )
    tiles = (
        join_summary(series_df, block_counts, ["group"])
        .withColumn("block", F.pmod(F.xxhash64("series"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile, min_overlap, min_correlation)

    return tiles.groupBy("group", "row", "column").applyInPandas(
        correlate,
        "group bigint, series_a string, series_b string, overlap bigint, correlation double",
    )


def _correlate_tile(
    tile: pd.DataFrame, min_overlap: int, min_correlation: float | None
) -> pd.DataFrame:
    tile = tile.sort_values("series", ignore_index=True)
    periods, period_index = np.unique(
        np.concatenate(tile["period"]), return_inverse=True
    )
    series_index = np.repeat(tile.index, tile["period"].map(len))
    value_matrix = np.full((len(periods), len(tile)), np.nan, order="F")
    value_matrix[period_index, series_index] = np.concatenate(tile["value"])

    observed_mask = (~np.isnan(value_matrix)).astype(float)
    overlap = (observed_mask.T @ observed_mask).astype(np.int64)
    correlation = pd.DataFrame(value_matrix).corr().to_numpy()

    pair_mask = np.triu(overlap >= min_overlap, k=1)
    if tile["row"][0] != tile["column"][0]:
        block_ids = tile["block"].to_numpy()
        pair_mask &= block_ids[:, None] != block_ids[None, :]
    if min_correlation is not None:
        pair_mask &= correlation >= min_correlation
    index_a, index_b = np.nonzero(pair_mask)
    series_names = tile["series"].to_numpy()
    return pd.DataFrame(
        {
            "group": tile["group"][0],
            "series_a": series_names[index_a],
            "series_b": series_names[index_b],
            "overlap": overlap[pair_mask],
            "correlation": correlation[pair_mask],
        }
    )
