"""An hourly, equal-weighted index for each asset kind, built from the feeds' consensus prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import from_epoch_hour
from daybook.functions.money import log_return
from daybook.operators.median import group_medians
from daybook.plans.market.series import hourly_closes
from daybook.session import materialize

_ASSET_KEYS = ["kind", "symbol"]
_BREADTH_COLUMNS = ["n_members", "n_up", "n_down"]
_HOURS_PER_CHUNK = 10_000


def market_index(prices: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute each kind's hourly index `level` and breadth, from its first price to its last.

    An asset's consensus price is the exact median of the feeds' closes. An hour's constituents are
    the assets priced in both that hour and the previous one; `n_up` and `n_down` count those that
    rose and fell. The level starts at `base` and compounds by their geometric mean return.
    """
    closes = materialize(hourly_closes(prices, ["feed_id", *_ASSET_KEYS]))
    consensus = group_medians(
        closes, [*_ASSET_KEYS, "hour"], F.col("close_usd"), "feed_id"
    )

    asset_window = Window.partitionBy(*_ASSET_KEYS).orderBy("hour")
    is_consecutive = F.lag("hour").over(asset_window) == F.col("hour") - 1
    price = F.col("median")
    prev_price = F.col("earlier")
    hourly_stats = (
        consensus.withColumn(
            "earlier", F.when(is_consecutive, F.lag(price).over(asset_window))
        )
        .groupBy("kind", "hour")
        .agg(
            F.count(prev_price).alias("n_members"),
            F.count_if(price > prev_price).alias("n_up"),
            F.count_if(price < prev_price).alias("n_down"),
            F.coalesce(F.avg(log_return(price, prev_price)), F.lit(0.0)).alias(
                "change"
            ),
        )
    )
    kind_window = Window.partitionBy("kind").orderBy("hour")
    level_columns = {
        "level": base * F.exp(F.sum("change").over(kind_window)),
        "holds_until": F.coalesce(F.lead("hour").over(kind_window) - 1, "hour"),
    }
    return _forward_fill_gaps(hourly_stats.withColumns(level_columns))


def _forward_fill_gaps(hourly_levels: DataFrame) -> DataFrame:
    """Forward-fill the level over missing hours, in chunks to bound array size for long gaps."""
    chunk_starts = F.sequence("hour", "holds_until", F.lit(_HOURS_PER_CHUNK))
    chunk_end = F.least(F.col("stretch") + _HOURS_PER_CHUNK - 1, "holds_until")
    is_observed = F.col("filled") == F.col("hour")
    return (
        hourly_levels.withColumn("stretch", F.explode(chunk_starts))
        .withColumn("filled", F.explode(F.sequence("stretch", chunk_end)))
        .select(
            "kind",
            from_epoch_hour(F.col("filled")).alias("hour_start"),
            *[
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in _BREADTH_COLUMNS
            ],
            "level",
        )
    )
