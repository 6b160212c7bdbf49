"""Price time series shared by the market analyses.

Hourly and daily closes use partial aggregation, which reduces skewed symbols before the shuffle.
Each series then has at most one row per period, so ordinary window functions are safe to use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import day_of, epoch_hour
from daybook.functions.money import log_return
from daybook.operators.ordered import repartition_by_series, has_skewed_keys

FEED_COIN_KEYS = ["feed_id", "symbol"]
TIME_ORDER = ["created_at", "id"]


def valid_prices(prices: DataFrame) -> DataFrame:
    """Filter to rows with a symbol, a timestamp and a positive price."""
    has_required_fields = F.col("symbol").isNotNull() & F.col("created_at").isNotNull()
    return prices.filter(has_required_fields & (F.col("price_usd") > 0))


def closing_price() -> Column:
    """Return an aggregate expression for the latest price, breaking ties by highest `id`."""
    return F.max_by("price_usd", F.struct(*TIME_ORDER))


def hourly_closes(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `close_usd` per key and epoch `hour`."""
    hour = epoch_hour(F.col("created_at")).alias("hour")
    return (
        valid_prices(prices)
        .groupBy(*keys, hour)
        .agg(closing_price().alias("close_usd"))
    )


def feed_closes(
    prices: DataFrame, keys: Sequence[str] = tuple(FEED_COIN_KEYS)
) -> DataFrame:
    """Compute `hourly_closes` for each feed, partitioned by series.

    A feed has about one price per hour, so pre-aggregating only helps with skewed series.
    Without skew, one shuffle by series serves both the aggregation and all downstream windows.
    In both cases the partition count scales with the input, keeping window task size bounded.
    """
    row_count = prices.count()
    if has_skewed_keys(prices, keys):
        return repartition_by_series(hourly_closes(prices, keys), keys, row_count)
    return hourly_closes(repartition_by_series(prices, keys, row_count), keys)


def daily_closes(prices: DataFrame) -> DataFrame:
    """Compute `close_usd` per symbol and `price_date` across all feeds."""
    price_date = day_of(F.col("created_at")).alias("price_date")
    return (
        valid_prices(prices)
        .groupBy("symbol", price_date)
        .agg(closing_price().alias("close_usd"))
    )


def hourly_returns(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute hourly `log_return`, dropping rows with no close in the preceding hour."""
    series_window = Window.partitionBy(*keys).orderBy("hour")
    is_consecutive = F.lag("hour").over(series_window) == F.col("hour") - 1
    hourly_return = F.when(
        is_consecutive,
        log_return(F.col("close_usd"), F.lag("close_usd").over(series_window)),
    )
    returns = closes.select(*keys, "hour", hourly_return.alias("log_return"))
    return returns.filter(F.col("log_return").isNotNull())
