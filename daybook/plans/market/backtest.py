"""Backtest a strategy that buys on a breakout and sells on a trailing stop."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import from_epoch_hour
from daybook.functions.money import relative_change
from daybook.plans.market.series import feed_closes
from daybook.schemas import COMMON_PRICE_TYPE

_SERIES_KEYS = ["feed_id", "kind", "symbol"]
# `deals` holds alternating buys and sells. `peak` is null when no position is open.
_POSITION_SCHEMA = f"struct<deals: array<struct<hour: bigint, usd: {COMMON_PRICE_TYPE}>>, peak: {COMMON_PRICE_TYPE}>"


def breakout_trades(
    prices: DataFrame, lookback: int = 24, stop_percent: int = 3
) -> DataFrame:
    """Simulate breakout trades over the hourly closes of each feed and asset.

    With no open position, buy at a close above all of the previous `lookback` closes. Sell at the
    first close at least `stop_percent` below the peak since entry. A position that remains open
    has a null `sold_at`, `sell_usd` and `gain`.

    Each decision depends on the previous state, so each series is collected into one array and
    folded. The array is bounded at one close per hour, however many prices the feed stored.
    """
    lookback_window = (
        Window.partitionBy(*_SERIES_KEYS).orderBy("hour").rowsBetween(-lookback, -1)
    )
    close = F.col("close_usd")
    is_breakout = (F.count(close).over(lookback_window) == lookback) & (
        close > F.max(close).over(lookback_window)
    )
    quote = F.struct("hour", close.cast(COMMON_PRICE_TYPE).alias("usd")).alias("quote")

    def build_state(fills: Column, peak: Column) -> Column:
        return F.struct(fills.alias("deals"), peak.alias("peak"))

    def update_state(state: Column, tick: Column) -> Column:
        usd = tick["quote"]["usd"]
        updated_fills = F.concat(state["deals"], F.array(tick["quote"]))
        return (
            F.when(
                state["peak"].isNull() & tick["breaks_out"],
                build_state(updated_fills, usd),
            )
            .when(
                usd * 100 <= state["peak"] * (100 - stop_percent),
                build_state(updated_fills, null_peak),
            )
            .when(usd > state["peak"], build_state(state["deals"], usd))
            .otherwise(state)
        )

    null_peak = F.lit(None).cast(COMMON_PRICE_TYPE)
    fills = F.aggregate(
        "ticks", build_state(F.array(), null_peak).cast(_POSITION_SCHEMA), update_state
    )["deals"]
    fill_window = Window.partitionBy(*_SERIES_KEYS).orderBy("turn")
    return (
        feed_closes(prices, _SERIES_KEYS)
        .withColumn("breaks_out", is_breakout)
        .groupBy(*_SERIES_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct(quote, "breaks_out"))).alias("ticks"))
        .select(*_SERIES_KEYS, F.posexplode(fills).alias("turn", "buy"))
        .withColumn("sell", F.lead("buy").over(fill_window))
        .filter(F.col("turn") % 2 == 0)
        .select(
            *_SERIES_KEYS,
            from_epoch_hour(F.col("buy.hour")).alias("bought_at"),
            F.col("buy.usd").alias("buy_usd"),
            from_epoch_hour(F.col("sell.hour")).alias("sold_at"),
            F.col("sell.usd").alias("sell_usd"),
            relative_change(F.col("sell.usd"), F.col("buy.usd")).alias("gain"),
        )
    )
