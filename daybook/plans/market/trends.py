"""Price level and trend analyses, such as candles, moving averages and drawdowns."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import day_of, interval_literal, from_epoch_hour
from daybook.functions.money import (
    UNITS_PER_DOLLAR,
    to_coin_units,
    ratio_sort_keys,
    relative_change,
)
from daybook.operators.asof import as_of_join
from daybook.operators.keyed import first_by, join_summary
from daybook.operators.ordered import with_ordered_folds, max_before, sum_before
from daybook.operators.smoothing import with_exponential_average
from daybook.plans.market.series import (
    FEED_COIN_KEYS,
    TIME_ORDER,
    closing_price,
    daily_closes,
    feed_closes,
    hourly_closes,
    hourly_returns,
    valid_prices,
)

_ONE_DAY = timedelta(hours=24)


def candles(prices: DataFrame) -> DataFrame:
    """Compute OHLC and mean prices per kind, symbol and day across all feeds."""
    return (
        valid_prices(prices)
        .groupBy("kind", "symbol", day_of(F.col("created_at")).alias("price_date"))
        .agg(
            F.min_by("price_usd", F.struct(*TIME_ORDER)).alias("open_usd"),
            F.max("price_usd").alias("high_usd"),
            F.min("price_usd").alias("low_usd"),
            closing_price().alias("close_usd"),
            F.avg(F.col("price_usd").cast("double")).alias("mean_usd"),
            F.count("*").alias("n_prices"),
        )
    )


def latest_prices(prices: DataFrame, lookback: timedelta = _ONE_DAY) -> DataFrame:
    """Return the latest price per feed and asset, with its relative `change` over `lookback`."""
    series_keys = ["feed_id", "kind", "symbol"]
    prices = valid_prices(prices)
    latest_timestamps = prices.groupBy(*series_keys).agg(
        F.max("created_at").alias("newest")
    )
    is_at_or_before_cutoff = F.col("created_at") <= F.col("newest") - interval_literal(
        lookback
    )
    baseline_price = F.max_by(
        "price_usd", F.when(is_at_or_before_cutoff, F.struct(*TIME_ORDER))
    )
    return (
        join_summary(prices, latest_timestamps, series_keys)
        .groupBy(*series_keys)
        .agg(
            closing_price().alias("price_usd"),
            F.max("created_at").alias("created_at"),
            baseline_price.alias("earlier_usd"),
        )
        .withColumn("change", relative_change(F.col("price_usd"), F.col("earlier_usd")))
    )


def trailing_average(crypto: DataFrame, period: timedelta = _ONE_DAY) -> DataFrame:
    """Return each price with its coin's rolling count and mean over the trailing `period`.

    Each price emits three events: one adds it to a running total, one subtracts it a period
    later, and one reads the total after all updates at the price's timestamp. The sums use
    integers, so subtracting a price leaves no rounding error.
    """
    created_at = F.col("created_at")

    def build_event(event_time: Column, sign: int) -> Column:
        return F.struct(
            event_time.alias("at"), F.lit(sign).cast("tinyint").alias("step")
        )

    event_array = F.array(
        build_event(created_at, 1),
        build_event(created_at + interval_literal(period), -1),
        build_event(created_at, 0),
    )
    events = valid_prices(crypto).select(
        "id", "symbol", "price_usd", F.inline(event_array)
    )
    sign = F.col("step")
    price_units = to_coin_units(F.col("price_usd"))
    # Sum each price as three 20-bit chunks to keep the totals exact without bigint overflow.
    chunks = {
        shift: F.shiftright(price_units, shift).bitwiseAND(2**20 - 1)
        for shift in (0, 20, 40)
    }
    running_totals = with_ordered_folds(
        events,
        ["symbol"],
        ["at", sign == 0, "id"],
        n_prices=sum_before(sign),
        **{f"sum{shift}": sum_before(sign * chunk) for shift, chunk in chunks.items()},
    )
    total_usd = (
        sum(F.col(f"sum{shift}") * 2.0**shift for shift in chunks) / UNITS_PER_DOLLAR
    )
    return running_totals.filter(sign == 0).select(
        "id",
        "symbol",
        F.col("at").alias("created_at"),
        "price_usd",
        "n_prices",
        (total_usd / F.col("n_prices")).alias("mean_usd"),
    )


def volatility_by_day(crypto: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of hourly log returns per coin and day."""
    return (
        hourly_returns(hourly_closes(crypto, ["symbol"]), ["symbol"])
        .groupBy("symbol", day_of(from_epoch_hour(F.col("hour"))).alias("price_date"))
        .agg(
            F.count("*").alias("n_returns"),
            F.stddev_samp("log_return").alias("volatility"),
        )
    )


def max_drawdowns(crypto: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per feed and coin, breaking ties by earliest trough."""
    price = F.col("price_usd")
    peak = F.col("peak_usd")
    with_peaks = with_ordered_folds(
        valid_prices(crypto), FEED_COIN_KEYS, TIME_ORDER, peak_usd=max_before(price)
    )
    with_peaks = with_peaks.withColumn("peak_usd", F.greatest(peak, price))
    troughs = first_by(
        with_peaks, [*FEED_COIN_KEYS, "peak_usd"], ["price_usd", *TIME_ORDER]
    )
    with_sort_key = troughs.withColumn(
        "share_left", F.array(*ratio_sort_keys(price, peak))
    )
    return first_by(with_sort_key, FEED_COIN_KEYS, ["share_left", *TIME_ORDER]).select(
        *FEED_COIN_KEYS,
        F.abs(relative_change(price, peak)).alias("drawdown"),
        peak,
        price.alias("trough_usd"),
        F.col("created_at").alias("trough_at"),
    )


def top_movers(crypto: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's `top_n` gainers and losers against the previous calendar day's close."""
    close = F.col("close_usd")
    prev_close = F.col("earlier_usd")
    series_window = Window.partitionBy("symbol").orderBy("price_date")
    is_consecutive = (
        F.datediff("price_date", F.lag("price_date").over(series_window)) == 1
    )
    change_sort_key = F.array(*ratio_sort_keys(F.abs(close - prev_close), prev_close))
    rank_window = Window.partitionBy("price_date", "direction").orderBy(
        change_sort_key.desc(), "symbol"
    )
    return (
        daily_closes(crypto)
        .withColumn(
            "earlier_usd", F.when(is_consecutive, F.lag(close).over(series_window))
        )
        .filter(close != prev_close)
        .withColumn("direction", F.when(close > prev_close, "up").otherwise("down"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .withColumn("change", relative_change(close, prev_close))
        .select("price_date", "direction", "position", "symbol", "close_usd", "change")
    )


def resample_hourly(crypto: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Resample each feed's coin prices hourly, forward-filling gaps for up to `max_age_hours`."""
    hour = F.col("hour")
    gap_hours = (
        F.lead(hour).over(Window.partitionBy(*FEED_COIN_KEYS).orderBy(hour)) - hour - 1
    )
    fill_hours = F.least(F.coalesce(gap_hours, F.lit(0)), F.lit(max_age_hours)).cast(
        "int"
    )
    return (
        feed_closes(crypto)
        .withColumn("carried", fill_hours)
        .withColumn("age_hours", F.explode(F.sequence(F.lit(0), "carried")))
        .select(
            *FEED_COIN_KEYS,
            from_epoch_hour(hour + F.col("age_hours")).alias("hour_start"),
            F.col("close_usd").alias("price_usd"),
            "age_hours",
        )
    )


def smooth_closes(crypto: DataFrame, alpha: float = 0.08) -> DataFrame:
    """Compute the exponential moving average of each feed's hourly closes, skipping gaps."""
    smoothed = with_exponential_average(
        feed_closes(crypto), FEED_COIN_KEYS, "hour", "close_usd", alpha, "smoothed_usd"
    )
    hour_start = from_epoch_hour(F.col("hour")).alias("hour_start")
    return smoothed.select(*FEED_COIN_KEYS, hour_start, "close_usd", "smoothed_usd")


def price_in_gold(
    crypto: DataFrame, gold: DataFrame, max_age: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Convert coin prices to gold `ounces` using a per-feed as-of join with tolerance `max_age`."""
    valid_gold = gold.filter(F.col("price_usd") > 0)
    joined = as_of_join(
        crypto, valid_gold, ["feed_id"], "created_at", "gold", tiebreak=["id"]
    )
    is_fresh = F.col("gold.created_at") >= F.col("created_at") - interval_literal(
        max_age
    )
    gold_usd = F.when(is_fresh, F.col("gold.price_usd"))
    return joined.select(
        "id",
        *FEED_COIN_KEYS,
        "created_at",
        F.when(is_fresh, F.col("gold.id")).alias("gold_id"),
        gold_usd.alias("gold_usd"),
        (F.col("price_usd").cast("double") / gold_usd.cast("double")).alias("ounces"),
    )
