"""Market analysis queries that run on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.market import (
    anomalies,
    comovement,
    forecast,
    quality,
    sketches,
    trends,
)
from daybook.plans.market.backtest import breakout_trades
from daybook.plans.market.index import market_index
from daybook.plans.prices.listings import all_prices
from daybook.session import new_scratch_path
from daybook.sources.inputs import scan_table


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC candles for gold and each coin across all feeds."""
    return trends.candles(_read_all_prices(spark, data_dir))


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest gold and coin prices with their 24-hour change."""
    return trends.latest_prices(_read_all_prices(spark, data_dir))


def moving_average_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin price with the coin's trailing 24-hour average across feeds."""
    return trends.trailing_average(_read_crypto_prices(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's volatility per day from its hourly returns."""
    return trends.volatility_by_day(_read_crypto_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown per feed and coin."""
    return trends.max_drawdowns(_read_crypto_prices(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and top five losers."""
    return trends.top_movers(_read_crypto_prices(spark, data_dir))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each feed's coin prices hourly, forward-filling for up to 24 hours."""
    return trends.resample_hourly(_read_crypto_prices(spark, data_dir))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's hourly coin prices with their exponential moving average."""
    return trends.smooth_closes(_read_crypto_prices(spark, data_dir))


def coin_price_in_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each coin price to ounces of gold using its feed's gold price as of that time."""
    return trends.price_in_gold(
        _read_crypto_prices(spark, data_dir), _read_gold_prices(spark, data_dir)
    )


def missed_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour ranges in which a feed is missing gold or coin prices."""
    return quality.coverage_gaps(_read_all_prices(spark, data_dir))


def stale_price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks where a feed reported the same coin price for at least three hours."""
    return quality.stale_streaks(_read_crypto_prices(spark, data_dir))


def cross_feed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin prices that deviate more than 5% from the hourly median across feeds."""
    return quality.consensus_outliers(_read_crypto_prices(spark, data_dir))


def feed_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's systematic premium or discount relative to the other feeds."""
    return quality.feed_premiums(_read_crypto_prices(spark, data_dir))


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored price by how likely it is a provider error rather than a market move."""
    return anomalies.score_prices(_read_all_prices(spark, data_dir))


def coin_gold_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of each coin's hourly returns against gold's."""
    return comovement.gold_correlations(
        _read_crypto_prices(spark, data_dir), _read_gold_prices(spark, data_dir)
    )


def coin_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly coin returns within each feed."""
    return comovement.pair_correlations(_read_crypto_prices(spark, data_dir))


def comoving_coin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins with highly correlated returns."""
    return comovement.comoving_groups(_read_crypto_prices(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coin's 5th, 50th and 95th percentile price per month."""
    return sketches.monthly_price_quantiles(_read_crypto_prices(spark, data_dir))


def approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily HyperLogLog sketches and merge them to estimate distinct coins per period."""
    summary_table = sketches.coverage_table(spark, new_scratch_path(spark, "coverage"))
    summary_table.upsert(sketches.summarize_days(_read_crypto_prices(spark, data_dir)))
    return sketches.merge_daily_sketches(summary_table.read())


def approx_most_quoted_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins that account for at least 1% of the price history."""
    return sketches.frequent_symbols(_read_crypto_prices(spark, data_dir))


def next_day_price_range(
    spark: SparkSession, data_dir: str, start_date: date = date(2025, 2, 10)
) -> DataFrame:
    """Return day-ahead 90% prediction intervals for each coin's close from `start_date` onward."""
    forecasts = forecast.next_close_ranges(_read_crypto_prices(spark, data_dir))
    return forecasts.filter(F.col("forecast_date") >= start_date)


def coin_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly equal-weighted coin index and market breadth, with gold for comparison."""
    return market_index(_read_all_prices(spark, data_dir))


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' trades for a 24-period breakout strategy with a 3% trailing stop."""
    return breakout_trades(_read_all_prices(spark, data_dir))


def _read_gold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "gold_price")


def _read_crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "crypto_price")


def _read_all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_prices(
        _read_gold_prices(spark, data_dir), _read_crypto_prices(spark, data_dir)
    )
