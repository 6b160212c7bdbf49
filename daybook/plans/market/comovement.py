"""Measure how coin returns correlate with gold and with each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import log_return
from daybook.operators.components import find_connected_components
from daybook.operators.correlation import correlation_matrix
from daybook.plans.market.series import (
    FEED_COIN_KEYS,
    feed_closes,
    hourly_closes,
    hourly_returns,
    valid_prices,
)


def gold_correlations(
    crypto: DataFrame, gold: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the `correlation` and `beta` of each coin's hourly returns against gold's.

    Both are null if either return series is constant.
    """

    def null_if_constant(value: Column) -> Column:
        return F.when(
            (F.min("coin") < F.max("coin")) & (F.min("gold") < F.max("gold")), value
        )

    gold_closes = hourly_closes(gold.withColumn("symbol", F.lit("gold")), [])
    lagged_closes = gold_closes.withColumn("hour", F.col("hour") + 1).toDF(
        "hour", "earlier_usd"
    )
    gold_returns = gold_closes.join(lagged_closes, "hour").select(
        "hour", log_return(F.col("close_usd"), F.col("earlier_usd")).alias("gold")
    )
    covariance = F.covar_pop("coin", "gold")
    correlation = F.try_divide(covariance, F.stddev_pop("coin") * F.stddev_pop("gold"))
    return (
        hourly_returns(hourly_closes(crypto, ["symbol"]), ["symbol"])
        .withColumnRenamed("log_return", "coin")
        .join(gold_returns, "hour")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_hours"),
            null_if_constant(correlation).alias("correlation"),
            null_if_constant(F.try_divide(covariance, F.var_pop("gold"))).alias("beta"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def pair_correlations(
    crypto: DataFrame, min_hours: int = 24, min_correlation: float | None = None
) -> DataFrame:
    """Compute pairwise correlations of hourly coin returns within each feed."""
    returns = hourly_returns(feed_closes(crypto), FEED_COIN_KEYS)
    observations = returns.withColumnsRenamed(
        {
            "feed_id": "group",
            "symbol": "series",
            "hour": "period",
            "log_return": "value",
        }
    )
    return correlation_matrix(
        observations, min_hours, min_correlation
    ).withColumnsRenamed(
        {
            "group": "feed_id",
            "series_a": "symbol_a",
            "series_b": "symbol_b",
            "overlap": "n_hours",
        }
    )


def comoving_groups(
    crypto: DataFrame, min_hours: int = 48, min_correlation: float = 0.8
) -> DataFrame:
    """Group coins into connected components, linking pairs strongly correlated in any feed."""
    pairs = pair_correlations(crypto, min_hours, min_correlation)
    edges = pairs.select(F.col("symbol_a").alias("a"), F.col("symbol_b").alias("b"))
    nodes = valid_prices(crypto).select(F.col("symbol").alias("node")).distinct()
    components = find_connected_components(nodes, edges)
    return components.withColumnsRenamed({"node": "symbol", "group": "group_symbol"})
