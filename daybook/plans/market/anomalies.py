"""Detect price anomalies caused by provider faults rather than market moves.

A market move appears in other feeds and persists, while a fault does neither. Each price is
therefore compared with all feeds' quotes for the asset in the surrounding hours, and the
deviation is scaled by a spread estimated from that asset's history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import epoch_hour
from daybook.operators.keyed import join_summary
from daybook.plans.market.series import feed_closes
from daybook.session import materialize

_ASSET_HOUR_KEYS = ["asset", "hour"]

_SMOOTHING_HOURS = 3
# Lower bound on an asset's typical spread, as a fraction of its price.
_MIN_SPREAD = 0.001
# Clip absolute residuals at this value so that faults do not inflate the spread estimate.
_MAX_USUAL_DISTANCE = 0.05
# Prior spread for assets with little history, and its weight as a number of closes.
_PRIOR_SPREAD = 0.01
_PRIOR_CLOSES = 5
# Deviation, in multiples of the typical spread, at which the fault probability is 0.5.
_DEVIATION_MIDPOINT = 10.0
# Prior probability that a close is frozen by a fault.
_FREEZE_RATE = 0.01


def score_prices(prices: DataFrame) -> DataFrame:
    """Assign each stored price a `fault_score` from 0 to 1.

    `expected_usd` is the market price at the time, and `deviation` is the signed log residual
    in units of the asset's typical spread. For scores of 0.5 or more, `fault` gives the cause:
    `missing`, `not_positive`, `no_symbol`, `no_time`, `misplaced_decimal`, `spike` or `frozen`.
    The first four cannot be compared with the market and always score 1.
    """
    keyed = prices.withColumn("asset", F.xxhash64("kind", "symbol"))
    closes = materialize(_with_repeats(feed_closes(keyed, ["feed_id", "asset"])))
    levels = materialize(_market_levels(closes))
    profiles = _asset_profiles(closes.join(levels, _ASSET_HOUR_KEYS))
    repeated_closes = closes.filter(F.col("repeats") > 0)

    price = F.col("price_usd")
    residual = F.log(price) - F.col("level")
    deviation = residual / F.col("spread")
    spike_score = _odds_to_probability(F.pow(deviation / _DEVIATION_MIDPOINT, 4))
    repeat_prob = F.pow("chance_repeat", "repeats")
    frozen_score = F.when(
        price == F.col("close_usd"), _FREEZE_RATE / (_FREEZE_RATE + repeat_prob)
    )
    invalid_reason = (
        F.when(price.isNull(), "missing")
        .when(price <= 0, "not_positive")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("created_at").isNull(), "no_time")
    )
    score = F.when(
        invalid_reason.isNull(), F.greatest(spike_score, frozen_score)
    ).otherwise(1.0)

    log10_error = F.abs(residual) / F.log(F.lit(10.0))
    is_decimal_shift = (log10_error > 0.5) & (
        F.abs(log10_error - F.round(log10_error)) < 0.05
    )
    fault = (
        invalid_reason.when(is_decimal_shift, "misplaced_decimal")
        .when(frozen_score >= 0.5, "frozen")
        .otherwise("spike")
    )
    return (
        keyed.withColumn("hour", epoch_hour(F.col("created_at")))
        .join(join_summary(levels, profiles, ["asset"]), _ASSET_HOUR_KEYS, "left")
        .join(repeated_closes, ["feed_id", *_ASSET_HOUR_KEYS], "left")
        .select(
            *prices.columns,
            F.exp("level").alias("expected_usd"),
            deviation.alias("deviation"),
            score.alias("fault_score"),
            F.when(score >= 0.5, fault).alias("fault"),
        )
    )


def _odds_to_probability(odds: Column) -> Column:
    return odds / (1 + odds)


def _with_repeats(closes: DataFrame) -> DataFrame:
    """Add `repeats`: the number of consecutive prior closes from the feed at the same price."""
    window = Window.partitionBy("feed_id", "asset").orderBy("hour")
    price_changed = ~F.col("close_usd").eqNullSafe(F.lag("close_usd").over(window))
    flagged = closes.withColumns(
        {"index": F.row_number().over(window), "moved": price_changed}
    )
    last_change_index = F.max(F.when(F.col("moved"), F.col("index"))).over(window)
    return flagged.select(
        *closes.columns, (F.col("index") - last_change_index).alias("repeats")
    )


def _market_levels(closes: DataFrame) -> DataFrame:
    """Compute the log price `level` per asset and hour: a rolling median of cross-feed medians."""
    window = (
        Window.partitionBy("asset")
        .orderBy("hour")
        .rangeBetween(-_SMOOTHING_HOURS, _SMOOTHING_HOURS)
    )
    return (
        closes.groupBy(*_ASSET_HOUR_KEYS)
        .agg(F.percentile_approx(F.log("close_usd"), 0.5).alias("quoted"))
        .withColumn("around", F.sort_array(F.collect_list("quoted").over(window)))
        .select(
            *_ASSET_HOUR_KEYS,
            F.get("around", (F.size("around") / 2).cast("int")).alias("level"),
        )
    )


def _asset_profiles(closes: DataFrame) -> DataFrame:
    """Estimate each asset's `spread` (mean absolute residual) and repeated-close probability."""
    count = F.count("*")
    clipped_residual = F.least(
        F.abs(F.log("close_usd") - F.col("level")), F.lit(_MAX_USUAL_DISTANCE)
    )
    spread = (F.sum(clipped_residual) + _PRIOR_SPREAD * _PRIOR_CLOSES) / (
        count + _PRIOR_CLOSES
    )
    return closes.groupBy("asset").agg(
        F.greatest(spread, F.lit(_MIN_SPREAD)).alias("spread"),
        ((F.count_if(F.col("repeats") > 0) + 1) / (count + 1)).alias("chance_repeat"),
    )
