"""Prediction intervals for each coin's next daily close."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import day_of, from_epoch_hour
from daybook.functions.money import log_return
from daybook.plans.market.series import hourly_closes
from daybook.session import materialize

COVERAGE = 0.9

_HISTORY_DAYS = 28
# Intraday or day-over-day log returns above this size are treated as bad ticks, not market moves.
_IMPLAUSIBLE_MOVE = math.log(1.3)
# Prior daily move for a coin with no history, weighted as one day of observations.
_PRIOR_MOVE = 0.03
# The width, in mean absolute moves, that covers 90% of normally distributed moves.
_DEFAULT_WIDTH = 2.06
_WIDTH_STEP = 0.05
_MAX_WIDTH = 10.0
_MIN_CALIBRATION_MOVES = 30


def next_close_ranges(crypto: DataFrame) -> DataFrame:
    """Compute a 90% prediction interval for the next day's close from each daily close.

    The interval is centred on the last close, and its width is the coin's typical daily move
    times a factor. That factor is the smallest that would have covered 90% of all coins' moves
    in the preceding four weeks (conformal calibration). Neither estimate uses data from the
    forecast day or later.
    """
    daily_closes = materialize(_with_typical_moves(_daily_anchors(crypto)))
    bound_factor = F.exp(
        F.coalesce("width", F.lit(_DEFAULT_WIDTH)) * F.col("typical_move")
    )
    return daily_closes.join(_calibrated_widths(daily_closes), "day", "left").select(
        "symbol",
        F.date_add("day", 1).alias("forecast_date"),
        F.col("close_usd").alias("previous_usd"),
        F.col("next_usd").alias("actual_usd"),
        (F.col("anchor") / bound_factor).alias("low_usd"),
        (F.col("anchor") * bound_factor).alias("high_usd"),
    )


def _daily_anchors(crypto: DataFrame) -> DataFrame:
    """Return daily closes with an `anchor`: the close, or the daily median if it is an outlier."""
    close = F.max_by("close_usd", "hour")
    median = F.median("close_usd")
    is_outlier = F.abs(log_return(close, median)) > _IMPLAUSIBLE_MOVE
    return (
        hourly_closes(crypto, ["symbol"])
        .groupBy("symbol", day_of(from_epoch_hour(F.col("hour"))).alias("day"))
        .agg(
            close.alias("close_usd"),
            F.when(is_outlier, median).otherwise(close).alias("anchor"),
        )
    )


def _with_typical_moves(daily_closes: DataFrame) -> DataFrame:
    """Add the next day's close, the absolute log return to it, and the mean of prior moves."""
    window = Window.partitionBy("symbol").orderBy("day")
    history_window = window.rowsBetween(-_HISTORY_DAYS, -1)
    has_next_day = F.datediff(F.lead("day").over(window), "day") == 1
    move = F.col("next_move")
    capped_move = F.when(move > _IMPLAUSIBLE_MOVE, _IMPLAUSIBLE_MOVE).otherwise(move)
    total_move = (
        F.coalesce(F.sum(capped_move).over(history_window), F.lit(0.0)) + _PRIOR_MOVE
    )
    return (
        daily_closes.withColumn(
            "next_usd", F.when(has_next_day, F.lead("close_usd").over(window))
        )
        .withColumn("next_move", F.abs(log_return(F.col("next_usd"), F.col("anchor"))))
        .withColumn(
            "typical_move", total_move / (F.count(move).over(history_window) + 1)
        )
    )


def _calibrated_widths(daily_closes: DataFrame) -> DataFrame:
    """Find each day's smallest `width` that meets `COVERAGE`, using a histogram of recent moves."""
    normalized_move = F.least(
        F.col("next_move") / F.col("typical_move"), F.lit(_MAX_WIDTH)
    )
    target_days = F.sequence(F.date_add("day", 1), F.date_add("day", _HISTORY_DAYS))
    day_window = Window.partitionBy("day")
    return (
        daily_closes.filter(F.col("next_move").isNotNull())
        .groupBy("day", (F.floor(normalized_move / _WIDTH_STEP) + 1).alias("steps"))
        .count()
        .withColumn("day", F.explode(target_days))
        .withColumn("covered", F.sum("count").over(day_window.orderBy("steps")))
        .withColumn("moves", F.sum("count").over(day_window))
        .filter(F.col("moves") >= _MIN_CALIBRATION_MOVES)
        .filter(F.col("covered") >= COVERAGE * F.col("moves"))
        .groupBy("day")
        .agg((F.min("steps") * _WIDTH_STEP).alias("width"))
    )
