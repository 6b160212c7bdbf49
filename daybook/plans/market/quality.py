"""Detect gaps, stale prices, outliers and systematic bias in the stored price history."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import interval_literal, epoch_hour, from_epoch_hour
from daybook.functions.money import differs_by_more_than
from daybook.operators.keyed import join_summary
from daybook.operators.median import group_medians, with_median
from daybook.operators.ordered import (
    with_ordered_folds,
    lead_value,
    has_skewed_keys,
    lag_value,
    rows_before,
)
from daybook.plans.market.series import (
    FEED_COIN_KEYS,
    TIME_ORDER,
    closing_price,
    valid_prices,
)
from daybook.session import materialize, run_concurrently, step_tables

_COIN_HOUR_KEYS = ["symbol", "hour"]
# The offsets of this many feeds take 16 MB.
_MAX_BROADCAST_FEEDS = 1_000_000


def coverage_gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of whole hours missing between stored rows, for each feed and `kind`."""
    hour, prev_hour = F.col("hour"), F.col("before")
    window = Window.partitionBy("feed_id", "kind").orderBy(hour)
    return (
        prices.filter(F.col("created_at").isNotNull())
        .select("feed_id", "kind", epoch_hour(F.col("created_at")).alias("hour"))
        .distinct()
        .withColumn("before", F.lag(hour).over(window))
        .filter(hour - prev_hour > 1)
        .select(
            "feed_id",
            "kind",
            from_epoch_hour(prev_hour + 1).alias("gap_start"),
            from_epoch_hour(hour - 1).alias("gap_end"),
            (hour - prev_hour - 1).alias("missed_hours"),
        )
    )


def stale_streaks(
    crypto: DataFrame, min_duration: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Find streaks of two or more equal prices from one feed that last at least `min_duration`.

    Each streak is derived from its first and last rows, so interior rows are never collected.
    """
    price = F.col("price_usd")
    with_neighbours = with_ordered_folds(
        valid_prices(crypto),
        FEED_COIN_KEYS,
        TIME_ORDER,
        before=lag_value(price),
        after=lead_value(price),
        index=rows_before(),
    )
    is_start = ~price.eqNullSafe(F.col("before"))
    is_end = ~price.eqNullSafe(F.col("after"))
    boundaries = materialize(with_neighbours.filter(is_start != is_end))
    return (
        with_ordered_folds(
            boundaries,
            FEED_COIN_KEYS,
            ["index"],
            last=lead_value(F.struct("created_at", "index")),
        )
        .filter(
            is_start
            & (
                F.col("last.created_at")
                >= F.col("created_at") + interval_literal(min_duration)
            )
        )
        .select(
            F.col("id").alias("first_id"),
            *FEED_COIN_KEYS,
            price,
            F.col("created_at").alias("started_at"),
            F.col("last.created_at").alias("ended_at"),
            (F.col("last.index") - F.col("index") + 1).alias("n_prices"),
        )
    )


def consensus_outliers(
    crypto: DataFrame, percent: int = 5, min_feeds: int = 3
) -> DataFrame:
    """Find prices more than `percent` away from the cross-feed median for their coin and hour."""
    prices = valid_prices(crypto).withColumn("hour", epoch_hour(F.col("created_at")))
    # Skip the median for hours whose price range is too narrow to contain an outlier.
    is_wide = differs_by_more_than(F.max("price_usd"), F.min("price_usd"), percent)
    candidate_hours = (
        prices.groupBy(*_COIN_HOUR_KEYS).agg(is_wide.alias("is_wide")).filter("is_wide")
    )
    candidates = materialize(join_summary(prices, candidate_hours, _COIN_HOUR_KEYS))

    price = F.col("price_usd")
    median = F.col("median_usd")
    prices_with_median = with_median(candidates, _COIN_HOUR_KEYS, price, "median_usd")
    outliers = prices_with_median.filter(differs_by_more_than(price, median, percent))
    feed_counts = candidates.groupBy(*_COIN_HOUR_KEYS).agg(
        F.count_distinct("feed_id").alias("n_feeds")
    )
    return join_summary(
        outliers, feed_counts.filter(F.col("n_feeds") >= min_feeds), _COIN_HOUR_KEYS
    ).select(
        "id", *FEED_COIN_KEYS, "created_at", price, median.cast("double"), "n_feeds"
    )


def feed_premiums(crypto: DataFrame, iterations: int = 5) -> DataFrame:
    """Estimate the factor by which each feed quotes above or below the others.

    Uses Tukey's median polish, which is robust to bad ticks: alternating medians decompose log
    prices into a level per coin and hour and an offset per feed.
    """
    with step_tables(crypto.sparkSession) as store:
        offsets = materialize(
            _median_polish(store(_shared_observations(crypto)), iterations, store)
        )
    return offsets.select(
        "feed_id",
        F.col("count").alias("n_observations"),
        F.exp("median").alias("price_factor"),
    )


def _median_polish(
    observations: DataFrame, iterations: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each feed's offset as `median`, with its observation `count`.

    Observations are cached and, unless skewed, partitioned by coin-hour. Only the offsets pass
    between iterations, so each iteration shuffles the observations once, for the per-feed medians.
    """
    has_hour_skew, has_feed_skew, n_feeds = run_concurrently(
        observations.sparkSession,
        lambda: has_skewed_keys(observations, ["coin_hour"]),
        lambda: has_skewed_keys(observations, ["feed_id"]),
        observations.select("feed_id").distinct().count,
    )
    join_strategy = "broadcast" if n_feeds <= _MAX_BROADCAST_FEEDS else "merge"
    value = F.col("value")
    level = F.col("level")
    offset = F.col("median")
    cached = (
        observations if has_hour_skew else observations.repartition("coin_hour")
    ).persist()
    try:
        fitted = cached.withColumn("median", F.lit(0.0))
        for _ in range(iterations):
            debiased = value - offset
            fitted = with_median(
                fitted, ["coin_hour"], debiased, "level", skewed=has_hour_skew
            )
            offsets = store(
                group_medians(
                    fitted,
                    ["feed_id"],
                    value - level,
                    "coin_hour",
                    skewed=has_feed_skew,
                )
            )
            fitted = cached.join(offsets.drop("count").hint(join_strategy), "feed_id")
        return offsets
    finally:
        cached.unpersist()


def _shared_observations(crypto: DataFrame) -> DataFrame:
    """Return each feed's log close for the coin-hours quoted by at least two feeds.

    A coin-hour uses its lowest row id as a surrogate key, which sorts faster than symbol and hour.
    """
    closes = materialize(
        valid_prices(crypto)
        .groupBy(epoch_hour(F.col("created_at")).alias("hour"), *FEED_COIN_KEYS)
        .agg(F.log(closing_price()).alias("value"), F.min("id").alias("id"))
    )
    shared_hours = (
        closes.groupBy(*_COIN_HOUR_KEYS)
        .agg(F.min("id").alias("coin_hour"), F.count("*").alias("n_feeds"))
        .filter(F.col("n_feeds") > 1)
    )
    return join_summary(closes, shared_hours, _COIN_HOUR_KEYS).select(
        "feed_id", "coin_hour", "value"
    )
