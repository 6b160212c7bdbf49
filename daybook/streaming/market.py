"""Streaming window statistics and jump alerts for coin prices.

State is stored in partitioned tables. Each micro-batch reads only the affected partitions and
writes only the affected keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.money import differs_by_more_than, relative_change
from daybook.operators.ordered import with_ordered_folds, lead_value, lag_value
from daybook.plans.market.series import FEED_COIN_KEYS, valid_prices
from daybook.session import materialize
from daybook.sources.table import Partitioning, Table
from daybook.streaming.runner import start_stream

_PRICE_FIELDS = "id bigint, feed_id bigint, symbol string, price_usd decimal(18,8)"
_ALERTS_SCHEMA = (
    f"{_PRICE_FIELDS}, previous_id bigint, previous_usd decimal(18,8), change double"
)
_STATS_FIELDS = "n_prices bigint, low_usd decimal(18,8), high_usd decimal(18,8)"
_WINDOWS_SCHEMA = (
    f"symbol string, window_start timestamp_ntz, {_STATS_FIELDS}, mean_usd double"
)
_PANES_SCHEMA = (
    f"symbol string, pane_start timestamp_ntz, {_STATS_FIELDS}, total_usd decimal(38,8)"
)


def get_window_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of current sliding-window statistics per coin."""
    return _get_symbol_time_table(
        spark, f"{folder}/price_windows", _WINDOWS_SCHEMA, "window_start"
    )


def get_alert_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of price jump alerts."""
    return Table(spark, f"{folder}/jump_alerts", _ALERTS_SCHEMA)


def stream_window_stats(
    crypto: DataFrame,
    folder: str,
    every: str | None = None,
    *,
    length: str = "6 hours",
    slide: str = "1 hour",
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain each coin's count, low, high and mean price per sliding window, across all feeds.

    Prices are pre-aggregated into panes of duration `slide`, and windows containing an updated
    pane are recomputed. `length` must be a multiple of `slide`. By default, all late data is
    included. If `lateness` is set (e.g. `7 days`), prices more than that far behind the start of
    the latest pane are dropped, so old windows become final.
    """
    spark = crypto.sparkSession
    windows = get_window_table(spark, folder)
    panes = _get_symbol_time_table(
        spark, f"{folder}/price_panes", _PANES_SCHEMA, "pane_start"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        prices = valid_prices(batch_df)
        if lateness and (days := list(panes.periods())):
            max_pane_start = panes.read(days[-1:]).agg(F.max("pane_start")).scalar()
            prices = prices.filter(
                F.col("created_at") >= max_pane_start - F.lit(lateness).cast("interval")
            )
        _upsert_panes(panes, prices, slide, label)
        windows.upsert(
            _recompute_affected_windows(panes, panes.written(label), length, slide),
            label,
        )

    return start_stream([crypto], f"{folder}/checkpoints/panes", process_batch, every)


def stream_jump_alerts(
    crypto: DataFrame,
    folder: str,
    every: str | None = None,
    *,
    percent: int = 5,
    buckets: int = 16,
) -> StreamingQuery:
    """Emit an alert when a coin moves more than `percent` from its previous price in the same feed.

    Rows must arrive in id order across micro-batches; order within a micro-batch does not matter.
    The latest prices are hash-partitioned into `buckets` partitions, so `buckets` must not change
    for an existing folder.
    """
    spark = crypto.sparkSession
    alerts = get_alert_table(spark, folder)
    path = f"{folder}/last_prices"
    schema = f"{_PRICE_FIELDS}, bucket int"
    by_bucket = Partitioning("bucket", "value")
    last_prices = Table(spark, path, schema, key=FEED_COIN_KEYS, partitioning=by_bucket)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_prices = valid_prices(batch_df).withColumn(
            "bucket", F.pmod(F.hash(*FEED_COIN_KEYS), buckets)
        )
        batch_keys = materialize(
            new_prices.select(*FEED_COIN_KEYS, "bucket").distinct()
        )
        state_df = last_prices.read_periods_of(batch_keys).join(
            batch_keys, FEED_COIN_KEYS, "left_semi"
        )
        prices = materialize(state_df).unionByName(new_prices.select(*state_df.columns))
        flagged_df = materialize(
            _flag_price_jumps(prices, percent).filter("is_jump OR is_last")
        )
        # Write alerts before updating state: a retried batch must still see the previous prices.
        alerts.append(flagged_df.filter("is_jump"), label)
        last_prices.upsert(flagged_df.filter("is_last"), label)

    return start_stream([crypto], f"{folder}/checkpoints/alerts", process_batch, every)


def _get_symbol_time_table(
    spark: SparkSession, path: str, schema: str, time_col: str
) -> Table:
    return Table(
        spark,
        path,
        schema,
        key=["symbol", time_col],
        partitioning=Partitioning(time_col),
    )


def _aggregate_price_stats(
    df: DataFrame, time_col: str | Column, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy("symbol", time_col).agg(
        F.sum("n_prices").alias("n_prices"),
        F.min("low_usd").alias("low_usd"),
        F.max("high_usd").alias("high_usd"),
        F.sum("total_usd").alias("total_usd"),
        *extra_aggs,
    )


def _upsert_panes(panes: Table, prices: DataFrame, slide: str, label: str) -> None:
    row_stats = prices.select(
        "symbol",
        F.window("created_at", slide)["start"].alias("pane_start"),
        F.lit(1).alias("n_prices"),
        *[
            F.col("price_usd").alias(name)
            for name in ("low_usd", "high_usd", "total_usd")
        ],
    )
    batch_stats = materialize(_aggregate_price_stats(row_stats, "pane_start"))
    existing_stats = panes.read_periods_of(batch_stats).join(
        batch_stats, panes.key, "left_semi"
    )
    panes.upsert(
        _aggregate_price_stats(existing_stats.unionByName(batch_stats), "pane_start"),
        label,
    )


def _recompute_affected_windows(
    panes: Table, updated_panes: DataFrame, length: str, slide: str
) -> DataFrame:
    """Recompute statistics for every window that contains one of `updated_panes`.

    The number of panes per coin is bounded by the time range, so panes are shuffled by coin
    before being expanded into their windows.
    """
    window = F.window("pane_start", length, slide)
    days = F.explode(
        F.sequence(
            *[F.col(f"window.{bound}").cast("date") for bound in ("start", "end")]
        )
    )
    affected_windows = updated_panes.select("pane_start").distinct().select(window)
    candidate_panes = panes.read_periods_of(
        affected_windows.select(days.alias("pane_start"))
    )
    change_flags = updated_panes.select(*panes.key, F.lit(True).alias("changed"))
    combined_df = candidate_panes.unionByName(
        change_flags, allowMissingColumns=True
    ).repartition("symbol")
    start = F.col("window.start").alias("window_start")
    is_updated = F.max("changed").alias("revised")
    totals = _aggregate_price_stats(
        combined_df.select("*", window), start, is_updated
    ).filter("revised")
    return totals.withColumn(
        "mean_usd", F.col("total_usd").cast("double") / F.col("n_prices")
    )


def _flag_price_jumps(prices: DataFrame, percent: int) -> DataFrame:
    price = F.col("price_usd")
    previous_price = F.col("previous_usd")
    lag_lead_df = with_ordered_folds(
        prices,
        FEED_COIN_KEYS,
        ["id"],
        previous_id=lag_value(F.col("id")),
        previous_usd=lag_value(price),
        next_id=lead_value(F.col("id")),
    )
    return lag_lead_df.withColumns(
        {
            "change": relative_change(price, previous_price),
            "is_jump": differs_by_more_than(price, previous_price, percent),
            "is_last": F.col("next_id").isNull(),
        }
    )
