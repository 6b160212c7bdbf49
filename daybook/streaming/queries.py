"""Queries that run each stream to completion over a directory of input tables.

Each query replays its input in several batches, restarting the stream between them, and returns
the final stored result. All output is written to a new directory under `spark.checkpoint.dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.attendance.store import AttendanceStore
from daybook.plans.prices.listings import all_prices
from daybook.plans.prices.store import PriceStore
from daybook.session import new_scratch_path
from daybook.streaming import market, outages, prices
from daybook.streaming.attendance import stream_attendance
from daybook.streaming.runner import replay

_PAYLOAD_REPLAY_TABLES = {"payloads": "payload_id"}
_EVENT_REPLAY_TABLES = {"attendance_events": "event_id"}
_GOLD_REPLAY_TABLES = {"gold_price": "id"}
_COIN_REPLAY_TABLES = {"crypto_price": "id"}


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming responses and append their gold and coin prices, deduplicated by run."""
    store = PriceStore(spark, new_scratch_path(spark, "prices"))
    replay(
        spark,
        data_dir,
        _PAYLOAD_REPLAY_TABLES,
        store.folder,
        partial(prices.stream_prices, store=store),
    )
    prices_df = all_prices(store.gold.read(), store.crypto.read())
    run_ts = F.col("created_at").alias("run_ts")
    return prices_df.select("feed_id", run_ts, "kind", "symbol", "price_usd")


def stream_baht_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each run to baht once its gold, coin and rate responses have all arrived."""
    store = PriceStore(spark, new_scratch_path(spark, "prices"))
    start_query = partial(prices.stream_conversions, store=store)
    replay(spark, data_dir, _PAYLOAD_REPLAY_TABLES, store.folder, start_query)
    return store.baht.read().drop("rate")


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each feed's daily report pages as gold and coin prices arrive."""
    store = PriceStore(spark, new_scratch_path(spark, "prices"))
    start_query = partial(prices.stream_reports, store=store)
    replay(
        spark,
        data_dir,
        _GOLD_REPLAY_TABLES | _COIN_REPLAY_TABLES,
        store.folder,
        start_query,
    )
    return store.reports.read()


def stream_attendance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one attendance record per person and day from the stream of badge events."""
    store = AttendanceStore(spark, new_scratch_path(spark, "attendance"))
    start_query = partial(stream_attendance, store=store, summarize=False)
    replay(spark, data_dir, _EVENT_REPLAY_TABLES, store.folder, start_query)
    return store.records.read().drop("id")


def stream_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each person's monthly summary from the stream of badge events."""
    store = AttendanceStore(spark, new_scratch_path(spark, "attendance"))
    replay(
        spark,
        data_dir,
        _EVENT_REPLAY_TABLES,
        store.folder,
        partial(stream_attendance, store=store),
    )
    return store.monthly_summaries.read()


def stream_sliding_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each coin's low, high and mean price over six-hour windows that slide hourly."""
    folder = new_scratch_path(spark, "windows")
    replay(
        spark,
        data_dir,
        _COIN_REPLAY_TABLES,
        folder,
        partial(market.stream_window_stats, folder=folder),
    )
    return market.get_window_table(spark, folder).read()


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a coin moves more than 5% from its previous price in the same feed."""
    folder = new_scratch_path(spark, "alerts")
    replay(
        spark,
        data_dir,
        _COIN_REPLAY_TABLES,
        folder,
        partial(market.stream_jump_alerts, folder=folder),
    )
    return market.get_alert_table(spark, folder).read()


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the failed calls in the response stream into outages per feed and source."""
    folder = new_scratch_path(spark, "outages")
    replay(
        spark,
        data_dir,
        _PAYLOAD_REPLAY_TABLES,
        folder,
        partial(outages.stream_outages, folder=folder),
    )
    return outages.get_outage_table(spark, folder).read()
