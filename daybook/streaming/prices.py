"""Streaming updates to a price store. Concurrent streams must use separate stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.feeds.conversion import CONVERSION_SOURCES
from daybook.plans.feeds.quotes import PRICE_SOURCES
from daybook.plans.feeds.validation import stage_payloads
from daybook.plans.prices.ingest import (
    accept_payloads,
    convert_completed_runs,
    store_accepted_prices,
)
from daybook.plans.prices.store import PriceStore
from daybook.session import run_concurrently
from daybook.sources.inputs import spread
from daybook.streaming.runner import start_stream


def stream_prices(
    payloads: DataFrame, store: PriceStore, every: str | None = None
) -> StreamingQuery:
    """Validate incoming responses and append their prices, deduplicating redelivered runs."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        accept_payloads(store, stage_payloads(spread(batch_df), PRICE_SOURCES), label)
        store_accepted_prices(store)

    return start_stream(
        [payloads], f"{store.folder}/checkpoints/prices", process_batch, every
    )


def stream_conversions(
    payloads: DataFrame, store: PriceStore, every: str | None = None
) -> StreamingQuery:
    """Append a run's baht prices once its gold, coin and exchange rate responses have arrived."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        accept_payloads(
            store, stage_payloads(spread(batch_df), CONVERSION_SOURCES), label
        )
        convert_completed_runs(store)

    return start_stream(
        [payloads], f"{store.folder}/checkpoints/conversions", process_batch, every
    )


def stream_reports(
    gold: DataFrame, crypto: DataFrame, store: PriceStore, every: str | None = None
) -> StreamingQuery:
    """Append incoming price history and republish only the affected report pages."""

    def process_batch(new_gold: DataFrame, new_coins: DataFrame, label: str) -> None:
        run_concurrently(
            store.spark,
            lambda: store.gold.append(new_gold, label),
            lambda: store.crypto.append(new_coins, label),
        )
        days = {*store.gold.periods(label), *store.crypto.periods(label)}
        # Each action on the micro-batch rescans both inputs, so identify new rows from the tables.
        history_dfs = [
            table.read(days, new_from=label) for table in (store.gold, store.crypto)
        ]
        store.reports.publish(*history_dfs, F.col("is_new"), label)

    checkpoint_dir = f"{store.folder}/checkpoints/reports"
    return start_stream([gold, crypto], checkpoint_dir, process_batch, every)
