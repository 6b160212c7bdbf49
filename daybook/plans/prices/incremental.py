"""Incremental daily loads from the landing table, with a ledger of payload outcomes."""

from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.plans.feeds.quotes import PRICE_SOURCES
from daybook.plans.feeds.validation import is_usable, stage_payloads
from daybook.plans.prices.ingest import accept_payloads, store_accepted_prices
from daybook.plans.prices.store import PriceStore
from daybook.session import run_concurrently
from daybook.sources.inputs import spread
from daybook.sources.table import Table, calendar_order


def load_landed_days(
    landing: Table, store: PriceStore, before: date | None = None
) -> DataFrame:
    """Load the days prior to `before`, which defaults to today (UTC) as it is still incomplete."""
    cutoff = calendar_order(before or datetime.now(UTC).date())
    eligible_days = {day for day in landing.periods() if calendar_order(day) < cutoff}
    return load_days(landing, store, eligible_days)


def load_days(landing: Table, store: PriceStore, days: Collection[str]) -> DataFrame:
    """Load any unprocessed `days` from `landing` in order and return the ledger.

    The ledger is written last, so an interrupted load resumes on the next invocation. If late
    payloads arrive for a completed day, that day is reloaded and its ledger rows are upserted.
    """
    completed_labels = set(store.ledger.labels())
    labels_by_day = {
        day: f"{_load_label_prefix(day)}{last_write}"
        for day, last_write in landing.periods().items()
    }
    # Pipeline the loads: validate the next day's payloads while writing the current day's prices.
    pending_tasks = []
    for day, label in labels_by_day.items():
        if day in days and label not in completed_labels:
            begin_task = partial(_begin_load, landing.read([day]), store, label)
            staged_payloads, *_ = run_concurrently(
                store.spark, begin_task, *pending_tasks
            )
            pending_tasks = [partial(_finish_load, store, day, label, staged_payloads)]
    for finish_task in pending_tasks:
        finish_task()
    return store.ledger.read()


def _load_label_prefix(day: str) -> str:
    return f"load-{day}-up-to-"


def _begin_load(payloads: DataFrame, store: PriceStore, label: str) -> DataFrame:
    staged_payloads = stage_payloads(spread(payloads), PRICE_SOURCES)
    accept_payloads(store, staged_payloads, label)
    return staged_payloads


def _finish_load(
    store: PriceStore, day: str, label: str, staged_payloads: DataFrame
) -> None:
    store_accepted_prices(store)
    load_labels = [
        name
        for name in store.inputs.labels()
        if name.startswith(_load_label_prefix(day))
    ]
    store.ledger.upsert(
        _build_ledger_entries(day, staged_payloads, store.inputs.written(*load_labels)),
        label,
    )


def _build_ledger_entries(
    day: str, staged_payloads: DataFrame, accepted_payloads: DataFrame
) -> DataFrame:
    """Count the payloads received, rejected, accepted and skipped as duplicates per source."""
    received = staged_payloads.select(
        "payload_id", "source", (~is_usable()).alias("is_rejected")
    ).distinct()
    accepted = accepted_payloads.select("source", F.lit(True).alias("is_accepted"))
    return (
        received.unionByName(accepted, allowMissingColumns=True)
        .groupBy(F.lit(day).cast("date").alias("load_date"), "source")
        .agg(
            F.count("payload_id").alias("received"),
            F.count_if("is_rejected").alias("rejected"),
            F.count("is_accepted").alias("accepted"),
        )
        .withColumn(
            "skipped", F.col("received") - F.col("rejected") - F.col("accepted")
        )
    )
