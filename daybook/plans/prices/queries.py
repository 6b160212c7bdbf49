"""Entry points for the price history jobs and reports, run on a directory of input tables.

Inputs are never modified: each job uses a copy in a new directory under `spark.checkpoint.dir`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import timestamp_literal
from daybook.plans.feeds.polling import BY_LANDING_DAY
from daybook.plans.feeds.quotes import PRICE_SOURCES, run_inputs
from daybook.plans.feeds.validation import validate_payloads, stage_payloads
from daybook.plans.prices import ingest, listings, repair, reports
from daybook.plans.prices.hourly import run_hourly_prices, run_strict_steps
from daybook.plans.prices.incremental import load_days
from daybook.plans.prices.store import PriceStore
from daybook.session import run_concurrently, new_scratch_path
from daybook.sources.inputs import scan_payloads, scan_table
from daybook.sources.table import Table, publish


def hourly_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payloads, store and convert prices, and publish reports. Return one row per run."""
    store = _create_seeded_store(spark, data_dir)
    return run_hourly_prices(spark, f"{data_dir}/payloads.parquet", store.folder)


def strict_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job in strict mode and return one row per step.

    Any error fails its step and blocks the downstream steps.
    """
    return run_strict_steps(
        _create_seeded_store(spark, data_dir), f"{data_dir}/payloads.parquet"
    )


def gold_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one validated price per run to the gold history, and return the new rows."""
    store = _create_empty_store(spark)
    return _ingest(store, store.gold, data_dir, "gold")


def crypto_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one validated price per run and coin to the coin history; return the new rows."""
    store = _create_empty_store(spark)
    return _ingest(store, store.crypto, data_dir, "crypto")


def incremental_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price payloads in one batch per landing date, and return the load ledger."""
    payloads = scan_table(spark, data_dir, "payloads").filter(
        F.col("source").isin(PRICE_SOURCES)
    )
    landing_path = new_scratch_path(spark, "landing")
    landing_table = Table(
        spark, landing_path, payloads.schema, partitioning=BY_LANDING_DAY
    )
    landing_table.append(payloads)
    return load_days(landing_table, _create_empty_store(spark), landing_table.periods())


def crypto_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert coin responses into the history, and return each row with its merge action."""
    store = _create_empty_store(spark)
    store.crypto.append(scan_table(spark, data_dir, "crypto_price"))
    repair.merge_coin_responses(store, scan_payloads(spark, data_dir))
    old_id = F.when(F.col("action") != "inserted", F.col("id")).alias("old_id")
    merged = store.crypto.read_with_last_effect()
    return merged.select(
        old_id, "feed_id", "symbol", "price_usd", "created_at", "action"
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes matching, differing from or missing from the history per feed, kind and day."""
    inputs = run_inputs(
        validate_payloads(scan_payloads(spark, data_dir), PRICE_SOURCES)
    )
    return repair.reconcile_history(
        inputs, listings.all_prices(*_read_price_histories(spark, data_dir))
    )


def retry_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coin history without the duplicates created by retried inserts."""
    deduplicated = repair.drop_retry_duplicates(
        scan_table(spark, data_dir, "crypto_price")
    )
    return publish(deduplicated, new_scratch_path(spark, "cleaned"))


def crypto_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the coin history as sorted files, newest first, and read the export back."""
    export_path = new_scratch_path(spark, "export")
    listings.export_coin_history(
        scan_table(spark, data_dir, "crypto_price"), export_path
    )
    return listings.read_coin_export(spark, export_path)


def prices_of_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 1)
) -> DataFrame:
    """Return all gold and coin prices stored on `day`, ranked newest first per feed."""
    return listings.daily_prices(*_read_price_histories(spark, data_dir), day)


def daily_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an HTML price page and a cover message for every feed and day."""
    report_store = _create_empty_store(spark).reports
    report_store.publish_calendar(*_read_price_histories(spark, data_dir))
    metadata = reports.build_report_metadata(F.col("report_date"))
    pages = report_store.read().withColumns(metadata)
    return pages.select(
        *reports.PAGE_KEYS, "gold_rows", "crypto_rows", *metadata, "html"
    )


def daily_report_refresh(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2025, 3, 2, 12),
) -> DataFrame:
    """Publish the pages as of `published_at`, then refresh only those affected by later prices."""
    histories = _read_price_histories(spark, data_dir)
    is_before_cutoff = F.col("created_at") < timestamp_literal(published_at)
    initial_prices = [prices.filter(is_before_cutoff) for prices in histories]

    report_store = _create_empty_store(spark).reports
    report_store.publish(
        *initial_prices, reports.summarize_pages(*initial_prices), "first"
    )
    report_store.refresh(*histories, published_at, "refresh")

    pages = report_store.row_counts()
    for label in ("first", "refresh"):
        written_pages = report_store.covers.written(label).select(
            *reports.PAGE_KEYS, F.lit(True).alias(label)
        )
        pages = pages.join(written_pages, reports.PAGE_KEYS, "left")
    state = (
        F.when(F.col("refresh").isNull(), "kept")
        .when(F.col("first").isNull(), "new")
        .otherwise("replaced")
    )
    return pages.select(
        *reports.PAGE_KEYS, state.alias("state"), "gold_rows", "crypto_rows"
    )


def _create_empty_store(spark: SparkSession) -> PriceStore:
    return PriceStore(spark, new_scratch_path(spark, "prices"))


def _create_seeded_store(spark: SparkSession, data_dir: str) -> PriceStore:
    store = _create_empty_store(spark)
    gold, crypto = _read_price_histories(spark, data_dir)
    run_concurrently(
        spark, lambda: store.gold.append(gold), lambda: store.crypto.append(crypto)
    )
    return store


def _read_price_histories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return scan_table(spark, data_dir, "gold_price"), scan_table(
        spark, data_dir, "crypto_price"
    )


def _ingest(store: PriceStore, history: Table, data_dir: str, source: str) -> DataFrame:
    spark = store.spark
    payloads = scan_payloads(spark, data_dir)
    _, label = run_concurrently(
        spark,
        lambda: history.append(scan_table(spark, data_dir, f"{source}_price")),
        lambda: ingest.accept_payloads(store, stage_payloads(payloads, [source])),
    )
    ingest.store_accepted_prices(store)
    return history.written(label)
