"""Entry points that run the feed jobs and reports on a directory of input tables.

Any output is written to a new directory under `spark.checkpoint.dir`.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import format_date
from daybook.functions.money import format_price
from daybook.plans.feeds import (
    backups,
    catalog,
    conversion,
    loads,
    monitoring,
    polling,
    quotes,
)
from daybook.plans.feeds.validation import RUN_KEYS, validate_payloads, route_payloads
from daybook.session import new_scratch_path
from daybook.sources.http import Transport, http_get
from daybook.sources.inputs import scan_payloads, scan_table


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each payload to the accepted set or quarantine and return the validation results."""
    payloads = scan_table(spark, data_dir, "payloads")
    validated = route_payloads(payloads, new_scratch_path(spark, "validation"))
    return validated.select("payload_id", "feed_id", "source", "run_ts", "verdict")


def live_feed_polling(
    spark: SparkSession,
    data_dir: str,
    transport: Transport = http_get,
    now: datetime | None = None,
    retry_delay: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Poll each feed's providers for the current hour and return the result of each request.

    This query is interactive, so the default retry delay is shorter than in the scheduled job.
    """
    requests = scan_table(spark, data_dir, "feed_requests")
    landing = polling.landing_table(spark, new_scratch_path(spark, "landing"))
    return polling.poll_feeds(
        requests, landing, transport, now=now, retry_delay=retry_delay
    )


def gold_quote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded price of each usable gold payload, with a USD display label."""
    return quotes.parse_gold_quotes(
        _read_validated_payloads(spark, data_dir, "gold")
    ).select(
        "payload_id",
        *RUN_KEYS,
        format_date(F.col("run_ts")).alias("day_label"),
        "price_usd",
        format_price(F.col("price_usd")).alias("label"),
    )


def coin_quote_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coin quotes with history table constraint violations, null prices or duplicate keys."""
    return quotes.quote_violations(_read_validated_payloads(spark, data_dir, "crypto"))


def fx_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exchange rate history, with one row per run and currency."""
    return loads.load_fx_rates(
        scan_payloads(spark, data_dir), new_scratch_path(spark, "rates")
    )


def quote_of_the_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each daily quote's text and add a display label."""
    return loads.load_daily_quotes(
        scan_payloads(spark, data_dir), new_scratch_path(spark, "quotes")
    )


def baht_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the gold and coin quotes of each complete run to THB at that run's rate."""
    return loads.load_baht_prices(
        scan_payloads(spark, data_dir), new_scratch_path(spark, "baht")
    )


def run_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report available inputs and conversion readiness for each run with a request or response."""
    scheduled_runs = scan_table(spark, data_dir, "feed_requests").select(*RUN_KEYS)
    runs_with_payloads = scan_table(spark, data_dir, "payloads").select(*RUN_KEYS)
    runs = conversion.check_run_inputs(
        _read_conversion_inputs(spark, data_dir),
        scheduled_runs.unionByName(runs_with_payloads),
    )
    return runs.select(
        *RUN_KEYS,
        F.col("gold").isNotNull().alias("has_gold"),
        F.col("coins").isNotNull().alias("has_crypto"),
        F.col("rate").isNotNull().alias("has_rate"),
        "outcome",
    )


def crypto_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of THB and USD coin prices for each converted run."""
    return conversion.nest_coin_prices(
        conversion.check_run_inputs(_read_conversion_inputs(spark, data_dir))
    )


def baht_conversion_last_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert quotes to THB at the feed's last known rate, including for incomplete runs."""
    validated = _read_validated_payloads(
        spark, data_dir, *conversion.CONVERSION_SOURCES
    )
    return conversion.convert_at_last_rate(quotes.run_inputs(validated))


def gold_in_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each run's gold quote to every currency in that run's FX response."""
    return conversion.gold_by_currency(
        _read_validated_payloads(spark, data_dir, "gold", "fx")
    )


def coin_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every catalog snapshot into a table with one row per array element."""
    return loads.load_coin_catalog(
        scan_payloads(spark, data_dir), new_scratch_path(spark, "catalog")
    )


def catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coins in each catalog snapshot."""
    return catalog.snapshot_sizes(_read_validated_payloads(spark, data_dir, "catalog"))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins listed, delisted or renamed between a feed's consecutive catalog snapshots."""
    return catalog.listing_changes(_read_catalog_snapshots(spark, data_dir))


def catalog_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension that tracks each coin's ticker and name per feed."""
    return loads.load_coin_versions(
        scan_payloads(spark, data_dir), new_scratch_path(spark, "coins")
    )


def quotes_with_catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each coin quote with its catalog name as of the run time, or flag it as unlisted."""
    coin_inputs = quotes.run_inputs(_read_validated_payloads(spark, data_dir, "crypto"))
    return catalog.enrich_quotes_with_names(
        coin_inputs, _read_catalog_snapshots(spark, data_dir)
    )


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog IDs that refer to the same coin across renames and ID changes."""
    return catalog.identity_groups(_read_catalog_snapshots(spark, data_dir))


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, retried, failed and unanswered calls per feed, source and day."""
    requests = scan_table(spark, data_dir, "feed_requests")
    return monitoring.call_reliability(
        requests, scan_table(spark, data_dir, "payloads")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types to detect schema drift."""
    return monitoring.profile_payload_fields(scan_payloads(spark, data_dir))


def failed_call_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert for each call that failed permanently, got no response or was retried."""
    requests = scan_table(spark, data_dir, "feed_requests")
    return monitoring.call_alerts(
        requests, validate_payloads(scan_payloads(spark, data_dir))
    )


def omitted_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested coins that the provider silently omitted from its response."""
    coin_inputs = quotes.run_inputs(_read_validated_payloads(spark, data_dir, "crypto"))
    return monitoring.omitted_coins(
        scan_table(spark, data_dir, "feed_requests"), coin_inputs
    )


def fx_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose THB rate is more than 5% from the cross-feed median for their run time."""
    return monitoring.rate_outliers(
        quotes.run_inputs(_read_validated_payloads(spark, data_dir, "fx"))
    )


def coin_quotes_with_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested coin's price from the primary provider, falling back to the backup."""
    requests = scan_table(spark, data_dir, "feed_requests")
    return backups.fill_from_backup(
        requests, *_read_provider_inputs(spark, data_dir, "crypto")
    )


def fx_rate_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's THB rate against the backup provider's, with a 5% tolerance."""
    return backups.cross_check_rates(*_read_provider_inputs(spark, data_dir, "fx"))


def _read_provider_inputs(
    spark: SparkSession, data_dir: str, source: str
) -> list[DataFrame]:
    tables = [
        scan_payloads(spark, data_dir, name) for name in ("payloads", "backup_payloads")
    ]
    return [
        quotes.run_inputs(validate_payloads(payloads, [source])) for payloads in tables
    ]


def _read_validated_payloads(
    spark: SparkSession, data_dir: str, *sources: str
) -> DataFrame:
    return validate_payloads(scan_payloads(spark, data_dir), sources)


def _read_conversion_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.usable_inputs(
        _read_validated_payloads(spark, data_dir, *conversion.CONVERSION_SOURCES)
    )


def _read_catalog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_snapshots(
        _read_validated_payloads(spark, data_dir, "catalog")
    )
