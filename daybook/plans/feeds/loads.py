"""Full-refresh jobs that load tables from provider payloads and quarantine invalid payloads."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.plans.feeds.catalog import (
    catalog_snapshots,
    listing_versions,
    parse_coin_catalog,
)
from daybook.plans.feeds.conversion import (
    CONVERSION_SOURCES,
    blocked_runs,
    check_run_inputs,
    convert_runs,
)
from daybook.plans.feeds.quotes import parse_fx_rates, parse_text_quotes, usable_inputs
from daybook.plans.feeds.validation import (
    RUN_KEYS,
    validate_payloads,
    quarantine_payloads,
    stage_payloads,
)
from daybook.session import materialize, run_concurrently
from daybook.sources.table import publish


def load_coin_catalog(payloads: DataFrame, folder: str) -> DataFrame:
    """Write the `coin_catalog` table, with one row per element of each catalog snapshot."""

    def parse_catalog_entries(validated: DataFrame) -> DataFrame:
        entries = parse_coin_catalog(catalog_snapshots(validated))
        return entries.select(
            *RUN_KEYS, "position", "coin_id", "ticker", "coin_name", "element"
        )

    return _load_table(
        payloads, "catalog", parse_catalog_entries, folder, "coin_catalog"
    )


def load_coin_versions(payloads: DataFrame, folder: str) -> DataFrame:
    """Write the `coin_versions` table, an SCD Type 2 coin dimension."""
    snapshots = catalog_snapshots(validate_payloads(payloads, ["catalog"]))
    return publish(listing_versions(snapshots), f"{folder}/coin_versions")


def load_fx_rates(payloads: DataFrame, folder: str) -> DataFrame:
    """Write the `fx_rates` table, with one row per run and currency."""
    return _load_table(payloads, "fx", parse_fx_rates, folder, "fx_rates")


def load_daily_quotes(payloads: DataFrame, folder: str) -> DataFrame:
    """Write the `daily_quotes` table, with each run's quote of the day."""
    return _load_table(payloads, "quote", parse_text_quotes, folder, "daily_quotes")


def load_baht_prices(payloads: DataFrame, folder: str) -> DataFrame:
    """Write the `baht_prices` table for complete runs and `blocked_runs` for the others."""
    inputs = usable_inputs(validate_payloads(payloads, CONVERSION_SOURCES))
    expected_runs = payloads.filter(payloads["source"].isin(CONVERSION_SOURCES))
    runs = materialize(check_run_inputs(inputs, expected_runs))
    prices, _ = run_concurrently(
        payloads.sparkSession,
        lambda: publish(convert_runs(runs), f"{folder}/baht_prices"),
        lambda: publish(blocked_runs(runs), f"{folder}/blocked_runs"),
    )
    return prices


def _load_table(
    payloads: DataFrame,
    source: str,
    parse: Callable[[DataFrame], DataFrame],
    folder: str,
    table_name: str,
) -> DataFrame:
    validated = stage_payloads(payloads, [source])
    published, _ = run_concurrently(
        payloads.sparkSession,
        lambda: publish(parse(validated), f"{folder}/{table_name}"),
        lambda: quarantine_payloads(validated, folder),
    )
    return published
