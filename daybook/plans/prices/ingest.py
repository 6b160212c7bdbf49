"""Exactly-once ingestion of each run's payloads into the price store.

`accept_payloads` records each run's accepted payloads in `store.inputs`. Downstream steps read
pending work from that table rather than from the caller, so each is idempotent and resumable.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.constraints import check_constraints, satisfies
from daybook.plans.feeds.conversion import check_run_inputs, convert_runs
from daybook.plans.feeds.quotes import (
    flatten_quotes,
    has_storage_violation,
    run_inputs,
    storage_rules,
)
from daybook.plans.feeds.validation import RUN_KEYS, quarantine_payloads
from daybook.plans.prices.store import (
    PriceStore,
    append_crypto_prices,
    append_gold_prices,
)
from daybook.session import materialize, run_concurrently


def accept_payloads(
    store: PriceStore, staged_payloads: DataFrame, label: str | None = None
) -> str:
    """Record the first usable payload for each new (run, source) pair; quarantine invalid ones."""
    label, _ = run_concurrently(
        store.spark,
        lambda: store.inputs.append_missing(run_inputs(staged_payloads), label),
        lambda: quarantine_payloads(staged_payloads, store.folder),
    )
    return label


def store_accepted_prices(store: PriceStore, *, strict: bool = False) -> None:
    """Append prices from accepted payloads to the history; route violations to `rejected_prices`.

    With `strict`, a single storage constraint violation excludes every price in that payload.
    """
    for label in store.inputs.labels_missing_from(
        store.gold, store.crypto, store.rejected_prices
    ):
        inputs = store.inputs.written(label)
        eligible_inputs = inputs.filter(~has_storage_violation()) if strict else inputs
        gold = storable_prices(eligible_inputs.filter(F.col("source") == "gold"))
        crypto = storable_prices(eligible_inputs.filter(F.col("source") == "crypto"))
        run_concurrently(
            store.spark,
            partial(append_gold_prices, store, gold, label),
            partial(append_crypto_prices, store, crypto, label),
            partial(
                store.rejected_prices.append_missing, unstorable_quotes(inputs), label
            ),
        )


def convert_completed_runs(store: PriceStore, *, strict: bool = False) -> None:
    """Append baht prices for unconverted runs that now have all required inputs.

    With `strict`, a payload that violates a storage constraint is treated as missing.
    """
    for label in store.inputs.labels_missing_from(store.baht):
        new_inputs = store.inputs.written(label)
        days = store.inputs.periods(label)
        converted_runs = store.baht.read(days).filter(F.col("kind") == "gold")
        affected_inputs = store.inputs.read(days).join(
            new_inputs, RUN_KEYS, "left_semi"
        )
        eligible_inputs = (
            affected_inputs.filter(~has_storage_violation())
            if strict
            else affected_inputs
        )
        pending_runs = check_run_inputs(eligible_inputs).join(
            converted_runs, RUN_KEYS, "left_anti"
        )
        store.baht.append(convert_runs(materialize(pending_runs)), label)


def storable_prices(inputs: DataFrame) -> DataFrame:
    """Return quotes that meet storage constraints as rounded history rows, keeping null prices."""
    valid_quotes = flatten_quotes(inputs).filter(satisfies(storage_rules()))
    return valid_quotes.select(
        "kind",
        "feed_id",
        "symbol",
        F.col("stored_usd").alias("price_usd"),
        F.col("run_ts").alias("created_at"),
    )


def unstorable_quotes(inputs: DataFrame) -> DataFrame:
    """Return quotes that violate storage constraints, with one row per quote and `reason`."""
    violations = check_constraints(flatten_quotes(inputs), storage_rules())
    return violations.withColumnRenamed("rule", "reason")
