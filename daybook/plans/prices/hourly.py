"""The hourly price job: validate, store, convert and report."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.clock import day_of, timestamp_literal
from daybook.plans.feeds.conversion import CONVERSION_SOURCES
from daybook.plans.feeds.quotes import has_storage_violation
from daybook.plans.feeds.validation import RUN_KEYS, stage_payloads
from daybook.plans.prices.ingest import (
    accept_payloads,
    convert_completed_runs,
    storable_prices,
    store_accepted_prices,
)
from daybook.plans.prices.reports import PAGE_KEYS, summarize_pages
from daybook.plans.prices.store import PriceStore
from daybook.session import run_concurrently
from daybook.sources.inputs import spread
from daybook.sources.table import unread_rows


class StepsFailedError(RuntimeError):
    """Raised after a strict job finishes processing if any step of any run is not `ok`."""


def run_hourly_prices(
    spark: SparkSession,
    payloads_path: str,
    store_folder: str,
    since: datetime | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Ingest the payloads at `payloads_path` into the price store and publish its reports.

    Prices are stored for every run that has any. A run is converted, and its daily report
    republished, only if it has gold, coins and an exchange rate. The job is idempotent: restarts
    and replayed payloads create no duplicates. A landing table is read incrementally from the last
    bookmark. Plain Parquet is read in full, or from `since` onward.

    Returns one row per run in the payloads read, with its stored price counts, its gold price in
    baht, and the row count of its daily report. The last two are null unless the run has been
    converted.

    With `strict`, delegates to `run_strict_steps` and raises `StepsFailedError` if any step is
    not `ok`.
    """
    store = PriceStore(spark, store_folder)
    if not strict:
        with _process_new_payloads(store, payloads_path, since, strict=False) as runs:
            return _run_outcomes(store, runs)

    outcomes = run_strict_steps(store, payloads_path, since)
    if (
        failures := outcomes.filter("outcome != 'ok'")
        .groupBy("step", "outcome")
        .count()
        .collect()
    ):
        raise StepsFailedError(
            "; ".join("{} {}: {} runs".format(*row) for row in sorted(failures))
        )
    return outcomes


def run_strict_steps(
    store: PriceStore, payloads_path: str, since: datetime | None = None
) -> DataFrame:
    """Execute the all-or-nothing steps `gold`, `crypto`, `convert` and `report` for each run.

    A price step fails with `no_payload` if no payload is usable, or `unfit` if any price or symbol
    violates a storage constraint. Conversion fails with `no_payload` or `null_price`. Downstream
    steps are marked `blocked` and run in a later invocation once the missing payload arrives.

    Upserts and returns each step's `outcome`, with the `n_prices` stored or converted. If there
    are no new payloads, returns the outcomes of the previous invocation.
    """
    outcomes_table = store.step_outcomes
    with _process_new_payloads(store, payloads_path, since, strict=True) as runs:
        if not runs.isEmpty():
            outcomes_table.upsert(
                _step_outcomes(store.inputs.read_periods_of(runs), runs)
            )
    return outcomes_table.written(*outcomes_table.labels()[-1:])


@contextmanager
def _process_new_payloads(
    store: PriceStore, payloads_path: str, since: datetime | None, strict: bool
) -> Iterator[DataFrame]:
    """Store, convert and report on unread payloads, then yield their distinct run keys."""
    spark = store.spark
    bookmarks_path = f"{store.folder}/bookmarks"
    with unread_rows(
        spark, payloads_path, schemas.PAYLOADS, bookmarks_path
    ) as payloads:
        if since:
            payloads = payloads.filter(F.col("received_at") >= timestamp_literal(since))
        staged_payloads = stage_payloads(spread(payloads), CONVERSION_SOURCES)
        accept_payloads(store, staged_payloads)
        run_concurrently(
            spark,
            lambda: store_accepted_prices(store, strict=strict),
            lambda: convert_completed_runs(store, strict=strict),
        )
        _publish_pending_reports(store)
        yield staged_payloads.select(*RUN_KEYS).distinct()


def _publish_pending_reports(store: PriceStore) -> None:
    for label in store.baht.labels_missing_from(store.reports.covers):
        days = store.baht.periods(label)
        converted_prices = store.baht.written(label).withColumnRenamed(
            "run_ts", "created_at"
        )
        pages = summarize_pages(converted_prices)
        store.reports.publish(
            store.gold.read(days), store.crypto.read(days), pages, label
        )


def _run_outcomes(store: PriceStore, runs: DataFrame) -> DataFrame:
    days = store.inputs.periods_of(runs)
    kind = F.col("kind")
    price_counts = (
        storable_prices(store.inputs.read(days))
        .groupBy("feed_id", F.col("created_at").alias("run_ts"))
        .agg(
            F.count_if(kind == "gold").alias("gold_added"),
            F.count_if(kind == "crypto").alias("crypto_added"),
        )
    )
    converted_runs = (
        store.baht.read(days)
        .filter(kind == "gold")
        .withColumn("report_date", day_of(F.col("run_ts")))
        .join(
            summarize_pages(store.gold.read(days), store.crypto.read(days)),
            PAGE_KEYS,
            "left",
        )
        .select(*RUN_KEYS, F.col("price_thb").alias("gold_thb"), "report_rows")
        .fillna(0, ["report_rows"])
    )
    runs_with_counts = runs.join(price_counts, RUN_KEYS, "left").fillna(
        0, ["gold_added", "crypto_added"]
    )
    return runs_with_counts.join(converted_runs, RUN_KEYS, "left")


def _step_outcomes(inputs: DataFrame, runs: DataFrame) -> DataFrame:
    validation_result = F.struct(
        F.when(has_storage_violation(), "unfit").otherwise("ok").alias("outcome"),
        F.size("quotes").cast("bigint").alias("n_prices"),
        F.exists("quotes", lambda quote: quote["price_usd"].isNull()).alias("has_null"),
    )
    results_by_source = inputs.groupBy(*RUN_KEYS).agg(
        *[
            F.max(F.when(F.col("source") == s, validation_result)).alias(s)
            for s in CONVERSION_SOURCES
        ]
    )
    gold_outcome, crypto_outcome = (
        F.coalesce(f"{s}.outcome", F.lit("no_payload")) for s in ("gold", "crypto")
    )
    conversion_outcome = (
        F.when((gold_outcome != "ok") | (crypto_outcome != "ok"), "blocked")
        .when(F.col("fx").isNull(), "no_payload")
        .when(F.col("crypto.has_null"), "null_price")
        .otherwise("ok")
    )

    def build_step_result(name: str, outcome: Column, n_prices: Column) -> Column:
        price_count = F.when(outcome == "ok", n_prices).alias("n_prices")
        return F.struct(
            F.lit(name).alias("step"), outcome.alias("outcome"), price_count
        )

    step_results = F.array(
        build_step_result("gold", gold_outcome, F.col("gold.n_prices")),
        build_step_result("crypto", crypto_outcome, F.col("crypto.n_prices")),
        build_step_result(
            "convert",
            conversion_outcome,
            F.col("gold.n_prices") + F.col("crypto.n_prices"),
        ),
        build_step_result(
            "report",
            F.when(conversion_outcome == "ok", "ok").otherwise("blocked"),
            F.lit(None),
        ),
    )
    return runs.join(results_by_source, RUN_KEYS, "left").select(
        *RUN_KEYS, F.inline(step_results)
    )
