"""Repair the coin history from raw responses and remove duplicate inserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import day_of, epoch_hour, from_epoch_hour
from daybook.operators.keyed import last_by
from daybook.plans.feeds.quotes import run_inputs
from daybook.plans.feeds.validation import quarantine_payloads, stage_payloads
from daybook.plans.prices.ingest import storable_prices, unstorable_quotes
from daybook.plans.prices.store import PriceStore
from daybook.session import materialize, run_concurrently
from daybook.sources.table import Table


def merge_coin_responses(store: PriceStore, payloads: DataFrame) -> str:
    """Upsert coin responses into the history, updating existing hours and inserting missing ones.

    An existing row matches the quote with its exact timestamp, falling back to the quote at the
    start of its hour. Updates and inserts are applied in a single write, whose label is returned.
    Only the daily partitions covered by the responses are read. The merge is idempotent.
    """
    staged_payloads = stage_payloads(payloads, ["crypto"])
    inputs = materialize(run_inputs(staged_payloads))
    label, _, _ = run_concurrently(
        store.spark,
        lambda: _merge_prices(store.crypto, storable_prices(inputs)),
        lambda: store.rejected_prices.append_missing(unstorable_quotes(inputs)),
        lambda: quarantine_payloads(staged_payloads, store.folder),
    )
    return label


def drop_retry_duplicates(crypto: DataFrame) -> DataFrame:
    """Deduplicate by feed, symbol, price and hour, keeping the earliest row.

    `removed` counts the dropped duplicates. Rows with a null timestamp are never duplicates.
    """
    created_at = F.col("created_at")
    deduplicated = crypto.groupBy(
        "price_usd",
        "feed_id",
        "symbol",
        epoch_hour(created_at),
        F.when(created_at.isNull(), F.col("id")),
    ).agg(
        F.min(F.struct("created_at", "id")).alias("first"),
        (F.count("*") - 1).alias("removed"),
    )
    return deduplicated.select(
        "first.id", "feed_id", "symbol", "price_usd", "first.created_at", "removed"
    )


def reconcile_history(inputs: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the history against provider quotes per feed, kind and day.

    A quote is `matched` if its price is stored for its hour, `different` if only other prices are,
    and `missing` if none is. This read-only check shows where a merge is needed.
    """
    group_keys = ["feed_id", "kind", "symbol", "hour"]
    hour = epoch_hour(F.col("created_at"))
    inputs = materialize(inputs)
    run_days = inputs.select(day_of(F.col("run_ts"))).distinct()
    quoted_prices = storable_prices(inputs).withColumn("quoted", F.lit(True))
    stored_prices = history.filter(day_of(F.col("created_at")).isin(run_days))
    stored_prices = stored_prices.drop("id").withColumn("quoted", F.lit(False))
    price_counts = (
        quoted_prices.unionByName(stored_prices)
        .withColumn("hour", hour)
        .groupBy(*group_keys, "price_usd")
        .agg(
            F.count_if("quoted").alias("quotes"),
            F.bool_or(~F.col("quoted")).alias("is_stored"),
        )
    )
    hourly_counts = price_counts.groupBy(*group_keys).agg(
        F.sum("quotes").alias("quotes"),
        F.sum(F.when(F.col("is_stored"), F.col("quotes")).otherwise(0)).alias(
            "matched"
        ),
        F.bool_or("is_stored").alias("is_covered"),
    )
    n_unmatched = F.col("quotes") - F.col("matched")
    is_covered = F.col("is_covered")
    return (
        hourly_counts.filter(F.col("quotes") > 0)
        .groupBy(
            "feed_id", "kind", day_of(from_epoch_hour(F.col("hour"))).alias("run_date")
        )
        .agg(
            F.sum("quotes").alias("n_quotes"),
            F.sum("matched").alias("matched"),
            F.sum(F.when(is_covered, n_unmatched).otherwise(0)).alias("different"),
            F.sum(F.when(is_covered, 0).otherwise(n_unmatched)).alias("missing"),
        )
    )


def _merge_prices(history: Table, prices: DataFrame) -> str:
    join_keys = ["feed_id", "symbol", "run_ts"]
    quotes = prices.select(
        "feed_id", "symbol", "price_usd", F.col("created_at").alias("run_ts")
    )
    match_times = F.array_distinct(
        F.array("created_at", from_epoch_hour(epoch_hour(F.col("created_at"))))
    )
    existing = history.read_periods_of(prices).drop("price_usd")
    # Force sort-merge joins, as both sides grow with the history. Spark estimates their size from
    # compressed, pre-explode data and would otherwise collect millions of rows to broadcast them.
    candidates = existing.withColumn("run_ts", F.explode(match_times)).join(
        quotes.hint("merge"), join_keys
    )
    # A timestamp is never before the start of its hour, so taking the latest prefers exact matches.
    updates = materialize(last_by(candidates, ["id"], ["run_ts"]))
    unmatched = quotes.join(
        updates.select(*join_keys).distinct().hint("merge"), join_keys, "left_anti"
    )
    inserts = unmatched.withColumnRenamed("run_ts", "created_at")
    return history.merge(
        updates.drop("run_ts"), inserts, ["created_at", "feed_id", "symbol"]
    )
