"""Monitoring reports for provider reliability, schema drift and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import day_of
from daybook.functions.json_values import json_members, json_type
from daybook.operators.keyed import join_summary
from daybook.operators.median import with_median
from daybook.plans.feeds.quotes import requested_coins
from daybook.plans.feeds.validation import (
    RUN_KEYS,
    check_responses,
    delivery_failure,
    deduplicate_payloads,
    is_usable,
)
from daybook.session import materialize

# The sources whose top-level keys are field names rather than data.
FIXED_FIELD_SOURCES = ["gold", "fx", "quote"]
ALERT_SUBJECT = "Feed %d: %s call of %s %s (%s)"


def call_reliability(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count unanswered, retried and delivered requests per feed, source and day.

    `transport_errors` and `http_errors` sum the failed responses for each request.
    """
    call_keys = [*RUN_KEYS, "source"]
    failure = F.col("failure")
    response_stats = (
        payloads.select(
            "payload_id", *call_keys, "attempt", delivery_failure().alias("failure")
        )
        .distinct()
        .groupBy(*call_keys)
        .agg(
            F.bool_or(F.col("attempt") > 1).cast("int").alias("retried"),
            F.bool_or(failure.isNull()).cast("int").alias("delivered"),
            F.count_if(failure == "transport").alias("transport_errors"),
            F.count_if(failure == "http").alias("http_errors"),
        )
    )
    metric_cols = [
        "unanswered",
        "retried",
        "delivered",
        "transport_errors",
        "http_errors",
    ]
    return (
        requests.groupBy(*call_keys)
        .count()
        .join(response_stats, call_keys, "left")
        .withColumn("unanswered", F.col("delivered").isNull().cast("int"))
        .fillna(0, metric_cols)
        .groupBy("feed_id", "source", day_of(F.col("run_ts")).alias("run_date"))
        .agg(
            F.sum("count").alias("n_requests"),
            *[F.sum(F.col("count") * F.col(name)).alias(name) for name in metric_cols],
        )
    )


def profile_payload_fields(payloads: DataFrame) -> DataFrame:
    """Profile top-level fields by source and JSON type, with counts and first and last run."""
    field_types = F.transform_values(
        json_members(F.col("json")), lambda _, value: json_type(value)
    )
    responses = check_responses(
        payloads.filter(F.col("source").isin(FIXED_FIELD_SOURCES))
    )
    return (
        deduplicate_payloads(
            responses.select(
                "payload_id", *RUN_KEYS, "source", field_types.alias("fields")
            )
        )
        .select(*RUN_KEYS, "source", F.explode("fields").alias("field", "json_type"))
        .groupBy("source", "field", "json_type")
        .agg(
            F.count("*").alias("n_payloads"),
            F.count_distinct("feed_id").alias("n_feeds"),
            F.min("run_ts").alias("first_run"),
            F.max("run_ts").alias("last_run"),
        )
    )


def call_alerts(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Build, but do not send, an alert for each call whose first response is missing or unusable.

    The `outcome` is `recovered` if a later response was usable and `failed` otherwise. `reason`
    is the `verdict` of the last unusable response, or `no_response` if the request was unanswered.
    """
    call_keys = [*RUN_KEYS, "source"]
    invalid_payload_id = F.when(~is_usable(), F.col("payload_id"))
    call_events = validated.select(*call_keys, "payload_id", "verdict").unionByName(
        requests.select(*call_keys), allowMissingColumns=True
    )
    calls = call_events.groupBy(*call_keys).agg(
        F.coalesce(F.min_by(is_usable(), "payload_id"), F.lit(False)).alias(
            "went_well"
        ),
        F.when(F.bool_or(is_usable()), "recovered")
        .otherwise("failed")
        .alias("outcome"),
        F.count_distinct(invalid_payload_id).alias("bad_responses"),
        F.coalesce(F.max_by("verdict", invalid_payload_id), F.lit("no_response")).alias(
            "reason"
        ),
    )
    run_ts = F.col("run_ts").cast("string")
    subject = F.format_string(
        ALERT_SUBJECT, "feed_id", "source", run_ts, "outcome", "reason"
    )
    return (
        calls.filter(~F.col("went_well"))
        .drop("went_well")
        .withColumn("subject", subject)
    )


def omitted_coins(
    requests: DataFrame, coin_inputs: DataFrame, param_name: str = "coins"
) -> DataFrame:
    """Report requested coins that are missing from otherwise valid responses.

    Providers silently drop unknown coins, so no other check detects this. `param_name` is the
    request parameter that holds the comma-separated coin list.
    """
    requested_symbols = requested_coins(param_name)
    coin_requests = requests.filter(F.col("source") == "crypto").select(
        *RUN_KEYS, requested_symbols.alias("wanted")
    )
    coin_responses = coin_inputs.select(
        *RUN_KEYS, F.col("quotes.symbol").alias("quoted")
    )
    symbols_by_omitted_flag = F.create_map(
        F.lit(True),
        F.array_except("wanted", "quoted"),
        F.lit(False),
        F.array_intersect("wanted", "quoted"),
    )
    omitted_run_ts = F.when(F.col("is_omitted"), F.col("run_ts")).alias("missed_run")
    return (
        coin_requests.distinct()
        .join(coin_responses, RUN_KEYS)
        .select(
            *RUN_KEYS, F.explode(symbols_by_omitted_flag).alias("is_omitted", "symbols")
        )
        .select(*RUN_KEYS, F.explode("symbols").alias("symbol"), omitted_run_ts)
        .distinct()
        .groupBy("feed_id", "symbol")
        .agg(
            F.count("*").alias("runs_asked"),
            F.count("missed_run").alias("runs_omitted"),
            F.min("missed_run").alias("first_omitted"),
            F.max("missed_run").alias("last_omitted"),
        )
        .filter(F.col("runs_omitted") > 0)
    )


def rate_outliers(
    fx_inputs: DataFrame, tolerance: float = 0.05, min_feeds: int = 3
) -> DataFrame:
    """Return THB rates outside a relative `tolerance` of the cross-feed median for their run time.

    Conversion accepts any rate, including zero, so prices from these runs may be unreliable.
    """
    rates = materialize(fx_inputs.select(*RUN_KEYS, "rate"))
    feed_counts = rates.groupBy("run_ts").agg(F.count("*").alias("n_feeds"))
    rate, median = F.col("rate"), F.col("median_rate")
    rates_with_median = with_median(rates, ["run_ts"], rate, "median_rate")
    outliers = rates_with_median.filter(
        F.abs(rate - median) > tolerance * F.abs(median)
    )
    return join_summary(
        outliers, feed_counts.filter(F.col("n_feeds") >= min_feeds), ["run_ts"]
    )
