"""Validate, deduplicate and quarantine feed payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.json_values import is_json_number, json_field, json_string
from daybook.operators.keyed import first_by
from daybook.operators.strict_json import with_json
from daybook.session import built_once, materialize, run_concurrently
from daybook.sources.table import Partitioning, Table

RUN_KEYS = ["feed_id", "run_ts"]
CURRENCY = "THB"
BY_RUN_DAY = Partitioning("run_ts")


@built_once
def delivery_failure() -> Column:
    """Return `transport` if a call got no response, `http` for an error status, else null."""
    is_transport_error = F.col("error").isNotNull() | F.col("status").isNull()
    return F.when(is_transport_error, "transport").when(
        F.col("status").between(400, 599), "http"
    )


def check_responses(payloads: DataFrame) -> DataFrame:
    """Add the parsed body as `json`, and `failure`: `transport`, `http`, `not_json` or null."""
    parsed = with_json(
        payloads, F.when(delivery_failure().isNull(), F.col("body")), "json"
    )
    parse_failure = F.when(F.col("json").isNull(), "not_json")
    return parsed.withColumn("failure", F.coalesce(delivery_failure(), parse_failure))


def gold_price_field() -> Column:
    """Extract the price in USD per ounce from a gold response."""
    return json_field(F.col("json"), "$.price")


def coin_price_fields() -> Column:
    """Map each symbol in a crypto response to its raw `usd` variant."""
    coins = F.col("json").try_cast("map<string,struct<usd:variant>>")
    return F.transform_values(coins, lambda _, coin: coin["usd"])


def rate_field(currency: str = CURRENCY) -> Column:
    """Extract the rate, in units of `currency` per USD, from an exchange-rate response."""
    return json_field(F.col("json"), f"$.rates.{currency}")


def text_field() -> Column:
    """Extract the text from a quote-of-the-day response."""
    return json_field(F.col("json"), "$.content")


def validate_payloads(
    payloads: DataFrame, sources: Sequence[str] | None = None, currency: str = CURRENCY
) -> DataFrame:
    """Add `json` and `verdict` columns to the payloads, optionally filtered to `sources`.

    The verdict is the first match among `transport`, `http`, `not_json`, `unknown_source`,
    `bad_shape` and `ok`. An exchange-rate response is valid only if it quotes `currency`.
    """
    if sources is not None:
        payloads = payloads.filter(F.col("source").isin(*sources))
    return (
        check_responses(payloads)
        .withColumn("verdict", _verdict(currency))
        .drop("failure")
    )


def stage_payloads(
    payloads: DataFrame, sources: Sequence[str], currency: str = CURRENCY
) -> DataFrame:
    """Validate and materialize payloads for multi-output jobs. Only rejected rows keep `body`."""
    validated = validate_payloads(payloads, sources, currency)
    return materialize(
        validated.withColumn("body", F.when(~is_usable(), F.col("body")))
    )


def is_usable() -> Column:
    """Return whether a payload passed every validation check."""
    return F.col("verdict") == "ok"


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Keep one row per `payload_id`. Redelivered payloads are exact duplicates."""
    return first_by(payloads, ["payload_id"], ["payload_id"])


def get_first_usable_payloads(
    validated: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select `columns` from the first valid payload received for each run and source."""
    usable = validated.filter(is_usable()).select(
        "payload_id", *RUN_KEYS, "source", *columns
    )
    return first_by(usable, [*RUN_KEYS, "source"], ["payload_id"])


def payload_quarantine(spark: SparkSession, folder: str) -> Table:
    """Return the quarantine table in `folder`, which holds raw rejected payloads and a `reason`."""
    schema = f"{schemas.PAYLOADS}, reason string"
    path = f"{folder}/rejected_payloads"
    return Table(spark, path, schema, key=["payload_id"], partitioning=BY_RUN_DAY)


def quarantine_payloads(validated: DataFrame, folder: str) -> None:
    """Append rejected payloads to the quarantine table in `folder`, skipping existing ones."""
    rejected = (
        validated.filter(~is_usable())
        .drop("json")
        .withColumnRenamed("verdict", "reason")
    )
    payload_quarantine(validated.sparkSession, folder).append_missing(
        deduplicate_payloads(rejected)
    )


def route_payloads(
    payloads: DataFrame, folder: str, *, strict: bool = False
) -> DataFrame:
    """Write distinct payloads to the accepted or quarantine table and return them with verdicts.

    With `strict`, an invalid payload raises `ValueError` before anything is written.
    """
    spark = payloads.sparkSession
    validated = materialize(
        validate_payloads(deduplicate_payloads(payloads)).drop("json")
    )
    if strict and (
        invalid := validated.filter(~is_usable())
        .select("payload_id", "verdict")
        .first()
    ):
        raise ValueError(f"payload {invalid.payload_id} is unusable: {invalid.verdict}")
    path = f"{folder}/accepted_payloads"
    accepted = Table(
        spark, path, schemas.PAYLOADS, key=["payload_id"], partitioning=BY_RUN_DAY
    )
    run_concurrently(
        spark,
        lambda: accepted.append_missing(validated.filter(is_usable())),
        lambda: quarantine_payloads(validated, folder),
    )
    return validated


@built_once
def _verdict(currency: str) -> Column:
    schema_checks = {
        "gold": is_json_number(gold_price_field()),
        "crypto": F.forall(
            F.map_values(coin_price_fields()),
            lambda usd: is_json_number(usd) | F.is_variant_null(usd),
        ),
        "fx": is_json_number(rate_field(currency)),
        "catalog": F.col("body").rlike(r"\A\s*\["),
        "quote": json_string(text_field()).isNotNull(),
    }
    verdict = F.when(F.col("failure").isNotNull(), F.col("failure"))
    for source, is_valid in schema_checks.items():
        verdict = verdict.when(
            F.col("source") == source, F.when(is_valid, "ok").otherwise("bad_shape")
        )
    return verdict.otherwise("unknown_source")
