"""Parse prices, exchange rates and text quotes from validated payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.json_values import (
    json_field,
    json_members,
    json_money,
    json_number,
    json_string,
)
from daybook.operators.constraints import (
    Rule,
    check_constraints,
    flag_duplicates,
    max_length,
    not_null,
)
from daybook.operators.keyed import first_by
from daybook.plans.feeds.validation import (
    CURRENCY,
    RUN_KEYS,
    coin_price_fields,
    get_first_usable_payloads,
    deduplicate_payloads,
    gold_price_field,
    is_usable,
    rate_field,
    text_field,
)
from daybook.session import built_once, materialize

PRICE_SOURCES = ["gold", "crypto"]
RUN_INPUTS_SCHEMA = f"""
    payload_id bigint, feed_id bigint, run_ts timestamp_ntz, source string, rate double,
    quotes array<struct<symbol: string, price_usd: double, stored_usd: {schemas.COMMON_PRICE_TYPE}>>
"""


def usable_inputs(validated: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Parse each usable payload into `quotes` for gold and crypto, or a `rate` for FX.

    Each quote has the unrounded `price_usd` and a `stored_usd` at its history table's precision,
    which is null on overflow. Quotes stay nested so that an empty response still produces a row.
    """
    rate = F.when(_source_is("fx"), json_number(rate_field(currency))).alias("rate")
    usable = validated.filter(is_usable())
    return usable.select(
        "payload_id", *RUN_KEYS, "source", rate, _quotes_array().alias("quotes")
    )


def run_inputs(validated: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Deduplicate `usable_inputs` by run and source, keeping the earliest payload."""
    return first_by(
        usable_inputs(validated, currency), [*RUN_KEYS, "source"], ["payload_id"]
    )


def flatten_quotes(inputs: DataFrame) -> DataFrame:
    """Explode to one row per quote and rename `source` to `kind`. Gold uses the symbol `gold`."""
    exploded = inputs.select("*", F.inline("quotes"))
    return exploded.drop("quotes").withColumnRenamed("source", "kind")


@built_once
def storage_rules() -> tuple[Rule, ...]:
    """Return the history table constraints that a flattened quote must satisfy."""
    has_overflow = F.col("price_usd").isNotNull() & F.col("stored_usd").isNull()
    return (
        max_length("symbol", schemas.MAX_SYMBOL_LENGTH, "symbol_too_long"),
        Rule("price_overflow", "price_usd", has_overflow),
    )


def has_storage_violation() -> Column:
    """Check whether any element of the `quotes` array violates the `storage_rules`."""

    def violates_storage_rules(quote: Column) -> Column:
        has_overflow = quote["price_usd"].isNotNull() & quote["stored_usd"].isNull()
        return has_overflow | (F.length(quote["symbol"]) > schemas.MAX_SYMBOL_LENGTH)

    return F.coalesce(F.exists("quotes", violates_storage_rules), F.lit(False))


def parse_gold_quotes(validated: DataFrame) -> DataFrame:
    """Parse the quote from each distinct usable gold payload, including reruns."""
    return flatten_quotes(_distinct_source_inputs(validated, "gold"))


def parse_crypto_quotes(validated: DataFrame) -> DataFrame:
    """Parse the quotes from each distinct usable crypto payload, including reruns."""
    return flatten_quotes(_distinct_source_inputs(validated, "crypto"))


def quote_violations(validated: DataFrame) -> DataFrame:
    """Report coin quotes with history table constraint violations, null prices or duplicate keys."""
    quotes = materialize(parse_crypto_quotes(validated))
    flagged = flag_duplicates(quotes, [*RUN_KEYS, "symbol"], "payload_id", "repeated")
    rules = [
        *storage_rules(),
        not_null("price_usd", "null_price"),
        Rule("repeated_key", "symbol", F.col("repeated")),
    ]
    return check_constraints(flagged, rules).select(
        "payload_id", "symbol", "rule", *RUN_KEYS
    )


def requested_coins(param_name: str = "coins") -> Column:
    """Parse the requested coins from the comma-separated `param_name` entries in `params`."""
    param_values = F.filter("params", lambda entry: entry["name"] == param_name)[
        "value"
    ]
    return F.array_remove(F.split(F.array_join(param_values, ","), ","), "")


def rate_entries() -> Column:
    """Parse an FX response's numeric rates into an array of (`currency`, `rate`) structs."""

    def to_rate_struct(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("currency"), json_number(entry["value"]).alias("rate")
        )

    entries = F.map_entries(json_members(json_field(F.col("json"), "$.rates")))
    return F.filter(
        F.transform(entries, to_rate_struct), lambda entry: entry["rate"].isNotNull()
    )


def parse_fx_rates(validated: DataFrame) -> DataFrame:
    """Return one row per run and currency, with its `rate` in units per USD."""
    rates = get_first_usable_payloads(
        validated.filter(_source_is("fx")), rate_entries().alias("rates")
    )
    return rates.select(*RUN_KEYS, F.inline("rates"))


def parse_text_quotes(validated: DataFrame) -> DataFrame:
    """Return each run's quote of the day verbatim, with a display `label`."""
    content = json_string(text_field()).alias("content")
    label = F.concat(F.lit('Quote of the day: "'), "content", F.lit('"')).alias("label")
    quotes = get_first_usable_payloads(validated.filter(_source_is("quote")), content)
    return quotes.select(*RUN_KEYS, "content", label)


def _source_is(source: str) -> Column:
    return F.col("source") == source


def _distinct_source_inputs(validated: DataFrame, source: str) -> DataFrame:
    return deduplicate_payloads(
        usable_inputs(validated.filter(_source_is(source))).drop("rate")
    )


@built_once
def _quotes_array() -> Column:
    gold_quotes = F.array(
        _quote_struct(F.lit("gold"), gold_price_field(), schemas.GOLD_PRICE_SCALE)
    )
    coin_quotes = F.transform(
        F.map_entries(coin_price_fields()),
        lambda coin: _quote_struct(
            coin["key"], coin["value"], schemas.COIN_PRICE_SCALE
        ),
    )
    return F.when(_source_is("gold"), gold_quotes).when(
        _source_is("crypto"), coin_quotes
    )


def _quote_struct(symbol: Column, price: Column, scale: int) -> Column:
    return F.struct(
        symbol.alias("symbol"),
        json_number(price).alias("price_usd"),
        json_money(price, scale).cast(schemas.COMMON_PRICE_TYPE).alias("stored_usd"),
    )
