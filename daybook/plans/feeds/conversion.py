"""Convert USD quotes using the exchange rates fetched by the same feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_values import json_number
from daybook.operators.asof import as_of_join
from daybook.plans.feeds.quotes import flatten_quotes, rate_entries
from daybook.plans.feeds.validation import RUN_KEYS, gold_price_field, is_usable
from daybook.session import materialize

CONVERSION_SOURCES = ["gold", "crypto", "fx"]
BAHT_PRICES_SCHEMA = """
    feed_id bigint, run_ts timestamp_ntz, kind string, symbol string,
    price_usd double, rate double, price_thb double
"""


def check_run_inputs(
    inputs: DataFrame, expected_runs: DataFrame | None = None
) -> DataFrame:
    """Return the first usable `gold`, `coins` and `rate` inputs per run, with an `outcome`.

    The outcome is the first match among `no_rate`, `no_prices`, `null_price` and `ready`.
    Runs in `expected_runs` are included even if they have no usable input.
    """
    if expected_runs is not None:
        inputs = inputs.unionByName(
            expected_runs.select(*RUN_KEYS), allowMissingColumns=True
        )
    runs = inputs.groupBy(*RUN_KEYS).agg(
        _first_value_for_source("gold", F.col("quotes")).alias("gold"),
        _first_value_for_source("crypto", F.col("quotes")).alias("coins"),
        _first_value_for_source("fx", F.col("rate")).alias("rate"),
    )
    outcome = (
        F.when(F.col("rate").isNull(), "no_rate")
        .when(F.col("gold").isNull() | F.col("coins").isNull(), "no_prices")
        .when(F.exists("coins", lambda coin: coin["price_usd"].isNull()), "null_price")
        .otherwise("ready")
    )
    return runs.withColumn("outcome", outcome)


def blocked_runs(runs: DataFrame) -> DataFrame:
    """Return the checked runs that cannot be converted, with the `reason`."""
    return runs.filter(~_is_ready()).select(*RUN_KEYS, F.col("outcome").alias("reason"))


def convert_gold(runs: DataFrame) -> DataFrame:
    """Convert each ready run's unrounded gold quote at that run's exchange rate."""
    return _convert_quotes(runs, "gold", "gold")


def convert_crypto(runs: DataFrame) -> DataFrame:
    """Convert each ready run's unrounded coin quotes at that run's exchange rate."""
    return _convert_quotes(runs, "crypto", "coins")


def convert_runs(runs: DataFrame) -> DataFrame:
    """Convert each ready run's gold and coin prices to THB. `runs` is read twice."""
    return convert_gold(runs).unionByName(convert_crypto(runs))


def nest_coin_prices(runs: DataFrame) -> DataFrame:
    """Return one row per ready run, with an array of THB and USD coin `prices` sorted by symbol."""

    def to_price_struct(coin: Column) -> Column:
        price_usd = coin["price_usd"]
        return F.struct(
            coin["symbol"].alias("symbol"),
            (price_usd * F.col("rate")).alias("thb"),
            price_usd.alias("usd"),
        )

    prices = F.sort_array(F.transform("coins", to_price_struct))
    return runs.filter(_is_ready()).select(*RUN_KEYS, prices.alias("prices"))


def convert_at_last_rate(inputs: DataFrame) -> DataFrame:
    """Convert each quote at its feed's latest rate as of the run time, even for incomplete runs."""
    inputs = materialize(inputs)
    rates = inputs.filter(F.col("source") == "fx").select(*RUN_KEYS, "rate")
    quotes = inputs.filter(F.col("source") != "fx").select(
        *RUN_KEYS, "source", "quotes"
    )
    return flatten_quotes(
        as_of_join(quotes, rates, ["feed_id"], "run_ts", "fx")
    ).select(
        *RUN_KEYS,
        "kind",
        "symbol",
        "price_usd",
        F.col("fx.run_ts").alias("rate_ts"),
        (F.col("price_usd") * F.col("fx.rate")).alias("price_thb"),
    )


def gold_by_currency(validated: DataFrame) -> DataFrame:
    """Convert each run's gold quote to every currency in that run's FX response."""
    source = F.col("source")
    parsed = validated.filter(is_usable()).withColumns(
        {
            "price_usd": F.when(source == "gold", json_number(gold_price_field())),
            "rates": F.when(source == "fx", rate_entries()),
        }
    )
    runs = parsed.groupBy(*RUN_KEYS).agg(
        _first_value_for_source("gold", F.col("price_usd")).alias("price_usd"),
        _first_value_for_source("fx", F.col("rates")).alias("rates"),
    )
    return (
        runs.filter(F.col("price_usd").isNotNull())
        .select(*RUN_KEYS, F.inline("rates"), "price_usd")
        .withColumn("price_local", F.col("price_usd") * F.col("rate"))
    )


def _is_ready() -> Column:
    return F.col("outcome") == "ready"


def _first_value_for_source(source: str, value: Column) -> Column:
    return F.min_by(value, F.when(F.col("source") == source, F.col("payload_id")))


def _convert_quotes(runs: DataFrame, kind: str, quotes_col: str) -> DataFrame:
    quotes = runs.filter(_is_ready()).select(*RUN_KEYS, "rate", F.inline(quotes_col))
    price_thb = (F.col("price_usd") * F.col("rate")).alias("price_thb")
    return quotes.select(
        *RUN_KEYS, F.lit(kind).alias("kind"), "symbol", "price_usd", "rate", price_thb
    )
