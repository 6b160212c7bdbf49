"""Use backup providers to fill missing coin quotes and cross-check exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.plans.feeds.quotes import flatten_quotes, requested_coins
from daybook.plans.feeds.validation import RUN_KEYS


def fill_from_backup(
    requests: DataFrame, primary: DataFrame, backup: DataFrame
) -> DataFrame:
    """Return a price for each coin requested by a run, given both providers' coin inputs.

    `provider` is `primary` if the primary has a price, `backup` if only the backup does, and null
    otherwise. Unrequested quotes are dropped, and symbols must match exactly.
    """

    def extract_prices(inputs: DataFrame, price_column: str) -> DataFrame:
        return flatten_quotes(inputs).select(
            *RUN_KEYS, "symbol", F.col("price_usd").alias(price_column)
        )

    requested_symbols = requests.filter(F.col("source") == "crypto").select(
        *RUN_KEYS,
        F.explode(requested_coins()).alias("symbol"),
        F.lit(True).alias("asked")
    )
    primary_price = F.max("primary")
    backup_price = F.max("backup")
    provider = F.when(primary_price.isNotNull(), "primary").when(
        backup_price.isNotNull(), "backup"
    )
    return (
        requested_symbols.unionByName(
            extract_prices(primary, "primary"), allowMissingColumns=True
        )
        .unionByName(extract_prices(backup, "backup"), allowMissingColumns=True)
        .groupBy(*RUN_KEYS, "symbol")
        .agg(
            F.coalesce(primary_price, backup_price).alias("price_usd"),
            provider.alias("provider"),
            F.bool_or("asked").alias("asked"),
        )
        .filter("asked")
        .drop("asked")
    )


def cross_check_rates(
    primary: DataFrame, backup: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare the providers' baht rates for every run that appears in either rate input.

    `verdict` is `confirmed` if the backup rate is within the relative `tolerance` of the primary
    rate, `disputed` if it is not, and `primary_only` or `backup_only` if one rate is missing.
    """
    primary_rate = F.col("primary_rate")
    backup_rate = F.col("backup_rate")
    verdict = (
        F.when(backup_rate.isNull(), "primary_only")
        .when(primary_rate.isNull(), "backup_only")
        .when(
            F.abs(backup_rate - primary_rate) <= tolerance * F.abs(primary_rate),
            "confirmed",
        )
        .otherwise("disputed")
    )
    return (
        primary.select(*RUN_KEYS, F.col("rate").alias("primary_rate"))
        .join(
            backup.select(*RUN_KEYS, F.col("rate").alias("backup_rate")),
            RUN_KEYS,
            "full",
        )
        .withColumn("verdict", verdict)
    )
