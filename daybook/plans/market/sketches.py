"""Approximate aggregations using fixed-size sketches that merge across tasks and days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import format_date, day_of, format_month
from daybook.functions.money import UNITS_PER_DOLLAR, to_coin_units, to_money
from daybook.plans.market.series import valid_prices
from daybook.schemas import COIN_PRICE_SCALE
from daybook.sources.table import Table

_QUANTILES = {"p05_usd": 0.05, "p50_usd": 0.5, "p95_usd": 0.95}
# Gives a maximum rank error of about 0.15%.
_KLL_SIZE = 2000
# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def monthly_price_quantiles(crypto: DataFrame) -> DataFrame:
    """Estimate each coin's 5th, 50th and 95th percentile price per month.

    The KLL sketch stores prices as integers in their smallest unit, so each estimate exactly
    matches a stored price.
    """
    price_units = to_coin_units(F.col("price_usd"))
    monthly_stats = (
        valid_prices(crypto)
        .groupBy("symbol", format_month(F.col("created_at")).alias("month"))
        .agg(
            F.count("*").alias("n_prices"),
            F.kll_sketch_agg_bigint(price_units, _KLL_SIZE).alias("kll"),
        )
    )
    for col_name, rank in _QUANTILES.items():
        estimate = F.kll_sketch_get_quantile_bigint("kll", F.lit(rank)).cast(
            "decimal(18,0)"
        )
        monthly_stats = monthly_stats.withColumn(
            col_name, to_money(estimate / UNITS_PER_DOLLAR, COIN_PRICE_SCALE)
        )
    return monthly_stats.drop("kll")


def coverage_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of `summarize_days`."""
    schema = "day date, n_prices bigint, coins binary, series binary"
    return Table(spark, path, schema, key=["day"])


def summarize_days(crypto: DataFrame) -> DataFrame:
    """Compute daily row counts and HyperLogLog sketches of distinct coins and feed-coin series."""
    return (
        crypto.filter(F.col("symbol").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(day_of(F.col("created_at")).alias("day"))
        .agg(
            F.count("*").alias("n_prices"),
            # Hash first so that empty symbols are counted; the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_BITS).alias("coins"),
            F.hll_sketch_agg(F.xxhash64("feed_id", "symbol"), _HLL_BITS).alias(
                "series"
            ),
        )
    )


def merge_daily_sketches(summaries: DataFrame) -> DataFrame:
    """Estimate distinct coin and series counts per day, per month and overall (period `all`)."""
    day = F.col("day")
    periods = F.array(format_date(day), format_month(day), F.lit("all"))
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_prices").alias("n_prices"),
            F.hll_sketch_estimate(F.hll_union_agg("coins")).alias("n_coins"),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias("n_series"),
        )
    )


def frequent_symbols(crypto: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return symbols that account for at least `min_share` of the rows with a non-null symbol.

    With partial aggregation before the shuffle, an exact count costs no more than a sketch,
    so `est_rows` is exact.
    """
    rows_with_symbol = crypto.filter(F.col("symbol").isNotNull())
    counts = rows_with_symbol.groupBy("symbol").agg(F.count("*").alias("est_rows"))
    with_total = counts.withColumn(
        "total_rows", rows_with_symbol.agg(F.count("*")).scalar()
    )
    return with_total.filter(F.col("est_rows") / F.col("total_rows") >= min_share)
