"""Sorted views and exports of the price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.clock import day_of
from daybook.operators.numbering import newest_first, with_rank
from daybook.operators.ordered import (
    with_ordered_folds,
    rows_before,
    count_before_slice,
)

EXPORT_SCHEMA = f"position bigint, {schemas.CRYPTO_PRICE}"
_BIGINT_DIGITS = 19


def all_prices(gold: DataFrame, crypto: DataFrame) -> DataFrame:
    """Union the gold and coin histories, adding a `kind` column. Gold uses the symbol `gold`."""

    def align_schema(prices: DataFrame, kind: str) -> DataFrame:
        price = F.col("price_usd").cast(schemas.COMMON_PRICE_TYPE)
        kind_column = F.lit(kind).alias("kind")
        return prices.select(
            kind_column, "id", "feed_id", "symbol", price, "created_at"
        )

    gold_with_symbol = gold.withColumn("symbol", F.lit("gold"))
    return align_schema(gold_with_symbol, "gold").unionByName(
        align_schema(crypto, "crypto")
    )


def daily_prices(gold: DataFrame, crypto: DataFrame, day: date) -> DataFrame:
    """Return the prices for `day`, with a newest-first `position` per feed and kind."""
    prices = all_prices(gold, crypto).filter(day_of(F.col("created_at")) == day)
    return with_rank(prices, ["feed_id", "kind"], newest_first("created_at"))


def export_coin_history(crypto: DataFrame, folder: str) -> None:
    """Export the coin history to Parquet, sorted newest first and numbered from 1.

    `folder` must not already exist. Reading the files in path order preserves the global sort.
    """
    with_offsets = with_ordered_folds(
        crypto,
        [],
        newest_first("created_at", "id"),
        before=rows_before(),
        part=count_before_slice(),
    )
    # Write each contiguous row range as one file, partitioned by its starting row offset.
    partition_column = F.lpad(F.col("part").cast("string"), _BIGINT_DIGITS, "0").alias(
        "rows_before"
    )
    (
        with_offsets.select(
            (F.col("before") + 1).alias("position"), *crypto.columns, partition_column
        )
        .sortWithinPartitions("rows_before", "position")
        .write.partitionBy("rows_before")
        .parquet(folder)
    )


def read_coin_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export written by `export_coin_history`."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(folder, recursiveFileLookup=True)
