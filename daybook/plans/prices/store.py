"""Table definitions and insert helpers for the price jobs."""

from datetime import UTC, datetime
from functools import cached_property

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.functions.clock import timestamp_literal
from daybook.plans.feeds.conversion import BAHT_PRICES_SCHEMA
from daybook.plans.feeds.quotes import RUN_INPUTS_SCHEMA
from daybook.plans.feeds.validation import BY_RUN_DAY, RUN_KEYS
from daybook.plans.prices.reports import ReportStore
from daybook.sources.table import Partitioning, Table

_REJECTED_PRICES_SCHEMA = """
    payload_id bigint, feed_id bigint, run_ts timestamp_ntz, kind string, symbol string,
    price_usd double, reason string
"""
_STEP_OUTCOMES_SCHEMA = """
    feed_id bigint, run_ts timestamp_ntz, step string, outcome string, n_prices bigint
"""
_LOAD_LEDGER_SCHEMA = """
    load_date date, source string, received bigint, rejected bigint, accepted bigint, skipped bigint
"""


class PriceStore:
    """Storage for the price jobs under one root folder. Tables are created on first use.

    `file_system` is passed to the `ReportStore`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_system: FileSystem | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.file_system = file_system

    @cached_property
    def gold(self) -> Table:
        """The gold price history table."""
        return self._history("gold_price")

    @cached_property
    def crypto(self) -> Table:
        """The coin price history table."""
        return self._history("crypto_price")

    @cached_property
    def inputs(self) -> Table:
        """The single accepted response for each run and source.

        This table is written first and downstream writes reuse its label, so an interrupted job
        can determine which writes are still pending.
        """
        return self._by_run_day("run_inputs", RUN_INPUTS_SCHEMA, [*RUN_KEYS, "source"])

    @cached_property
    def baht(self) -> Table:
        """Prices converted to Thai baht, by run."""
        return self._by_run_day(
            "baht_prices", BAHT_PRICES_SCHEMA, [*RUN_KEYS, "kind", "symbol"]
        )

    @cached_property
    def rejected_prices(self) -> Table:
        """Quotes from valid responses that violate the history's constraints, with a `reason`."""
        key_columns = ["payload_id", "symbol", "reason"]
        return self._by_run_day("rejected_prices", _REJECTED_PRICES_SCHEMA, key_columns)

    @cached_property
    def ledger(self) -> Table:
        """Payload counts by outcome for each daily load and source."""
        path = f"{self.folder}/load_ledger"
        return Table(self.spark, path, _LOAD_LEDGER_SCHEMA, key=["load_date", "source"])

    @cached_property
    def step_outcomes(self) -> Table:
        """The outcome of each step in each run of the strict hourly job."""
        return self._by_run_day(
            "step_outcomes", _STEP_OUTCOMES_SCHEMA, [*RUN_KEYS, "step"]
        )

    @cached_property
    def reports(self) -> ReportStore:
        """The daily report pages and their cover messages."""
        return ReportStore(self.spark, f"{self.folder}/reports", self.file_system)

    def _history(self, name: str) -> Table:
        path = f"{self.folder}/{name}"
        by_day = Partitioning("created_at")
        return Table(
            self.spark,
            path,
            schemas.SCHEMAS_BY_TABLE[name],
            serial="id",
            partitioning=by_day,
        )

    def _by_run_day(self, name: str, schema: str, key_columns: list[str]) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key=key_columns,
            partitioning=BY_RUN_DAY,
        )


def with_default_timestamp(
    df: DataFrame, column: str, now: datetime | None = None
) -> DataFrame:
    """Add `column` if absent, set to `now` or the current UTC time. Existing nulls are kept."""
    if column in df.columns:
        return df
    return df.withColumn(
        column, timestamp_literal(now or datetime.now(UTC).replace(tzinfo=None))
    )


def append_gold_prices(
    store: PriceStore, prices: DataFrame, label: str | None = None
) -> str:
    """Insert gold prices, assigning ids in timestamp order.

    `prices` must have `feed_id` and `price_usd` columns; `created_at` is optional.
    """
    prices = with_default_timestamp(prices, "created_at").select(
        "feed_id", "price_usd", "created_at"
    )
    return store.gold.insert(prices, ["created_at", "feed_id"], label)


def append_crypto_prices(
    store: PriceStore, prices: DataFrame, label: str | None = None
) -> str:
    """Insert coin prices, which also require a `symbol` column; see `append_gold_prices`."""
    prices = with_default_timestamp(prices, "created_at")
    prices = prices.select("feed_id", "symbol", "price_usd", "created_at")
    return store.crypto.insert(prices, ["created_at", "feed_id", "symbol"], label)
