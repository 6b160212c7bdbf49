"""The daily price report: one HTML page and one cover message per feed and day."""

from datetime import datetime
from functools import reduce

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import html
from daybook.functions.clock import format_date, day_of, start_of_day, timestamp_literal
from daybook.operators.keyed import MAX_BROADCAST_KEYS
from daybook.operators.numbering import newest_first
from daybook.operators.ordered import has_skewed_keys
from daybook.session import materialize
from daybook.sources.documents import read_documents, write_documents
from daybook.sources.table import Partitioning, Table

PAGE_KEYS = ["feed_id", "report_date"]

# Report text templates and headings.
SUBJECT_TEMPLATE = "Daily Price Report - {day}"
COVER_MESSAGE_TEMPLATE = "Daily price report for {day} is attached."
FILE_NAME_TEMPLATE = "daily_price_report_{day}.html"
GOLD_HEADING = "<h2>Gold Prices</h2>"
COIN_HEADING = "<h2>Cryptocurrency Prices</h2>"
GOLD_COLUMNS = ["price_usd", "created_at"]
COIN_COLUMNS = ["symbol", "price_usd", "created_at"]

_PAGE_START = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<style>
body { font-family: system-ui, sans-serif; margin: 2rem; }
table { border-spacing: 0; font-variant-numeric: tabular-nums; }
thead th { border-bottom: 2px solid dimgray; text-align: start; }
tbody td { border-bottom: 1px solid gainsboro; padding: 0.25rem 2rem 0.25rem 0; }
</style>
</head>
<body>"""
_PAGE_END = "</body>\n</html>"
_PAGE_PARTITION_PATTERN = "report_date=([^/]+)/feed_id=([^/]+)/[^/]+$"
_EMAILS_SCHEMA = (
    "feed_id bigint, report_date date, subject string, cover string, attachment string"
)


class ReportStore:
    """Storage for report pages (`pages/report_date=<day>/feed_id=<feed>/`) and cover messages.

    Each cover message lists its page as an attachment for a downstream mailer; this class sends
    no email. Pass `file_system` if tasks cannot access the pages from the folder URI alone.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_system: FileSystem | None = None
    ):
        self.spark = spark
        self.pages_folder = f"{folder}/pages"
        self.file_system = file_system
        by_month = Partitioning("report_date", "month")
        self.covers = Table(
            spark,
            f"{folder}/covers",
            _EMAILS_SCHEMA,
            key=PAGE_KEYS,
            partitioning=by_month,
        )

    def publish_calendar(self, gold: DataFrame, crypto: DataFrame) -> None:
        """Write a page for every day from each feed's first price to its last, even if empty."""
        pages = materialize(_fill_missing_days(summarize_pages(gold, crypto)))
        self._write(
            gold, crypto, pages, None, has_skewed_keys(pages, PAGE_KEYS, "report_rows")
        )

    def publish(
        self,
        gold: DataFrame,
        crypto: DataFrame,
        pages: DataFrame | Column,
        label: str | None = None,
    ) -> None:
        """Rebuild the selected pages from all their rows, leaving other pages untouched.

        `pages` is either a DataFrame of distinct page keys or a predicate that selects pages with
        at least one matching price. The predicate is evaluated while counting rows per page, so
        it needs no extra scan.
        """
        if isinstance(pages, Column):
            page_stats = materialize(summarize_pages(gold, crypto, wanted=pages))
            pages = page_stats.filter("wanted").select(*PAGE_KEYS)
        else:
            pages = materialize(pages.select(*PAGE_KEYS))
            selected_pages = pages.withColumn("wanted", F.lit(True))
            page_stats = materialize(
                summarize_pages(gold, crypto)
                .join(selected_pages, PAGE_KEYS, "left")
                .fillna(False)
            )
        is_skewed = has_skewed_keys(
            page_stats.filter("wanted"), PAGE_KEYS, "report_rows"
        )
        self._write(
            *_filter_to_selected_pages(page_stats, gold, crypto),
            pages,
            label,
            is_skewed,
        )

    def refresh(
        self,
        gold: DataFrame,
        crypto: DataFrame,
        since: datetime,
        label: str | None = None,
    ) -> None:
        """Republish only the pages that have a price created at or after `since`."""
        created_at = F.col("created_at")
        cutoff = timestamp_literal(since)
        recent_prices = [
            prices.filter(created_at >= start_of_day(cutoff))
            for prices in (gold, crypto)
        ]
        affected_pages = summarize_pages(
            *[prices.filter(created_at >= cutoff) for prices in recent_prices]
        )
        self.publish(*recent_prices, affected_pages, label)

    def read(self) -> DataFrame:
        """Return every stored page with its `html`, row counts and latest price timestamp."""
        gold_html, crypto_html = (
            F.substring_index("text", COIN_HEADING, side) for side in (1, -1)
        )
        return read_documents(self.spark, self.pages_folder).select(
            *_parse_page_path(F.col("path")),
            *_count_table_rows(F.col("text")),
            F.greatest(
                _extract_first_timestamp(gold_html),
                _extract_first_timestamp(crypto_html),
            ).alias("newest_at"),
            F.col("text").alias("html"),
        )

    def row_counts(self, split_threshold: int = 2**24) -> DataFrame:
        """Count the gold and coin rows in each stored page, reading large pages in chunks."""
        return (
            read_documents(self.spark, self.pages_folder, split_threshold)
            .select(*_parse_page_path(F.col("path")), *_count_table_rows(F.col("text")))
            .groupBy(*PAGE_KEYS)
            .agg(
                F.sum("gold_rows").alias("gold_rows"),
                F.sum("crypto_rows").alias("crypto_rows"),
            )
        )

    def _write(
        self,
        gold: DataFrame,
        crypto: DataFrame,
        pages: DataFrame,
        label: str | None,
        is_skewed: bool,
    ) -> None:
        metadata = build_report_metadata(F.col("report_date"))
        partition_dirs = [
            F.concat(F.lit(f"{name}="), name) for name in ("report_date", "feed_id")
        ]
        path = F.concat_ws("/", *partition_dirs, metadata["file_name"])
        sort_order = ["section", *newest_first("created_at", "id")]
        lines = _build_report_lines(gold, crypto, pages)
        write_documents(
            lines,
            self.pages_folder,
            PAGE_KEYS,
            path,
            sort_order,
            skewed=is_skewed,
            file_system=self.file_system,
        )
        self.covers.upsert(pages.withColumns({**metadata, "attachment": path}), label)


def build_report_metadata(report_date: Column) -> dict[str, Column]:
    """Build the `file_name`, `subject` and `cover` message columns for a report date."""
    templates = {
        "file_name": FILE_NAME_TEMPLATE,
        "subject": SUBJECT_TEMPLATE,
        "cover": COVER_MESSAGE_TEMPLATE,
    }
    formatted_date = format_date(report_date)
    return {
        name: F.replace(F.lit(template), F.lit("{day}"), formatted_date)
        for name, template in templates.items()
    }


def summarize_pages(*price_dfs: DataFrame, **conditions: Column) -> DataFrame:
    """Group prices by page and count the rows of each page as `report_rows`.

    Each entry in `conditions` adds a boolean column that is true if any row of the page matches.
    """
    flags = [
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in conditions.items()
    ]
    rows = reduce(
        DataFrame.unionByName,
        [_with_report_date(df).select(*PAGE_KEYS, *flags) for df in price_dfs],
    )
    flag_aggs = [F.bool_or(name).alias(name) for name in conditions]
    return rows.groupBy(*PAGE_KEYS).agg(F.count("*").alias("report_rows"), *flag_aggs)


def _fill_missing_days(pages: DataFrame) -> DataFrame:
    """Fill the date gaps in each feed with pages whose `report_rows` is zero."""
    report_date = F.col("report_date")
    next_date = F.lead(report_date).over(
        Window.partitionBy("feed_id").orderBy(report_date)
    )
    date_ranges = pages.withColumn(
        "days",
        F.sequence(report_date, F.coalesce(F.date_sub(next_date, 1), report_date)),
    )
    daily_pages = date_ranges.select(
        "feed_id", F.posexplode("days").alias("gap", "report_date"), "report_rows"
    )
    n_rows = F.when(F.col("gap") == 0, F.col("report_rows")).otherwise(0)
    return daily_pages.select(*PAGE_KEYS, n_rows.alias("report_rows"))


def _filter_to_selected_pages(
    pages: DataFrame, *price_dfs: DataFrame
) -> list[DataFrame]:
    """Filter each DataFrame to rows on `wanted` pages. `pages` must include all their pages.

    Typically either few or nearly all pages are selected, so broadcasting the smaller key set
    (selected or unselected) avoids shuffling the prices.
    """
    counts = dict(pages.groupBy("wanted").count().collect())
    use_semi_join = counts.get(True, 0) <= counts.get(False, 0)
    filter_keys = pages.filter(F.col("wanted") == use_semi_join).select(*PAGE_KEYS)
    if counts.get(use_semi_join, 0) <= MAX_BROADCAST_KEYS:
        filter_keys = F.broadcast(filter_keys)
    join_type = "left_semi" if use_semi_join else "left_anti"
    return [
        _with_report_date(df)
        .dropna(subset=PAGE_KEYS)
        .join(filter_keys, PAGE_KEYS, join_type)
        for df in price_dfs
    ]


def _build_report_lines(
    gold: DataFrame, crypto: DataFrame, pages: DataFrame
) -> DataFrame:
    """Build the HTML lines of each page, to be sorted by `section` and then newest first.

    Sections 0, 2 and 4 are the static markup around the gold rows (1) and the coin rows (3).
    """
    title = F.format_string(
        "<h1>%s</h1>", build_report_metadata(F.col("report_date"))["subject"]
    )
    static_sections = F.create_map(
        F.lit(0),
        _concat_lines(_PAGE_START, title, GOLD_HEADING, html.table_start(GOLD_COLUMNS)),
        F.lit(2),
        _concat_lines(html.TABLE_END, COIN_HEADING, html.table_start(COIN_COLUMNS)),
        F.lit(4),
        _concat_lines(html.TABLE_END, _PAGE_END),
    )
    static_lines = pages.select(
        *PAGE_KEYS, F.explode(static_sections).alias("section", "line")
    )
    price_lines = _render_table_rows(gold, 1, GOLD_COLUMNS).unionByName(
        _render_table_rows(crypto, 3, COIN_COLUMNS)
    )
    return price_lines.unionByName(static_lines, allowMissingColumns=True)


def _with_report_date(prices: DataFrame) -> DataFrame:
    created_at = F.col("created_at")
    return prices.filter(created_at.isNotNull()).withColumn(
        "report_date", day_of(created_at)
    )


def _concat_lines(*parts: str | Column) -> Column:
    return F.concat_ws("\n", *map(F.lit, parts))


def _render_table_rows(
    prices: DataFrame, section: int, columns: list[str]
) -> DataFrame:
    line = html.table_row(prices, columns).alias("line")
    return _with_report_date(prices).select(
        *PAGE_KEYS, F.lit(section).alias("section"), "created_at", "id", line
    )


def _parse_page_path(path: Column) -> list[Column]:
    report_date, feed_id = (
        F.regexp_extract(path, _PAGE_PARTITION_PATTERN, group) for group in (1, 2)
    )
    return [
        feed_id.cast("bigint").alias("feed_id"),
        report_date.cast("date").alias("report_date"),
    ]


def _count_table_rows(text: Column) -> list[Column]:
    """Count gold and coin rows, using the fact that a coin row has one extra cell.

    The counts are additive across the chunks of a page.
    """
    n_rows = html.count_markup(text, html.ROW_START)
    n_coin_rows = html.count_markup(text, "</td>") - n_rows * len(GOLD_COLUMNS)
    return [(n_rows - n_coin_rows).alias("gold_rows"), n_coin_rows.alias("crypto_rows")]


def _extract_first_timestamp(table_html: Column) -> Column:
    return F.regexp_extract(table_html, "<td>([^<]*)</td></tr>", 1).try_cast(
        "timestamp_ntz"
    )
