from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from html.parser import HTMLParser
from unittest import mock

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from daybook import schemas
from daybook.plans.prices import queries
from daybook.plans.prices.reports import ReportStore, summarize_pages
from daybook.plans.prices.sql import ALL_PRICES
from daybook.sources.documents import read_documents
from daybook.streaming.queries import stream_daily_report
from tests.helpers import parse_ts, create_df, run_duckdb_sql, to_sorted_tuples


class ParsedPage(HTMLParser):
    """HTML parser that extracts the text of a page's headings and table cells."""

    def __init__(self, html):
        super().__init__()
        self.headings = []
        self.tables = []
        self._text = ""
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self._text = ""
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])

    def handle_data(self, data):
        self._text += data

    def handle_endtag(self, tag):
        if tag in ("h1", "h2"):
            self.headings.append(self._text)
        elif tag in ("th", "td"):
            self.tables[-1][-1].append(self._text)


def expected_cells(data_dir):
    """Return the expected gold and crypto rows for each page, keyed by feed ID and date."""
    pages = defaultdict(lambda: ([], []))
    sql = f"WITH {ALL_PRICES} FROM all_prices WHERE created_at NOT NULL ORDER BY created_at, id"
    for row in reversed(run_duckdb_sql(data_dir, sql).to_pylist()):
        gold_rows, crypto_rows = pages[row["feed_id"], row["created_at"].date()]
        price = "" if row["price_usd"] is None else f"{row['price_usd']:.8f}"
        if row["kind"] == "gold":
            gold_rows.append([price.removesuffix("000000"), row["created_at"]])
        else:
            crypto_rows.append([row["symbol"] or "", price, row["created_at"]])
    return pages


def assert_page_rows_match(report, gold_rows, crypto_rows):
    page = ParsedPage(report["html"])
    title = f"Daily Price Report - {report['report_date']}"
    assert page.headings == [title, "Gold Prices", "Cryptocurrency Prices"]
    headers = [table[0] for table in page.tables]
    assert headers == [
        ["price_usd", "created_at"],
        ["symbol", "price_usd", "created_at"],
    ]
    actual_rows = [
        [[*row[:-1], parse_ts(row[-1])] for row in table[1:]] for table in page.tables
    ]
    assert actual_rows == [gold_rows, crypto_rows]
    assert (report["gold_rows"], report["crypto_rows"]) == (
        len(gold_rows),
        len(crypto_rows),
    )


def test_daily_report_has_complete_page_for_each_feed_and_day(spark, data_dir):
    cells = expected_cells(data_dir)
    expected_keys = []
    for feed_id in sorted({feed_id for feed_id, _ in cells}):
        days = [day for page_feed_id, day in cells if page_feed_id == feed_id]
        day_offsets = range((max(days) - min(days)).days + 1)
        expected_keys += [
            (feed_id, min(days) + timedelta(days=offset)) for offset in day_offsets
        ]

    reports = queries.daily_price_report(spark, data_dir).toArrow()
    assert to_sorted_tuples(reports, "feed_id", "report_date") == expected_keys
    for report in reports.to_pylist():
        day = report["report_date"]
        assert_page_rows_match(report, *cells[report["feed_id"], day])
        assert report["file_name"] == f"daily_price_report_{day}.html"
        assert report["subject"] == f"Daily Price Report - {day}"
        assert report["cover"] == f"Daily price report for {day} is attached."


def test_calendar_is_not_recomputed_for_pages_or_covers(spark, tmp_path, capsys):
    rows = [(day, 1, Decimal(1), parse_ts(f"2025-01-0{day}")) for day in (6, 9)]
    gold_df = create_df(spark, schemas.GOLD_PRICE, rows)
    crypto_df = create_df(spark, schemas.CRYPTO_PRICE, [])
    store = ReportStore(spark, str(tmp_path))
    with (
        mock.patch("daybook.plans.prices.reports.write_documents") as mock_write_pages,
        mock.patch.object(store.covers, "upsert") as mock_write_covers,
    ):
        store.publish_calendar(gold_df, crypto_df)
    for mock_write in (mock_write_pages, mock_write_covers):
        mock_write.call_args.args[0].explain()
    assert "Exchange" not in capsys.readouterr().out


def test_calendar_handles_gaps_duplicates_and_nulls(spark, tmp_path):
    start_ts = parse_ts("2025-03-08 23:59")
    end_ts = parse_ts("2025-03-11 00:00")
    gold_rows = [
        (1, 1, None, start_ts),
        (1, 1, None, start_ts),
        (2, 2, None, None),
        (3, None, None, start_ts),
    ]
    crypto_rows = [(None, 1, None, None, end_ts), (4, 3, "a", None, end_ts)]
    store = ReportStore(spark, str(tmp_path))
    store.publish_calendar(
        create_df(spark, schemas.GOLD_PRICE, gold_rows),
        create_df(spark, schemas.CRYPTO_PRICE, crypto_rows),
    )
    covers = to_sorted_tuples(
        store.covers.read(), "feed_id", "report_date", "attachment"
    )
    row_counts = {
        (feed_id, report_date.day): (tmp_path / "pages" / attachment)
        .read_text()
        .count("<tr><td>")
        for feed_id, report_date, attachment in covers
    }
    assert row_counts == {
        (1, 8): 2,
        (1, 9): 0,
        (1, 10): 0,
        (1, 11): 1,
        (3, 11): 1,
        (None, 8): 1,
    }
    assert len(covers) == len(row_counts)


def test_final_streaming_pages_contain_all_rows(spark, awkward_dir):
    cells = expected_cells(awkward_dir)
    reports = stream_daily_report(spark, awkward_dir).toArrow()
    assert to_sorted_tuples(reports, "feed_id", "report_date") == sorted(cells)
    for report in reports.to_pylist():
        gold_rows, crypto_rows = cells[report["feed_id"], report["report_date"]]
        assert_page_rows_match(report, gold_rows, crypto_rows)
        assert report["newest_at"] == max(row[-1] for row in gold_rows + crypto_rows)


def test_refresh_overwrites_only_affected_pages(spark, tmp_path):
    timestamps = ["2025-01-05 23:59:59.999999", "2025-01-06 00:00", "2025-01-06 13:00"]
    rows = [
        (row_id, 7, Decimal(row_id), parse_ts(ts))
        for row_id, ts in enumerate(timestamps)
    ]
    initial_gold_df, gold_df = (
        create_df(spark, schemas.GOLD_PRICE, data) for data in (rows[:2], rows)
    )
    crypto_df = create_df(spark, schemas.CRYPTO_PRICE, [])
    root = tmp_path / "my reports"
    store = ReportStore(spark, str(root))
    store.publish(initial_gold_df, crypto_df, summarize_pages(initial_gold_df))
    unaffected_page = (
        root
        / "pages/report_date=2025-01-05/feed_id=7/daily_price_report_2025-01-05.html"
    )
    original_mtime = unaffected_page.stat().st_mtime_ns

    for _ in range(2):
        store.refresh(gold_df, crypto_df, since=parse_ts("2025-01-06 12:00"))
    assert unaffected_page.stat().st_mtime_ns == original_mtime
    counts = to_sorted_tuples(store.read(), "report_date", "gold_rows")
    assert counts == [(date(2025, 1, 5), 1), (date(2025, 1, 6), 2)]
    attachments = [
        root / "pages" / name
        for (name,) in to_sorted_tuples(store.covers.read(), "attachment")
    ]
    assert attachments == sorted(root.glob("pages/*/*/*"))


@pytest.mark.parametrize("touched", [1, 4, 5])
def test_publish_selects_rows_for_affected_pages_without_shuffle(
    spark, tmp_path, capsys, touched
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (feed_id, feed_id, Decimal(1), parse_ts("2025-01-06")) for feed_id in range(5)
    ]
    gold_df = create_df(session, schemas.GOLD_PRICE, rows)
    crypto_df = create_df(session, schemas.CRYPTO_PRICE, [])
    pages = summarize_pages(gold_df.filter(gold_df.feed_id < touched))
    with mock.patch("daybook.plans.prices.reports.write_documents") as mock_write:
        ReportStore(session, str(tmp_path)).publish(gold_df, crypto_df, pages)
    lines_df = mock_write.call_args.args[0]
    lines_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert to_sorted_tuples(lines_df.filter("section = 1"), "feed_id") == [
        (feed_id,) for feed_id in range(touched)
    ]


@pytest.mark.parametrize("whole_up_to", [None, 2])
def test_many_small_documents_are_read_into_few_partitions(
    spark, tmp_path, whole_up_to
):
    texts = [str(index) for index in range(1000)]
    for text in texts:
        (tmp_path / f"{text}.html").write_text(text)
    documents = read_documents(spark, str(tmp_path), whole_up_to)
    assert documents.rdd.getNumPartitions() <= 16
    assert to_sorted_tuples(documents, "text") == [(text,) for text in sorted(texts)]


def test_page_spanning_multiple_arrow_batches_is_written_in_full(spark, tmp_path):
    gold_df = spark.range(25_000).selectExpr(
        "id",
        "1L AS feed_id",
        "id AS price_usd",
        "TIMESTAMP_NTZ '2025-01-06' AS created_at",
    )
    store = ReportStore(spark, str(tmp_path))
    store.publish(
        gold_df, create_df(spark, schemas.CRYPTO_PRICE, []), summarize_pages(gold_df)
    )
    actual_rows = ParsedPage(store.read().first().html).tables[0][1:]
    assert [int(price) for price, _ in actual_rows] == list(reversed(range(25_000)))


def test_row_counts_match_for_whole_file_and_line_by_line_reads(spark, tmp_path):
    monday = parse_ts("2025-01-06")
    tuesday = parse_ts("2025-01-07")
    gold_df = create_df(
        spark, schemas.GOLD_PRICE, [(1, 1, None, monday), (2, 1, None, tuesday)]
    )
    rows = [(row_id, 1, "a\n</td>", None, tuesday) for row_id in range(100)]
    crypto_df = create_df(spark, schemas.CRYPTO_PRICE, rows)
    store = ReportStore(spark, str(tmp_path))
    store.publish(gold_df, crypto_df, summarize_pages(gold_df))
    for size_limit in (0, 2000, 10**6):
        assert to_sorted_tuples(
            store.row_counts(size_limit), "gold_rows", "crypto_rows"
        ) == [(1, 0), (1, 100)]


def test_pages_are_written_using_provided_filesystem(spark, tmp_path):
    gold_df = create_df(
        spark, schemas.GOLD_PRICE, [(1, 1, Decimal(1), parse_ts("2025-01-06 10:00"))]
    )
    price_dfs = (gold_df, create_df(spark, schemas.CRYPTO_PRICE, []))
    store_dir = str(tmp_path / "my reports")
    mismatched_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    with pytest.raises(OSError, match="pyarrow does not find"):
        ReportStore(spark, store_dir, mismatched_fs).publish_calendar(*price_dfs)
    store = ReportStore(spark, store_dir, LocalFileSystem())
    store.publish_calendar(*price_dfs)
    assert to_sorted_tuples(store.read(), "gold_rows") == [(1,)]
