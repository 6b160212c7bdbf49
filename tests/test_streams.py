"""Tests for late data, redelivery and mid-micro-batch failures. All data is synthetic."""

import uuid
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daybook import schemas
from daybook.plans.attendance.store import AttendanceStore
from daybook.plans.feeds.polling import landing_table
from daybook.plans.prices.store import PriceStore
from daybook.streaming import market, outages, prices
from daybook.streaming.attendance import stream_attendance
from daybook.streaming.runner import read_stream
from tests.helpers import (
    parse_ts,
    create_df,
    make_payload,
    stop_before_finishing,
    to_sorted_tuples,
    write_rows,
)


@pytest.fixture
def land(spark, tmp_path):
    """Add a file of rows to a table's landing directory and return a stream that reads it."""

    def write_landing_file(table_name, *rows):
        write_rows(
            tmp_path / "inbox" / table_name / f"{uuid.uuid4()}.parquet",
            table_name,
            rows,
        )
        return read_stream(spark, str(tmp_path / "inbox" / table_name), table_name)

    return write_landing_file


def run_with_failure_and_restart(table_name, start_query):
    """Fail a streaming query before it commits to a table, then rerun it to completion."""
    with stop_before_finishing(table_name, StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_ingests_retries_but_ignores_duplicates_and_reruns(spark, tmp_path, land):
    store = PriceStore(spark, str(tmp_path / "store"))
    crypto_payload = make_payload(2, "crypto", '{"a": {"usd": 5}}')
    stream_df = land(
        "payloads", make_payload(1, "gold", '{"price": 9}', status=500), crypto_payload
    )
    run_with_failure_and_restart(
        "gold_price", lambda: prices.stream_prices(stream_df, store)
    )

    retry = make_payload(3, "gold", '{"price": 1}')
    rerun = make_payload(4, "crypto", '{"b": {"usd": 6}}')
    late_payload = make_payload(5, "gold", '{"price": 2}', run="2024-01-01 00:00")
    land("payloads", crypto_payload, retry, rerun, late_payload)
    prices.stream_prices(stream_df, store).awaitTermination()
    assert to_sorted_tuples(store.gold.read(), "id", "price_usd") == [(1, 2), (2, 1)]
    assert to_sorted_tuples(store.crypto.read(), "id", "symbol") == [(1, "a")]


def test_stream_ignores_uncommitted_landing_write(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "store"))
    landing = landing_table(spark, str(tmp_path / "my landing"))

    def append_price(price):
        row = make_payload(price, "gold", f'{{"price": {price}}}', feed=price)
        landing.append(
            create_df(spark, schemas.PAYLOADS, [row]).withColumn(
                "request_id", F.lit(None)
            )
        )

    append_price(1)
    with stop_before_finishing("my%20landing"):
        append_price(2)
    prices.stream_prices(
        read_stream(spark, landing.path, "payloads"), store
    ).awaitTermination()
    append_price(3)
    prices.stream_prices(
        read_stream(spark, landing.path, "payloads"), store
    ).awaitTermination()
    assert to_sorted_tuples(store.gold.read(), "price_usd") == [(1,), (3,)]


def test_run_is_converted_once_when_last_input_arrives(spark, tmp_path, land):
    store = PriceStore(spark, str(tmp_path / "store"))
    quotes = [make_payload(1, "gold", '{"price": 2}'), make_payload(2, "crypto", "{}")]
    prices.stream_conversions(land("payloads", *quotes), store).awaitTermination()
    assert to_sorted_tuples(store.baht.read()) == []

    stream_df = land("payloads", make_payload(3, "fx", '{"rates": {"THB": 30}}'))
    run_with_failure_and_restart(
        "baht_prices", lambda: prices.stream_conversions(stream_df, store)
    )
    rerun = make_payload(4, "fx", '{"rates": {"THB": 99}}')
    prices.stream_conversions(
        land("payloads", *quotes, rerun), store
    ).awaitTermination()
    assert to_sorted_tuples(store.baht.read(), "symbol", "price_thb") == [
        ("gold", 60.0)
    ]


def test_late_rows_update_only_affected_daily_reports(spark, tmp_path, land):
    store = PriceStore(spark, str(tmp_path / "store"))
    monday = parse_ts("2025-01-06 10:00")
    tuesday = parse_ts("2025-01-07 10:00")
    gold_df = land(
        "gold_price", (1, 1, Decimal(1), monday), (2, 1, Decimal(1), tuesday)
    )
    prices.stream_reports(gold_df, land("crypto_price"), store).awaitTermination()
    (tuesday_report,) = tmp_path.rglob("*2025-01-07.html")
    original_mtime = tuesday_report.stat().st_mtime_ns

    crypto_df = land("crypto_price", (1, 1, "a", None, monday), (2, 1, "a", None, None))
    run_with_failure_and_restart(
        "covers", lambda: prices.stream_reports(gold_df, crypto_df, store)
    )
    reports = to_sorted_tuples(
        store.reports.read(), "report_date", "gold_rows", "crypto_rows"
    )
    assert reports == [(date(2025, 1, 6), 1, 1), (date(2025, 1, 7), 1, 0)]
    assert tuesday_report.stat().st_mtime_ns == original_mtime


def test_input_prices_are_scanned_only_for_ingestion(spark, tmp_path, land):
    store = PriceStore(spark, str(tmp_path / "store"))
    gold_df = land("gold_price", (1, 1, Decimal(1), parse_ts("2025-01-06 10:00")))
    crypto_df = land(
        "crypto_price", *[make_coin_price(price_id, 1) for price_id in range(9)]
    )
    query = prices.stream_reports(gold_df, crypto_df, store)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 10
    assert to_sorted_tuples(store.reports.read(), "gold_rows", "crypto_rows") == [
        (0, 9),
        (1, 0),
    ]


def test_duplicate_and_null_prices_update_only_their_own_report(spark, tmp_path, land):
    store = PriceStore(spark, str(tmp_path / "store"))
    monday = parse_ts("2025-01-06 10:00")
    gold_df = land(
        "gold_price", *[(feed_id, feed_id, Decimal(1), monday) for feed_id in (1, 2)]
    )
    prices.stream_reports(gold_df, land("crypto_price"), store).awaitTermination()

    land("gold_price", (1, 1, Decimal(1), monday))
    crypto_df = land(
        "crypto_price", *[(None, 1, None, None, monday)] * 2, (3, 2, "a", None, None)
    )
    prices.stream_reports(gold_df, crypto_df, store).awaitTermination()
    reports = to_sorted_tuples(
        store.reports.read(), "feed_id", "gold_rows", "crypto_rows"
    )
    assert reports == [(1, 2, 2), (2, 1, 0)]
    covers = store.reports.covers
    assert to_sorted_tuples(covers.written(covers.labels()[-1]), "feed_id") == [(1,)]


def test_report_includes_prices_compacted_before_restart(spark, tmp_path, land):
    store = PriceStore(spark, str(tmp_path / "store"))
    stream_dfs = land(
        "gold_price", (1, 1, Decimal(1), parse_ts("2025-01-06 10:00"))
    ), land("crypto_price")
    with stop_before_finishing("crypto_price", StreamingQueryException):
        prices.stream_reports(*stream_dfs, store).awaitTermination()
    store.gold.compact()
    prices.stream_reports(*stream_dfs, store).awaitTermination()
    assert to_sorted_tuples(store.reports.read(), "feed_id", "gold_rows") == [(1, 1)]


def test_late_event_updates_daily_record_and_monthly_summary(spark, tmp_path, land):
    store = AttendanceStore(spark, str(tmp_path / "store"))
    early, late, evening = (
        parse_ts(f"2025-06-09 {hour}:00") for hour in ("08", "10", "18")
    )
    initial_events = [
        (1, 1, "arrival", late, evening),
        (2, 1, "departure", evening, evening),
    ]
    stream_attendance(
        land("attendance_events", *initial_events), store
    ).awaitTermination()
    assert to_sorted_tuples(store.monthly_summaries.read()) == [
        (1, "2025-06", 1, 8.0, 0)
    ]

    events_df = land(
        "attendance_events",
        *initial_events,
        (3, 1, "arrival", early, parse_ts("2025-08-01")),
    )
    run_with_failure_and_restart(
        "monthly_summaries", lambda: stream_attendance(events_df, store)
    )
    assert to_sorted_tuples(store.records.read()) == [
        (1, 1, date(2025, 6, 9), early, evening)
    ]
    assert to_sorted_tuples(store.monthly_summaries.read()) == [
        (1, "2025-06", 1, 10.0, 1)
    ]


def make_coin_price(price_id, price, timestamp="2025-03-09 02:30"):
    return (price_id, 1, "a", Decimal(price), parse_ts(timestamp))


def test_windows_count_late_rows_once(spark, tmp_path, land):
    store_path = str(tmp_path / "store")
    stream_df = land(
        "crypto_price",
        make_coin_price(1, 10),
        make_coin_price(2, 99, "2025-06-01 00:00"),
    )
    market.stream_window_stats(stream_df, store_path).awaitTermination()
    land("crypto_price", make_coin_price(3, 20))
    run_with_failure_and_restart(
        "price_windows", lambda: market.stream_window_stats(stream_df, store_path)
    )

    windows = to_sorted_tuples(market.get_window_table(spark, store_path).read())
    assert [window[2:] for window in windows] == [(2, 10, 20, 15.0)] * 6 + [
        (1, 99, 99, 99.0)
    ] * 6
    assert (windows[0][1], windows[5][1]) == (
        parse_ts("2025-03-08 21:00"),
        parse_ts("2025-03-09 02:00"),
    )


def test_updates_only_windows_containing_new_price(spark, tmp_path, land):
    store_path = str(tmp_path / "store")
    for row in (
        make_coin_price(1, 10, "2025-03-08 22:30"),
        make_coin_price(2, 20, "2025-03-09 01:30"),
    ):
        market.stream_window_stats(
            land("crypto_price", row), store_path
        ).awaitTermination()
    window_table = market.get_window_table(spark, store_path)
    updated = to_sorted_tuples(
        window_table.written(window_table.labels()[-1]),
        "window_start",
        "n_prices",
        "mean_usd",
    )
    assert updated[0][0] == parse_ts("2025-03-08 20:00")
    assert [window[1:] for window in updated] == [(2, 15.0)] * 3 + [(1, 20.0)] * 3
    assert window_table.read().count() == 9


def test_source_compaction_does_not_duplicate_streamed_rows(spark, tmp_path):
    source_table = PriceStore(spark, str(tmp_path / "prices")).crypto
    store_path = str(tmp_path / "store")
    source_table.append(
        create_df(spark, schemas.CRYPTO_PRICE, [make_coin_price(1, 10)])
    )
    source_table.compact()
    stream_df = read_stream(spark, source_table.path, "crypto_price")
    market.stream_window_stats(stream_df, store_path).awaitTermination()
    assert (
        to_sorted_tuples(market.get_window_table(spark, store_path).read(), "n_prices")
        == [(1,)] * 6
    )


def test_windows_beyond_allowed_lateness_are_final(spark, tmp_path, land):
    store_path = str(tmp_path / "store")
    for rows in (
        [make_coin_price(1, 10), make_coin_price(2, 99, "2025-06-01 00:00")],
        [make_coin_price(3, 20)],
    ):
        stream_df = land("crypto_price", *rows)
        market.stream_window_stats(
            stream_df, store_path, lateness="7 days"
        ).awaitTermination()
    assert (
        to_sorted_tuples(market.get_window_table(spark, store_path).read(), "n_prices")
        == [(1,)] * 12
    )


@pytest.mark.parametrize("stop_at", ["jump_alerts", "last_prices"])
def test_alerts_recover_previous_price_after_restart(spark, tmp_path, land, stop_at):
    store_path = str(tmp_path / "store")
    stream_df = land("crypto_price", make_coin_price(1, 100))
    market.stream_jump_alerts(stream_df, store_path).awaitTermination()
    land(
        "crypto_price",
        make_coin_price(2, 0),
        make_coin_price(3, 200),
        make_coin_price(4, 210),
    )
    run_with_failure_and_restart(
        stop_at, lambda: market.stream_jump_alerts(stream_df, store_path)
    )
    assert to_sorted_tuples(market.get_alert_table(spark, store_path).read()) == [
        (3, 1, "a", 200, 1, 100, 1.0)
    ]


@pytest.mark.parametrize(
    ("start", "written"),
    [
        (market.stream_jump_alerts, {"last_prices": 1}),
        (market.stream_window_stats, {"price_panes": 1, "price_windows": 6}),
    ],
)
def test_single_row_batch_writes_state_only_for_its_key(tmp_path, land, start, written):
    initial_rows = [
        (n, 1, f"c{n}", Decimal(1), parse_ts("2025-03-09 02:30")) for n in range(20_000)
    ]
    for rows in (
        initial_rows,
        [(20_000, 1, "c7", Decimal(2), parse_ts("2025-03-09 02:45"))],
    ):
        start(land("crypto_price", *rows), str(tmp_path / "store")).awaitTermination()
    last_writes = {
        name: pq.read_table(tmp_path / "store" / name / "batch=2") for name in written
    }
    assert {name: len(rows) for name, rows in last_writes.items()} == written
    assert not list(tmp_path.glob("store/checkpoints/*/state"))


def test_late_failure_merges_two_outages(spark, tmp_path, land):
    def make_failure(payload_id, run_time):
        return make_payload(
            payload_id, "fx", None, run=f"2025-03-03 {run_time}", status=503
        )

    store_path = str(tmp_path / "store")
    isolated_failures = [
        make_failure(1, "01:00"),
        make_failure(2, "04:00"),
        make_failure(3, "05:30:00.000001"),
    ]
    stream_df = land("payloads", *isolated_failures)
    outages.stream_outages(stream_df, store_path).awaitTermination()
    assert outages.get_outage_table(spark, store_path).read().count() == 3

    land(
        "payloads",
        isolated_failures[0],
        make_failure(4, "02:30"),
        make_failure(5, "04:00"),
    )
    run_with_failure_and_restart(
        "outages", lambda: outages.stream_outages(stream_df, store_path)
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(outages.get_outage_table(spark, store_path).read())
    ] == [
        (parse_ts("2025-03-03 01:00"), parse_ts("2025-03-03 04:00"), 4, 3),
        (isolated_failures[2][3], isolated_failures[2][3], 1, 1),
    ]


def test_outage_spans_midnight(spark, tmp_path, land):
    store_path = str(tmp_path / "store")
    runs = ["2025-03-03 23:00", "2025-03-04 00:30"]
    for payload_id, run in enumerate(runs):
        stream_df = land(
            "payloads", make_payload(payload_id, "fx", None, run=run, status=503)
        )
        outages.stream_outages(stream_df, store_path).awaitTermination()
    assert to_sorted_tuples(outages.get_outage_table(spark, store_path).read()) == [
        (1, "fx", *map(parse_ts, runs), 2, 2)
    ]
