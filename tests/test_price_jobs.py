"""Test the price jobs' output, idempotency and recovery after an interruption.

All response bodies, both valid and corrupted, are synthetic.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.plans.feeds.polling import landing_table
from daybook.plans.feeds.validation import payload_quarantine
from daybook.plans.prices import hourly, listings, repair
from daybook.plans.prices.hourly import StepsFailedError, run_hourly_prices
from daybook.plans.prices.incremental import load_landed_days
from daybook.plans.prices.store import PriceStore, append_gold_prices
from daybook.sources.inputs import scan_table
from tests.helpers import (
    parse_ts,
    create_df,
    make_payload,
    stop_before_finishing,
    to_sorted_tuples,
    write_rows,
)

TEN = "2025-03-03 10:00"
NEXT_DAY = "2025-03-04 11:00"
RESPONSES = [
    make_payload(1, "gold", "{cut"),
    make_payload(2, "gold", '{"price": 2650.125}'),
    make_payload(2, "gold", '{"price": 2650.125}'),
    make_payload(3, "crypto", '{"a<b": {"usd": 98000.5}, "eleven-char": {"usd": 1}}'),
    make_payload(4, "fx", '{"rates": {"THB": 34.5}}'),
    make_payload(5, "gold", '{"price": 1}', landed=NEXT_DAY),
    make_payload(6, "gold", '{"price": 2.5e16}', run=NEXT_DAY),
    make_payload(7, "crypto", '{"a<b": {"usd": null}}', run=NEXT_DAY),
]


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, str(tmp_path / "store"))


def assert_responses_stored_once(store):
    assert to_sorted_tuples(store.gold.read()) == [
        (1, 1, Decimal("2650.13"), parse_ts(TEN))
    ]
    assert to_sorted_tuples(store.crypto.read()) == [
        (1, 1, "a<b", Decimal("98000.5"), parse_ts(TEN)),
        (2, 1, "a<b", None, parse_ts(NEXT_DAY)),
    ]
    rejected_df = payload_quarantine(store.spark, store.folder).read()
    assert to_sorted_tuples(rejected_df, "payload_id", "body", "reason") == [
        (1, "{cut", "not_json")
    ]
    assert to_sorted_tuples(store.rejected_prices.read(), "payload_id", "reason") == [
        (3, "symbol_too_long"),
        (6, "price_overflow"),
    ]


@pytest.mark.parametrize("stop_at", ["run_inputs", "crypto_price", "covers"])
def test_hourly_job_resumes_after_interruption(spark, store, tmp_path, stop_at):
    landing_path = write_rows(tmp_path / "landed.parquet", "payloads", RESPONSES)
    with stop_before_finishing(stop_at):
        run_hourly_prices(spark, landing_path, store.folder)
    outcomes = run_hourly_prices(spark, landing_path, store.folder)

    assert to_sorted_tuples(outcomes) == [
        (1, parse_ts(TEN), 1, 1, 91429.3125, 2),
        (1, parse_ts(NEXT_DAY), 0, 1, None, None),
    ]
    assert_responses_stored_once(store)
    thb_prices = to_sorted_tuples(store.baht.read(), "symbol", "price_thb")
    assert thb_prices == [
        ("a<b", 3381017.25),
        ("eleven-char", 34.5),
        ("gold", 91429.3125),
    ]
    pages = to_sorted_tuples(
        store.reports.read(), "report_date", "gold_rows", "crypto_rows"
    )
    assert pages == [(date(2025, 3, 3), 1, 1)]


def test_late_arriving_fx_rate_completes_its_run(spark, store, tmp_path):
    landing_path = tmp_path / "landed"
    write_rows(
        landing_path / "1.parquet",
        "payloads",
        [row for row in RESPONSES if row[2] != "fx"],
    )
    run_hourly_prices(spark, str(landing_path), store.folder)
    assert to_sorted_tuples(store.reports.covers.read()) == []

    write_rows(landing_path / "2.parquet", "payloads", RESPONSES)
    for _ in range(2):
        run_hourly_prices(spark, str(landing_path), store.folder)
    assert_responses_stored_once(store)
    assert store.baht.read().count() == 3
    assert to_sorted_tuples(store.reports.covers.read(), "report_date") == [
        (date(2025, 3, 3),)
    ]


def write_to_landing(spark, folder, rows):
    landing = landing_table(spark, str(folder))
    landing.append(
        create_df(spark, schemas.PAYLOADS, rows).withColumn("request_id", F.lit(None))
    )
    return landing


def test_hourly_job_reads_only_new_files(spark, store, tmp_path, monkeypatch):
    files_read = []
    monkeypatch.setattr(
        hourly, "spread", lambda df: files_read.append(df.inputFiles()) or df
    )
    for is_fx in (False, True):
        rows = [row for row in RESPONSES if (row[2] == "fx") == is_fx]
        landing = write_to_landing(spark, tmp_path / "landing", rows)
        outcomes = run_hourly_prices(spark, landing.path, store.folder)
    assert files_read[1] == landing.written(landing.labels()[-1]).inputFiles()
    assert to_sorted_tuples(outcomes) == [(1, parse_ts(TEN), 1, 1, 91429.3125, 2)]
    assert_responses_stored_once(store)


def test_hourly_job_accepts_five_digit_year(spark, store, tmp_path):
    far_future_ts = F.lit("+20250-03-03 10:00:00").cast("timestamp_ntz")
    payloads = create_df(spark, schemas.PAYLOADS, RESPONSES[:5]).withColumn(
        "run_ts", far_future_ts
    )
    payloads.write.parquet(str(tmp_path / "landed"))
    outcomes = run_hourly_prices(spark, str(tmp_path / "landed"), store.folder)
    assert to_sorted_tuples(outcomes.drop("run_ts")) == [(1, 1, 1, 91429.3125, 2)]


def test_strict_job_fails_until_all_steps_succeed(spark, store, tmp_path):
    quotes = [RESPONSES[1], make_payload(3, "crypto", '{"a": {"usd": 1}}')]
    landing = write_to_landing(spark, tmp_path / "landing", quotes)
    with stop_before_finishing("step_outcomes"):
        run_hourly_prices(spark, landing.path, store.folder, strict=True)
    for _ in range(2):
        with pytest.raises(
            StepsFailedError, match="convert no_payload: 1 runs; report blocked: 1 runs"
        ):
            run_hourly_prices(spark, landing.path, store.folder, strict=True)
    assert store.reports.covers.read().isEmpty()

    write_to_landing(spark, landing.path, [RESPONSES[4]])
    run_hourly_prices(spark, landing.path, store.folder, strict=True)
    assert to_sorted_tuples(
        store.step_outcomes.read(), "step", "outcome", "n_prices"
    ) == [
        ("convert", "ok", 2),
        ("crypto", "ok", 1),
        ("gold", "ok", 1),
        ("report", "ok", None),
    ]
    output_tables = [store.gold, store.crypto, store.baht, store.reports.covers]
    assert [table.read().count() for table in output_tables] == [1, 1, 2, 1]


def test_strict_job_rejects_entire_response_with_invalid_quote(spark, store, tmp_path):
    landing_path = write_rows(tmp_path / "landed.parquet", "payloads", RESPONSES)
    with pytest.raises(
        StepsFailedError, match="crypto unfit: 1 runs; gold unfit: 1 runs"
    ):
        run_hourly_prices(spark, landing_path, store.folder, strict=True)
    assert to_sorted_tuples(store.gold.read(), "created_at") == [(parse_ts(TEN),)]
    assert to_sorted_tuples(store.crypto.read(), "created_at") == [
        (parse_ts(NEXT_DAY),)
    ]
    assert store.baht.read().isEmpty()


def test_loads_late_arriving_responses_for_completed_day(spark, store, tmp_path):
    future_payload = make_payload(
        9, "gold", '{"price": 7}', run=f"{datetime.now(UTC).year + 1}-01-01"
    )
    for rows in ([*RESPONSES[:2], *RESPONSES[5:], future_payload], RESPONSES[2:5]):
        ledger = load_landed_days(
            write_to_landing(spark, tmp_path / "landing", rows), store
        )
    assert to_sorted_tuples(ledger)[:2] == [
        (date(2025, 3, 3), "crypto", 1, 0, 1, 0),
        (date(2025, 3, 3), "gold", 2, 1, 1, 0),
    ]
    assert to_sorted_tuples(store.crypto.read(), "created_at") == [
        (parse_ts(TEN),),
        (parse_ts(NEXT_DAY),),
    ]
    assert store.gold.read().count() == 1


def test_daily_load_resumes_from_incomplete_day(spark, store, tmp_path):
    landing = write_to_landing(spark, tmp_path / "landing", RESPONSES)
    assert load_landed_days(landing, store, before=date(2025, 3, 4)).count() == 2
    with stop_before_finishing("load_ledger"):
        load_landed_days(landing, store)

    for _ in range(2):
        assert to_sorted_tuples(load_landed_days(landing, store)) == [
            (date(2025, 3, 3), "crypto", 1, 0, 1, 0),
            (date(2025, 3, 3), "gold", 2, 1, 1, 0),
            (date(2025, 3, 4), "crypto", 1, 0, 1, 0),
            (date(2025, 3, 4), "gold", 2, 0, 1, 1),
        ]
    assert_responses_stored_once(store)


def test_created_at_defaults_to_current_time_only_when_omitted(spark, store):
    prices = create_df(spark, "feed_id bigint, price_usd double", [(1, 1.005)])
    append_gold_prices(store, prices)
    append_gold_prices(
        store, prices.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    )
    defaulted_row, explicit_null_row = to_sorted_tuples(
        store.gold.read(), "id", "price_usd", "created_at"
    )
    assert abs(defaulted_row[2].replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=10
    )
    assert explicit_null_row == (2, Decimal("1.01"), None)


def test_merge_is_idempotent_and_recovers_from_interruption(spark, store):
    existing_rows = [
        (5, 1, "a<b", Decimal(1), parse_ts("2025-03-03 10:59")),
        (6, 1, "b", Decimal(1), parse_ts(TEN)),
    ]
    store.crypto.append(create_df(spark, schemas.CRYPTO_PRICE, existing_rows))
    mid_hour_payload = make_payload(
        8, "crypto", '{"b": {"usd": 2}}', run="2025-03-03 10:30"
    )
    payloads = create_df(spark, schemas.PAYLOADS, [*RESPONSES, mid_hour_payload])

    with stop_before_finishing("crypto_price"):
        repair.merge_coin_responses(store, payloads)
    assert to_sorted_tuples(store.crypto.read()) == existing_rows
    for _ in range(2):
        repair.merge_coin_responses(store, payloads)
        assert to_sorted_tuples(store.crypto.read()) == [
            (5, 1, "a<b", Decimal("98000.5"), parse_ts("2025-03-03 10:59")),
            existing_rows[1],
            (7, 1, "b", Decimal(2), parse_ts("2025-03-03 10:30")),
            (8, 1, "a<b", None, parse_ts(NEXT_DAY)),
        ]
    assert to_sorted_tuples(store.rejected_prices.read(), "symbol") == [
        ("eleven-char",)
    ]


def test_merge_does_not_broadcast_history_or_quotes(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "1")
    store = PriceStore(session, str(tmp_path))
    store.crypto.append(
        create_df(session, schemas.CRYPTO_PRICE, [(1, 1, "a", None, parse_ts(TEN))])
    )
    response = make_payload(1, "crypto", '{"a": {"usd": 2}, "b": {"usd": 3}}')
    label = repair.merge_coin_responses(
        store, create_df(session, schemas.PAYLOADS, [response])
    )
    assert to_sorted_tuples(store.crypto.written(label)) == [
        (1, 1, "a", 2, parse_ts(TEN)),
        (2, 1, "b", 3, parse_ts(TEN)),
    ]


def test_merge_prefers_exact_timestamp_match_over_hour_match(spark, store):
    mid_hour_ts = "2025-03-03 10:30"
    store.crypto.append(
        create_df(
            spark, schemas.CRYPTO_PRICE, [(1, 1, "a", None, parse_ts(mid_hour_ts))]
        )
    )
    run_times = {2: TEN, 3: mid_hour_ts}
    rows = [
        make_payload(n, "crypto", f'{{"a": {{"usd": {n}}}}}', run=run_ts)
        for n, run_ts in run_times.items()
    ]
    repair.merge_coin_responses(store, create_df(spark, schemas.PAYLOADS, rows))
    assert to_sorted_tuples(store.crypto.read()) == [
        (1, 1, "a", 3, parse_ts(mid_hour_ts)),
        (2, 1, "a", 2, parse_ts(TEN)),
    ]


def test_deduplication_accounts_for_every_row_and_is_idempotent(spark, awkward_dir):
    history_df = scan_table(spark, awkward_dir, "crypto_price")
    deduplicated_df = repair.drop_retry_duplicates(history_df)
    assert (
        deduplicated_df.agg(F.sum(F.col("removed") + 1)).first()[0]
        == history_df.count()
    )
    assert (
        repair.drop_retry_duplicates(deduplicated_df).agg(F.max("removed")).first()[0]
        == 0
    )


def test_export_is_globally_sorted_in_file_name_order(spark, awkward_dir, tmp_path):
    history_df = scan_table(spark, awkward_dir, "crypto_price")
    listings.export_coin_history(history_df.repartition(5), str(tmp_path / "export"))
    files = sorted((tmp_path / "export").rglob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 10
    assert positions == list(range(1, history_df.count() + 1))
