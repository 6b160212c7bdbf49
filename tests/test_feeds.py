"""Tests for validating, loading and fetching feed responses.

All response bodies, URLs and credentials are synthetic, and no network requests are made.
"""

import io
import json
import re
import urllib.error
import urllib.request
import urllib.response
from datetime import timedelta
from email.message import Message
from unittest import mock

import pytest
from pyspark import TaskContext

from daybook import schemas
from daybook.plans.feeds import loads, polling, queries
from daybook.plans.feeds.monitoring import call_alerts
from daybook.plans.feeds.sql import PARSED_PAYLOADS
from daybook.plans.feeds.validation import (
    validate_payloads,
    payload_quarantine,
    route_payloads,
)
from daybook.sources.http import RequestAttempt, Response, http_get
from daybook.sources.table import read_rows
from tests.helpers import (
    Stopped,
    parse_ts,
    create_df,
    make_payload,
    run_duckdb_sql,
    to_sorted_tuples,
)

GOOD = make_payload(1, "gold", ' {"price": 1.50}\n')
BAD = make_payload(2, "gold", '{"price": "1"}')


def test_payloads_are_routed_once_with_their_bodies_unchanged(spark, tmp_path):
    for _ in range(2):
        route_payloads(
            create_df(spark, schemas.PAYLOADS, [GOOD, BAD, GOOD, BAD]), str(tmp_path)
        )
    assert to_sorted_tuples(
        read_rows(spark, f"{tmp_path}/accepted_payloads", schemas.PAYLOADS)
    ) == [GOOD]
    assert to_sorted_tuples(payload_quarantine(spark, str(tmp_path)).read()) == [
        (*BAD, "bad_shape")
    ]


def test_strict_routing_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(ValueError, match="payload 2 is unusable: bad_shape"):
        route_payloads(
            create_df(spark, schemas.PAYLOADS, [GOOD, BAD]), str(tmp_path), strict=True
        )
    assert not list(tmp_path.iterdir())


def test_required_currency_is_configurable(spark):
    rates_df = create_df(
        spark, schemas.PAYLOADS, [make_payload(1, "fx", '{"rates": {"EUR": 0.9}}')]
    )
    assert validate_payloads(rates_df).first().verdict == "bad_shape"
    assert validate_payloads(rates_df, currency="EUR").first().verdict == "ok"


def test_failed_currency_conversions_are_recorded_with_reason(spark, tmp_path):
    gold_body = '{"price": 2}'
    fx_body = '{"rates": {"THB": 0}}'
    feeds = {
        1: {"gold": gold_body, "crypto": "{}", "fx": fx_body},
        2: {"gold": "{cut"},
        3: {"gold": gold_body, "fx": fx_body},
        4: {"gold": gold_body, "crypto": '{"a": {"usd": null}}', "fx": fx_body},
    }
    rows = [
        make_payload(10 * feed_id + index, source, body, feed=feed_id)
        for feed_id, bodies in feeds.items()
        for index, (source, body) in enumerate(bodies.items())
    ]
    prices_df = loads.load_baht_prices(
        create_df(spark, schemas.PAYLOADS, rows), str(tmp_path)
    )
    assert to_sorted_tuples(prices_df, "feed_id", "symbol", "price_thb") == [
        (1, "gold", 0.0)
    ]
    blocked_df = read_rows(
        spark, f"{tmp_path}/blocked_runs", "feed_id bigint, reason string"
    )
    assert to_sorted_tuples(blocked_df) == [
        (2, "no_rate"),
        (3, "no_prices"),
        (4, "null_price"),
    ]


def test_loads_quarantine_only_their_own_source(spark, tmp_path):
    rows = [
        BAD,
        make_payload(3, "catalog", "[]", status=503),
        make_payload(4, "catalog", "{}"),
    ]
    loads.load_coin_catalog(create_df(spark, schemas.PAYLOADS, rows), str(tmp_path))
    rejected_df = payload_quarantine(spark, str(tmp_path)).read()
    assert to_sorted_tuples(rejected_df, "payload_id", "reason") == [
        (3, "http"),
        (4, "bad_shape"),
    ]


def test_catalog_load_preserves_every_array_element(spark, data_dir):
    def get_string(element, field):
        value = element.get(field) if isinstance(element, dict) else None
        return value if isinstance(value, str) else None

    sql = f"""WITH {PARSED_PAYLOADS}
        SELECT feed_id, run_ts, body FROM counting WHERE source = 'catalog'"""
    expected = [
        (
            feed_id,
            run_ts,
            position,
            *(get_string(element, field) for field in ("id", "symbol", "name")),
            element,
        )
        for feed_id, run_ts, body in to_sorted_tuples(run_duckdb_sql(data_dir, sql))
        for position, element in enumerate(json.loads(body))
    ]
    rows = to_sorted_tuples(queries.coin_catalog_load(spark, data_dir))
    assert [(*row[:-1], json.loads(row[-1])) for row in rows] == expected


def request(request_id, source, script, run_ts="2025-03-03 10:00"):
    """Build a request row whose URL encodes the scripted transport's response to each attempt."""
    params = [{"name": "coins", "value": "a&b"}, None]
    return (
        request_id,
        1,
        source,
        parse_ts(run_ts),
        f"https://prices.invalid/{script}",
        params,
        None,
    )


def make_scripted_transport(log_path):
    responses = {
        "ok": Response(200, "[]"),
        "busy": Response(429, "{}"),
        "cut": Response(200, "["),
    }

    def transport(attempt):
        with open(log_path, "a") as log_file:
            log_file.write(
                json.dumps([attempt.params, attempt.headers, attempt.timeout]) + "\n"
            )
        step = attempt.url.rpartition("/")[2].split(",")[attempt.request["attempt"] - 1]
        if step == "hang":
            raise TimeoutError("timed out")
        return responses[step]

    return transport


def test_requests_are_retried_and_each_attempt_is_recorded_once(spark, tmp_path):
    rows = [
        request(1, "gold", "ok"),
        request(2, "gold", "busy,cut,ok"),
        request(3, "fx", "cut,busy,hang,ok"),
        request(4, "quote", "busy,ok"),
    ]
    requests_df = create_df(spark, schemas.FEED_REQUESTS, rows)
    log_path = tmp_path / "calls"
    landing = polling.landing_table(spark, str(tmp_path / "landing"))
    for _ in range(2):
        outcomes_df = polling.fetch_payloads(
            requests_df,
            make_scripted_transport(log_path),
            landing,
            retry_delay=timedelta(0),
        )
        assert to_sorted_tuples(outcomes_df) == [
            (1, 1, True, 200, "[]", None),
            (2, 3, True, 200, "[]", None),
            (3, 3, False, None, None, "timed out"),
            (4, 1, False, 429, "{}", None),
        ]
    assert to_sorted_tuples(landing.read(), "payload_id") == [
        (payload_id,) for payload_id in range(1, 9)
    ]
    assert (
        log_path.read_text().splitlines()
        == [json.dumps([[["coins", "a&b"]], [], 10])] * 8
    )


def test_full_request_rows_are_shuffled_once_across_attempts(
    spark, tmp_path, capsys, monkeypatch
):
    rows = [request(request_id, "gold", "busy,busy,ok") for request_id in range(3)]
    requests_df = create_df(spark, schemas.FEED_REQUESTS, rows)
    landing = polling.landing_table(spark, str(tmp_path / "landing"))

    def with_explain(func):
        def wrapper(df, *args, **kwargs):
            df.explain("formatted")
            return func(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        type(requests_df), "checkpoint", with_explain(type(requests_df).checkpoint)
    )
    monkeypatch.setattr(landing, "append", with_explain(landing.append))
    transport = make_scripted_transport(tmp_path / "calls")
    polling.fetch_payloads(requests_df, transport, landing, retry_delay=timedelta(0))
    shuffle_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert sum("url#" in columns for columns in shuffle_inputs) == 1
    assert landing.read().count() == 9
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_duplicate_and_null_request_ids_are_attempted_separately(spark, tmp_path):
    rows = [
        request(7, "gold", "busy,ok"),
        request(7, "gold", "ok,ok"),
        request(0, "gold", "ok"),
        *[request(None, "gold", "busy,ok")] * 2,
    ]
    requests_df = create_df(spark, schemas.FEED_REQUESTS, rows)
    log_path = tmp_path / "calls"
    landing = polling.landing_table(spark, str(tmp_path / "landing"))
    outcomes_df = polling.fetch_payloads(
        requests_df,
        make_scripted_transport(log_path),
        landing,
        retry_delay=timedelta(0),
    )
    assert to_sorted_tuples(outcomes_df, "request_id", "tries", "succeeded") == [
        (0, 1, True),
        (7, 2, True),
    ]
    expected_attempts = [(None, 1), (None, 1), (0, 1), (7, 1), (7, 1), (7, 2), (7, 2)]
    landed_rows = to_sorted_tuples(
        landing.read(), "payload_id", "request_id", "attempt"
    )
    assert landed_rows == [
        (payload_id, *attempt)
        for payload_id, attempt in enumerate(expected_attempts, start=1)
    ]


@pytest.mark.parametrize("per_partition", [10, 1000])
def test_requests_are_distributed_across_configured_task_count(
    spark, tmp_path, monkeypatch, per_partition
):
    def echo_partition_id(attempt):
        return Response(200, str(TaskContext.get().partitionId()))

    monkeypatch.setattr(polling, "_REQUESTS_PER_PARTITION", per_partition)
    rows = [request(request_id, "gold", "") for request_id in range(1, 201)]
    landing = polling.landing_table(spark, str(tmp_path / "landing"))
    requests_df = create_df(spark, schemas.FEED_REQUESTS, rows)
    polling.fetch_payloads(requests_df, echo_partition_id, landing, tasks=3)
    assert set(to_sorted_tuples(landing.read(), "body")) == {("0",), ("1",), ("2",)}
    assert to_sorted_tuples(landing.read(), "payload_id", "request_id") == [
        (n, n) for n in range(1, 201)
    ]


def test_polling_sends_recurring_requests_once_per_hour(spark, tmp_path):
    rows = [
        request(1, "gold", "busy,busy,busy", "2025-03-03 09:00"),
        request(2, "gold", "busy,ok"),
        request(3, "quote", "ok"),
        request(4, "fx", "ok", "2031-01-01 00:00"),
    ]
    requests_df = create_df(spark, schemas.FEED_REQUESTS, rows)
    log_path = tmp_path / "calls"
    landing = polling.landing_table(spark, str(tmp_path / "landing"))

    def poll(now):
        options = {"now": parse_ts(now), "retry_delay": timedelta(0)}
        outcomes_df = polling.poll_feeds(
            requests_df, landing, make_scripted_transport(log_path), **options
        )
        return to_sorted_tuples(outcomes_df, "request_id", "tries", "succeeded")

    mock_time = mock.Mock(**{"sleep.side_effect": Stopped})
    with mock.patch.object(polling, "time", mock_time), pytest.raises(Stopped):
        poll("2030-01-01 11:05")
    assert poll("2030-01-01 11:20") == poll("2030-01-01 11:59") == [(2, 2, True)]
    assert poll("2030-01-01 23:00") == [(2, 2, True), (3, 1, True)]
    morning_run_ts = parse_ts("2030-01-01 11:00")
    night_run_ts = parse_ts("2030-01-01 23:00")
    landed_rows = to_sorted_tuples(landing.read(), "payload_id", "run_ts")
    assert landed_rows == list(
        enumerate([morning_run_ts] * 2 + [night_run_ts] * 3, start=1)
    )
    assert len(log_path.read_text().splitlines()) == len(landed_rows)


def test_live_polling_calls_each_feed_and_source_once(spark, awkward_dir):
    now = parse_ts("2030-01-01 23:30")
    outcomes_df = queries.live_feed_polling(
        spark, awkward_dir, lambda attempt: Response(200, "{}"), now
    )
    expected_sql = """
        SELECT DISTINCT feed_id, source, TIMESTAMP '2030-01-01 23:00', 1, true FROM feed_requests
    """
    actual = to_sorted_tuples(
        outcomes_df, "feed_id", "source", "run_ts", "tries", "succeeded"
    )
    assert actual == to_sorted_tuples(run_duckdb_sql(awkward_dir, expected_sql))


def test_polling_records_failures_for_nonexistent_hosts(spark, awkward_dir):
    outcomes_df = queries.live_feed_polling(
        spark, awkward_dir, now=parse_ts("2030-01-01 23:30")
    )
    expected_sql = """
        SELECT DISTINCT feed_id, source, if(source = 'quote', 1, 3), false, 'host does not exist'
        FROM feed_requests
    """
    actual = to_sorted_tuples(
        outcomes_df, "feed_id", "source", "tries", "succeeded", "error"
    )
    assert actual == to_sorted_tuples(run_duckdb_sql(awkward_dir, expected_sql))


def test_failed_recovered_and_unanswered_calls_raise_alerts(spark):
    requests = [
        request(n, source, "")
        for n, source in enumerate(["gold", "fx", "fx", "catalog"])
    ]
    responses = [
        BAD,
        make_payload(3, "gold", '{"price": 1}'),
        make_payload(4, "catalog", "[]"),
        make_payload(5, "quote", None, status=500),
    ]
    validated_df = validate_payloads(create_df(spark, schemas.PAYLOADS, responses))
    alerts_df = call_alerts(
        create_df(spark, schemas.FEED_REQUESTS, requests), validated_df
    )
    assert to_sorted_tuples(alerts_df, "subject", "bad_responses") == [
        ("Feed 1: fx call of 2025-03-03 10:00:00 failed (no_response)", 0),
        ("Feed 1: gold call of 2025-03-03 10:00:00 recovered (bad_shape)", 1),
        ("Feed 1: quote call of 2025-03-03 10:00:00 failed (http)", 1),
    ]


def test_http_transport_sends_params_headers_and_timeout(monkeypatch):
    def urlopen(request, timeout):
        assert request.full_url == "https://prices.test/spot?v=1&coins=a%26%C3%A9"
        assert (request.header_items(), timeout) == ([("Token", "made-up")], 10)
        return urllib.response.addinfourl(
            io.BytesIO('"é"'.encode()), Message(), "", 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    attempt = RequestAttempt(
        "https://prices.test/spot?v=1",
        [("coins", "a&é")],
        [("Token", "made-up")],
        10,
        {},
    )
    assert http_get(attempt) == Response(200, '"é"')


def test_http_transport_preserves_error_response_body(monkeypatch):
    def urlopen(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "", Message(), io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_get(RequestAttempt("https://prices.test/", [], [], 10, {})) == Response(
        429, "slow down"
    )


def test_http_transport_does_not_read_local_files():
    assert (
        http_get(RequestAttempt("file:///etc/hostname", [], [], 10, {})).error
        == "not an HTTP address"
    )
