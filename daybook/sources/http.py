"""Send one HTTP request per row from Spark tasks, using a caller-supplied transport."""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook import schemas

TIMEOUT_SECONDS = 10
LANDED_PAYLOADS_SCHEMA = f"{schemas.PAYLOADS}, request_id bigint"


class RequestAttempt(NamedTuple):
    """A single request attempt. `request` is the full input row, e.g. for selecting credentials."""

    url: str
    params: list[tuple[str, str]]
    headers: list[tuple[str, str]]
    timeout: float
    request: dict[str, Any]


class Response(NamedTuple):
    """The result of a request attempt. `error` describes a transport-level failure."""

    status: int | None = None
    body: str | None = None
    error: str | None = None


Transport = Callable[[RequestAttempt], Response]


def http_get(call: RequestAttempt) -> Response:
    """Send a plain GET request. This is the production transport; wrap it to add credentials."""
    parsed_url = urllib.parse.urlsplit(call.url)
    if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
        return Response(error="not an HTTP address")
    # RFC 6761 reserves `.invalid` names as unresolvable and recommends skipping the DNS lookup.
    if parsed_url.hostname.rstrip(".").endswith(".invalid"):
        return Response(error="host does not exist")

    query = "&".join(
        filter(None, [parsed_url.query, urllib.parse.urlencode(call.params)])
    )
    request = urllib.request.Request(parsed_url._replace(query=query).geturl())
    for name, value in call.headers:
        # Headers may contain credentials, which must not be forwarded to another host on redirect.
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=call.timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return Response(
            response.status, response.read().decode(charset, errors="replace")
        )


def execute_requests(
    requests_df: DataFrame,
    transport: Transport,
    *,
    tasks: int,
    calls_per_task: int,
    timeout: float = TIMEOUT_SECONDS,
    regroup: bool = True,
) -> DataFrame:
    """Execute requests that have `payload_id` and `attempt` columns, returning payload rows.

    At most `tasks * calls_per_task` requests run concurrently. Transport exceptions are recorded in
    the `error` column. Every evaluation of the result resends the requests, so write it out exactly
    once. If the input is evenly distributed over a multiple of `tasks` partitions, set
    `regroup=False` to avoid a shuffle.
    """
    schema = StructType.fromDDL(LANDED_PAYLOADS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_payload(request: dict[str, Any]) -> dict[str, Any]:
        params = _to_name_value_pairs(request["params"])
        headers = _to_name_value_pairs(request["headers"])
        try:
            response = transport(
                RequestAttempt(request["url"], params, headers, timeout, request)
            )
        except Exception as exc:
            response = Response(error=str(exc) or type(exc).__name__)
        received_at = datetime.now(UTC).replace(tzinfo=None)
        return {**request, **response._asdict(), "received_at": received_at}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for batch in batches:
                payloads = list(map_fn(fetch_payload, batch.to_pylist()))
                yield from pa.Table.from_pylist(payloads, arrow_schema).to_batches()

    partitioned_df = (
        requests_df.repartition(tasks, "request_id")
        if regroup
        else requests_df.coalesce(tasks)
    )
    return partitioned_df.mapInArrow(fetch_partition, schema)


def _to_name_value_pairs(
    entries: list[dict[str, str] | None] | None,
) -> list[tuple[str, str]]:
    """Convert entries to (name, value) tuples, dropping any with a null name or value."""
    pairs = [(entry["name"], entry["value"]) for entry in entries or [] if entry]
    return [pair for pair in pairs if None not in pair]
