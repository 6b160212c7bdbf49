"""Poll providers with retries, writing every response to the landing table before processing."""

import math
import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.clock import timestamp_literal
from daybook.operators.keyed import last_by
from daybook.plans.feeds.validation import check_responses
from daybook.session import materialize, materialize_partitioned
from daybook.sources.http import (
    LANDED_PAYLOADS_SCHEMA,
    Transport,
    execute_requests,
    http_get,
)
from daybook.sources.table import Partitioning, Table

# Price requests get up to three attempts, five minutes apart. The quote of the day is not retried.
MAX_ATTEMPTS = 3
RETRY_DELAY = timedelta(minutes=5)
NO_RETRY_SOURCES = ["quote"]
# The quote of the day is polled at this hour. All other sources are polled hourly.
QUOTE_HOUR = 23

BY_LANDING_DAY = Partitioning("received_at")

_REQUESTS_PER_PARTITION = 25_000


def landing_table(spark: SparkSession, path: str) -> Table:
    """Return the landing table of raw responses, partitioned by ingestion date."""
    return Table(
        spark,
        path,
        LANDED_PAYLOADS_SCHEMA,
        serial="payload_id",
        partitioning=BY_LANDING_DAY,
    )


def fetch_payloads(
    requests: DataFrame,
    transport: Transport,
    landing: Table,
    *,
    retry_delay: timedelta = RETRY_DELAY,
    tasks: int | None = None,
    calls_per_task: int = 4,
    label: str | None = None,
) -> DataFrame:
    """Execute each request until it returns JSON or exhausts its retries; return its last attempt.

    Each batch of attempts is appended atomically, and the landing table determines what to retry,
    so a restarted job resumes where it stopped. With a `label`, only attempts written under that
    label are read and counted, so the same requests can be refetched under a different label.
    `tasks` limits the concurrent load on providers and defaults to one per core.
    """
    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    batch_labels = {
        attempt: label and f"{label}-try-{attempt}"
        for attempt in range(1, MAX_ATTEMPTS + 1)
    }

    def read_landed_payloads() -> DataFrame:
        return landing.written(*batch_labels.values()) if label else landing.read()

    committed_labels = set(landing.labels())
    partitioned_requests = None
    for attempt, batch_label in batch_labels.items():
        if batch_label in committed_labels:
            continue
        pending = materialize(
            _get_pending_retries(
                attempt, requests.select("request_id"), read_landed_payloads()
            )
        )
        if pending.isEmpty():
            continue
        if attempt > 1:
            time.sleep(retry_delay.total_seconds())
        partitioned_requests = partitioned_requests or _PartitionedRequests(
            requests, tasks
        )
        assigned_ids = landing.with_new_ids(pending, ["request_id"])
        batch = partitioned_requests.look_up(assigned_ids).withColumn(
            "attempt", F.lit(attempt)
        )
        responses = execute_requests(
            batch, transport, tasks=tasks, calls_per_task=calls_per_task, regroup=False
        )
        # Avoid a shuffle after the HTTP calls so losing an executor reruns only unfinished tasks.
        landing.append(responses, batch_label, regroup=False)

    request_attempts = read_landed_payloads().join(requests, "request_id", "left_semi")
    return check_responses(
        last_by(request_attempts, ["request_id"], ["attempt"])
    ).select(
        "request_id",
        F.col("attempt").alias("tries"),
        F.col("failure").isNull().alias("succeeded"),
        "status",
        "body",
        "error",
    )


def get_due_requests(requests: DataFrame, hour: datetime) -> DataFrame:
    """Return each feed's latest request as of `hour` for every due source, regardless of age."""
    request_history = requests.filter(F.col("run_ts") <= timestamp_literal(hour))
    due_requests = (
        request_history
        if hour.hour == QUOTE_HOUR
        else request_history.filter(F.col("source") != "quote")
    )
    latest_requests = last_by(
        due_requests, ["feed_id", "source"], ["run_ts", "request_id"]
    )
    return latest_requests.withColumn("run_ts", timestamp_literal(hour))


def poll_feeds(
    requests: DataFrame,
    landing: Table,
    transport: Transport = http_get,
    *,
    now: datetime | None = None,
    **fetch_options,
) -> DataFrame:
    """Execute the requests from `get_due_requests` for the current UTC hour. Schedule this hourly.

    Providers only serve current prices, so missed hours are not backfilled. A rerun within the same
    hour only completes unfinished work. Supply credentials through `transport`; `fetch_options`
    are forwarded to `fetch_payloads`. Returns each request with its last attempt.
    """
    now = now or datetime.now(UTC).replace(tzinfo=None)
    hour = now.replace(minute=0, second=0, microsecond=0)
    due_requests = materialize(get_due_requests(requests, hour))
    results = fetch_payloads(
        due_requests,
        transport,
        landing,
        label=f"poll-{hour:%Y-%m-%dT%H}",
        **fetch_options,
    )
    return due_requests.join(results, "request_id").select(
        "feed_id", "source", "run_ts", *results.columns
    )


class _PartitionedRequests:
    """Full request rows, partitioned once by ID so each batch of attempts shuffles only IDs.

    The partition count scales with the number of requests and is a multiple of `tasks`.
    """

    def __init__(self, requests: DataFrame, tasks: int):
        self._columns = requests.columns
        self._partitions = tasks * math.ceil(
            requests.count() / (tasks * _REQUESTS_PER_PARTITION)
        )
        self._requests = self._by_id(requests, "request_id")

    def look_up(self, assigned_ids: DataFrame) -> DataFrame:
        """Return the full request rows for `assigned_ids`.

        Input rows with the same `request_id` must have consecutive `payload_id` values.
        """
        first_ids = self._by_id(assigned_ids, "payload_id").filter(F.col("_copy") == 0)
        matched = self._requests.join(
            first_ids.select("_key", "payload_id").hint("merge"), "_key"
        )
        payload_id = (F.col("payload_id") + F.col("_copy")).alias("payload_id")
        return matched.select(payload_id, *self._columns)

    def _by_id(self, df: DataFrame, order: str) -> DataFrame:
        """Materialize `df` partitioned and sorted by the null-safe join key `_key`.

        `_copy` is the zero-based row number within each key.
        """
        keyed = df.withColumn("_key", F.struct("request_id"))
        partitioned = keyed.repartition(self._partitions, "_key")
        duplicate_index = (
            F.row_number().over(Window.partitionBy("_key").orderBy(order)) - 1
        )
        return materialize_partitioned(partitioned.withColumn("_copy", duplicate_index))


def _get_pending_retries(
    attempt: int, requests: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return requests still pending for `attempt`. Retries require a failed previous attempt."""
    pending = requests.join(
        landed.filter(F.col("attempt") == attempt), "request_id", "left_anti"
    )
    if attempt == 1:
        return pending
    previous_responses = check_responses(landed.filter(F.col("attempt") == attempt - 1))
    retryable = previous_responses.filter(
        F.col("failure").isNotNull() & ~F.col("source").isin(NO_RETRY_SOURCES)
    )
    # Prevent a broadcast join: Spark estimates few failures, but every request fails in an outage.
    return pending.join(retryable.hint("merge"), "request_id", "left_semi")
