"""Streaming sessionization of failed calls into outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.clock import format_date, interval_literal
from daybook.plans.feeds.validation import BY_RUN_DAY, delivery_failure
from daybook.sources.table import Partitioning, Table
from daybook.streaming.runner import start_stream

_FEED_SOURCE_KEY = ["feed_id", "source"]
_FAILURES_SCHEMA = (
    "payload_id bigint, feed_id bigint, source string, run_ts timestamp_ntz"
)
_OUTAGES_SCHEMA = """
    feed_id bigint, source string, first_run timestamp_ntz, last_run timestamp_ntz,
    n_failures bigint, n_runs bigint
"""


def get_outage_table(spark: SparkSession, folder: str) -> Table:
    """Return the outage table, with one row per outage, partitioned by end date."""
    key = [*_FEED_SOURCE_KEY, "first_run", "last_run"]
    by_end_date = Partitioning("last_run")
    return Table(
        spark, f"{folder}/outages", _OUTAGES_SCHEMA, key=key, partitioning=by_end_date
    )


def stream_outages(
    payloads: DataFrame,
    folder: str,
    every: str | None = None,
    *,
    gap: timedelta = timedelta(minutes=90),
) -> StreamingQuery:
    """Group failed runs at most `gap` apart into outages per feed and source.

    A late failure may extend an outage or merge two; the resulting row replaces the originals.
    """
    spark = payloads.sparkSession
    outages = get_outage_table(spark, folder)
    failures = Table(
        spark,
        f"{folder}/failures",
        _FAILURES_SCHEMA,
        key=["payload_id"],
        partitioning=BY_RUN_DAY,
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        failed_df = batch_df.filter(delivery_failure().isNotNull()).select(
            *failures.schema.names
        )
        failures.append_missing(failed_df.distinct(), label)
        if days := failures.periods(label):
            new_failures = failures.written(label)
            new_outages = _find_newly_failed_runs(new_failures, failures.read(days))
            updates = _merge_outages(
                _filter_candidate_outages(outages, new_failures, gap), new_outages, gap
            )
            outages.upsert(updates, label, withdraw=F.col("is_absorbed"))

    return start_stream(
        [payloads], f"{folder}/checkpoints/outages", process_batch, every
    )


def _find_newly_failed_runs(
    new_failures: DataFrame, stored_failures: DataFrame
) -> DataFrame:
    """Aggregate new failures into single-run outages. `n_runs` is 0 if the run failed before."""
    run_key = [*_FEED_SOURCE_KEY, "run_ts"]
    new_counts = new_failures.groupBy(*run_key).agg(F.count("*").alias("n_failures"))
    return new_counts.join(stored_failures.groupBy(*run_key).count(), run_key).select(
        *_FEED_SOURCE_KEY,
        F.col("run_ts").alias("first_run"),
        F.col("run_ts").alias("last_run"),
        "n_failures",
        (F.col("n_failures") == F.col("count")).cast("bigint").alias("n_runs"),
    )


def _filter_candidate_outages(
    outages: Table, new_failures: DataFrame, gap: timedelta
) -> DataFrame:
    """Read existing outages, pruning partitions too old to be within `gap` of any new failure."""
    (first_day,) = new_failures.agg(
        format_date(F.min("run_ts") - interval_literal(gap))
    ).first()
    return outages.read(outages.periods(since=first_day))


def _merge_outages(
    existing_outages: DataFrame, new_outages: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated outages, plus the rows they supersede, flagged with `is_absorbed`.

    Each feed and source has at most two input rows per scheduled run, however many calls failed.
    """
    existing_outages = existing_outages.withColumn(
        "known_as", F.struct("first_run", "last_run")
    )
    merged_bounds = [
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    ]
    session_gap_secs = (
        F.col("last_run") - F.col("first_run") + interval_literal(gap)
    ).cast("decimal(18,6)")
    return (
        existing_outages.unionByName(new_outages, allowMissingColumns=True)
        .groupBy(
            *_FEED_SOURCE_KEY,
            F.session_window("first_run", F.make_interval(secs=session_gap_secs)),
        )
        .agg(
            F.struct(*merged_bounds).alias("whole"),
            F.sum("n_failures").alias("n_failures"),
            F.sum("n_runs").alias("n_runs"),
            F.collect_list("known_as").alias("known_spans"),
            F.bool_or(F.col("known_as").isNull()).alias("has_changed"),
        )
        .filter("has_changed")
        .withColumn("span", F.explode(F.array_union(F.array("whole"), "known_spans")))
        .select("*", "span.*", (F.col("span") != F.col("whole")).alias("is_absorbed"))
    )
