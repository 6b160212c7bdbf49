"""Streaming updates of attendance records and, optionally, monthly summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.clock import format_month
from daybook.plans.attendance.badges import merge_events
from daybook.plans.attendance.measures import attendance_metrics
from daybook.plans.attendance.store import AttendanceStore
from daybook.plans.attendance.summaries import monthly_aggregates
from daybook.streaming.runner import start_stream


def stream_attendance(
    events_df: DataFrame,
    store: AttendanceStore,
    every: str | None = None,
    *,
    summarize: bool = True,
) -> StreamingQuery:
    """Maintain one record per person and day, with the earliest arrival and latest departure.

    If `summarize` is true, also update the monthly summaries of people whose records changed.
    """

    def process_batch(batch_df: DataFrame, _: str) -> None:
        label = merge_events(store, batch_df)
        if summarize:
            _update_monthly_summaries(store, label)

    return start_stream(
        [events_df], f"{store.folder}/checkpoints/events", process_batch, every
    )


def _update_monthly_summaries(store: AttendanceStore, label: str) -> None:
    changed_df = store.records.written(label)
    # Unlike the join, a range filter on the ids is pushed down to the scan.
    min_id, max_id = changed_df.agg(F.min("person_id"), F.max("person_id")).first()
    affected_months_df = store.records.read(store.records.periods(label))
    records_df = affected_months_df.filter(F.col("person_id").between(min_id, max_id))
    person_ids_df = changed_df.select("person_id").distinct()
    aggregates_df = monthly_aggregates(records_df).join(
        person_ids_df, "person_id", "left_semi"
    )
    month = format_month(F.col("month_start")).alias("month")
    store.monthly_summaries.upsert(
        aggregates_df.select("person_id", month, *attendance_metrics())
    )
