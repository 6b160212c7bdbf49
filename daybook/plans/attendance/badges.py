"""Transform raw badge events into attendance records and stays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import format_date, day_of, interval_literal, hours_between
from daybook.operators.ordered import with_ordered_folds, lead_value, lag_value
from daybook.plans.attendance.measures import PERSON_DAY_KEYS
from daybook.plans.attendance.store import AttendanceStore
from daybook.session import materialize, run_concurrently
from daybook.sources.table import Table


def event_rejection_reason() -> Column:
    """Return `no_person`, `no_time` or `unknown_kind` for an invalid event, or null if valid."""
    return (
        F.when(F.col("person_id").isNull(), "no_person")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("kind").isin("arrival", "departure"), None)
        .otherwise("unknown_kind")
    )


def aggregate_daily_events(events_df: DataFrame) -> DataFrame:
    """Return the earliest arrival and latest departure per person and date; either may be null."""
    ts, kind = F.col("ts"), F.col("kind")
    return (
        events_df.filter(event_rejection_reason().isNull())
        .groupBy("person_id", day_of(ts).alias("work_date"))
        .agg(
            F.min(F.when(kind == "arrival", ts)).alias("arrival_time"),
            F.max(F.when(kind == "departure", ts)).alias("departure_time"),
        )
    )


def merge_events(store: AttendanceStore, events_df: DataFrame) -> str:
    """Upsert daily records, extending existing ones to cover their events and inserting new days.

    Invalid events are quarantined. The merge is idempotent, so events may arrive out of order or
    be replayed. Returns the batch label of the write to the records table.
    """
    rejected_df = events_df.withColumn("reason", event_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    label, _ = run_concurrently(
        store.spark,
        lambda: _merge_days(
            store.records, materialize(aggregate_daily_events(events_df))
        ),
        lambda: store.rejected_events.append_missing(rejected_df.distinct()),
    )
    return label


def pair_events(
    events_df: DataFrame, max_duration: timedelta = timedelta(hours=16)
) -> DataFrame:
    """Pair each arrival with a departure that directly follows it within `max_duration`.

    Pairs can span dates, so night shifts are supported. Each unmatched event gets its own row, with
    `status` set to `no_departure` or `no_arrival`.
    """
    event = F.struct((F.col("kind") == "arrival").alias("arrives"), "ts").alias("tap")
    valid_df = events_df.filter(event_rejection_reason().isNull()).select(
        "event_id", "person_id", "kind", "ts"
    )
    deduplicated_df = materialize(valid_df.distinct()).select(
        "event_id", "person_id", event
    )
    current_event = F.col("tap")
    prev_event = F.col("before")
    next_event = F.col("after")
    windowed_df = with_ordered_folds(
        deduplicated_df,
        ["person_id"],
        ["tap.ts", "event_id"],
        before=lag_value(current_event),
        after=lead_value(current_event),
    )

    def is_valid_pair(first: Column, second: Column) -> Column:
        within_limit = second["ts"] <= first["ts"] + interval_literal(max_duration)
        return F.coalesce(
            first["arrives"] & ~second["arrives"] & within_limit, F.lit(False)
        )

    arrival = F.when(current_event["arrives"], current_event["ts"])
    departure = F.when(is_valid_pair(current_event, next_event), next_event["ts"]).when(
        ~current_event["arrives"], current_event["ts"]
    )
    status = (
        F.when(arrival.isNull(), "no_arrival")
        .when(departure.isNull(), "no_departure")
        .otherwise("paired")
    )
    return windowed_df.filter(~is_valid_pair(prev_event, current_event)).select(
        "event_id",
        "person_id",
        status.alias("status"),
        arrival.alias("arrival_time"),
        departure.alias("departure_time"),
        hours_between(arrival, departure).alias("hours_worked"),
    )


def _merge_days(records_table: Table, daily_df: DataFrame) -> str:
    date_str = format_date(F.col("work_date"))
    month_by_date = dict(
        daily_df.select(date_str, records_table.partitioning.period())
        .distinct()
        .collect()
    )
    is_affected_date = F.col("work_date").isin(
        [F.lit(day).cast("date") for day in month_by_date]
    )
    existing_df = records_table.read(month_by_date.values()).filter(is_affected_date)
    matched_df = existing_df.alias("old").join(daily_df.alias("new"), PERSON_DAY_KEYS)
    updates_df = matched_df.select(
        "id",
        *PERSON_DAY_KEYS,
        F.least("old.arrival_time", "new.arrival_time").alias("arrival_time"),
        F.greatest("old.departure_time", "new.departure_time").alias("departure_time"),
    )
    inserts_df = daily_df.join(
        existing_df.select(*PERSON_DAY_KEYS).distinct(), PERSON_DAY_KEYS, "left_anti"
    )
    return records_table.merge(updates_df, inserts_df, ["work_date", "person_id"])
