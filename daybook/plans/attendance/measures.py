"""Working day definitions and the three metrics reported by every attendance summary.

Summaries are computed in two steps. `attendance_aggregates` are additive, so they can be rolled up
across groups or over time; `attendance_metrics` derives the reported metrics from them.
"""

from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import (
    MICROS_PER_HOUR,
    mean_hours,
    micros_between,
    micros_after_time,
)

# The standard working day.
DAY_START = time(9)
DAY_END = time(18)
# Longer stays are more likely caused by a missed badge scan than by actual work.
MAX_PLAUSIBLE_STAY_HOURS = 16

PERSON_DAY_KEYS = ["person_id", "work_date"]
AGGREGATE_COLUMNS = ["total_days", "stay_micros", "stays", "on_time_arrivals"]


def stay_micros() -> Column:
    """Return a record's signed duration in microseconds, or null if either timestamp is missing."""
    return micros_between(F.col("arrival_time"), F.col("departure_time"))


def lasts_at_most(max_hours: int) -> Column:
    """Check whether a record's duration is positive and at most `max_hours`."""
    return stay_micros().between(1, max_hours * MICROS_PER_HOUR)


def is_on_time(arrival: Column, cutoff: time = DAY_START) -> Column:
    """Check whether the arrival's time of day is at or before the cutoff; false if it is null."""
    return F.coalesce(micros_after_time(arrival, cutoff) <= 0, F.lit(False))


def attendance_aggregates() -> list[Column]:
    """Return aggregate expressions over attendance records, named as in `AGGREGATE_COLUMNS`."""
    return [
        F.count("*").alias("total_days"),
        F.sum(stay_micros().cast("decimal(20,0)")).alias("stay_micros"),
        F.count(stay_micros()).alias("stays"),
        F.count_if(is_on_time(F.col("arrival_time"))).alias("on_time_arrivals"),
    ]


def attendance_metrics() -> list[Column]:
    """Derive `total_days`, `avg_hours` and `on_time_arrivals` from the aggregate columns.

    `total_days` counts records, so a duplicate date counts twice. The mean excludes open records
    and is null if all are open. With no records or null aggregates, all three metrics are zero.
    """
    total_days = F.coalesce("total_days", F.lit(0))
    avg_hours = F.when(
        total_days > 0, mean_hours(F.col("stay_micros"), F.col("stays"))
    ).otherwise(0.0)
    on_time_count = F.coalesce("on_time_arrivals", F.lit(0))
    return [
        total_days.alias("total_days"),
        avg_hours.alias("avg_hours"),
        on_time_count.alias("on_time_arrivals"),
    ]


def filter_dated(records_df: DataFrame) -> DataFrame:
    """Return records with a non-null `work_date`."""
    return records_df.filter(F.col("work_date").isNotNull())


def filter_attended(records_df: DataFrame) -> DataFrame:
    """Return records with a non-null `work_date` and `arrival_time`."""
    return filter_dated(records_df).filter(F.col("arrival_time").isNotNull())


def with_site(df: DataFrame, interns_df: DataFrame) -> DataFrame:
    """Add each person's `site`, or an empty string if it is null or they are not on the roster."""
    return df.join(interns_df.select("person_id", "site"), "person_id", "left").fillna(
        "", ["site"]
    )
