"""Open, close and correct stored attendance records.

Each operation is a single write containing only the affected records, and returns its write label.
"""

from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import at_time_of_day
from daybook.operators.keyed import last_by
from daybook.plans.attendance.measures import DAY_END, DAY_START, PERSON_DAY_KEYS
from daybook.plans.attendance.schedule import workday_calendar
from daybook.session import materialize
from daybook.sources.table import Table


def open_records(
    table: Table,
    person_days: DataFrame,
    arrival_time: time = DAY_START,
    label: str | None = None,
) -> str:
    """Insert a record with an arrival and a null departure for each row in `person_days`."""
    time_columns = {
        "arrival_time": at_time_of_day(F.col("work_date"), arrival_time),
        "departure_time": F.lit(None),
    }
    new_records = materialize(person_days.select(*PERSON_DAY_KEYS)).withColumns(
        time_columns
    )
    return table.insert(new_records, ["work_date", "person_id"], label)


def backfill_arrivals(
    table: Table, interns: DataFrame, first_date: date, last_date: date
) -> str:
    """Open a record for each scheduled day in the inclusive date range that is missing one."""
    existing_days = (
        table.read(list_month_starts(first_date, last_date))
        .select(*PERSON_DAY_KEYS)
        .distinct()
    )
    missing_days = workday_calendar(interns, first_date, last_date).join(
        existing_days, PERSON_DAY_KEYS, "left_anti"
    )
    return open_records(table, missing_days)


def close_records(
    table: Table,
    closures: DataFrame,
    departure_time: time = DAY_END,
    label: str | None = None,
) -> str:
    """Close each referenced record at `departure_time` on the date of its highest `closure_id`."""
    closure_date = F.max_by("closure_date", "closure_id")
    departure = at_time_of_day(closure_date, departure_time).alias("departure_time")
    return table.update(
        closures.groupBy(F.col("record_id").alias("id")).agg(departure), label
    )


def get_latest_corrections(changes: DataFrame) -> DataFrame:
    """Return the latest correction per record `id`, breaking ties by highest `change_id`."""
    latest = last_by(changes, ["record_id"], ["changed_at", "change_id"])
    return latest.withColumnRenamed("record_id", "id")


def correct_records(table: Table, changes: DataFrame, label: str | None = None) -> str:
    """Overwrite the arrival and departure times of each corrected record, even with nulls."""
    corrections = get_latest_corrections(changes).select(
        "id", "arrival_time", "departure_time"
    )
    return table.update(corrections, label)


def list_month_starts(first_date: date, last_date: date) -> list[date]:
    """Return the first day of each month that overlaps the inclusive date range."""
    start, end = (day.year * 12 + day.month - 1 for day in (first_date, last_date))
    return [date(month // 12, month % 12 + 1, 1) for month in range(start, end + 1)]
