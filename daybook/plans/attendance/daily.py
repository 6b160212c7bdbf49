"""The weekday attendance job: open a record per intern, close it, and summarise the month."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.clock import at_time_of_day
from daybook.plans.attendance.measures import DAY_END, PERSON_DAY_KEYS
from daybook.plans.attendance.records import list_month_starts, open_records
from daybook.plans.attendance.schedule import workday_calendar
from daybook.plans.attendance.store import AttendanceStore
from daybook.plans.attendance.summaries import attendance_report, month_to_date
from daybook.sources.table import read_rows

_JOB_BATCH_PREFIX = "weekday-job-"


def run_daily_attendance(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    interns_path: str,
    store_path: str,
) -> DataFrame:
    """Run the job for each weekday in the inclusive date range; use equal dates for a single run.

    Each active intern gets one record for the standard working day, regardless of any other records
    they have. The job tracks the records it creates, so resuming after an interruption or rerunning
    a date closes any that are still open without inserting duplicates.

    Returns the stored reports: per person and `run_date`, the `record_id`, the monthly metrics as
    of that run, and their rendered `html`.
    """
    store = AttendanceStore(spark, store_path)
    months = list_month_starts(start_date, end_date)
    expected_df = workday_calendar(
        read_rows(spark, interns_path, schemas.INTERNS), start_date, end_date
    )

    missing_df = expected_df.join(
        _read_job_records(store, months), PERSON_DAY_KEYS, "left_anti"
    )
    open_records(
        store.records, missing_df, label=f"{_JOB_BATCH_PREFIX}{uuid.uuid4().hex}"
    )

    job_records_df = _read_job_records(store, months)
    in_range_df = job_records_df.filter(
        F.col("work_date").between(start_date, end_date)
    )
    open_df = store.records.read(months).filter(F.col("departure_time").isNull())
    departure = at_time_of_day(F.col("work_date"), DAY_END)
    closed_df = open_df.join(in_range_df, "id", "left_semi").withColumn(
        "departure_time", departure
    )
    store.records.upsert(closed_df)

    reports_df = _build_reports(store.records.read(months), job_records_df, in_range_df)
    return store.daily_reports.written(store.daily_reports.upsert(reports_df))


def _read_job_records(store: AttendanceStore, months: list[date]) -> DataFrame:
    """Read the records opened by this job, backfilling any left untracked by an interrupted run."""
    for label in store.records.labels_missing_from(store.job_records):
        if label.startswith(_JOB_BATCH_PREFIX):
            store.job_records.append(store.records.written(label), label)
    return store.job_records.read(months)


def _build_reports(
    records_df: DataFrame, job_records_df: DataFrame, in_range_df: DataFrame
) -> DataFrame:
    """Build each run's report from job records up to its date and all other records that month."""
    tagged_df = records_df.join(
        job_records_df.select("id", F.col("work_date").alias("run_date")), "id", "left"
    )
    effective_date = F.coalesce("run_date", F.trunc("work_date", "month"))
    return (
        month_to_date(tagged_df.withColumn("work_date", effective_date))
        .join(in_range_df, PERSON_DAY_KEYS)
        .withColumnsRenamed({"work_date": "run_date", "id": "record_id"})
        .withColumn("html", attendance_report(F.col("run_date")))
    )
