"""Table definitions for the attendance jobs."""

from functools import cached_property

from pyspark.sql import SparkSession

from daybook import schemas
from daybook.sources.table import Partitioning, Table

_MEASURES_SCHEMA = "total_days bigint, avg_hours double, on_time_arrivals bigint"
_RESTATEMENTS_SCHEMA = """
    person_id bigint, month string, total_days bigint, old_avg_hours double, avg_hours double,
    old_on_time_arrivals bigint, on_time_arrivals bigint
"""


class AttendanceStore:
    """Attendance tables stored under one root directory. Each table is created on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def records(self) -> Table:
        """Attendance records, partitioned by month."""
        return self._table(
            "intern_attendance",
            schemas.INTERN_ATTENDANCE,
            serial="id",
            partitioning=Partitioning("work_date", "month"),
        )

    @cached_property
    def job_records(self) -> Table:
        """Keys of the records opened by the daily job."""
        return self._table(
            "job_records",
            "id bigint, person_id bigint, work_date date",
            partitioning=Partitioning("work_date", "month"),
        )

    @cached_property
    def daily_reports(self) -> Table:
        """Per-person summaries as of each run of the daily job."""
        return self._table(
            "daily_reports",
            f"person_id bigint, run_date date, record_id bigint, {_MEASURES_SCHEMA}, html string",
            key=["person_id", "run_date"],
            partitioning=Partitioning("run_date", "month"),
        )

    @cached_property
    def monthly_summaries(self) -> Table:
        """Summaries per person and month, updated from badge events."""
        schema = f"person_id bigint, month string, {_MEASURES_SCHEMA}"
        return self._by_person_and_month("monthly_summaries", schema)

    @cached_property
    def monthly_reports(self) -> Table:
        """Latest published summary per person and month, including its `html` report."""
        schema = f"person_id bigint, month string, {_MEASURES_SCHEMA}, html string"
        return self._by_person_and_month("monthly_reports", schema)

    @cached_property
    def restatements(self) -> Table:
        """Old and new values of every restated summary."""
        return self._table("restatements", _RESTATEMENTS_SCHEMA)

    @cached_property
    def rejected_events(self) -> Table:
        """Invalid badge events, with the rejection `reason`."""
        return self._table(
            "rejected_events",
            f"{schemas.ATTENDANCE_EVENTS}, reason string",
            key=["event_id"],
            partitioning=Partitioning("received_at", "month"),
        )

    def _by_person_and_month(self, name: str, schema: str) -> Table:
        partitioning = Partitioning("month", "month")
        return self._table(
            name, schema, key=["person_id", "month"], partitioning=partitioning
        )

    def _table(self, name: str, schema: str, **options) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, **options)
