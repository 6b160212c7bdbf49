"""Apply pending closures and corrections, and republish the affected reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.clock import format_month
from daybook.plans.attendance.measures import attendance_metrics
from daybook.plans.attendance.records import close_records, correct_records
from daybook.plans.attendance.store import AttendanceStore
from daybook.plans.attendance.summaries import attendance_report, monthly_aggregates
from daybook.sources.table import read_rows

_REPORT_KEYS = ["person_id", "month"]
_RESTATED_COLUMNS = ["avg_hours", "on_time_arrivals"]


def run_restatement(
    spark: SparkSession, closures_path: str, changes_path: str, store_dir: str
) -> DataFrame:
    """Apply closures, then corrections, to the stored records and upsert changed monthly reports.

    Missing reports are published first. The job is idempotent: each step's write label is derived
    from checksums of the closures and corrections, so a rerun with the same inputs skips completed
    steps.

    Returns the stored restatements: the old and new values for each person and month whose rounded
    average hours or on-time arrivals changed.
    """
    store = AttendanceStore(spark, store_dir)
    records = store.records
    reports = store.monthly_reports
    closures = read_rows(spark, closures_path, schemas.ATTENDANCE_CLOSURES)
    changes = read_rows(spark, changes_path, schemas.ATTENDANCE_CHANGES)
    label = f"restate-{_compute_checksum(closures)}-{_compute_checksum(changes)}"

    unpublished = _build_monthly_summaries(records.read()).join(
        reports.read(), _REPORT_KEYS, "left_anti"
    )
    reports.append(_with_html(unpublished), f"{label}-before")
    update_labels = [
        close_records(records, closures, label=f"{label}-closures"),
        correct_records(records, changes, label=f"{label}-changes"),
    ]
    months = {
        month
        for update_label in update_labels
        for month in records.periods(update_label)
    }
    changed_summaries = _find_changed_summaries(
        reports.read(months), _build_monthly_summaries(records.read(months))
    )
    restatements = store.restatements.written(
        store.restatements.append(changed_summaries, label)
    )
    reports.upsert(_with_html(restatements), label)
    return restatements


def _compute_checksum(df: DataFrame) -> int:
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)")
    return int(df.agg(F.sum(row_hash)).first()[0] or 0) % 2**64


def _build_monthly_summaries(records: DataFrame) -> DataFrame:
    month = format_month(F.col("month_start")).alias("month")
    return monthly_aggregates(records).select("person_id", month, *attendance_metrics())


def _with_html(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn(
        "html", attendance_report(F.last_day(F.col("month").cast("date")))
    )


def _find_changed_summaries(published: DataFrame, current: DataFrame) -> DataFrame:
    previous = published.select(
        *_REPORT_KEYS, *[F.col(name).alias(f"old_{name}") for name in _RESTATED_COLUMNS]
    )
    hours_match, arrivals_match = (
        F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in _RESTATED_COLUMNS
    )
    return current.join(previous, _REPORT_KEYS).filter(~(hours_match & arrivals_match))
