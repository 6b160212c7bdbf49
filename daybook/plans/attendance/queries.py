"""Entry points for the attendance jobs and reports, run against a directory of input tables.

Inputs are never modified: each job works on a copy in a new directory under `spark.checkpoint.dir`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.attendance import badges, habits, records, stays, summaries
from daybook.plans.attendance.daily import run_daily_attendance
from daybook.plans.attendance.lateness_model import predict_lateness
from daybook.plans.attendance.pattern_model import cluster_people
from daybook.plans.attendance.restatement import run_restatement
from daybook.plans.attendance.retention import purge_former_interns
from daybook.plans.attendance.stay_model import estimate_stays
from daybook.plans.attendance.store import AttendanceStore
from daybook.session import new_scratch_path
from daybook.sources.inputs import scan_table
from daybook.sources.table import publish


def attendance_daily_job(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 6, 16),
    last: date = date(2025, 7, 4),
) -> DataFrame:
    """For each weekday, open and close a record per intern and compute month-to-date metrics."""
    store_dir = _create_seeded_store(spark, data_dir).folder
    interns_path = f"{data_dir}/interns.parquet"
    return run_daily_attendance(spark, first, last, interns_path, store_dir).drop(
        "html"
    )


def record_arrivals(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 6),
    last: date = date(2025, 7, 4),
) -> DataFrame:
    """Backfill an open record for each scheduled weekday without one and return the new rows."""
    table = _create_seeded_store(spark, data_dir).records
    return table.written(
        records.backfill_arrivals(table, _read_interns(spark, data_dir), first, last)
    )


def record_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close records by id at the end of the workday on their closure date; return all records."""
    table = _create_seeded_store(spark, data_dir).records
    records.close_records(table, scan_table(spark, data_dir, "attendance_closures"))
    updated = table.read_with_last_effect()
    return updated.withColumn("closed_now", F.col("action") == "updated").drop("action")


def attendance_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each record's latest correction and return all records with the applied `change_id`."""
    table = _create_seeded_store(spark, data_dir).records
    changes = scan_table(spark, data_dir, "attendance_changes")
    records.correct_records(table, changes)
    applied_changes = records.get_latest_corrections(changes).select("id", "change_id")
    return table.read().join(applied_changes, "id", "left")


def attendance_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert badge events into the records and return each record with its merge action."""
    store = _create_seeded_store(spark, data_dir)
    badges.merge_events(store, scan_table(spark, data_dir, "attendance_events"))
    merged = store.records.read_with_last_effect().replace(
        "updated", "matched", ["action"]
    )
    old_id = F.when(F.col("action") != "inserted", F.col("id"))
    return merged.withColumn("id", old_id).withColumnRenamed("id", "old_id")


def attendance_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply closures and corrections, and republish the monthly reports whose metrics change."""
    pending_paths = [
        f"{data_dir}/attendance_{name}.parquet" for name in ("closures", "changes")
    ]
    return run_restatement(
        spark, *pending_paths, _create_seeded_store(spark, data_dir).folder
    )


def intern_data_purge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Purge former interns from all attendance tables and return a row count reconciliation."""
    return purge_former_interns(
        spark, cutoff, data_dir, new_scratch_path(spark, "purged")
    )


def attendance_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total days, average hours, on-time arrivals and a report per person and month."""
    reports = summaries.monthly_reports(
        _read_attendance(spark, data_dir), _read_interns(spark, data_dir)
    )
    return publish(reports, new_scratch_path(spark, "monthly-reports"))


def attendance_summary(
    spark: SparkSession, data_dir: str, report_date: date = date(2025, 3, 31)
) -> DataFrame:
    """Return a single summary and report across all records in the month of `report_date`."""
    month = report_date.isoformat()[: len("YYYY-MM")]
    summary = summaries.attendance_summary(
        _read_attendance(spark, data_dir), month, report_date
    )
    return summary.withColumn("html", summaries.attendance_report(F.col("report_date")))


def monthly_attendance_detail(
    spark: SparkSession, data_dir: str, month: str = "2025-03"
) -> DataFrame:
    """Return a month's records with clock times, hours worked and on-time flag, ranked by date."""
    return summaries.attendance_detail(_read_attendance(spark, data_dir), month)


def month_to_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's month-to-date metrics for every date with a record."""
    return summaries.month_to_date(_read_attendance(spark, data_dir))


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance by site and month, with subtotals for each and a grand total."""
    return summaries.site_rollup(
        _read_attendance(spark, data_dir), _read_interns(spark, data_dir)
    )


def absence_spells(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 6),
    last: date = date(2025, 6, 13),
) -> DataFrame:
    """Find each intern's streaks of consecutive scheduled weekdays without a record."""
    interns = _read_interns(spark, data_dir)
    return habits.find_absence_streaks(
        interns, _read_attendance(spark, data_dir), first, last
    )


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive attended days with a late arrival."""
    return habits.find_lateness_streaks(_read_attendance(spark, data_dir))


def weekly_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, total and overtime hours per person and week."""
    return habits.build_timesheets(_read_attendance(spark, data_dir))


def approx_arrival_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival delay percentiles per site and month."""
    return habits.estimate_delay_percentiles(
        _read_attendance(spark, data_dir), _read_interns(spark, data_dir)
    )


def site_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent headcount per site and day."""
    return stays.peak_occupancy(
        _read_attendance(spark, data_dir), _read_interns(spark, data_dir)
    )


def attendance_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete, invalid, duplicate and overlapping records."""
    return stays.audit_records(_read_attendance(spark, data_dir))


def shift_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair badge events into stays, which may span midnight, and include unmatched events."""
    return badges.pair_events(scan_table(spark, data_dir, "attendance_events"))


def late_arrival_prediction(
    spark: SparkSession, data_dir: str, first_date: date = date(2025, 5, 1)
) -> DataFrame:
    """Predict the lateness probability of each record from `first_date` on, using earlier days."""
    return predict_lateness(_read_attendance(spark, data_dir), first_date)


def missing_departure_estimate(
    spark: SparkSession, data_dir: str, first_test_date: date = date(2025, 5, 15)
) -> DataFrame:
    """Estimate hours for open records and for closed records held out for evaluation."""
    return estimate_stays(_read_attendance(spark, data_dir), first_test_date)


def attendance_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people into four working patterns by arrival time and stay duration."""
    return cluster_people(_read_attendance(spark, data_dir))


def _read_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "intern_attendance")


def _read_interns(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "interns")


def _create_seeded_store(spark: SparkSession, data_dir: str) -> AttendanceStore:
    store = AttendanceStore(spark, new_scratch_path(spark, "attendance"))
    store.records.append(_read_attendance(spark, data_dir))
    return store
