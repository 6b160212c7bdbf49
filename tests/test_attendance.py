from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.plans.attendance import badges, records, summaries
from daybook.plans.attendance.daily import run_daily_attendance
from daybook.plans.attendance.restatement import run_restatement
from daybook.plans.attendance.retention import purge_former_interns
from daybook.plans.attendance.store import AttendanceStore
from daybook.sources.inputs import scan_table
from tests.helpers import (
    parse_ts,
    create_df,
    stop_before_finishing,
    to_sorted_tuples,
    write_rows,
    write_tables,
)

MEASURES = ["total_days", "avg_hours", "on_time_arrivals"]
INTERN = (1, "North", date(2025, 1, 1), None)
RECORDS = [
    (
        1,
        1,
        date(2025, 1, 6),
        parse_ts("2025-01-06 09:00"),
        parse_ts("2025-01-06 18:00"),
    ),
    (
        2,
        1,
        date(2025, 1, 7),
        parse_ts("2025-01-07 09:00:00.5"),
        parse_ts("2025-01-07 17:00:00.5"),
    ),
    (
        3,
        1,
        date(2025, 1, 8),
        parse_ts("2025-01-08 08:30"),
        parse_ts("2025-01-08 16:00"),
    ),
    (4, 1, date(2025, 1, 9), parse_ts("2025-01-09 09:00"), None),
    (
        5,
        1,
        date(2025, 1, 10),
        parse_ts("2025-01-10 22:00"),
        parse_ts("2025-01-11 06:00"),
    ),
    (6, 1, date(2025, 1, 10), None, None),
    (7, 1, date(2025, 2, 3), parse_ts("2025-02-03 09:00"), None),
]


@pytest.fixture
def store(spark, tmp_path):
    store = AttendanceStore(spark, str(tmp_path / "store"))
    store.records.append(create_df(spark, schemas.INTERN_ATTENDANCE, RECORDS))
    return store


@pytest.mark.parametrize(
    ("month", "expected"),
    [("2025-01", (6, 8.12, 3)), ("2025-02", (1, None, 1)), ("2025-03", (0, 0.0, 0))],
    ids=["repeated date and tied mean", "only open records", "empty month"],
)
def test_monthly_summary(spark, month, expected):
    attendance_df = create_df(spark, schemas.INTERN_ATTENDANCE, RECORDS)
    summary_df = summaries.attendance_summary(
        attendance_df, month, date.fromisoformat(f"{month}-28")
    )
    assert to_sorted_tuples(summary_df, *MEASURES) == [expected]


def test_final_month_to_date_summary_matches_monthly_report(spark, awkward_dir):
    attendance_df = scan_table(spark, awkward_dir, "intern_attendance")
    daily_summaries = to_sorted_tuples(summaries.month_to_date(attendance_df))
    final_summaries = {(row[0], f"{row[1]:%Y-%m}"): row[2:] for row in daily_summaries}
    reports_df = summaries.monthly_reports(
        attendance_df, scan_table(spark, awkward_dir, "interns")
    )
    assert final_summaries == {
        row[:2]: row[2:5] for row in to_sorted_tuples(reports_df) if row[2]
    }


def test_daily_job_fills_empty_table_with_standard_workdays(spark, tmp_path):
    interns_path = write_rows(tmp_path / "interns.parquet", "interns", [INTERN])
    start_date = date(2025, 1, 6)
    end_date = date(2025, 1, 31)
    reports_df = run_daily_attendance(
        spark, start_date, end_date, interns_path, str(tmp_path / "store")
    )
    *values, html = to_sorted_tuples(reports_df)[-1]
    assert values == [1, end_date, 20, 20, 9.0, 20]
    assert "Daily Attendance Report - 2025-01-31" in html
    assert "<li>Average Hours Worked: 9.0 hours</li>" in html


@pytest.mark.parametrize(
    "stop_at", ["intern_attendance", "job_records", "daily_reports"]
)
def test_daily_job_resumes_with_overlapping_dates_without_duplicates(
    store, tmp_path, stop_at
):
    interns_path = write_rows(tmp_path / "interns.parquet", "interns", [INTERN])
    friday = date(2025, 1, 31)
    monday = date(2025, 2, 3)
    with stop_before_finishing(stop_at):
        run_daily_attendance(store.spark, friday, friday, interns_path, store.folder)
    reports_df = run_daily_attendance(
        store.spark, friday, monday, interns_path, store.folder
    )

    assert to_sorted_tuples(store.records.read()) == [
        *RECORDS,
        (8, 1, friday, parse_ts("2025-01-31 09:00"), parse_ts("2025-01-31 18:00")),
        (9, 1, monday, parse_ts("2025-02-03 09:00"), parse_ts("2025-02-03 18:00")),
    ]
    assert to_sorted_tuples(reports_df, "record_id", *MEASURES) == [
        (8, 7, 8.3, 4),
        (9, 2, 9.0, 2),
    ]


def test_backfill_is_idempotent(spark, store):
    interns_df = create_df(spark, schemas.INTERNS, [INTERN])
    for _ in range(2):
        records.backfill_arrivals(
            store.records, interns_df, date(2025, 1, 6), date(2025, 1, 13)
        )
    backfilled_row = (8, 1, date(2025, 1, 13), parse_ts("2025-01-13 09:00"), None)
    assert to_sorted_tuples(store.records.read()) == [*RECORDS, backfilled_row]


def test_close_records_is_atomic_and_idempotent(spark, store):
    rows = [
        (2, 4, date(2025, 1, 9)),
        (1, 4, date(2025, 1, 20)),
        (3, 99, date(2025, 1, 9)),
    ]
    closures_df = create_df(spark, schemas.ATTENDANCE_CLOSURES, rows)
    with stop_before_finishing("intern_attendance"):
        records.close_records(store.records, closures_df)
    assert to_sorted_tuples(store.records.read()) == RECORDS

    closed_row = (*RECORDS[3][:4], parse_ts("2025-01-09 18:00"))
    for _ in range(2):
        records.close_records(store.records, closures_df)
        assert to_sorted_tuples(store.records.read()) == [
            *RECORDS[:3],
            closed_row,
            *RECORDS[4:],
        ]


def test_applies_latest_correction_including_nulls(spark, store):
    rows = [
        (1, 1, None, None, parse_ts("2025-02-02")),
        (2, 1, parse_ts("2025-01-06"), None, parse_ts("2025-02-01")),
    ]
    for _ in range(2):
        records.correct_records(
            store.records, create_df(spark, schemas.ATTENDANCE_CHANGES, rows)
        )
    assert to_sorted_tuples(store.records.read()) == [
        (*RECORDS[0][:3], None, None),
        *RECORDS[1:],
    ]


def test_merge_events_is_idempotent_and_quarantines_invalid_events_once(spark, store):
    evening = parse_ts("2025-02-03 17:00")
    morning = parse_ts("2025-02-04 08:00")
    rows = [
        (1, 1, "departure", evening, morning),
        (2, 1, "arrival", morning, morning),
        (3, 1, "Arrival", morning, morning),
        (4, None, "arrival", morning, morning),
        (5, 1, "arrival", None, morning),
    ]
    for _ in range(2):
        badges.merge_events(
            store, create_df(spark, schemas.ATTENDANCE_EVENTS, rows * 2)
        )
    assert to_sorted_tuples(store.records.read())[6:] == [
        (*RECORDS[6][:4], evening),
        (8, 1, date(2025, 2, 4), morning, None),
    ]
    reasons = to_sorted_tuples(store.rejected_events.read(), "event_id", "reason")
    assert reasons == [(3, "unknown_kind"), (4, "no_person"), (5, "no_time")]


def test_event_with_five_digit_year_is_merged_once(spark, tmp_path):
    store = AttendanceStore(spark, str(tmp_path))
    event_df = create_df(
        spark,
        schemas.ATTENDANCE_EVENTS,
        [(1, 1, "arrival", None, parse_ts("2025-01-06"))],
    )
    far_future_df = event_df.withColumn(
        "ts", F.lit("+20250-01-06 09:00:00").cast("timestamp_ntz")
    )
    for _ in range(2):
        badges.merge_events(store, far_future_df)
    assert to_sorted_tuples(store.records.read().select("id", F.year("work_date"))) == [
        (1, 20250)
    ]


def test_restatement_resumes_and_reissues_only_changed_reports(spark, tmp_path):
    store = AttendanceStore(spark, str(tmp_path / "store"))
    other_person_row = (9, 2, *RECORDS[0][2:])
    store.records.append(
        create_df(spark, schemas.INTERN_ATTENDANCE, [RECORDS[0], other_person_row])
    )
    correction = (
        1,
        1,
        parse_ts("2025-01-06 10:00"),
        parse_ts("2025-01-06 17:30"),
        parse_ts("2025-02-01"),
    )
    closures = [(1, 1, date(2025, 1, 7)), (2, 9, date(2025, 1, 6))]
    input_paths = [
        write_rows(tmp_path / "closures.parquet", "attendance_closures", closures),
        write_rows(tmp_path / "changes.parquet", "attendance_changes", [correction]),
    ]
    with stop_before_finishing("restatements"):
        run_restatement(spark, *input_paths, store.folder)
    for _ in range(2):
        restated_df = run_restatement(spark, *input_paths, store.folder)
        assert to_sorted_tuples(restated_df) == [(1, "2025-01", 1, 9.0, 7.5, 1, 0)]

    reports_table = store.monthly_reports
    (reissued_report,) = reports_table.written(reports_table.labels()[-1]).collect()
    assert "7.5 hours" in reissued_report.html
    assert to_sorted_tuples(reports_table.read(), "person_id", "avg_hours") == [
        (1, 7.5),
        (2, 9.0),
    ]


def test_purge_resumes_and_removes_former_interns_from_all_files(spark, tmp_path):
    day, cutoff = date(2025, 1, 6), date(2025, 7, 1)
    source_dir = write_tables(
        tmp_path / "source",
        interns=[(1, None, day, date(2025, 6, 30)), (2, None, day, cutoff)],
        intern_attendance=[(1, 1, day, None, None), (2, 2, day, None, None)],
        attendance_closures=[(1, 1, day), (1, 1, day), (2, 2, day), (3, None, day)],
    )
    purged_dir = tmp_path / "purged"
    with stop_before_finishing("attendance_closures.parquet"):
        purge_former_interns(spark, cutoff, source_dir, str(purged_dir))
    audit_df = purge_former_interns(spark, cutoff, source_dir, str(purged_dir))
    assert to_sorted_tuples(audit_df.filter("rows_after < rows_before")) == [
        ("attendance_closures", 1, 2, 0),
        ("intern_attendance", 1, 1, 0),
        ("interns", 1, 1, 0),
    ]
    assert all(
        1 not in pq.read_table(file)[0].to_pylist()
        for file in purged_dir.rglob("part-*")
    )

    rerun_audit_df = purge_former_interns(
        spark, cutoff, str(purged_dir), str(tmp_path / "next")
    )
    assert to_sorted_tuples(rerun_audit_df, "rows_before", "rows_after") == [(1, 1)] * 4
    with pytest.raises(ValueError, match="use a new folder"):
        purge_former_interns(spark, date(2026, 1, 1), source_dir, str(purged_dir))
