"""Monthly attendance summaries and their HTML reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import (
    format_date,
    hours_between,
    in_month,
    format_month,
    format_time_of_day,
)
from daybook.operators.numbering import oldest_first, with_rank
from daybook.plans.attendance.measures import (
    PERSON_DAY_KEYS,
    AGGREGATE_COLUMNS,
    filter_dated,
    is_on_time,
    attendance_metrics,
    attendance_aggregates,
    with_site,
)

# HTML template with placeholders for the report date and the three attendance metrics.
REPORT_TEMPLATE = """<h2>Daily Attendance Report - %s</h2>
<h3>Summary for Current Month:</h3>
<ul>
<li>Total Working Days: %d</li>
<li>Average Hours Worked: %s hours</li>
<li>On-time Arrivals: %d days</li>
</ul>"""


def attendance_detail(records: DataFrame, month: str) -> DataFrame:
    """Return a `YYYY-MM` month's records with clock times, hours, on-time flag and rank by date."""
    arrival = F.col("arrival_time")
    departure = F.col("departure_time")
    detail = records.filter(in_month(F.col("work_date"), month)).select(
        "id",
        *PERSON_DAY_KEYS,
        format_time_of_day(arrival).alias("arrival"),
        format_time_of_day(departure).alias("departure"),
        hours_between(arrival, departure).alias("hours_worked"),
        is_on_time(arrival).alias("on_time"),
    )
    return with_rank(detail, ["person_id"], oldest_first("work_date"))


def attendance_summary(
    records: DataFrame, month: str, report_date: date, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute attendance metrics for a `YYYY-MM` month, grouped by `group_keys`.

    With no grouping keys, returns one row even if the month has no records.
    """
    aggregated = (
        records.filter(in_month(F.col("work_date"), month))
        .groupBy(*group_keys)
        .agg(*attendance_aggregates())
    )
    return aggregated.select(
        *group_keys, F.lit(report_date).alias("report_date"), *attendance_metrics()
    )


def monthly_aggregates(records: DataFrame) -> DataFrame:
    """Aggregate records by `person_id` and `month_start`."""
    month_start = F.trunc("work_date", "month").alias("month_start")
    return (
        filter_dated(records)
        .groupBy("person_id", month_start)
        .agg(*attendance_aggregates())
    )


def monthly_reports(records: DataFrame, interns: DataFrame) -> DataFrame:
    """Build a summary and report for every person in either input and every month in `records`."""
    person_ids = (
        records.select("person_id").union(interns.select("person_id")).distinct()
    )
    months = records.agg(F.collect_set(F.trunc("work_date", "month"))).scalar()
    month_start = F.col("month_start")
    return (
        person_ids.withColumn("months", months)
        .select("person_id", F.explode("months").alias("month_start"))
        .join(monthly_aggregates(records), ["person_id", "month_start"], "left")
        .select(
            "person_id",
            format_month(month_start).alias("month"),
            *attendance_metrics(),
            month_start,
        )
        .withColumn("html", attendance_report(F.last_day(month_start)))
        .drop("month_start")
    )


def month_to_date(records: DataFrame) -> DataFrame:
    """Compute month-to-date metrics for each person and date with a record."""
    month_window = Window.partitionBy(
        "person_id", F.trunc("work_date", "month")
    ).orderBy("work_date")
    return (
        filter_dated(records)
        .groupBy(*PERSON_DAY_KEYS)
        .agg(*attendance_aggregates())
        .withColumns(
            {name: F.sum(name).over(month_window) for name in AGGREGATE_COLUMNS}
        )
        .select(*PERSON_DAY_KEYS, *attendance_metrics())
    )


def site_rollup(records: DataFrame, interns: DataFrame) -> DataFrame:
    """Compute metrics by site and month, with subtotals and a grand total marked by `*`."""
    grouping_levels = F.array(*map(F.lit, ["site_month", "site", "month", "all"]))
    return (
        with_site(monthly_aggregates(records), interns)
        .withColumn("month", format_month(F.col("month_start")))
        .cube("site", "month")
        .agg(
            F.get(grouping_levels, F.grouping_id().cast("int")).alias("level"),
            F.count_distinct("person_id").alias("people"),
            *[F.sum(name).alias(name) for name in AGGREGATE_COLUMNS],
        )
        .fillna("*", ["site", "month"])
        .select("level", "site", "month", "people", *attendance_metrics())
    )


def attendance_report(report_date: Column) -> Column:
    """Render an HTML fragment from a row's `total_days`, `avg_hours` and `on_time_arrivals`."""
    hours = F.coalesce(
        F.call_function("format_number", "avg_hours", F.lit("0.0#")), F.lit("n/a")
    )
    return F.format_string(
        REPORT_TEMPLATE,
        format_date(report_date),
        "total_days",
        hours,
        "on_time_arrivals",
    )
