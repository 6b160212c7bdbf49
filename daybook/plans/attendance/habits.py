"""Absences, lateness and weekly hours.

Windows in this module run over one row per person and date, so the date range bounds their size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_after_time,
    format_month,
)
from daybook.plans.attendance.measures import (
    DAY_START,
    PERSON_DAY_KEYS,
    filter_attended,
    filter_dated,
    stay_micros,
    with_site,
)
from daybook.plans.attendance.schedule import workday_calendar, workday_number

_WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def find_absence_streaks(
    interns_df: DataFrame, records_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find each intern's streaks of scheduled days with no record. Weekends don't end a streak."""
    work_date = F.col("work_date")
    present_df = (
        records_df.filter(work_date.between(start_date, end_date))
        .select(*PERSON_DAY_KEYS)
        .distinct()
    )
    person_window = Window.partitionBy("person_id").orderBy(work_date)
    return (
        workday_calendar(interns_df, start_date, end_date)
        .join(present_df, PERSON_DAY_KEYS, "left_anti")
        .withColumn(
            "spell", workday_number(work_date) - F.row_number().over(person_window)
        )
        .groupBy("person_id", "spell")
        .agg(
            F.min(work_date).alias("first_date"),
            F.max(work_date).alias("last_date"),
            F.count("*").alias("missed_days"),
        )
        .drop("spell")
    )


def find_lateness_streaks(records_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` attended days where a person's first arrival was late."""
    delay = F.col("delay")
    person_window = Window.partitionBy("person_id").orderBy("work_date")
    return (
        filter_attended(records_df)
        .groupBy(*PERSON_DAY_KEYS)
        .agg(micros_after_time(F.min("arrival_time"), DAY_START).alias("delay"))
        .withColumn("punctual_days", F.count_if(delay <= 0).over(person_window))
        .filter(delay > 0)
        .groupBy("person_id", "punctual_days")
        .agg(
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
            F.count("*").alias("late_days"),
            (F.sum(delay) / MICROS_PER_MINUTE).alias("minutes_late"),
        )
        .filter(F.col("late_days") >= min_days)
        .drop("punctual_days")
    )


def build_timesheets(records_df: DataFrame, regular_hours: int = 45) -> DataFrame:
    """Compute daily, total and overtime hours per person and week from each day's longest stay."""
    weekday = F.weekday("work_date")
    micros_by_column = {
        f"{name}_hours": F.max(F.when(weekday == index, F.col("longest")))
        for index, name in enumerate(_WEEKDAYS)
    }
    micros_by_column["total_hours"] = F.sum("longest")
    overtime = F.sum("longest") - regular_hours * MICROS_PER_HOUR
    micros_by_column["overtime_hours"] = F.greatest(overtime, F.lit(0))
    return (
        filter_dated(records_df)
        .filter(F.col("departure_time") > F.col("arrival_time"))
        .groupBy(*PERSON_DAY_KEYS)
        .agg(F.max(stay_micros()).alias("longest"))
        .groupBy("person_id", F.date_sub("work_date", weekday).alias("week_start"))
        .agg(
            *[
                (micros / MICROS_PER_HOUR).alias(name)
                for name, micros in micros_by_column.items()
            ]
        )
    )


def estimate_delay_percentiles(
    records_df: DataFrame, interns_df: DataFrame
) -> DataFrame:
    """Estimate the median and 90th percentile delay per site and month, in whole seconds."""
    delay = F.floor(
        micros_after_time(F.col("arrival_time"), DAY_START) / MICROS_PER_SECOND
    )
    percentiles = F.percentile_approx(delay, [0.5, 0.9], _PERCENTILE_ACCURACY)
    return (
        with_site(filter_attended(records_df), interns_df)
        .groupBy("site", format_month(F.col("work_date")).alias("month"))
        .agg(
            F.count("*").alias("n_records"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p90_seconds"),
        )
    )
