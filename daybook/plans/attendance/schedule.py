"""Intern work schedule: Monday to Friday within each intern's term, ignoring holidays."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORKDAYS_PER_WEEK = 5
_REFERENCE_MONDAY = date(1970, 1, 5)


def workday_calendar(
    interns: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return one row per `person_id` and scheduled `work_date` in the inclusive date range."""
    start = F.greatest("start_date", F.lit(first_date))
    end = F.least("end_date", F.lit(last_date))
    work_date = F.explode(F.when(start <= end, F.sequence(start, end))).alias(
        "work_date"
    )
    return interns.select("person_id", work_date).filter(
        F.weekday("work_date") < _WORKDAYS_PER_WEEK
    )


def workday_number(work_date: Column) -> Column:
    """Return a sequential workday index in which Friday and the next Monday are consecutive."""
    week_index = F.floor(F.datediff(work_date, F.lit(_REFERENCE_MONDAY)) / 7)
    return week_index * _WORKDAYS_PER_WEEK + F.weekday(work_date)
