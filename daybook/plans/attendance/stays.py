"""Interval analysis of attendance records: data quality checks, overlaps and site occupancy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import MICROS_PER_HOUR, day_of, start_of_day
from daybook.operators.constraints import (
    Rule,
    check_constraints,
    flag_duplicates,
    not_null,
)
from daybook.operators.ordered import (
    with_ordered_folds,
    lead_value,
    max_before,
    sum_before,
)
from daybook.plans.attendance.measures import (
    PERSON_DAY_KEYS,
    lasts_at_most,
    stay_micros,
    with_site,
)
from daybook.session import materialize

MAX_STAY_HOURS = 24

_ARRIVAL_ORDER = ["arrival_time", "id"]


def audit_records(records: DataFrame) -> DataFrame:
    """Return one row per record and `issue` that would distort a summary; omit valid records."""
    arrival = F.col("arrival_time")
    departure = F.col("departure_time")
    rules = [
        not_null("work_date", "no_date"),
        not_null("arrival_time", "no_arrival"),
        not_null("departure_time", "open"),
        Rule("reversed", "departure_time", departure < arrival),
        Rule(
            "too_long",
            "departure_time",
            stay_micros() > MAX_STAY_HOURS * MICROS_PER_HOUR,
        ),
        Rule("wrong_date", "work_date", day_of(arrival) != F.col("work_date")),
        Rule("repeated_date", "work_date", F.col("repeated")),
    ]
    violations = check_constraints(
        flag_duplicates(records, PERSON_DAY_KEYS, "id", "repeated"), rules
    )

    # Ordered by arrival, a stay overlaps another if it starts before an earlier stay ends or
    # ends after the next stay starts.
    overlapping = with_ordered_folds(
        records.filter(departure > arrival),
        ["person_id"],
        _ARRIVAL_ORDER,
        present_until=max_before(departure),
        next_arrival=lead_value(arrival),
    ).filter((F.col("present_until") > arrival) | (F.col("next_arrival") < departure))
    return violations.select(
        "id", F.col("rule").alias("issue"), "person_id"
    ).unionByName(
        overlapping.select("id", F.lit("overlap").alias("issue"), "person_id")
    )


def peak_occupancy(records: DataFrame, interns: DataFrame) -> DataFrame:
    """Return the peak concurrent headcount per site and date, and when it was first reached."""
    site_day_keys = ["site", "calendar_date"]
    deltas = materialize(
        with_site(_occupancy_deltas(_trim_overlapping_stays(records)), interns)
        .groupBy("site", day_of(F.col("at")).alias("calendar_date"), "at")
        .agg(F.sum("step").alias("step"))
    )
    headcount = F.col("before") + F.col("step")
    return (
        with_ordered_folds(
            deltas, site_day_keys, ["at"], before=sum_before(F.col("step"))
        )
        .groupBy(*site_day_keys)
        .agg(
            F.max(headcount).alias("peak_people"),
            F.min_by("at", F.struct(-headcount, "at")).alias("peak_at"),
        )
    )


def _trim_overlapping_stays(records: DataFrame) -> DataFrame:
    """Trim each person's plausible stays to non-overlapping intervals to avoid double counting."""
    stays = with_ordered_folds(
        records.filter(lasts_at_most(MAX_STAY_HOURS)),
        ["person_id"],
        _ARRIVAL_ORDER,
        present_until=max_before(F.col("departure_time")),
    )
    start = F.greatest("arrival_time", "present_until")
    end = F.col("departure_time")
    return stays.filter(start < end).select(
        "person_id", start.alias("start"), end.alias("end")
    )


def _occupancy_deltas(stays: DataFrame) -> DataFrame:
    """Return headcount deltas. Counts reset daily, so overnight stays add +1 again at midnight."""

    def make_delta(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("step"))

    start, end = F.col("start"), F.col("end")
    next_midnight = start_of_day(F.date_add(day_of(start), 1))
    deltas = F.array(
        make_delta(start, 1),
        make_delta(F.when(end > next_midnight, next_midnight), 1),
        make_delta(F.when(end != next_midnight, end), -1),
    )
    return stays.select("person_id", F.inline(deltas)).filter(F.col("at").isNotNull())
