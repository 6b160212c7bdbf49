"""Estimate hours worked for records with a missing departure time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND
from daybook.plans.attendance.measures import (
    MAX_PLAUSIBLE_STAY_HOURS,
    filter_attended,
    lasts_at_most,
    stay_micros,
)
from daybook.session import materialize

_MIN_ESTIMATE_HOURS = 0.25
_STANDARD_STAY_SECONDS = 9 * 3600
# Model factors in fitting order, each with the pseudo-count that shrinks its effect towards zero.
# Shift and weekday have low cardinality (six and seven values), while person_id is unbounded.
_EFFECTS = {"shift": 5, "weekday": 20, "person_id": 1}


def estimate_stays(records: DataFrame, first_test_date: date) -> DataFrame:
    """Train on plausible stays before `first_test_date` and predict `estimated_hours`.

    Each estimate is the mean stay duration plus fitted shift, weekday and person effects.
    `role` is `open` for records with no departure, or `test` for plausible stays held out from
    training, whose `actual_hours` can be used to evaluate the estimates.
    """
    stays = filter_attended(records).withColumns(
        {
            # Four-hour buckets, offset so typical starts (09:00, 13:00, 22:00) avoid a boundary.
            "shift": F.floor((F.hour("arrival_time") + 1) / 4) % 6,
            "weekday": F.weekday("work_date"),
        }
    )
    is_open = F.col("departure_time").isNull()
    is_plausible = lasts_at_most(MAX_PLAUSIBLE_STAY_HOURS)
    is_held_out = F.col("work_date") >= first_test_date

    # Sum integer seconds so the fit is deterministic regardless of partitioning.
    total_seconds = F.sum(F.floor(stay_micros() / MICROS_PER_SECOND)).alias("seconds")
    training_set = stays.filter(is_plausible & ~is_held_out)
    group_stats = materialize(
        training_set.groupBy(*_EFFECTS).agg(F.count("*").alias("stays"), total_seconds)
    )
    scoring_set = stays.filter(is_open | (is_plausible & is_held_out))

    mean_seconds = group_stats.agg(F.ceil(F.sum("seconds") / F.sum("stays"))).first()[0]
    estimate = F.lit(_STANDARD_STAY_SECONDS if mean_seconds is None else mean_seconds)
    for factor, shrinkage in _EFFECTS.items():
        residual_sum = F.sum(F.col("seconds") - F.col("stays") * estimate)
        effect_size = F.floor(residual_sum / (F.sum("stays") + shrinkage)).alias(
            f"{factor}_effect"
        )
        effects = materialize(group_stats.groupBy(factor).agg(effect_size))
        if factor != "person_id":
            effects = F.broadcast(effects)
        group_stats = group_stats.join(effects, factor)
        scoring_set = scoring_set.join(effects, factor, "left")
        estimate += F.zeroifnull(f"{factor}_effect")

    estimated_hours = F.greatest(estimate / 3600, F.lit(_MIN_ESTIMATE_HOURS))
    return scoring_set.select(
        "id",
        "person_id",
        F.when(is_open, "open").otherwise("test").alias("role"),
        (stay_micros() / MICROS_PER_HOUR).alias("actual_hours"),
        F.least(estimated_hours, F.lit(MAX_PLAUSIBLE_STAY_HOURS)).alias(
            "estimated_hours"
        ),
    )
