"""Predict the probability that a person is late on a given day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.plans.attendance.measures import (
    PERSON_DAY_KEYS,
    filter_attended,
    is_on_time,
)
from daybook.session import materialize

_RECENT_DAYS = 10
_REGULARIZATION = 1e-3
# Round coefficients so that predictions do not depend on task completion order.
_COEFFICIENT_DECIMALS = 4


def predict_lateness(records_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on records before `cutoff_date` and predict `p_late` for records on or after it.

    The model is a logistic regression on the weekday and the person's overall and recent lateness
    rates on prior dates. `was_late` is the observed outcome.
    """
    arrivals_df = filter_attended(records_df).select(
        "id", *PERSON_DAY_KEYS, (~is_on_time(F.col("arrival_time"))).alias("was_late")
    )
    daily_df = arrivals_df.groupBy(*PERSON_DAY_KEYS).agg(
        F.count_if("was_late").alias("late"),
        F.count_if(~F.col("was_late")).alias("punctual"),
    )
    daily_df = materialize(daily_df.withColumn("features", _build_features()))

    is_training = F.col("work_date") < cutoff_date
    p_late = _fit_model(daily_df.filter(is_training)).alias("p_late")
    predictions_df = daily_df.filter(~is_training).select(*PERSON_DAY_KEYS, p_late)
    scored_df = arrivals_df.filter(~is_training).join(predictions_df, PERSON_DAY_KEYS)
    return scored_df.select(*arrivals_df.columns, "p_late")


def _build_features() -> Column:
    person_window = Window.partitionBy("person_id").orderBy("work_date")

    def log_odds(window: WindowSpec) -> Column:
        late_count, on_time_count = (
            F.zeroifnull(F.sum(name).over(window)) for name in ("late", "punctual")
        )
        return F.log((late_count + 0.5) / (on_time_count + 0.5))

    return F.array(
        log_odds(person_window.rowsBetween(Window.unboundedPreceding, -1)),
        log_odds(person_window.rowsBetween(-_RECENT_DAYS, -1)),
        *[(F.weekday("work_date") == day).cast("double") for day in range(5)],
    )


def _fit_model(training_df: DataFrame) -> Column:
    """Fit on labeled daily data and return the lateness probability as a column expression."""
    late_count, on_time_count = (
        count or 0
        for count in training_df.agg(F.sum("late"), F.sum("punctual")).first()
    )
    if not late_count or not on_time_count:
        return F.lit((late_count + 0.5) / (late_count + on_time_count + 1))

    label_counts = F.create_map(F.lit(1.0), "late", F.lit(0.0), "punctual")
    examples_df = training_df.select(
        array_to_vector("features").alias("features"),
        F.explode(label_counts).alias("label", "weight"),
    ).filter(F.col("weight") > 0)
    model = LogisticRegression(weightCol="weight", regParam=_REGULARIZATION).fit(
        examples_df
    )

    log_odds = F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for index, coefficient in enumerate(
        model.coefficients.toArray().round(_COEFFICIENT_DECIMALS)
    ):
        log_odds += F.col("features")[index] * float(coefficient)
    return 1 / (1 + F.exp(-log_odds))
