"""Cluster people by arrival time and stay duration."""

from datetime import time
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import MICROS_PER_HOUR, micros_after_time
from daybook.plans.attendance.measures import (
    MAX_PLAUSIBLE_STAY_HOURS,
    lasts_at_most,
    stay_micros,
)
from daybook.session import materialize, run_concurrently

_FEATURE_COLUMNS = ["arrival_hour", "stay_hours"]
_PEOPLE_PER_TASK = 50_000
_SEEDS = [1, 2, 3]


def cluster_people(records_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Compute each person's mean `arrival_hour` and `stay_hours` and assign a k-means `cluster`.

    The lowest-cost model of several fits is used, since one fit can converge to a local optimum.
    Clusters are numbered from the earliest arrivals to the latest.
    """
    people_df = materialize(
        records_df.filter(lasts_at_most(MAX_PLAUSIBLE_STAY_HOURS))
        .groupBy("person_id")
        .agg(
            _exact_mean_hours(micros_after_time(F.col("arrival_time"), time.min)).alias(
                "arrival_hour"
            ),
            _exact_mean_hours(stay_micros()).alias("stay_hours"),
        )
    )
    distances = F.array(
        *[
            F.hypot(F.col("arrival_hour") - arrival, F.col("stay_hours") - stay)
            for arrival, stay in sorted(_fit_centroids(people_df, num_clusters))
        ]
    ).cast("array<double>")
    nearest_position = F.array_position(distances, F.array_min(distances))
    return people_df.withColumn("cluster", (nearest_position - 1).cast("int"))


def _exact_mean_hours(micros: Column) -> Column:
    return F.avg(micros.cast("decimal(20,0)")).cast("double") / MICROS_PER_HOUR


def _fit_centroids(people_df: DataFrame, num_clusters: int) -> list[tuple[float, ...]]:
    distinct_points = (
        people_df.select(*_FEATURE_COLUMNS).distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        return [tuple(point) for point in distinct_points]

    # Initialization samples by row position, so a deterministic layout makes the fit reproducible.
    num_partitions = people_df.count() // _PEOPLE_PER_TASK + 1
    partitioned_df = people_df.repartition(
        num_partitions, "person_id"
    ).sortWithinPartitions("person_id")
    features_df = materialize(partitioned_df).select(
        array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-9)
        for seed in _SEEDS
    ]
    models = run_concurrently(
        people_df.sparkSession,
        *[partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]
