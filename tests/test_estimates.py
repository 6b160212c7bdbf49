"""Validate approximate aggregates against exact results and models against held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.plans.attendance import queries as attendance
from daybook.plans.attendance.lateness_model import predict_lateness
from daybook.plans.attendance.pattern_model import cluster_people
from daybook.plans.attendance.stay_model import estimate_stays
from daybook.plans.market import queries as market
from daybook.plans.market.forecast import next_close_ranges
from daybook.plans.market.sql import COIN_TICKS
from daybook.sources.inputs import scan_table
from tests.helpers import (
    assert_same_rows,
    run_duckdb_sql,
    to_sorted_tuples,
    write_tables,
)

ATTENDED_RECORDS_SQL = (
    "intern_attendance WHERE work_date NOT NULL AND arrival_time NOT NULL"
)
HOURS_EXPR = "date_diff('microsecond', arrival_time, departure_time) / 3.6e9"
IS_PLAUSIBLE = f"({HOURS_EXPR} > 0 AND {HOURS_EXPR} <= 16)"


def assert_close_in_rank(estimates, groups, quantiles):
    assert [row[:3] for row in estimates] == [
        (*key, len(values)) for *key, values in groups
    ]
    for row, (*_, values) in zip(estimates, groups, strict=True):
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in zip(row[3:], quantiles, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


def test_price_quantiles(spark, data_dir):
    exact_sql = f"""WITH {COIN_TICKS}
        SELECT symbol, strftime(created_at, '%Y-%m'), list(price_usd ORDER BY price_usd)
        FROM ticks GROUP BY ALL"""
    estimates = to_sorted_tuples(market.approx_price_quantiles(spark, data_dir))
    assert_close_in_rank(
        estimates,
        to_sorted_tuples(run_duckdb_sql(data_dir, exact_sql)),
        [0.05, 0.5, 0.95],
    )


def test_arrival_percentiles(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(site, ''), strftime(work_date, '%Y-%m'), list_sort(list(
            floor(date_diff('microsecond', TIME '09:00:00', arrival_time::TIME) / 1e6)))
        FROM (FROM {ATTENDED_RECORDS_SQL}) LEFT JOIN interns USING (person_id) GROUP BY ALL"""
    estimates = to_sorted_tuples(attendance.approx_arrival_percentiles(spark, data_dir))
    assert_close_in_rank(
        estimates, to_sorted_tuples(run_duckdb_sql(data_dir, exact_sql)), [0.5, 0.9]
    )


def test_distinct_counts(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (feed_id, symbol))
        FROM (
            SELECT *, unnest([created_at::DATE::TEXT, strftime(created_at, '%Y-%m'), 'all']) period
            FROM crypto_price WHERE symbol NOT NULL AND created_at NOT NULL)
        GROUP BY ALL"""
    estimates = to_sorted_tuples(market.approx_distinct_coins(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_tuples(run_duckdb_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_forecasts_next_day_range_for_every_close(spark, data_dir):
    expected_sql = f"""WITH {COIN_TICKS}, days AS (
            SELECT symbol, created_at::DATE AS day, last(price_usd ORDER BY created_at, id) AS usd
            FROM ticks GROUP BY ALL)
        SELECT a.symbol, a.day + 1 AS next_day, a.usd AS previous_usd, b.usd
        FROM days a LEFT JOIN days b ON a.symbol = b.symbol AND b.day = a.day + 1
        WHERE next_day >= DATE '2025-02-10'"""
    ranges = to_sorted_tuples(market.next_day_price_range(spark, data_dir))
    assert [row[:4] for row in ranges] == to_sorted_tuples(
        run_duckdb_sql(data_dir, expected_sql)
    )
    assert all(0 < low <= high < math.inf for *_, low, high in ranges)


def test_price_ranges_are_narrow_with_about_90_percent_coverage(spark, sample_dir):
    ranges = [
        row[3:]
        for row in to_sorted_tuples(market.next_day_price_range(spark, sample_dir))
        if row[3]
    ]
    assert (
        0.85
        < statistics.mean(low <= actual <= high for actual, low, high in ranges)
        < 0.95
    )
    assert statistics.median(high / low for _, low, high in ranges) < 1.25


def test_price_ranges_have_no_lookahead_bias(spark, sample_dir):
    prices_df = scan_table(spark, sample_dir, "crypto_price")
    forecast_date = date(2025, 2, 20)
    with_future, without_future = (
        to_sorted_tuples(
            next_close_ranges(df)
            .where(F.col("forecast_date") == forecast_date)
            .drop("actual_usd")
        )
        for df in (
            prices_df,
            prices_df.where(F.to_date("created_at") < forecast_date).repartition(3),
        )
    )
    assert with_future == without_future != []


def test_predicts_lateness_probability_for_every_held_out_record(spark, data_dir):
    expected_sql = f"""SELECT id, person_id, work_date, arrival_time::TIME > TIME '09:00:00'
        FROM {ATTENDED_RECORDS_SQL} AND work_date >= DATE '2025-05-01'"""
    predictions = to_sorted_tuples(attendance.late_arrival_prediction(spark, data_dir))
    assert [row[:4] for row in predictions] == to_sorted_tuples(
        run_duckdb_sql(data_dir, expected_sql)
    )
    assert all(0 <= row[4] <= 1 for row in predictions)


def test_lateness_model_beats_base_rate_without_target_leakage(spark, sample_dir):
    records_df = scan_table(spark, sample_dir, "intern_attendance")
    test_start = date(2025, 5, 1)
    result = (
        predict_lateness(records_df, test_start).toPandas().set_index("id").sort_index()
    )
    assert ((result.p_late - result.was_late) ** 2).mean() < 0.5 * result.was_late.var()

    altered_from = date(2025, 5, 20)
    noon_override = F.when(
        F.col("work_date") >= altered_from, F.expr("TIMESTAMP_NTZ '2025-01-01 12:00'")
    )
    altered_df = records_df.withColumn(
        "arrival_time", F.coalesce(noon_override, "arrival_time")
    ).repartition(3)
    altered_result = predict_lateness(altered_df, test_start).toPandas().set_index("id")
    unaffected = result[result.work_date <= altered_from]
    assert list(altered_result.p_late[unaffected.index]) == list(unaffected.p_late)


def test_open_and_held_out_records_get_plausible_estimates(spark, data_dir):
    expected_sql = f"""SELECT id, person_id, if(departure_time IS NULL, 'open', 'test'), {HOURS_EXPR}
        FROM {ATTENDED_RECORDS_SQL}
        AND (departure_time IS NULL OR {IS_PLAUSIBLE} AND work_date >= DATE '2025-05-15')"""
    estimates = to_sorted_tuples(attendance.missing_departure_estimate(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in estimates],
        to_sorted_tuples(run_duckdb_sql(data_dir, expected_sql)),
    )
    assert all(0 < row[4] <= 16 for row in estimates)


def test_stay_model_beats_mean_baseline_without_target_leakage(spark, sample_dir):
    records_df = scan_table(spark, sample_dir, "intern_attendance")
    test_start = date(2025, 5, 15)
    result = (
        estimate_stays(records_df, test_start)
        .toPandas()
        .set_index("id")
        .query("role == 'test'")
    )
    baseline_mae = (result.actual_hours - result.actual_hours.mean()).abs().mean()
    assert (
        result.estimated_hours - result.actual_hours
    ).abs().mean() < 0.6 * baseline_mae

    masked_departure = F.when(F.col("work_date") < test_start, F.col("departure_time"))
    masked_df = estimate_stays(
        records_df.withColumn("departure_time", masked_departure).repartition(3),
        test_start,
    )
    masked_estimates = masked_df.toPandas().set_index("id").estimated_hours
    assert list(masked_estimates[result.index]) == list(result.estimated_hours)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_each_person_is_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""SELECT person_id, avg(epoch(arrival_time::TIME)) / 3600, avg({HOURS_EXPR})
        FROM intern_attendance WHERE {IS_PLAUSIBLE} GROUP BY ALL"""
    assignments = to_sorted_tuples(
        attendance.attendance_pattern_clusters(spark, data_dir)
    )
    assert_same_rows(
        [row[:3] for row in assignments],
        to_sorted_tuples(run_duckdb_sql(data_dir, expected_sql)),
    )

    points = np.array(assignments)[:, 1:3]
    clusters = np.array(assignments)[:, 3]
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1)) == list(clusters)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_clusters_are_compact_and_deterministic(spark, sample_dir):
    records_df = scan_table(spark, sample_dir, "intern_attendance")
    assignments = cluster_people(records_df).toArrow()
    assert to_sorted_tuples(
        cluster_people(records_df.repartition(5))
    ) == to_sorted_tuples(assignments)
    points = assignments.to_pandas().set_index("cluster").drop(columns="person_id")
    residuals = points - points.groupby("cluster").transform("mean")
    assert (residuals**2).sum().sum() < 0.05 * (
        (points - points.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize(
    "seconds", [[], [0], [0, 0, 1], [0] * 30 + [1e-6, 2e-6, 40_000]]
)
def test_up_to_k_distinct_patterns_get_separate_clusters(spark, tmp_path, seconds):
    arrivals = [
        datetime(2025, 1, 6, 9) + timedelta(seconds=offset) for offset in seconds
    ]
    rows = [
        (n, n, None, start, start + timedelta(hours=8))
        for n, start in enumerate(arrivals)
    ]
    data_dir = write_tables(tmp_path, intern_attendance=rows)
    assignments_df = attendance.attendance_pattern_clusters(spark, data_dir)
    expected = [
        (n, sorted(set(seconds)).index(offset)) for n, offset in enumerate(seconds)
    ]
    assert to_sorted_tuples(assignments_df, "person_id", "cluster") == expected


def test_flags_injected_faults_but_not_market_crash(spark, tmp_path):
    rng = Random(5)
    market_price = 100.0
    rows = []
    expected_faults = {}
    # Synthetic faults to inject into feed 1: hour -> (fault name, price transform).
    faults = {
        20: ("spike", lambda price: price * 1.3),
        50: ("misplaced_decimal", lambda price: price * 100),
        70: ("not_positive", lambda price: 0),
    } | dict.fromkeys(range(150, 154), ("frozen", lambda price: float(rows[-4][3])))
    for hour in range(300):
        market_price *= 0.6 if hour == 100 else math.exp(rng.gauss(0, 0.005))
        for feed_id, symbol in [(1, "wild"), (2, "wild"), (3, "wild"), (3, "pegged")]:
            price = market_price * (1 + rng.gauss(0, 0.001)) if symbol == "wild" else 1
            if feed_id == 1 and hour in faults:
                expected_faults[len(rows)], inject_fault = faults[hour]
                price = inject_fault(price)
            created_at = datetime(2025, 1, 1) + timedelta(hours=hour)
            rows.append(
                (len(rows), feed_id, symbol, Decimal(f"{price:.8f}"), created_at)
            )

    scores = market.price_anomaly_scores(
        spark, write_tables(tmp_path, crypto_price=rows)
    ).toArrow()
    assert {
        row_id: fault
        for row_id, fault in to_sorted_tuples(scores, "id", "fault")
        if fault
    } == expected_faults


def test_flags_rows_with_null_symbol_timestamp_or_price(spark, tmp_path):
    noon = datetime(2025, 1, 6, 12)
    rows = [
        (1, 1, None, Decimal(1), noon),
        (2, 1, "a", Decimal(1), None),
        (3, 1, None, None, None),
    ]
    scores_df = market.price_anomaly_scores(
        spark, write_tables(tmp_path, crypto_price=rows)
    )
    expected = [(1, 1.0, "no_symbol"), (2, 1.0, "no_time"), (3, 1.0, "missing")]
    assert to_sorted_tuples(scores_df, "id", "fault_score", "fault") == expected


def test_every_price_gets_a_fault_score(spark, data_dir):
    expected_sql = "SELECT 'gold', id FROM gold_price UNION ALL SELECT 'crypto', id FROM crypto_price"
    scores = to_sorted_tuples(
        market.price_anomaly_scores(spark, data_dir), "kind", "id", "fault_score"
    )
    assert [row[:2] for row in scores] == to_sorted_tuples(
        run_duckdb_sql(data_dir, expected_sql)
    )
    assert all(0 <= score <= 1 for *_, score in scores)
