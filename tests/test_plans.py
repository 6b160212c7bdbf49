"""Test the physical plan properties and session helper behavior that matter on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybook.operators.keyed import join_summary
from daybook.operators.ordered import TASK_ROWS_SETTING
from daybook.plans.attendance import queries as attendance
from daybook.plans.feeds import queries as feeds
from daybook.plans.market import queries as market
from daybook.plans.market.trends import smooth_closes
from daybook.plans.prices import queries as prices
from daybook.plans.registry import queries as registry
from daybook.session import new_scratch_path, get_checkpoint_dir, step_tables


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (attendance.attendance_summary, "GreaterThanOrEqual(work_date,2025-03-01)"),
        (prices.prices_of_day, "GreaterThanOrEqual(created_at,2025-03-01"),
        (registry.pets_born_between, "LessThanOrEqual(birth_date,2020-12-31)"),
        (feeds.catalog_size, "EqualTo(source,catalog)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, query, pushed):
    assert any(
        pushed in line for line in re.findall("PushedFilters: .*", plan_of(query))
    )


def test_body_column_is_parsed_once_and_pruned_when_unused(plan_of):
    assert plan_of(feeds.crypto_price_map).count("parseJson") == 1
    assert "body" not in plan_of(feeds.source_reliability)


@pytest.mark.parametrize(
    "query",
    [
        registry.pet_search_counts,
        market.coin_price_in_gold,
        market.moving_average_24h,
        attendance.attendance_month_report,
        attendance.attendance_record_audit,
    ],
)
def test_range_and_grid_queries_avoid_cartesian_and_nested_loop_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("\n+- == Initial Plan")[0]


def test_long_series_are_scanned_and_shuffled_once_after_sampling(
    spark, sample_dir, capsys
):
    plan = get_final_plan(market.moving_average_24h(spark, sample_dir), capsys)
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)


def test_skewed_join_is_split_without_force_optimize_setting(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    # These settings only scale Spark's size thresholds down to match the test data.
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key = F.when(F.col("id") % 20 > 0, 0).otherwise(F.col("id"))
    df = session.range(0, 40_000, numPartitions=8).withColumn("key", key)
    assert "skew=true" in get_final_plan(
        join_summary(df, df.groupBy("key").count(), ["key"]), capsys
    )


@pytest.mark.parametrize("dense_rows", [0, 20_000], ids=["even", "one dense series"])
def test_smoothing_many_series_keeps_partition_size_bounded(spark, dense_rows):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1000")
    history_df = session.range(-dense_rows, 30_000).selectExpr(
        "id",
        "greatest(id, 0) DIV 10 AS feed_id",
        "if(id < 15000, 'a', 'b') AS symbol",
        "1.0 AS price_usd",
        "make_timestamp_ntz(2025, 1, 6, int(pmod(id, 10)), 0, 0) AS created_at",
    )
    smoothed_df = smooth_closes(history_df).withColumn("task", F.spark_partition_id())
    partition_sizes = [
        size for _, size in smoothed_df.groupBy("task").sum("smoothed_usd").collect()
    ]
    assert sum(partition_sizes) == pytest.approx(30_000)
    assert max(partition_sizes) < 2000


def test_step_tables_clean_up_only_their_own_directory(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    with step_tables(spark) as materialize:
        assert materialize(spark.range(5).distinct()).count() == 5
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
