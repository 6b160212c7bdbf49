"""Compare each operator with a brute-force reference on data with key skew, ties and nulls."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.operators import ordered
from daybook.operators.asof import as_of_join
from daybook.operators.components import find_connected_components
from daybook.operators.correlation import correlation_matrix
from daybook.operators.keyed import update_by_key
from daybook.operators.median import with_median
from daybook.operators.numbering import assign_ids, oldest_first, with_rank
from daybook.operators.ranges import count_contained
from daybook.operators.smoothing import with_exponential_average
from tests.helpers import assert_same_rows, create_df, to_sorted_tuples

SERIES_SCHEMA = "id bigint, key string, time int, value int"


def generate_skewed_rows(count=900, seed=0):
    rng = Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"rare {rng.randrange(40)}"]),
            rng.choice([None, 7, 7, rng.randrange(50), rng.randrange(50)]),
            rng.choice([None, rng.randrange(-99, 99)]),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("count", [60, 900], ids=["whole series", "cut series"])
def test_ordered_folds_match_sequential_scan(spark, count):
    rows = generate_skewed_rows(count)
    value_col = F.col("value")
    result = ordered.with_ordered_folds(
        create_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        ["time", "id"],
        total=ordered.sum_before(value_col),
        peak=ordered.max_before(value_col),
        known=ordered.last_before(F.when(value_col > 90, value_col)),
        before=ordered.lag_value(F.col("id")),
        after=ordered.lead_value(F.col("id")),
        others=ordered.count_other_rows(),
    )
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2] is not None, row[2], row[0])):
        rows_by_key[row[1]].append(row)
    expected = []
    for group in rows_by_key.values():
        ids = [None, *(row[0] for row in group), None]
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            last_match = [None, *(value for value in preceding if value > 90)][-1]
            running_max = max(preceding, default=None)
            lag_lead = (ids[index], ids[index + 2])
            expected.append(
                (
                    *row,
                    sum(preceding),
                    running_max,
                    last_match,
                    *lag_lead,
                    len(group) - 1,
                )
            )
    assert_same_rows(to_sorted_tuples(result), expected)


def test_skewed_key_and_time_are_split_into_small_slices(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000).select("id", key.alias("key"), (key % 5).alias("time"))
    sliced_df = ordered.with_ordered_folds(
        df, ["key"], ["time", "id"], start=ordered.count_before_slice()
    )
    max_slice_size = (
        sliced_df.groupBy("key", "start").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 60_000 / 12


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_dense_and_ordered_regardless_of_partitioning(spark, partitions):
    values = Random(1).sample(range(10_000), 500)
    df = create_df(spark, "value int", [(value,) for value in values]).repartition(
        partitions
    )
    assert to_sorted_tuples(assign_ids(df, ["value"], after=41)) == list(
        enumerate(sorted(values), 42)
    )


@pytest.mark.parametrize("count", [60, 900], ids=["whole series", "cut series"])
def test_ties_share_rank_and_null_times_sort_last(spark, count):
    rows = generate_skewed_rows(count)
    ranked_df = with_rank(
        create_df(spark, SERIES_SCHEMA, rows), ["key"], oldest_first("time")
    )

    def precedes(left, right):
        return left[1] == right[1] and (left[2] is None, left[2]) < (
            right[2] is None,
            right[2],
        )

    expected = [
        (row[0], 1 + sum(precedes(other, row) for other in rows)) for row in rows
    ]
    assert to_sorted_tuples(ranked_df, "id", "position") == expected


def test_as_of_join_finds_latest_fact_at_or_before_each_row(spark):
    rows = [row for row in generate_skewed_rows(500) if row[1]]
    facts = [row for row in generate_skewed_rows(90, seed=1) if row[1]]
    left_df = create_df(spark, SERIES_SCHEMA, rows)
    right_df = create_df(spark, SERIES_SCHEMA, facts)
    joined_df = as_of_join(left_df, right_df, ["key"], "time", "fact", tiebreak=["id"])

    def find_latest_fact_id(row):
        key_matches = [
            fact
            for fact in facts
            if fact[1] == row[1] and None not in (fact[2], row[2])
        ]
        candidates = [fact for fact in key_matches if fact[2] <= row[2]]
        return (
            max(candidates, key=lambda fact: (fact[2], fact[0]))[0]
            if candidates
            else None
        )

    result = joined_df.select("id", F.col("fact.id").alias("fact_id"))
    assert to_sorted_tuples(result) == [
        (row[0], find_latest_fact_id(row)) for row in rows
    ]


@pytest.mark.parametrize("skewed", [False, True])
def test_median_is_exact_with_and_without_skew_handling(spark, skewed):
    rows = [row for row in generate_skewed_rows(1500) if row[1] and row[3] is not None]
    result = with_median(
        create_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        F.col("value"),
        "m",
        skewed=skewed,
    )
    medians = [
        statistics.median(other[3] for other in rows if other[1] == row[1])
        for row in rows
    ]
    assert [median for _, median in to_sorted_tuples(result, "id", "m")] == medians


def test_connected_components_handle_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(200, node) for node in range(100, 150)] * 2
    edges = create_df(spark, "a int, b int", [*chain, *star, (300, 300)])
    nodes = [*range(61), *range(100, 150), 200, 300, 400]
    components = find_connected_components(
        create_df(spark, "node int", [(node,) for node in nodes]), edges
    )
    sizes = Counter(to_sorted_tuples(components, "group", "group_size"))
    assert sizes == {(0, 61): 61, (100, 51): 51, (300, 1): 1, (400, 1): 1}


def test_long_chain_converges_to_single_component(spark):
    nodes = spark.range(50_000).toDF("node")
    edges = nodes.filter("node > 0").selectExpr("node - 1 AS a", "node AS b")
    assert to_sorted_tuples(
        find_connected_components(nodes, edges).drop("node").distinct()
    ) == [(0, 50_000)]


@pytest.mark.parametrize("series_per_block", [2, 128])
def test_blockwise_correlation_returns_each_pair_once(spark, series_per_block):
    rng = Random(2)
    series = {
        name: {hour: rng.random() for hour in rng.sample(range(30), rng.randint(8, 30))}
        for name in ["", "a", "B", "c", "d", "e", "ｚ", "𝔷"]
    }
    series["flat"] = dict.fromkeys(range(30), 0.1) | {99: 5.0}
    rows = [
        (1, name, *point) for name, points in series.items() for point in points.items()
    ]
    points = create_df(
        spark, "group bigint, series string, period int, value double", rows
    )

    expected = []
    for a, b in combinations(sorted(series), 2):
        common_periods = list(series[a].keys() & series[b].keys())
        aligned_values = [
            [series[name][period] for period in common_periods] for name in (a, b)
        ]
        if len(common_periods) >= 10:
            coefficient = (
                None if "flat" in (a, b) else statistics.correlation(*aligned_values)
            )
            expected.append((1, a, b, len(common_periods), coefficient))
    result = correlation_matrix(points, 10, series_per_block=series_per_block)
    assert_same_rows(to_sorted_tuples(result), expected)


@pytest.mark.parametrize("weight", [0.08, 0.9])
def test_exponential_average_matches_recurrence_across_blocks(spark, weight):
    rng = Random(3)
    values = [10 ** rng.uniform(-8, 10) for _ in range(9000)]
    df = create_df(spark, "hour int, value double", enumerate(values)).withColumn(
        "key", F.lit(1)
    )
    expected = values[:1]
    for value in values[1:]:
        expected.append(weight * value + (1 - weight) * expected[-1])
    result = with_exponential_average(df, ["key"], "hour", "value", weight, "average")
    assert_same_rows(
        to_sorted_tuples(result, "hour", "average"), list(enumerate(expected))
    )


SPANS = st.lists(
    st.lists(st.integers(-20, 20), min_size=2, max_size=2).map(sorted), max_size=60
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(intervals=SPANS, ranges=SPANS)
def test_contained_intervals_are_counted_exactly(spark, intervals, ranges):
    result = count_contained(
        *(create_df(spark, "low int, high int", rows) for rows in (intervals, ranges))
    )
    expected = {
        (low, high, sum(low <= start and end <= high for start, end in intervals))
        for low, high in ranges
    }
    assert to_sorted_tuples(result) == sorted(expected)


VALUES_BY_KEY = st.dictionaries(st.integers(0, 8), st.none() | st.integers(0, 5))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(base=VALUES_BY_KEY, changes=VALUES_BY_KEY)
def test_update_overwrites_existing_keys_and_is_idempotent(spark, base, changes):
    base_df, changes_df = (
        create_df(spark, "key int, value int", data.items()) for data in (base, changes)
    )
    result = update_by_key(
        update_by_key(base_df, changes_df, ["key"]), changes_df, ["key"]
    )
    assert dict(to_sorted_tuples(result)) == {
        key: changes.get(key, value) for key, value in base.items()
    }


def test_update_rejects_multiple_changes_for_same_key(spark):
    base_df = create_df(spark, "key int, value int", [(1, 1)])
    changes_df = create_df(spark, "key int, value int", [(1, 2), (1, 3)])
    with pytest.raises(Exception, match="several changes"):
        update_by_key(base_df, changes_df, ["key"]).collect()
