import math
from datetime import date, time
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.functions import clock, html, json_values, money
from daybook.operators.strict_json import with_json
from tests.helpers import parse_ts, create_df


def evaluate_expression(spark, schema, rows, expression):
    """Evaluate a column expression on each row and return the results in input order."""
    return create_df(spark, schema, rows).select(expression).toArrow()[0].to_pylist()


def test_clock_functions_ignore_session_timezone_dst_gap(spark):
    ts = F.col("ts")
    values = F.struct(
        clock.format_time_of_day(ts).alias("text"),
        clock.from_epoch_hour(clock.epoch_hour(ts)).alias("hour"),
        clock.at_time_of_day(ts, time(2, 15)).alias("combined"),
        clock.hours_between(clock.start_of_day(ts), ts).alias("hours"),
    )
    assert evaluate_expression(
        spark, "ts timestamp_ntz", [(parse_ts("2025-03-09 02:30"),)], values
    ) == [
        {
            "text": "02:30:00.000000",
            "hour": parse_ts("2025-03-09 02:00"),
            "combined": parse_ts("2025-03-09 02:15"),
            "hours": 2.5,
        }
    ]


def test_epoch_hour_floors_pre_epoch_timestamps(spark):
    hour = clock.from_epoch_hour(clock.epoch_hour(F.col("ts")))
    rows = [(parse_ts("1969-12-31 23:59:59.999999"),), (None,)]
    assert evaluate_expression(spark, "ts timestamp_ntz", rows, hour) == [
        parse_ts("1969-12-31 23:00"),
        None,
    ]


def test_time_of_day_always_has_microsecond_precision(spark):
    rows = [
        (parse_ts("2025-01-07 09:00:00.5"),),
        (parse_ts("2025-01-07 23:59:59.000001"),),
        (None,),
    ]
    formatted = evaluate_expression(
        spark, "ts timestamp_ntz", rows, clock.format_time_of_day(F.col("ts"))
    )
    assert formatted == ["09:00:00.500000", "23:59:59.000001", None]


def test_between_symmetric_accepts_reversed_bounds_and_propagates_null(spark):
    rows = [(5, 1, 9), (5, 9, 1), (5, 5, 5), (5, 6, 9), (5, 5, None)]
    in_range = clock.between_symmetric(F.col("x"), F.col("a"), F.col("b"))
    assert evaluate_expression(spark, "x int, a int, b int", rows, in_range) == [
        True,
        True,
        True,
        False,
        None,
    ]


def test_parses_only_complete_valid_iso_dates(spark):
    invalid = [
        "",
        "2020",
        "2020-6-1",
        "2021-02-29",
        "0000-01-01",
        "2020-06-01\n",
        "２０２０-06-01",
    ]
    rows = [(text,) for text in ["2020-02-29", "0001-01-01", *invalid]]
    parsed = evaluate_expression(
        spark, "text string", rows, clock.parse_iso_date(F.col("text"))
    )
    assert parsed == [date(2020, 2, 29), date(1, 1, 1)] + [None] * len(invalid)


def test_mean_hours_rounds_exact_ties_to_even_and_near_ties_to_nearest(spark):
    half_step_micros = clock.MICROS_PER_HOUR // 200
    rows = [
        (half_steps * half_step_micros * count + offset, count)
        for half_steps in (1625, 1627, 1669, -1625, -1627, 1, 0)
        for count in (1, 3, 10**8)
        for offset in (-1, 0, 1)
    ]
    mean = clock.mean_hours(F.col("total"), F.col("n"))
    expected = [
        float(round(Fraction(total, n * clock.MICROS_PER_HOUR), 2)) for total, n in rows
    ]
    assert evaluate_expression(
        spark, "total bigint, n bigint", [*rows, (None, 0)], mean
    ) == [*expected, None]


def test_money_rounds_half_away_from_zero_and_overflows_to_null(spark):
    rows = [(2650.125,), (-2650.125,), (1.005,), (1e16,)]
    amounts = evaluate_expression(
        spark, "x double", rows, money.to_money(F.col("x"), 2)
    )
    assert amounts == [Decimal("2650.13"), Decimal("-2650.13"), Decimal("1.01"), None]


def test_format_price_matches_python_formatting_for_any_double(spark):
    rng = Random(1)
    values = [
        0.0,
        -3.0,
        -0.001,
        0.995,
        0.999,
        2.5e16,
        1e18,
        1e23,
        1.797e308,
        5e-324,
        math.inf,
    ]
    values += [thousandths / 1000 for thousandths in range(3000)]
    values += [
        2.0**exponent * factor
        for exponent in range(40, 1024, 7)
        for factor in (1, 1 - 2**-53)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 40) for _ in range(1000)]
    rows = [(value,) for value in [*values, None]]
    formatted = evaluate_expression(
        spark, "x double", rows, money.format_price(F.col("x"))
    )
    assert formatted == [*(f"${value:.2f}" for value in values), None]


def test_ratio_sort_keys_distinguish_ratios_beyond_double_precision(spark):
    max_price = Decimal("9999999999.99999999")
    tick = Decimal("0.00000001")
    rows = [(Decimal("0.1"), Decimal("0.3")), (Decimal(1), Decimal(3))]
    rows += [
        (max_price - 2 * tick, max_price - tick),
        (max_price - tick, max_price),
        (max_price, tick),
    ]
    sort_key = F.array(*money.ratio_sort_keys(F.col("a"), F.col("b")))
    keys = evaluate_expression(
        spark, "a decimal(18,8), b decimal(18,8)", rows, sort_key
    )
    assert keys[0] == keys[1] < keys[2] < keys[3] < keys[4]


def test_percent_difference_threshold_is_exclusive(spark):
    rows = [
        (Decimal(price), Decimal("0.6"))
        for price in ("0.63", "0.63000001", "0.57", "0.569")
    ]
    exceeds_threshold = money.differs_by_more_than(F.col("a"), F.col("b"), 5)
    schema = "a decimal(18,8), b decimal(18,8)"
    assert evaluate_expression(spark, schema, rows, exceeds_threshold) == [
        False,
        True,
        False,
        True,
    ]


def test_table_rows_escape_text_keep_decimals_and_leave_nulls_empty(spark):
    rows = [("a<b&c>", Decimal("0.00000001")), (None, None)]
    prices_df = create_df(spark, "s string, p decimal(18,8)", rows)
    assert [
        row_html
        for (row_html,) in prices_df.select(
            html.table_row(prices_df, ["s", "p"])
        ).collect()
    ] == [
        "<tr><td>a&lt;b&amp;c&gt;</td><td>0.00000001</td></tr>",
        "<tr><td></td><td></td></tr>",
    ]


@pytest.mark.parametrize(
    ("accessor", "expected"),
    [
        (
            json_values.json_type,
            ["number", "string", "null", "boolean", "array", "object", None],
        ),
        (json_values.json_number, [12.5, None, None, None, None, None, None]),
        (json_values.json_string, [None, "12.5", None, None, None, None, None]),
    ],
)
def test_json_accessors_respect_types(spark, accessor, expected):
    values = ["1.25e1", '"12.5"', "null", "true", "[1.5]", '{"(": 1.5}']
    rows = [(f'{{"x": {value}}}',) for value in values] + [("{}",)]
    parsed_df = with_json(create_df(spark, "text string", rows), F.col("text"), "json")
    result_df = parsed_df.select(accessor(json_values.json_field(F.col("json"), "$.x")))
    assert [row[0] for row in result_df.collect()] == expected


def test_strict_json_accepts_only_a_single_valid_value(spark):
    valid = ["null", " 1 ", r'"\\users \\A"', '"]"', '{"a": 1, "a": 2}', "\n[]\r\t"]
    # Synthetic malformed inputs.
    invalid = [
        None,
        "",
        "1 2",
        "1,2",
        "1]",
        "[1",
        "{} x",
        "{'a': 1}",
        "NaN",
        "[1,]",
        "1 // c",
        '"\n"',
    ]
    invalid.append('"\\u00İİ"')
    input_df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    parsed_df = with_json(input_df, F.col("text"), "json").filter(
        F.col("json").isNotNull()
    )
    assert [row.text for row in parsed_df.select("text").collect()] == valid
