"""Compare validation results and prices with Python's JSON parser on synthetic and fuzzed bodies."""

import json
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

from daybook import schemas
from daybook.plans.feeds.catalog import catalog_snapshots, parse_coin_catalog
from daybook.plans.feeds.quotes import flatten_quotes, parse_text_quotes, usable_inputs
from daybook.plans.feeds.validation import validate_payloads
from daybook.session import ALLOW_DUPLICATE_JSON_KEYS_CONF
from tests.awkward_tables import BODIES_BY_SOURCE
from tests.helpers import create_df, make_payload, to_sorted_tuples

JSON_FUZZ_FRAGMENTS = [
    *"{}[]\",:\\ \n01.eE-+/'\x00\x0b\xa0\ufeff",
    "",
    "null",
    "NaN",
    "\\u00",
    ',"usd":1',
]


def expected_validation_result(source, body):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_nested(value, *path):
        for key in path:
            value = value.get(key, ...) if isinstance(value, dict) else ...
        return value

    try:
        parsed = json.loads(
            body, parse_constant=reject_constant, parse_float=Decimal, parse_int=Decimal
        )
    except ValueError:
        return "not_json"
    coins = parsed.values() if isinstance(parsed, dict) else [...]
    schema_checks = {
        "gold": isinstance(get_nested(parsed, "price"), Decimal),
        "crypto": all(
            isinstance(get_nested(coin, "usd"), Decimal | None) for coin in coins
        ),
        "fx": isinstance(get_nested(parsed, "rates", "THB"), Decimal),
        "catalog": isinstance(parsed, list),
        "quote": isinstance(get_nested(parsed, "content"), str),
    }
    return {True: "ok", False: "bad_shape", None: "unknown_source"}[
        schema_checks.get(source)
    ]


def test_duplicate_json_keys_use_last_value_even_if_session_disallows_them(spark):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "false")
    payloads = create_df(
        session, schemas.PAYLOADS, [make_payload(1, "gold", '{"price": 1, "price": 2}')]
    )
    assert to_sorted_tuples(
        flatten_quotes(usable_inputs(validate_payloads(payloads))), "price_usd"
    ) == [(2.0,)]


def test_validation_matches_strict_parser_on_corrupted_bodies(spark):
    rng, cases = Random(1), []
    bodies = BODIES_BY_SOURCE | {"catalog": ['[{"id": "a"}, null, [1, 2]]', "[]"]}
    for _ in range(10_000):
        source = rng.choice(list(bodies))
        body = rng.choice(bodies[source])
        offset = rng.choice([0, len(body), *rng.choices(range(len(body)), k=3)])
        suffix = body[offset + rng.choice([0, 0, 1]) :]
        cases.append((source, body[:offset] + rng.choice(JSON_FUZZ_FRAGMENTS) + suffix))

    rows = [make_payload(payload_id, *case) for payload_id, case in enumerate(cases)]
    validated_df = validate_payloads(create_df(spark, schemas.PAYLOADS, rows)).select(
        "payload_id", "verdict"
    )
    assert to_sorted_tuples(validated_df) == list(
        enumerate(expected_validation_result(*case) for case in cases)
    )


def test_prices_are_rounded_from_exact_decimal_text(spark):
    rng, rows, expected = Random(2), [], []
    for payload_id in range(5_000):
        source, scale, body_template = rng.choice(
            [("gold", 2, '{"price": %s}'), ("crypto", 8, '{"a": {"usd": %s}}')]
        )
        integer_part = rng.randrange(10 ** rng.randint(1, 17))
        fraction = rng.randrange(100)
        near_tie = f"{integer_part}.{fraction:0{scale}}{rng.choice(['5', '499999999', '500000001'])}"
        with_exponent = f"{rng.randint(1, 10**6)}5e{rng.randint(-12, 12)}"
        long_fraction = near_tie + rng.choice("09") * rng.randint(0, 40)
        scientific = f"{Decimal(long_fraction):e}"
        literals = [near_tie, with_exponent, long_fraction, scientific]
        text = rng.choice(["", "-"]) + rng.choice(literals)

        rounded = Decimal(text).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=50)
        )
        rows.append(make_payload(payload_id, source, body_template % text))
        fits_precision = abs(rounded) < 10 ** (18 - scale)
        expected.append((payload_id, float(text), rounded if fits_precision else None))

    quotes = flatten_quotes(
        usable_inputs(validate_payloads(create_df(spark, schemas.PAYLOADS, rows)))
    )
    assert to_sorted_tuples(quotes, "payload_id", "price_usd", "stored_usd") == expected


def validate_cases(spark, cases):
    rows = [make_payload(index, *case, feed=index) for index, case in enumerate(cases)]
    return validate_payloads(create_df(spark, schemas.PAYLOADS, rows))


def test_parses_numbers_beyond_double_precision_and_range(spark):
    gold_prices = {
        "2.30012499999999999e3": "2300.12",
        "2300.124" + "9" * 40: "2300.12",
        "9.99999999999999999e15": "9999999999999999.99",
        "1." + "0" * 1100: "1",
        "0e999": "0",
        "1e-999999999999": "0",
        "1E+400": None,
    }
    crypto_prices = {
        "1.23456789012345678e9": "1234567890.12345678",
        "9.99999999999999999e9": "9999999999.99999999",
    }
    cases = [
        ("gold", f'{{"note": "1e5,\\"", "price": {text}}}') for text in gold_prices
    ]
    cases += [("crypto", f'{{"1e5": {{"usd": {text} }}}}') for text in crypto_prices]
    quotes = flatten_quotes(usable_inputs(validate_cases(spark, cases)))
    assert to_sorted_tuples(quotes, "payload_id", "price_usd", "stored_usd") == [
        (payload_id, float(text), rounded and Decimal(rounded))
        for payload_id, (text, rounded) in enumerate(
            (gold_prices | crypto_prices).items()
        )
    ]


def test_body_length_and_nesting_depth_do_not_affect_validation(spark):
    long_text = "é" + "x" * 20_000_001
    long_key = "k" * 50_001
    nested = "[" * 30_000 + "]" * 30_000
    cases = {
        ("quote", f'{{"content": "{long_text}"}}'): "ok",
        ("crypto", f'{{"{long_key}": {{"usd": 1.5}}}}'): "ok",
        ("gold", f'{{"price": 1, "extra": {nested}, "price": 2.5}}'): "ok",
        ("gold", f'{{"price": "1", "extra": {nested}}}'): "bad_shape",
        (
            "gold",
            f'{{"price": 1, "extra": {nested.replace("[]", "[1,]")}}}',
        ): "not_json",
        ("gold", f'{{"price": NaN, "extra": {nested}}}'): "not_json",
        ("catalog", nested[:-1]): "not_json",
        ("catalog", nested + "]"): "not_json",
        ("gold", '{"price": 1, 2e3: 4}'): "not_json",
    }
    validated_df = validate_cases(spark, cases)
    assert to_sorted_tuples(validated_df.select("payload_id", "verdict")) == list(
        enumerate(cases.values())
    )
    assert parse_text_quotes(validated_df).first().content == long_text
    quotes = flatten_quotes(usable_inputs(validated_df))
    assert to_sorted_tuples(quotes, "symbol", "price_usd") == [
        ("gold", 2.5),
        (long_key, 1.5),
    ]


def test_catalog_parsing_preserves_element_values(spark):
    nested = '{"a":' * 1200 + '"\\"\\\\"' + "}" * 1200
    catalogs = [
        ['{"id":1e400}', "1234567890" * 4, '"1e400"'],
        [nested, '{"id":"x","n":1.50}'],
    ]
    validated_df = validate_cases(
        spark, [("catalog", f"[{', '.join(elements)}]") for elements in catalogs]
    )
    rows = (
        parse_coin_catalog(catalog_snapshots(validated_df))
        .orderBy("feed_id", "position")
        .collect()
    )
    assert [row.element for row in rows] == [*catalogs[0], *catalogs[1]]
    assert [row.coin_id for row in rows] == [None] * 4 + ["x"]
