"""Edge-case input tables with ties, nulls, duplicates, extreme values and key skew.

All data is synthetic, including the deliberately malformed response bodies. Values are sampled
from small pools so that duplicate timestamps, prices and names are common.
"""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

# The night daylight saving time starts in the test session's time zone, skipping an hour.
DST_START_EVE = datetime(2025, 3, 8, 22)
MICROSECOND = timedelta(microseconds=1)
SYMBOLS = ["", "a", "A", "a ", "a<b&c>", "ｚ", "𝔷", "ten-chars𝔷"]

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "{bad",
    '{"price": 1',
    "{'price': 1}",
    '{"price": 1} trailing',
    '{"price": 1}{"price": 2}',
    '{"price": 1}]',
    '{"price": 1},2',
    '{"price": 1,}',
    '{"price": NaN}',
    '{"price": 01}',
    "<html></html>",
    "null",
    "12",
    '"text"',
]
BODIES_BY_SOURCE = {
    "gold": [
        '{"price": 2650.125, "extra": {"price": 1}}',
        '\n {"price": 2300} \t',
        '{"price": 8.125}',
        '{"price": 1.005}',
        '{"price": 0.999}',
        '{"price": -3}',
        '{"price": 0}',
        '{"price": 2.300125e3}',
        '{"price": 2.5e16}',
        '{"price": 1.2345e40}',
        '{"price": "x", "price": 7}',
        '{"price": 7, "price": "x"}',
        '{"pr\\u0069ce": 5.5}',
        '{"price": "12.5"}',
        '{"price": true}',
        '{"price": null}',
        '{"Price": 1}',
        '[{"price": 1}]',
        "{}",
    ],
    "crypto": [
        '{"a": {"usd": 98000.5}, "A": {"usd": 3600, "note": "x"}}',
        '{"a": {"usd": 1}, "a": {"usd": 2}, "gold": {"usd": 3}}',
        '{"a": {}, "a": {"usd": "1", "usd": 4}}',
        '{"": {"usd": 5e-9}, "𝔷": {"usd": -0.000000015}, "ｚ": {"usd": 0}}',
        '{"ten-chars𝔷": {"usd": 1}, "eleven-char": {"usd": 2}, "too-long-and-dear": {"usd": 1e12}}',
        '{"\\u0061": {"usd": 10000000000}, "b": {"usd": 9999999999.5}}',
        '{"a": {"usd": null}, "b": {"usd": 1.5}}',
        "{}",
        '{"a": {"usd": 1}, "b": {}}',
        '{"a": {"usd": "1"}}',
        '{"a": {"USD": 1}}',
        '{"a": 1}',
        '{"a": null}',
        "[]",
    ],
    "fx": [
        '{"rates": {"THB": 34.5, "EUR": 0.96, "eur": -1, "": 2}}',
        '{"rates": {"THB": 0, "EUR": null, "JPY": "150", "GBP": {"x": 1}, "CHF": true}}',
        '{"rates": {"THB": 1, "THB": 3.3e1, "EUR": 1, "EUR": "n/a"}, "base": ["USD"]}',
        '{"rates": 1, "rates": {"THB": 35}}',
        '{"rates": {"THB": null}}',
        '{"rates": {"THB": "34"}}',
        '{"rates": {"thb": 34}}',
        '{"rates": [34]}',
    ],
    "quote": [
        '{"content": "Keep \\"going\\"\\n\\ud835\\udd37 "}',
        '{"content": ""}',
        '{"content": 1, "content": "null"}',
        '{"content": 12}',
        '{"content": null}',
    ],
    "Gold": ['{"price": 1}'],
}


def build():
    """Generate rows for every input table, keyed by table name."""
    rng = Random(7)
    requests, payloads = _generate_feed_tables(rng)
    records = _generate_attendance_records(rng)
    pets, intake_rows = _generate_pet_tables(rng)
    return {
        "feed_requests": requests,
        "payloads": payloads,
        "backup_payloads": _generate_feed_tables(Random(99))[1],
        "gold_price": _generate_gold_prices(rng),
        "crypto_price": _generate_coin_prices(rng),
        "interns": _build_interns(),
        "intern_attendance": records,
        "attendance_events": _generate_events(rng),
        "attendance_closures": _generate_closures(rng, records),
        "attendance_changes": _generate_changes(rng, records),
        "pet": pets,
        "pet_intake": intake_rows,
        "pet_searches": _generate_searches(rng, pets),
    }


def _shuffle_and_assign_ids(rng, rows, first=1):
    """Shuffle rows and prepend a unique, non-consecutive id to each."""
    rows = rng.sample(rows, len(rows))
    return [(first + 3 * index, *row) for index, row in enumerate(rows)]


def _add_duplicates(rng, rows):
    """Duplicate 10% of the rows, and repeat the first until it is about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _maybe_null(rng, value, null_rate=0.05):
    return None if rng.random() < null_rate else value


def _generate_catalog(rng):
    def generate_entry():
        coin = {
            "id": rng.choice([*SYMBOLS, "b", "c", "d", 5, None]),
            "symbol": rng.choice(["x", "x", "x", "", 7]),
            "name": rng.choice(
                ["Coin", None, "", ["Coin"], f"Coin {rng.randrange(200)}"]
            ),
        }
        coin["name"] = f"Coin {coin['id']}" if coin["name"] == "Coin" else coin["name"]
        return rng.choice(
            [coin, coin, coin, coin | {"rank": 1.5}, None, "a", [coin], {}]
        )

    return " " + json.dumps(
        [generate_entry() for _ in range(rng.choice([0, 3, 12, 20]))]
    )


def _generate_body(rng, source):
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_BODIES)
    return (
        _generate_catalog(rng)
        if source == "catalog"
        else rng.choice(BODIES_BY_SOURCE[source])
    )


def _generate_feed_tables(rng):
    requests, payloads = [], []
    for feed_id, num_runs in [(1, 45), (-2, 10), (3, 12), (2**40, 12)]:
        for run in range(num_runs):
            run_ts = DST_START_EVE + timedelta(
                minutes=run * (90 if feed_id == -2 else 60)
            )
            for source in [*BODIES_BY_SOURCE, "catalog"]:
                coins_param = {
                    "name": "coins",
                    "value": rng.choice(["a,A,,a", "b", None]),
                }
                params = rng.choice(
                    [None, [], [coins_param], [coins_param, None, coins_param]]
                )
                request = (
                    feed_id,
                    source,
                    run_ts,
                    "https://prices.invalid/x",
                    params,
                    [],
                )
                requests += [request] * rng.choice([0, 1, 1, 1, 1, 2])
                for _ in range(rng.choice([0, 2, 3, 4])):
                    body = _generate_body(rng, source)
                    status = rng.choice([200] * 20 + [None, 399, 400, 599, 600])
                    arrival_ts = run_ts + timedelta(hours=rng.choice([0, 0, 0, 20]))
                    error = rng.choice([None] * 25 + ["", "timed out"])
                    attempt = rng.choice([1, 1, 2, 3, 4])
                    payloads.append(
                        (
                            feed_id,
                            source,
                            run_ts,
                            attempt,
                            arrival_ts,
                            status,
                            body,
                            error,
                        )
                    )
    return _shuffle_and_assign_ids(rng, requests), _add_duplicates(
        rng, _shuffle_and_assign_ids(rng, payloads)
    )


def _generate_timestamps(rng, hours):
    """Yield (hour, timestamp) for hour offsets from 2025-02-28, with ties and boundary values."""
    offsets = [timedelta(0), timedelta(minutes=30), timedelta(hours=1) - MICROSECOND]
    for hour in hours:
        for _ in range(rng.choice([0] + [1] * 12 + [2, 3])):
            yield hour, datetime(2025, 2, 28) + timedelta(hours=hour) + rng.choice(
                offsets
            )


def _maybe_corrupt_price(rng, price):
    return rng.choice([price] * 60 + [None, Decimal(0), -price])


_PRICE_HOURS = [*range(90), *range(115, 120), *range(214, 222)]


def _generate_gold_prices(rng):
    rows = [
        (
            feed_id,
            _maybe_corrupt_price(rng, Decimal(rng.randint(2300, 2310))),
            _maybe_null(rng, ts),
        )
        for feed_id in (1, -2, 9)
        for _, ts in _generate_timestamps(
            rng, _PRICE_HOURS[:: 1 if feed_id == 1 else 3]
        )
    ]
    return _shuffle_and_assign_ids(
        rng, [*rows, (1, Decimal("9999999999999999.99"), DST_START_EVE)]
    )


def _generate_coin_prices(rng):
    def generate_price(symbol, hour):
        if symbol == "":
            return 1
        if symbol in ("a", "A"):
            return rng.choice([100, 100, 100, 105, 95, 50, 200])
        return 50 + SYMBOLS.index(symbol) + math.sin(hour) + rng.random() / 10

    symbols_by_feed = {
        1: SYMBOLS[:5],
        -2: SYMBOLS[4:7],
        3: ["a", "𝔷", "ten-chars𝔷"],
        2**40: ["a", "A"],
    }
    series_keys = [
        (feed_id, symbol)
        for feed_id, symbols in symbols_by_feed.items()
        for symbol in symbols
    ]
    rows = [
        (
            feed_id,
            _maybe_null(rng, symbol, 0.01),
            _maybe_corrupt_price(rng, Decimal(f"{generate_price(symbol, hour):.8f}")),
            _maybe_null(rng, ts, 0.01),
        )
        for feed_id, symbol in series_keys + [(1, "a")] * 5
        for hour, ts in _generate_timestamps(rng, _PRICE_HOURS)
    ]
    rows += [(1, "a", Decimal(100), datetime(2025, 3, 1, 12))] * 200
    rows.append((5, "edge", Decimal("9999999999.99999999"), datetime(2025, 3, 2, 12)))
    rows.append((5, "edge", Decimal("0.00000001"), datetime(2025, 3, 3, 12)))
    return _shuffle_and_assign_ids(rng, rows, first=2**53)


def _build_interns():
    return [
        (1, "North", date(2024, 1, 1), None),
        (2, "North", date(2025, 3, 8), date(2025, 6, 30)),
        (3, None, date(2025, 6, 18), date(2025, 6, 18)),
        (4, "", date(2025, 6, 20), date(2025, 6, 17)),
        (5, "*", date(1, 1, 1), date(9999, 12, 31)),
        (77, "north ", date(2025, 6, 1), None),
    ]


_PERSON_IDS = [1, 1, 1, 1, 2, 3, 4, 5, -6]
_CLOCK_TIMES = [
    *(timedelta(hours=hours) for hours in (0, 2.5, 8.5, 9, 9, 13, 18, 22)),
    timedelta(hours=9) + MICROSECOND,
    timedelta(hours=9) - MICROSECOND,
]


def _random_date(rng):
    start_date = rng.choice([date(2025, 2, 24), date(2025, 3, 20), date(2025, 6, 12)])
    return start_date + timedelta(days=rng.randrange(22))


def _random_timestamp(rng, day):
    return datetime(day.year, day.month, day.day) + rng.choice(_CLOCK_TIMES)


def _generate_attendance_records(rng):
    hours = (9, 9, 8.125, 8.135, 4, 2, 0, -1.005, 16, 24)
    durations = [
        *(timedelta(hours=value) for value in hours),
        timedelta(hours=24) + MICROSECOND,
    ]
    rows = []
    for _ in range(500):
        day = _random_date(rng)
        arrival = _random_timestamp(
            rng, day + timedelta(days=rng.choice([0] * 20 + [1]))
        )
        values = (day, arrival, arrival + rng.choice(durations))
        rows.append(
            (rng.choice(_PERSON_IDS), *(_maybe_null(rng, value) for value in values))
        )
    rows.append((8, date(1969, 12, 31), datetime(1969, 12, 31, 9, 0, 0, 1), None))
    return _shuffle_and_assign_ids(rng, rows + [rows[0]] * 100, first=2**53)


def _generate_events(rng):
    rows = []
    for _ in range(400):
        ts = _random_timestamp(rng, _random_date(rng))
        event_type = rng.choice(["arrival", "departure"] * 8 + ["Arrival", "denied"])
        values = (rng.choice(_PERSON_IDS), event_type, ts)
        rows.append((*(_maybe_null(rng, value) for value in values), ts))
    return _add_duplicates(rng, _shuffle_and_assign_ids(rng, rows))


def _random_record_id(rng, records):
    return rng.choice([None, -1, *(record[0] for record in records[:20])])


def _generate_closures(rng, records):
    rows = [(_random_record_id(rng, records), _random_date(rng)) for _ in range(50)]
    return _add_duplicates(rng, _shuffle_and_assign_ids(rng, rows))


def _generate_changes(rng, records):
    rows = [
        (
            _random_record_id(rng, records),
            *(
                _maybe_null(rng, _random_timestamp(rng, _random_date(rng)), 0.3)
                for _ in range(2)
            ),
            rng.choice([DST_START_EVE, DST_START_EVE + MICROSECOND]),
        )
        for _ in range(60)
    ]
    return _shuffle_and_assign_ids(rng, rows)


def _generate_pet_tables(rng):
    birth_dates = [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(9999, 12, 31),
        date(2020, 2, 29),
    ]
    birth_dates += [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2020, 12, 31),
        date(2021, 1, 1),
    ]

    def generate_pet():
        name = rng.choice(
            ["Max", " MAX ", "Mäx", "MÄX", "M ax", "m  ax", "m\tax", "", " "]
        )
        species = rng.choice(["Dog", "dog", "", f"rare {rng.randrange(30)}"])
        return (name, species, rng.choice(birth_dates), rng.choice(["Jo", "O'Neil"]))

    invalid_dates = [
        "",
        "2020",
        "2020-06",
        "2021-02-29",
        "2020-6-1",
        " 2020-06-01",
        "2020-06-01\n",
    ]
    invalid_dates += [
        "0000-01-01",
        "2020-06-01T00",
        "２０２０-06-01",
        "+2020-06-01",
        "2020-13-01",
    ]
    intake_rows = []
    for _ in range(300):
        name, species, birth_date, owner = generate_pet()
        date_str = (
            birth_date.isoformat() if rng.random() < 0.8 else rng.choice(invalid_dates)
        )
        intake_rows.append(
            tuple(_maybe_null(rng, value) for value in (name, species, date_str, owner))
        )
    return _shuffle_and_assign_ids(
        rng, [generate_pet() for _ in range(200)]
    ), _shuffle_and_assign_ids(rng, intake_rows)


def _generate_searches(rng, pets):
    bounds = [
        None,
        date(2020, 6, 1),
        date(1700, 1, 1),
        *sorted({pet[3] for pet in pets}),
    ]
    return _shuffle_and_assign_ids(
        rng, [(rng.choice(bounds), rng.choice(bounds)) for _ in range(200)]
    )
