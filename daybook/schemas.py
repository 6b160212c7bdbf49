"""Schemas of the input tables. All timestamps are wall-clock times without a time zone."""

FEED_REQUESTS = """
    request_id bigint, feed_id bigint, source string, run_ts timestamp_ntz, url string,
    params array<struct<name: string, value: string>>,
    headers array<struct<name: string, value: string>>
"""
PAYLOADS = """
    payload_id bigint, feed_id bigint, source string, run_ts timestamp_ntz, attempt int,
    received_at timestamp_ntz, status int, body string, error string
"""
GOLD_PRICE = (
    "id bigint, feed_id bigint, price_usd decimal(18,2), created_at timestamp_ntz"
)
CRYPTO_PRICE = """
    id bigint, feed_id bigint, symbol string, price_usd decimal(18,8), created_at timestamp_ntz
"""

INTERNS = "person_id bigint, site string, start_date date, end_date date"
INTERN_ATTENDANCE = """
    id bigint, person_id bigint, work_date date,
    arrival_time timestamp_ntz, departure_time timestamp_ntz
"""
ATTENDANCE_EVENTS = """
    event_id bigint, person_id bigint, kind string, ts timestamp_ntz, received_at timestamp_ntz
"""
ATTENDANCE_CLOSURES = "closure_id bigint, record_id bigint, closure_date date"
ATTENDANCE_CHANGES = """
    change_id bigint, record_id bigint,
    arrival_time timestamp_ntz, departure_time timestamp_ntz, changed_at timestamp_ntz
"""

PET = "pet_id bigint, name string, pet_type string, birth_date date, owner string"
PET_INTAKE = (
    "line_id bigint, name string, pet_type string, birth_date string, owner string"
)
PET_SEARCHES = "search_id bigint, begin_date date, end_date date"

SCHEMAS_BY_TABLE = {
    "feed_requests": FEED_REQUESTS,
    "payloads": PAYLOADS,
    "backup_payloads": PAYLOADS,
    "gold_price": GOLD_PRICE,
    "crypto_price": CRYPTO_PRICE,
    "interns": INTERNS,
    "intern_attendance": INTERN_ATTENDANCE,
    "attendance_events": ATTENDANCE_EVENTS,
    "attendance_closures": ATTENDANCE_CLOSURES,
    "attendance_changes": ATTENDANCE_CHANGES,
    "pet": PET,
    "pet_intake": PET_INTAKE,
    "pet_searches": PET_SEARCHES,
}

# Scale and length limits of the price history columns.
GOLD_PRICE_SCALE = 2
COIN_PRICE_SCALE = 8
MAX_SYMBOL_LENGTH = 10

# Wide enough for both gold and crypto prices.
COMMON_PRICE_TYPE = "decimal(24,8)"
