"""DuckDB batch queries equivalent to the final output of the streaming queries."""

from daybook.plans.attendance.sql import EVENT_DAYS, MEASURES
from daybook.plans.feeds.sql import IS_DELIVERED, PARSED_PAYLOADS
from daybook.plans.market.sql import COIN_TICKS

STORED_PRICES_SQL = f"""
WITH {PARSED_PAYLOADS} SELECT feed_id, run_ts, kind, symbol, stored_usd AS price_usd FROM storable
"""

CONVERTED_PRICES_SQL = f"WITH {PARSED_PAYLOADS} SELECT * EXCLUDE (rate) FROM converted"

EVENT_DAYS_SQL = f"WITH {EVENT_DAYS} SELECT * FROM event_days"

EVENT_MONTHS_SQL = f"""
WITH {EVENT_DAYS}
SELECT person_id, strftime(work_date, '%Y-%m') AS month, {MEASURES}
FROM event_days GROUP BY person_id, month
"""

PRICE_WINDOWS_SQL = f"""
WITH {COIN_TICKS}
SELECT symbol, date_trunc('hour', created_at) - to_hours(back) AS window_start,
       count(*) AS n_prices, min(price_usd) AS low_usd, max(price_usd) AS high_usd,
       avg(price_usd::DOUBLE) AS mean_usd
FROM (SELECT *, unnest(range(6)) AS back FROM ticks) GROUP BY ALL
"""

PRICE_JUMPS_SQL = f"""
WITH {COIN_TICKS}
SELECT *, price_usd::DOUBLE / previous_usd::DOUBLE - 1 AS change
FROM (
    SELECT id, feed_id, symbol, price_usd, lag(id) OVER stored AS previous_id,
           lag(price_usd) OVER stored AS previous_usd
    FROM ticks WINDOW stored AS (PARTITION BY feed_id, symbol ORDER BY id))
WHERE abs(price_usd::DECIMAL(30, 8) - previous_usd) * 20 > previous_usd
"""

OUTAGES_SQL = f"""
WITH failed_runs AS (
    SELECT feed_id, source, run_ts, count(DISTINCT payload_id) AS failures,
           run_ts > lag(run_ts) OVER (PARTITION BY feed_id, source ORDER BY run_ts)
               + INTERVAL 90 MINUTE AS starts_anew
    FROM payloads WHERE NOT {IS_DELIVERED} GROUP BY feed_id, source, run_ts
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY feed_id, source ORDER BY run_ts)
        AS outage
    FROM failed_runs
)
SELECT feed_id, source, min(run_ts) AS first_run, max(run_ts) AS last_run,
       sum(failures)::BIGINT AS n_failures, count(*) AS n_runs
FROM numbered GROUP BY feed_id, source, outage
"""
