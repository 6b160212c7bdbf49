"""Independent DuckDB SQL reference implementations of the price history queries."""

from daybook.plans.feeds.sql import PARSED_PAYLOADS

ALL_PRICES = """all_prices AS (
    SELECT 'gold' AS kind, id, feed_id, 'gold' AS symbol,
           price_usd::DECIMAL(24, 8) AS price_usd, created_at
    FROM gold_price
    UNION ALL SELECT 'crypto', id, feed_id, symbol, price_usd, created_at FROM crypto_price
)"""

RUN_OUTCOMES_SQL = f"""
WITH {PARSED_PAYLOADS}, {ALL_PRICES}, pages AS (
    SELECT feed_id, created_at::DATE AS day, count(*) AS n
    FROM (SELECT feed_id, created_at FROM all_prices UNION ALL SELECT feed_id, run_ts FROM storable)
    GROUP BY ALL
), runs AS (
    SELECT feed_id, run_ts, run_ts::DATE AS day, count(*) FILTER (kind = 'gold') AS gold_added,
           count(*) FILTER (kind = 'crypto') AS crypto_added
    FROM (SELECT DISTINCT feed_id, run_ts FROM payloads WHERE source IN ('gold', 'crypto', 'fx'))
    LEFT JOIN storable USING (feed_id, run_ts)
    GROUP BY ALL
)
SELECT feed_id, run_ts, gold_added, crypto_added, price_thb AS gold_thb,
       CASE WHEN kind IS NOT NULL THEN coalesce(n, 0) END AS report_rows
FROM runs
LEFT JOIN (SELECT * FROM converted WHERE kind = 'gold') USING (feed_id, run_ts)
LEFT JOIN pages USING (feed_id, day)
"""

STEP_OUTCOMES_SQL = f"""
WITH {PARSED_PAYLOADS}, found AS (
    SELECT c.feed_id, c.run_ts, source, count(symbol) AS n, count(price_usd) AS priced,
           if(bool_or(length(symbol) > 10 OR (price_usd IS NOT NULL AND stored_usd IS NULL)),
              'unfit', 'ok') AS outcome
    FROM counting c LEFT JOIN quotes q
      ON (c.feed_id, c.run_ts, source) = (q.feed_id, q.run_ts, kind)
    GROUP BY ALL
), runs AS (
    SELECT feed_id, run_ts, coalesce(g.outcome, 'no_payload') AS gold,
           coalesce(c.outcome, 'no_payload') AS crypto, c.n AS coins,
           CASE WHEN gold <> 'ok' OR crypto <> 'ok' THEN 'blocked'
                WHEN x.source IS NULL THEN 'no_payload'
                WHEN c.priced < c.n THEN 'null_price' ELSE 'ok' END AS converting
    FROM (SELECT DISTINCT feed_id, run_ts FROM payloads WHERE source IN ('gold', 'crypto', 'fx'))
    LEFT JOIN (FROM found WHERE source = 'gold') g USING (feed_id, run_ts)
    LEFT JOIN (FROM found WHERE source = 'crypto') c USING (feed_id, run_ts)
    LEFT JOIN (FROM found WHERE source = 'fx') x USING (feed_id, run_ts)
)
SELECT feed_id, run_ts, step, outcome, CASE WHEN outcome = 'ok' THEN n END AS n_prices
FROM (
    SELECT feed_id, run_ts, unnest(['gold', 'crypto', 'convert', 'report']) AS step,
           unnest([gold, crypto, converting, if(converting = 'ok', 'ok', 'blocked')]) AS outcome,
           unnest([1, coins, coins + 1, NULL]) AS n
    FROM runs)
"""

NEW_GOLD_PRICES_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT (SELECT coalesce(max(id), 0) FROM gold_price)
           + row_number() OVER (ORDER BY run_ts, feed_id) AS id,
       feed_id, stored_usd::DECIMAL(18, 2) AS price_usd, run_ts AS created_at
FROM storable WHERE kind = 'gold'
"""

NEW_COIN_PRICES_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT (SELECT coalesce(max(id), 0) FROM crypto_price)
           + row_number() OVER (ORDER BY run_ts, feed_id, symbol) AS id,
       feed_id, symbol, stored_usd::DECIMAL(18, 8) AS price_usd, run_ts AS created_at
FROM storable WHERE kind = 'crypto'
"""

LOAD_LEDGER_SQL = f"""
WITH {PARSED_PAYLOADS}, loads AS (
    SELECT *, received_at::DATE AS load_date,
           min(received_at::DATE) FILTER (verdict = 'ok')
               OVER (PARTITION BY feed_id, run_ts, source) AS first_usable
    FROM judged WHERE source IN ('gold', 'crypto')
)
SELECT load_date, source, count(*) AS received, count(*) FILTER (verdict <> 'ok') AS rejected,
       count(DISTINCT (feed_id, run_ts)) FILTER (load_date = first_usable) AS accepted,
       received - rejected - accepted AS skipped
FROM loads GROUP BY load_date, source
"""

MERGED_COIN_HISTORY_SQL = f"""
WITH {PARSED_PAYLOADS}, coin_quotes AS (SELECT * FROM storable WHERE kind = 'crypto'), history AS (
    SELECT h.*, coalesce(run_ts, date_trunc('hour', created_at)) AS wanted_run
    FROM crypto_price h LEFT JOIN coin_quotes q
      ON h.feed_id = q.feed_id AND h.symbol = q.symbol AND created_at = run_ts
)
SELECT id AS old_id, coalesce(h.feed_id, q.feed_id) AS feed_id,
       coalesce(h.symbol, q.symbol) AS symbol,
       if(kind IS NULL, h.price_usd, stored_usd)::DECIMAL(18, 8) AS price_usd,
       coalesce(created_at, run_ts) AS created_at,
       CASE WHEN id IS NULL THEN 'inserted' WHEN kind IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM history h FULL JOIN coin_quotes q
  ON h.feed_id = q.feed_id AND h.symbol = q.symbol AND wanted_run = run_ts
"""

RECONCILED_QUOTES_SQL = f"""
WITH {PARSED_PAYLOADS}, {ALL_PRICES}, compared AS (
    SELECT feed_id, kind, symbol, run_ts, count(id) AS stored,
           count(id) FILTER (h.price_usd IS NOT DISTINCT FROM stored_usd) AS equal
    FROM (SELECT *, date_trunc('hour', run_ts) AS hour FROM storable)
    LEFT JOIN (SELECT *, date_trunc('hour', created_at) AS hour FROM all_prices) h
        USING (feed_id, kind, symbol, hour)
    GROUP BY ALL
)
SELECT feed_id, kind, run_ts::DATE AS run_date, count(*) AS n_quotes,
       count(*) FILTER (equal > 0) AS matched,
       count(*) FILTER (stored > 0 AND equal = 0) AS different,
       count(*) FILTER (stored = 0) AS missing
FROM compared GROUP BY ALL
"""

CLEANED_COIN_HISTORY_SQL = """
SELECT *, count(*) OVER same - 1 AS removed FROM crypto_price WHERE created_at IS NOT NULL
WINDOW same AS (PARTITION BY feed_id, symbol, price_usd, date_trunc('hour', created_at))
QUALIFY row_number() OVER (same ORDER BY created_at, id) = 1
UNION ALL SELECT *, 0 FROM crypto_price WHERE created_at IS NULL
"""

NUMBERED_COIN_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position, *
FROM crypto_price
"""

DAY_PRICES_SQL = f"""
WITH {ALL_PRICES}
SELECT *, rank() OVER (PARTITION BY feed_id, kind ORDER BY created_at DESC) AS position
FROM all_prices WHERE created_at::DATE = DATE '2025-03-01'
"""

REFRESHED_PAGES_SQL = f"""
WITH {ALL_PRICES}
SELECT feed_id, created_at::DATE AS report_date,
       CASE WHEN max(created_at) < TIMESTAMP '2025-03-02 12:00:00' THEN 'kept'
            WHEN min(created_at) >= TIMESTAMP '2025-03-02 12:00:00' THEN 'new'
            ELSE 'replaced' END AS state,
       count(*) FILTER (kind = 'gold') AS gold_rows,
       count(*) FILTER (kind = 'crypto') AS crypto_rows
FROM all_prices WHERE created_at IS NOT NULL GROUP BY feed_id, report_date
"""
