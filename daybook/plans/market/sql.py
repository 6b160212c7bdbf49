"""Independent DuckDB SQL reference implementations of the market queries."""

from daybook.plans.prices.sql import ALL_PRICES

_IS_VALID = "symbol IS NOT NULL AND created_at IS NOT NULL AND price_usd > 0"
_CLOSE = "last(price_usd ORDER BY created_at, id)"

COIN_TICKS = f"ticks AS (SELECT * FROM crypto_price WHERE {_IS_VALID})"
_ALL_TICKS = f"{ALL_PRICES}, ticks AS (SELECT * FROM all_prices WHERE {_IS_VALID})"


def _hourly_returns_ctes(keys: str) -> str:
    return f"""closes AS (
        SELECT {keys}, date_trunc('hour', created_at) AS hour, {_CLOSE} AS close_usd
        FROM ticks GROUP BY ALL
    ), returns AS (
        SELECT {keys}, hour, ln(close_usd::DOUBLE / earlier::DOUBLE) AS r
        FROM closes JOIN (
            SELECT {keys}, hour + INTERVAL 1 HOUR AS hour, close_usd AS earlier FROM closes
        ) USING ({keys}, hour)
    )"""


def _median_polish_cte(number: int) -> str:
    return f"""sweep{number} AS (
        SELECT feed_id, symbol, hour, value,
               median(value - level) OVER (PARTITION BY feed_id) AS bias
        FROM (
            SELECT *, median(value - bias) OVER (PARTITION BY symbol, hour) AS level
            FROM sweep{number - 1})
    )"""


_FEED_HOURS = f"{COIN_TICKS}, {_hourly_returns_ctes('feed_id, symbol')}"

_PAIRS = f"""{_FEED_HOURS}, pairs AS (
    SELECT feed_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END
               AS correlation
    FROM returns a JOIN returns b USING (feed_id, hour)
    WHERE a.symbol < b.symbol GROUP BY feed_id, symbol_a, symbol_b
)"""

CANDLES_SQL = f"""
WITH {_ALL_TICKS}
SELECT kind, symbol, created_at::DATE AS price_date,
       first(price_usd ORDER BY created_at, id) AS open_usd, max(price_usd) AS high_usd,
       min(price_usd) AS low_usd, {_CLOSE} AS close_usd, avg(price_usd::DOUBLE) AS mean_usd,
       count(*) AS n_prices
FROM ticks GROUP BY ALL
"""

LATEST_PRICES_SQL = f"""
WITH {_ALL_TICKS}, board AS (
    SELECT feed_id, kind, symbol, {_CLOSE} AS latest_usd, newest,
           {_CLOSE} FILTER (created_at <= newest - INTERVAL 24 HOUR) AS earlier_usd
    FROM (SELECT *, max(created_at) OVER (PARTITION BY feed_id, kind, symbol) AS newest FROM ticks)
    GROUP BY ALL
)
SELECT feed_id, kind, symbol, latest_usd AS price_usd, newest AS created_at, earlier_usd,
       latest_usd::DOUBLE / earlier_usd::DOUBLE - 1 AS change
FROM board
"""

TRAILING_AVERAGE_SQL = f"""
WITH {COIN_TICKS}
SELECT id, symbol, created_at, price_usd, count(*) OVER day AS n_prices,
       avg(price_usd::DOUBLE) OVER day AS mean_usd
FROM ticks
WINDOW day AS (
    PARTITION BY symbol ORDER BY epoch_us(created_at)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

VOLATILITY_SQL = f"""
WITH {COIN_TICKS}, {_hourly_returns_ctes("symbol")}
SELECT symbol, hour::DATE AS price_date, count(*) AS n_returns, stddev_samp(r) AS volatility
FROM returns GROUP BY ALL
"""

DRAWDOWNS_SQL = f"""
WITH {COIN_TICKS}
SELECT feed_id, symbol, 1 - price_usd::DOUBLE / peak_usd::DOUBLE AS drawdown, peak_usd,
       price_usd AS trough_usd, created_at AS trough_at
FROM (
    SELECT *, max(price_usd) OVER (PARTITION BY feed_id, symbol ORDER BY created_at, id) AS peak_usd
    FROM ticks)
QUALIFY row_number() OVER (PARTITION BY feed_id, symbol ORDER BY drawdown DESC, created_at, id) = 1
"""

TOP_MOVERS_SQL = f"""
WITH {COIN_TICKS}, days AS (
    SELECT symbol, created_at::DATE AS price_date, {_CLOSE} AS close_usd FROM ticks GROUP BY ALL
), moves AS (
    SELECT a.*, a.close_usd::DOUBLE / b.close_usd::DOUBLE - 1 AS change,
           if(a.close_usd > b.close_usd, 'up', 'down') AS direction
    FROM days a JOIN days b ON a.symbol = b.symbol AND a.price_date = b.price_date + 1
    WHERE a.close_usd <> b.close_usd
)
SELECT price_date, direction, (row_number() OVER board)::INTEGER AS position,
       symbol, close_usd, change
FROM moves WINDOW board AS (PARTITION BY price_date, direction ORDER BY abs(change) DESC, symbol)
QUALIFY position <= 5
"""

HOURLY_GRID_SQL = f"""
WITH {_FEED_HOURS}, grid AS (
    SELECT feed_id, symbol, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM closes GROUP BY feed_id, symbol
)
SELECT g.feed_id, g.symbol, g.hour AS hour_start, close_usd AS price_usd,
       date_diff('hour', c.hour, g.hour)::INTEGER AS age_hours
FROM grid g ASOF JOIN closes c ON g.feed_id = c.feed_id AND g.symbol = c.symbol AND g.hour >= c.hour
WHERE age_hours <= 24
"""

SMOOTHED_CLOSES_SQL = f"""
WITH RECURSIVE {_FEED_HOURS}, numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY feed_id, symbol ORDER BY hour) AS n FROM closes
), smoothed AS (
    SELECT *, close_usd::DOUBLE AS smoothed_usd FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.*, 0.08 * c.close_usd::DOUBLE + 0.92 * smoothed_usd
    FROM smoothed s JOIN numbered c
      ON c.feed_id = s.feed_id AND c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT feed_id, symbol, hour AS hour_start, close_usd, smoothed_usd FROM smoothed
"""

PRICE_IN_GOLD_SQL = """
SELECT c.id, c.feed_id, symbol, c.created_at, g.id AS gold_id, g.price_usd AS gold_usd,
       c.price_usd::DOUBLE / g.price_usd::DOUBLE AS ounces
FROM crypto_price c
LEFT JOIN (SELECT * FROM gold_price WHERE price_usd > 0) g
  ON g.feed_id = c.feed_id AND g.created_at BETWEEN c.created_at - INTERVAL 2 HOUR AND c.created_at
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY g.created_at DESC, g.id DESC) = 1
"""

COVERAGE_GAPS_SQL = f"""
WITH {ALL_PRICES}, covered AS (
    SELECT DISTINCT feed_id, kind, date_trunc('hour', created_at) AS hour
    FROM all_prices WHERE created_at IS NOT NULL
)
SELECT feed_id, kind, hour + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour, next_hour) - 1 AS missed_hours
FROM (
    SELECT *, lead(hour) OVER (PARTITION BY feed_id, kind ORDER BY hour) AS next_hour FROM covered)
WHERE missed_hours > 0
"""

STALE_STREAKS_SQL = f"""
WITH {COIN_TICKS}, streaks AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, symbol ORDER BY created_at, id)
        - row_number() OVER (PARTITION BY feed_id, symbol, price_usd ORDER BY created_at, id)
        AS streak
    FROM ticks
)
SELECT first(id ORDER BY created_at, id) AS first_id, feed_id, symbol, price_usd,
       min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n_prices
FROM streaks GROUP BY feed_id, symbol, price_usd, streak
HAVING ended_at >= started_at + INTERVAL 3 HOUR
"""

CONSENSUS_OUTLIERS_SQL = f"""
WITH {COIN_TICKS}, hours AS (
    SELECT symbol, date_trunc('hour', created_at) AS hour, count(DISTINCT feed_id) AS n_feeds,
           list(price_usd::DECIMAL(30, 8) ORDER BY price_usd) AS sorted
    FROM ticks GROUP BY ALL
), medians AS (
    SELECT symbol, hour, n_feeds,
           sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1] AS twice_median
    FROM hours WHERE n_feeds >= 3
)
SELECT id, feed_id, t.symbol, created_at, price_usd, twice_median::DOUBLE / 2 AS median_usd, n_feeds
FROM ticks t JOIN medians m ON t.symbol = m.symbol AND date_trunc('hour', created_at) = hour
WHERE abs(2 * price_usd::DECIMAL(30, 8) - twice_median) * 20 > twice_median
"""

FEED_PREMIUMS_SQL = f"""
WITH {_FEED_HOURS}, sweep0 AS (
    SELECT feed_id, symbol, hour, ln(close_usd::DOUBLE) AS value, 0 AS bias FROM closes
    QUALIFY count(*) OVER (PARTITION BY symbol, hour) > 1
), {", ".join(map(_median_polish_cte, range(1, 6)))}
SELECT feed_id, count(*) AS n_observations, exp(max(bias)) AS price_factor FROM sweep5 GROUP BY ALL
"""

GOLD_CORRELATIONS_SQL = f"""
WITH {_ALL_TICKS}, {_hourly_returns_ctes("kind, symbol")}
SELECT symbol, n_hours, if(varies, correlation, NULL) AS correlation, if(varies, beta, NULL) AS beta
FROM (
    SELECT c.symbol, count(*) AS n_hours, corr(c.r, g.r) AS correlation,
           regr_slope(c.r, g.r) AS beta, min(c.r) < max(c.r) AND min(g.r) < max(g.r) AS varies
    FROM returns c JOIN returns g USING (hour)
    WHERE c.kind = 'crypto' AND g.kind = 'gold' GROUP BY c.symbol)
WHERE n_hours >= 24
"""

PAIR_CORRELATIONS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs WHERE n_hours >= 24"

COMOVING_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIRS}, links AS MATERIALIZED (
    SELECT DISTINCT unnest([symbol_a, symbol_b]) AS a, unnest([symbol_b, symbol_a]) AS b
    FROM pairs WHERE n_hours >= 48 AND correlation >= 0.8
), reached(symbol, other) AS (
    SELECT symbol, symbol FROM ticks UNION SELECT symbol, b FROM reached JOIN links ON other = a
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY ALL
"""

FREQUENT_SYMBOLS_SQL = """
SELECT symbol, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM crypto_price WHERE symbol IS NOT NULL GROUP BY symbol QUALIFY est_rows * 100 >= total_rows
"""

MARKET_INDEX_SQL = f"""
WITH {_ALL_TICKS}, {_hourly_returns_ctes("feed_id, kind, symbol")}, consensus AS (
    SELECT kind, symbol, hour, median(close_usd::DECIMAL(28, 9)) AS price FROM closes GROUP BY ALL
), changes AS (
    SELECT kind, hour, price, earlier
    FROM consensus JOIN (
        SELECT kind, symbol, hour + INTERVAL 1 HOUR AS hour, price AS earlier FROM consensus
    ) USING (kind, symbol, hour)
), hours AS (
    SELECT kind, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM consensus GROUP BY kind
)
SELECT kind, hour AS hour_start, count(price) AS n_members,
       count(*) FILTER (price > earlier) AS n_up, count(*) FILTER (price < earlier) AS n_down,
       100 * product(coalesce(geomean(price::DOUBLE / earlier::DOUBLE), 1))
           OVER (PARTITION BY kind ORDER BY hour) AS level
FROM hours LEFT JOIN changes USING (kind, hour)
GROUP BY kind, hour
"""

BREAKOUT_TRADES_SQL = f"""
WITH RECURSIVE {_ALL_TICKS}, {_hourly_returns_ctes("feed_id, kind, symbol")}, breakouts AS (
    SELECT feed_id, kind, symbol, hour AS bought_at, close_usd AS buy_usd FROM closes
    WINDOW recent AS (
        PARTITION BY feed_id, kind, symbol ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 24 AND close_usd > max(close_usd) OVER recent
), stops AS (
    SELECT feed_id, kind, symbol, bought_at, hour, close_usd
    FROM breakouts JOIN closes USING (feed_id, kind, symbol) WHERE hour >= bought_at
    QUALIFY 100 * close_usd
        <= 97 * max(close_usd) OVER (PARTITION BY feed_id, kind, symbol, bought_at ORDER BY hour)
), possible AS MATERIALIZED (
    SELECT feed_id, kind, symbol, bought_at, buy_usd, min(hour) AS sold_at,
           arg_min(close_usd, hour) AS sell_usd
    FROM breakouts LEFT JOIN stops USING (feed_id, kind, symbol, bought_at) GROUP BY ALL
), trades AS (
    FROM possible QUALIFY bought_at = min(bought_at) OVER (PARTITION BY feed_id, kind, symbol)
    UNION ALL
    SELECT p.* FROM trades t JOIN possible p USING (feed_id, kind, symbol)
    WHERE p.bought_at > t.sold_at
    QUALIFY p.bought_at = min(p.bought_at) OVER (PARTITION BY feed_id, kind, symbol)
)
SELECT *, (sell_usd - buy_usd)::DOUBLE / buy_usd::DOUBLE AS gain FROM trades
"""
