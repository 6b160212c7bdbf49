"""Independent DuckDB SQL reference implementations of the feed queries over the input tables."""

IS_DELIVERED = (
    "(error IS NULL AND status IS NOT NULL AND status NOT BETWEEN 400 AND 599)"
)

# Reject NaN, Infinity and trailing commas, which DuckDB's JSON parser accepts.
IS_STRICT_JSON = r"""(json_valid(body) AND NOT regexp_matches(
    regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'))"""

_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_member_sql(expr: str, key: str) -> str:
    """Build SQL that extracts `key` from a JSON object, using the last value if it is duplicated."""
    position = f"list_position(list_reverse(json_keys({expr})), '{key}')"
    return f"list_reverse(json_extract({expr}, '$.*'))[{position}]"


def _json_string_sql(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN json_extract_string({expr}, '$') END"


def _json_entries_sql(relation: str, expr: str) -> str:
    """Build SQL that unnests a JSON object, keeping the last `value` per payload and `key`."""
    return f"""(
        SELECT * FROM (
            SELECT payload_id, feed_id, run_ts, source, unnest(json_keys({expr})) AS key,
                   unnest(json_extract({expr}, '$.*')) AS value,
                   unnest(range(len(json_keys({expr})))) AS place
            FROM {relation})
        QUALIFY row_number() OVER (PARTITION BY payload_id, key ORDER BY place DESC) = 1)"""


PARSED_PAYLOADS = f"""
parsed AS (
    SELECT *, json(CASE WHEN {IS_DELIVERED} AND {IS_STRICT_JSON} THEN body END) AS doc
    FROM (SELECT DISTINCT * FROM payloads)
), fields AS (
    SELECT *, {_json_member_sql("doc", "price")} AS price, {_json_member_sql("doc", "content")} AS content,
           {_json_member_sql("doc", "rates")} AS rates, {_json_member_sql("rates", "THB")} AS thb
    FROM parsed
), coin_fields AS (
    SELECT payload_id, feed_id, run_ts, key AS symbol, {_json_member_sql("value", "usd")} AS usd
    FROM {_json_entries_sql("parsed WHERE source = 'crypto'", "doc")}
), judged AS (
    SELECT *, CASE
        WHEN error IS NOT NULL OR status IS NULL THEN 'transport'
        WHEN status BETWEEN 400 AND 599 THEN 'http'
        WHEN doc IS NULL THEN 'not_json'
        WHEN source NOT IN ('gold', 'crypto', 'fx', 'catalog', 'quote') THEN 'unknown_source'
        WHEN source = 'gold' AND json_type(price) IN {_JSON_NUMERIC_TYPES} THEN 'ok'
        WHEN source = 'fx' AND json_type(thb) IN {_JSON_NUMERIC_TYPES} THEN 'ok'
        WHEN source = 'quote' AND json_type(content) = 'VARCHAR' THEN 'ok'
        WHEN source = 'catalog' AND json_type(doc) = 'ARRAY' THEN 'ok'
        WHEN source = 'crypto' AND json_type(doc) = 'OBJECT' AND payload_id NOT IN (
            SELECT payload_id FROM coin_fields
            WHERE usd IS NULL OR (json_type(usd) <> 'NULL' AND json_type(usd) NOT IN {_JSON_NUMERIC_TYPES})
        ) THEN 'ok'
        ELSE 'bad_shape' END AS verdict
    FROM fields
), counting AS (
    SELECT * FROM judged WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY feed_id, run_ts, source ORDER BY payload_id) = 1
), quotes AS (
    SELECT feed_id, run_ts, 'gold' AS kind, 'gold' AS symbol, price::DOUBLE AS price_usd,
           try_cast(price ->> '$' AS DECIMAL(18, 2))::DECIMAL(24, 8) AS stored_usd
    FROM counting WHERE source = 'gold'
    UNION ALL
    SELECT feed_id, run_ts, 'crypto', symbol, usd::DOUBLE, try_cast(usd ->> '$' AS DECIMAL(18, 8))
    FROM coin_fields SEMI JOIN counting USING (payload_id)
), storable AS (
    SELECT * FROM quotes
    WHERE length(symbol) <= 10 AND (price_usd IS NULL OR stored_usd IS NOT NULL)
), baht_rates AS (
    SELECT feed_id, run_ts, thb::DOUBLE AS rate FROM counting WHERE source = 'fx'
), ready AS (
    SELECT feed_id, run_ts FROM counting WHERE source IN ('gold', 'crypto', 'fx')
    GROUP BY ALL HAVING count(*) = 3
    EXCEPT SELECT feed_id, run_ts FROM quotes WHERE price_usd IS NULL
), converted AS (
    SELECT feed_id, run_ts, kind, symbol, price_usd, rate, price_usd * rate AS price_thb
    FROM quotes JOIN ready USING (feed_id, run_ts) JOIN baht_rates USING (feed_id, run_ts)
)"""

_RATES = f"""{PARSED_PAYLOADS}, all_rates AS (
    SELECT feed_id, run_ts, key AS currency, value::DOUBLE AS rate
    FROM {_json_entries_sql("counting WHERE source = 'fx'", "rates")}
    WHERE json_type(value) IN {_JSON_NUMERIC_TYPES}
)"""

_CATALOGS = f"""{PARSED_PAYLOADS}, snapshots AS (
    SELECT payload_id, feed_id, run_ts, doc, row_number() OVER by_time AS number,
           lead(run_ts) OVER by_time AS next_ts
    FROM counting WHERE source = 'catalog'
    WINDOW by_time AS (PARTITION BY feed_id ORDER BY run_ts)
), elements AS (
    SELECT *, {_json_string_sql(_json_member_sql("element", "id"))} AS coin_id,
           {_json_string_sql(_json_member_sql("element", "symbol"))} AS ticker,
           {_json_string_sql(_json_member_sql("element", "name"))} AS coin_name
    FROM (
        SELECT feed_id, run_ts, number, next_ts, unnest(json_extract(doc, '$[*]')) AS element,
               unnest(range(json_array_length(doc)::BIGINT))::INTEGER AS position
        FROM snapshots)
), coins AS (
    SELECT * FROM elements WHERE coin_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, run_ts, coin_id ORDER BY position) = 1
)"""

PAYLOAD_VERDICTS_SQL = f"""
WITH {PARSED_PAYLOADS} SELECT payload_id, feed_id, source, run_ts, verdict FROM judged
"""

GOLD_LABELS_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT payload_id, feed_id, run_ts, strftime(run_ts, '%Y-%m-%d') AS day_label,
       price::DOUBLE AS price_usd, printf('$%.2f', price::DOUBLE) AS label
FROM judged WHERE source = 'gold' AND verdict = 'ok'
"""

QUOTE_VIOLATIONS_SQL = f"""
WITH {PARSED_PAYLOADS}, checked AS (
    SELECT *, [
        CASE WHEN length(symbol) > 10 THEN 'symbol_too_long' END,
        CASE WHEN json_type(usd) = 'NULL' THEN 'null_price'
             WHEN try_cast(usd ->> '$' AS DECIMAL(18, 8)) IS NULL THEN 'price_overflow' END,
        CASE WHEN payload_id > min(payload_id) OVER (PARTITION BY feed_id, run_ts, symbol)
             THEN 'repeated_key' END] AS rules
    FROM coin_fields WHERE payload_id IN (SELECT payload_id FROM judged WHERE verdict = 'ok')
)
SELECT * FROM (SELECT payload_id, symbol, unnest(rules) AS rule, feed_id, run_ts FROM checked)
WHERE rule IS NOT NULL
"""

FX_RATES_SQL = f"WITH {_RATES} SELECT * FROM all_rates"

DAILY_QUOTES_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT feed_id, run_ts, c.content ->> '$' AS content,
       'Quote of the day: "' || (c.content ->> '$') || '"' AS label
FROM counting c WHERE source = 'quote'
"""

BAHT_PRICES_SQL = f"WITH {PARSED_PAYLOADS} SELECT * FROM converted"

RUN_READINESS_SQL = f"""
WITH {PARSED_PAYLOADS}, runs AS (
    SELECT feed_id, run_ts, count(*) FILTER (source = 'gold') > 0 AS has_gold,
           count(*) FILTER (source = 'crypto') > 0 AS has_crypto,
           count(*) FILTER (source = 'fx') > 0 AS has_rate
    FROM (SELECT feed_id, run_ts FROM feed_requests UNION SELECT feed_id, run_ts FROM payloads)
    LEFT JOIN counting USING (feed_id, run_ts)
    GROUP BY ALL
)
SELECT runs.*, CASE WHEN NOT has_rate THEN 'no_rate'
                    WHEN NOT (has_gold AND has_crypto) THEN 'no_prices'
                    WHEN ready.feed_id IS NULL THEN 'null_price' ELSE 'ready' END AS outcome
FROM runs LEFT JOIN ready USING (feed_id, run_ts)
"""

NESTED_COIN_PRICES_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT feed_id, run_ts, coalesce(
    list(struct_pack(symbol, thb := price_thb, usd := price_usd) ORDER BY symbol)
        FILTER (kind = 'crypto'), []) AS prices
FROM converted GROUP BY ALL
"""

LAST_RATE_PRICES_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT q.feed_id, q.run_ts, kind, symbol, price_usd, r.run_ts AS rate_ts,
       price_usd * rate AS price_thb
FROM quotes q ASOF LEFT JOIN baht_rates r ON q.feed_id = r.feed_id AND q.run_ts >= r.run_ts
"""

GOLD_BY_CURRENCY_SQL = f"""
WITH {_RATES}
SELECT feed_id, run_ts, currency, rate, price_usd, price_usd * rate AS price_local
FROM quotes JOIN all_rates USING (feed_id, run_ts) WHERE kind = 'gold'
"""

CATALOG_SIZES_SQL = f"""
WITH {_CATALOGS}
SELECT feed_id, run_ts, payload_id, json_array_length(doc)::BIGINT AS n_coins FROM snapshots
"""

LISTING_CHANGES_SQL = f"""
WITH {_CATALOGS}, old AS (
    SELECT feed_id, next_ts AS run_ts, coin_id, position, ticker, coin_name
    FROM coins WHERE next_ts IS NOT NULL
), new AS (SELECT * FROM coins WHERE number > 1)
SELECT feed_id, run_ts, coin_id,
       CASE WHEN old.position IS NULL THEN 'listed'
            WHEN new.position IS NULL THEN 'delisted' ELSE 'renamed' END AS change,
       old.ticker AS old_ticker, old.coin_name AS old_name,
       new.ticker AS new_ticker, new.coin_name AS new_name
FROM old FULL JOIN new USING (feed_id, run_ts, coin_id)
WHERE change <> 'renamed' OR old_ticker IS DISTINCT FROM new_ticker
   OR old_name IS DISTINCT FROM new_name
"""

LISTING_VERSIONS_SQL = f"""
WITH {_CATALOGS}, stretches AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY feed_id, coin_id, ticker, coin_name ORDER BY number) AS stretch
    FROM coins
)
SELECT feed_id, coin_id, min(run_ts) AS valid_from, last(next_ts ORDER BY number) AS valid_to,
       ticker, coin_name
FROM stretches GROUP BY feed_id, coin_id, ticker, coin_name, stretch
"""

NAMED_QUOTES_SQL = f"""
WITH {_CATALOGS}
SELECT q.feed_id, q.run_ts, symbol, price_usd, s.run_ts AS catalog_ts,
       coin_id IS NOT NULL AS listed, coin_name
FROM quotes q
ASOF LEFT JOIN snapshots s ON q.feed_id = s.feed_id AND q.run_ts >= s.run_ts
LEFT JOIN coins c ON c.feed_id = q.feed_id AND c.run_ts = s.run_ts AND coin_id = symbol
WHERE kind = 'crypto'
"""

IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {_CATALOGS}, aliases AS (
    SELECT DISTINCT coin_id, ticker, coin_name FROM elements WHERE coin_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT x.coin_id AS a, y.coin_id AS b
    FROM aliases x JOIN aliases y USING (ticker, coin_name) WHERE ticker <> '' AND coin_name <> ''
), reached(coin_id, other) AS (
    SELECT coin_id, coin_id FROM aliases
    UNION SELECT coin_id, b FROM reached JOIN links ON other = a
)
SELECT coin_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

CALL_RELIABILITY_SQL = f"""
SELECT feed_id, source, run_ts::DATE AS run_date,
       count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (payload_id IS NULL) AS unanswered,
       count(DISTINCT request_id) FILTER (attempt > 1) AS retried,
       count(DISTINCT request_id) FILTER ({IS_DELIVERED}) AS delivered,
       count(payload_id) FILTER (error IS NOT NULL OR status IS NULL) AS transport_errors,
       count(*) FILTER (error IS NULL AND status BETWEEN 400 AND 599) AS http_errors
FROM feed_requests LEFT JOIN (SELECT DISTINCT * FROM payloads) USING (feed_id, source, run_ts)
GROUP BY ALL
"""

FIELD_PROFILE_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT source, key AS field,
       CASE WHEN json_type(value) IN {_JSON_NUMERIC_TYPES} THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS n_payloads, count(DISTINCT feed_id) AS n_feeds,
       min(run_ts) AS first_run, max(run_ts) AS last_run
FROM {_json_entries_sql("parsed WHERE source IN ('gold', 'fx', 'quote')", "doc")}
GROUP BY ALL
"""

CALL_ALERTS_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT feed_id, run_ts, source, if(bool_or(verdict = 'ok'), 'recovered', 'failed') AS outcome,
       count(*) FILTER (verdict <> 'ok') AS bad_responses,
       last(verdict ORDER BY payload_id) FILTER (verdict <> 'ok') AS reason,
       printf('Feed %d: %s call of %s %s (%s)', feed_id, source, run_ts::VARCHAR, outcome, reason)
           AS subject
FROM judged GROUP BY feed_id, run_ts, source HAVING first(verdict ORDER BY payload_id) <> 'ok'
UNION
SELECT feed_id, run_ts, source, 'failed', 0, 'no_response',
       printf('Feed %d: %s call of %s failed (no_response)', feed_id, source, run_ts::VARCHAR)
FROM feed_requests ANTI JOIN payloads USING (feed_id, run_ts, source)
"""

OMITTED_COINS_SQL = f"""
WITH {PARSED_PAYLOADS}, asked AS (
    SELECT DISTINCT feed_id, run_ts, unnest(string_split(entry.value, ',')) AS symbol
    FROM (SELECT *, unnest(params) AS entry FROM feed_requests WHERE source = 'crypto')
    SEMI JOIN counting USING (feed_id, run_ts, source)
    WHERE entry.name = 'coins'
)
SELECT feed_id, symbol, count(*) AS runs_asked, count(*) FILTER (kind IS NULL) AS runs_omitted,
       min(run_ts) FILTER (kind IS NULL) AS first_omitted,
       max(run_ts) FILTER (kind IS NULL) AS last_omitted
FROM asked LEFT JOIN (SELECT * FROM quotes WHERE kind = 'crypto') USING (feed_id, run_ts, symbol)
WHERE symbol <> '' GROUP BY ALL HAVING runs_omitted > 0
"""

RATE_OUTLIERS_SQL = f"""
WITH {PARSED_PAYLOADS}
SELECT *, median(rate) OVER same_time AS median_rate, count(*) OVER same_time AS n_feeds
FROM baht_rates WINDOW same_time AS (PARTITION BY run_ts)
QUALIFY n_feeds >= 3 AND abs(rate - median_rate) > 0.05 * abs(median_rate)
"""


def _provider_query(table: str, query: str) -> str:
    """Build a subquery over `PARSED_PAYLOADS` that reads from `table` instead of `payloads`."""
    return f"(WITH {PARSED_PAYLOADS.replace('FROM payloads', f'FROM {table}')} {query})"


_COIN_PRICES = "FROM quotes WHERE kind = 'crypto' AND price_usd IS NOT NULL"

FILLED_QUOTES_SQL = f"""
WITH asked AS (
    SELECT DISTINCT feed_id, run_ts, unnest(string_split(entry.value, ',')) AS symbol
    FROM (SELECT *, unnest(params) AS entry FROM feed_requests WHERE source = 'crypto')
    WHERE entry.name = 'coins'
)
SELECT feed_id, run_ts, symbol, coalesce(p.price_usd, b.price_usd) AS price_usd,
       CASE WHEN p.kind IS NOT NULL THEN 'primary' WHEN b.kind IS NOT NULL THEN 'backup' END
           AS provider
FROM asked
LEFT JOIN {_provider_query("payloads", _COIN_PRICES)} p USING (feed_id, run_ts, symbol)
LEFT JOIN {_provider_query("backup_payloads", _COIN_PRICES)} b USING (feed_id, run_ts, symbol)
WHERE symbol <> ''
"""

RATE_VERDICTS_SQL = f"""
SELECT feed_id, run_ts, p.rate AS primary_rate, b.rate AS backup_rate,
       CASE WHEN b.rate IS NULL THEN 'primary_only' WHEN p.rate IS NULL THEN 'backup_only'
            WHEN abs(b.rate - p.rate) > 0.05 * abs(p.rate) THEN 'disputed'
            ELSE 'confirmed' END AS verdict
FROM {_provider_query("payloads", "FROM baht_rates")} p
FULL JOIN {_provider_query("backup_payloads", "FROM baht_rates")} b USING (feed_id, run_ts)
"""
