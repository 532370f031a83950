"""DuckDB batch equivalents of the streaming jobs in `queries`, used by the tests to verify their final output."""

from quotemill.analytics.sql import build_latest_quotes_sql
from quotemill.operators.sql import (
    KEYED_QUOTES,
    LOADABLE_ROWS,
    NAN_AS_NULL,
    PRICED,
    TOO_LONG,
)

STREAM_WAREHOUSE_LOAD = f"SELECT * FROM ({LOADABLE_ROWS}) WHERE NOT {TOO_LONG}"

STREAM_DEDUP_QUOTES = f"""
SELECT coin_id, source_timestamp, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, landed_at
FROM (SELECT * REPLACE ({NAN_AS_NULL}) FROM ({KEYED_QUOTES})) WHERE source_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY coin_id, source_timestamp
    ORDER BY landed_at, price_usd DESC, market_cap_usd DESC, volume_24h_usd DESC, coin_symbol DESC) = 1"""

STREAM_HOURLY_CANDLES = f"""
SELECT coin_id, hour_start, first(price_usd ORDER BY source_timestamp, price_usd DESC) AS open_usd,
       max(price_usd) AS high_usd, min(price_usd) AS low_usd,
       last(price_usd ORDER BY source_timestamp, price_usd) AS close_usd, count(*) AS quotes,
       count(*) FILTER (landed_at >= hour_start + INTERVAL 1 HOUR) AS late_quotes
FROM (SELECT *, date_trunc('hour', source_timestamp) AS hour_start FROM ({KEYED_QUOTES}))
WHERE {PRICED} GROUP BY ALL"""

STREAM_LATEST_PRICES = build_latest_quotes_sql(LOADABLE_ROWS)

STREAM_OUTAGE_SESSIONS = """
WITH failures AS (
    SELECT *, polled_at > lag(polled_at) OVER (PARTITION BY watchlist_id ORDER BY polled_at)
                          + INTERVAL 90 MINUTES AS is_new
    FROM api_responses WHERE http_status IS NULL OR http_status >= 400),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY watchlist_id ORDER BY polled_at) AS incident
    FROM failures)
SELECT watchlist_id, min(polled_at) AS first_failure, max(polled_at) AS last_failure, count(*) AS failures,
       count(*) FILTER (http_status = 429) AS rate_limited, count(*) FILTER (http_status IS NULL) AS timeouts
FROM numbered GROUP BY watchlist_id, incident"""
