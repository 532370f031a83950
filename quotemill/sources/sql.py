"""DuckDB SQL reference implementations of `queries`, used by the tests to compute expected results."""

from quotemill.operators.sql import (
    FACT_COLUMNS,
    KEYED_QUOTES,
    LOADABLE_ROWS,
    NORMALIZE_UTC,
    ONLY_FINITE,
    POLL_FILE_NAME,
    REPLAY_CLOCK,
    TOO_LONG,
)

REQUEST_BATCHES = """
WITH wanted AS (SELECT DISTINCT vs_currency, unnest(coin_ids) AS id FROM watchlists),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vs_currency ORDER BY id) AS place,
           count(*) OVER (PARTITION BY vs_currency) AS currency_ids
    FROM wanted WHERE id <> '' AND NOT contains(id, ','))
SELECT vs_currency, ((place + 99) // 100)::INT AS batch_no, string_agg(id, ',' ORDER BY id) AS ids,
       count(*)::INT AS id_count, currency_ids
FROM numbered GROUP BY ALL"""

RAW_JSON_SINK = f"""
SELECT {POLL_FILE_NAME} AS file_name, response_id, watchlist_id, vs_currency,
       replace(replace(body, chr(13), ''), chr(10), '') AS payload,
       date_trunc('second', polled_at) AS poll_time
FROM api_responses WHERE http_status < 400 AND json_valid(body)"""

PARQUET_OVERWRITE_SINK = f"SELECT {FACT_COLUMNS} FROM (SELECT *, {REPLAY_CLOCK} AS load_date FROM ({KEYED_QUOTES}))"

JDBC_CREATE_TABLE = f"""
SELECT coin_id, coin_symbol, price_usd, market_cap_usd::DOUBLE AS market_cap_usd,
       volume_24h_usd::DOUBLE AS volume_24h_usd, source_timestamp, load_date
FROM (SELECT * REPLACE ({ONLY_FINITE}), NULL::VARCHAR AS coin_symbol FROM ({NORMALIZE_UTC}))
WHERE NOT {TOO_LONG}"""

JDBC_BATCH_APPEND = (
    f"SELECT * REPLACE ({ONLY_FINITE}) FROM ({LOADABLE_ROWS}) WHERE NOT {TOO_LONG}"
)
