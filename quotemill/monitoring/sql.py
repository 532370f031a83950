"""DuckDB SQL equivalents of `queries`, used as reference implementations in the tests."""

from quotemill.operators.sql import (
    ANSWERED_POLLS,
    LANDED_RECORDS,
    LOADABLE_ROWS,
    NORMALIZE_MISSING,
    POLL_TIME,
    PRICE_POINTS,
    PRICED,
    VISIBLE_LINES,
    iso_time,
    json_objects,
    json_records,
)

POLL_HEALTH = f"""
SELECT date_trunc('hour', polled_at) AS poll_hour, count(*) AS polls,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS http_errors,
       count(*) FILTER (http_status < 400 AND coins IS NULL) AS bad_bodies,
       count(*) FILTER (http_status < 400 AND coins = 0) AS empty_answers,
       count(*) FILTER (http_status < 400 AND coins > 0) AS good_polls,
       coalesce(sum(coins) FILTER (http_status < 400), 0)::BIGINT AS quotes
FROM (SELECT *, len({json_objects("body")}) AS coins FROM api_responses) GROUP BY ALL"""

MISSED_POLLS = """
WITH polls AS (SELECT DISTINCT watchlist_id, polled_at FROM api_responses WHERE http_status < 400),
gaps AS (
    SELECT watchlist_id, polled_at AS gap_start,
           lead(polled_at) OVER (PARTITION BY watchlist_id ORDER BY polled_at) AS gap_end, poll_minutes,
           (epoch_us(gap_end) - epoch_us(gap_start)) / (poll_minutes * 6e7) AS ticks
    FROM polls JOIN watchlists USING (watchlist_id) WHERE poll_minutes > 0)
SELECT * EXCLUDE (ticks), floor(ticks + 0.5)::BIGINT - 1 AS missed_ticks FROM gaps WHERE ticks > 1.5"""

UNANSWERED_COINS = f"""
WITH asked AS (
    SELECT watchlist_id, polled_at, unnest(list_distinct(string_split(ids, ','))) AS coin_id,
           [coin->>'id' FOR coin IN coins IF json_type(coin, 'id') = 'VARCHAR'] AS answered
    FROM ({ANSWERED_POLLS}))
SELECT watchlist_id, coin_id, count(*) AS requests,
       count(*) FILTER (NOT list_contains(answered, coin_id)) AS misses,
       max(polled_at) FILTER (list_contains(answered, coin_id)) AS last_answered_at
FROM asked WHERE coin_id <> '' GROUP BY ALL HAVING misses > 0"""

LANDING_MANIFEST = f"""
SELECT object_key, strlen(file_text) AS size_bytes, landed_at, {POLL_TIME} AS poll_time FROM landed_files"""

REPLAYED_FILES = """
SELECT object_key, landed_at, first(object_key) OVER alike AS original_key,
       first(landed_at) OVER alike AS original_landed_at
FROM landed_files
WINDOW alike AS (PARTITION BY split_part(object_key, '/', -1), file_text ORDER BY landed_at, object_key)
QUALIFY row_number() OVER alike > 1"""

STAGING_FUNNEL = rf"""
WITH line_counts AS (
    SELECT landed_at::DATE AS landed_day, count(*) AS lines,
           count(*) FILTER (({json_records("line")}) IS NULL) AS unreadable_lines
    FROM ({VISIBLE_LINES}) WHERE regexp_matches(line, '\S') GROUP BY ALL),
fields AS (
    SELECT landed_at::DATE AS landed_day, record, record->>'id' AS id, record->>'ingestion_timestamp' AS written
    FROM ({LANDED_RECORDS}))
SELECT landed_day, lines, unreadable_lines, count(record) AS records, count(record) - count(id) AS unkeyed_records,
       count(id) AS staged_rows, count(id) FILTER (({iso_time("written")}) IS NULL) AS untimed_rows
FROM line_counts LEFT JOIN fields USING (landed_day) GROUP BY ALL"""

SCHEMA_DRIFT = f"""
WITH records AS (
    SELECT landed_at::DATE AS landed_day, record, count(*) OVER (PARTITION BY landed_day) AS day_records
    FROM ({LANDED_RECORDS})),
fields AS (
    SELECT landed_day, day_records, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind
    FROM records)
SELECT landed_day, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_kind,
       count(*) AS record_count, count(*) / max(day_records) AS record_share,
       min(landed_day) OVER (PARTITION BY field_name, json_kind) AS first_day,
       field_name IN ('id', 'symbol', 'ingestion_timestamp', 'current_price', 'market_cap', 'total_volume')
           AS is_read
FROM fields GROUP BY landed_day, field_name, json_kind"""

LATEST_LOADED = """
SELECT row_number() OVER (ORDER BY load_date DESC NULLS FIRST, coin_id, coin_symbol, price_usd,
                          market_cap_usd, volume_24h_usd, source_timestamp)::INT AS place, *
FROM fact_market_data QUALIFY place <= 5"""

LOAD_PROFILE = f"""
SELECT load_date, count(*) AS row_count, count(DISTINCT coin_id) AS coins,
       count(*) - count(price_usd) AS missing_price, count(*) - count(market_cap_usd) AS missing_cap,
       count(*) - count(volume_24h_usd) AS missing_volume, count(*) - count(source_timestamp) AS missing_time,
       min(source_timestamp) AS first_source, max(source_timestamp) AS last_source,
       count(*) FILTER (load_date > first_load) AS reloaded_rows
FROM ({NORMALIZE_MISSING})
LEFT JOIN (SELECT coin_id, source_timestamp, min(load_date) AS first_load FROM fact_market_data GROUP BY ALL)
    USING (coin_id, source_timestamp)
GROUP BY load_date"""

_VALUE_SETS = """
SELECT coin_id, source_timestamp,
       list_sort(list(DISTINCT (coin_symbol, price_usd, market_cap_usd, volume_24h_usd))) AS versions
FROM ({rows}) WHERE coin_id IS NOT NULL AND source_timestamp IS NOT NULL GROUP BY coin_id, source_timestamp"""

RECONCILE_STAGED_WAREHOUSE = f"""
SELECT source_timestamp::DATE AS source_day,
       count(*) FILTER (stored.versions IS NULL) AS only_staged,
       count(*) FILTER (staged.versions IS NULL) AS only_warehouse,
       count(*) FILTER (staged.versions IS NOT DISTINCT FROM stored.versions) AS matching,
       count(*) - only_staged - only_warehouse - matching AS differing
FROM ({_VALUE_SETS.format(rows=LOADABLE_ROWS)}) staged
FULL JOIN ({_VALUE_SETS.format(rows=NORMALIZE_MISSING)}) stored USING (coin_id, source_timestamp)
GROUP BY source_day"""

COIN_FRESHNESS = f"""
WITH watched AS (
    SELECT coin_id, count(DISTINCT watchlist_id) AS watchlist_count
    FROM (SELECT watchlist_id, unnest(coin_ids) AS coin_id FROM watchlists) WHERE coin_id <> '' GROUP BY ALL)
SELECT coin_id, watchlist_count, max(source_timestamp) AS last_seen,
       count(DISTINCT source_timestamp::DATE) AS days_seen,
       ((SELECT epoch_us(max(source_timestamp)) FROM fact_market_data) - epoch_us(last_seen)) // 1000000
           AS lag_seconds
FROM watched LEFT JOIN ({PRICE_POINTS}) USING (coin_id) GROUP BY coin_id, watchlist_count"""

FROZEN_PRICE_RUNS = f"""
SELECT coin_id, min(source_timestamp) AS run_start, max(source_timestamp) AS run_end, price_usd,
       count(*) AS points
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY source_timestamp)
              - row_number() OVER (PARTITION BY coin_id, price_usd ORDER BY source_timestamp) AS run
      FROM ({PRICE_POINTS}))
GROUP BY coin_id, price_usd, run HAVING points >= 5 AND run_end >= run_start + INTERVAL 24 HOURS"""

PRICE_REVISIONS = f"""
SELECT coin_id, source_timestamp, min(load_date) AS first_loaded, arg_min(price_usd, load_date) AS first_usd,
       max(load_date) AS last_loaded, arg_max(price_usd, load_date) AS last_usd
FROM (SELECT coin_id, source_timestamp, load_date, max(price_usd) AS price_usd
      FROM fact_market_data WHERE {PRICED} GROUP BY ALL)
GROUP BY ALL HAVING first_usd <> last_usd"""

PRICE_SPIKES = f"""
SELECT *, median(price_usd) OVER neighbours AS typical_usd, price_usd / typical_usd AS price_ratio
FROM ({PRICE_POINTS})
WINDOW neighbours AS (PARTITION BY coin_id ORDER BY source_timestamp
                      ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER neighbours >= 4 AND (price_ratio > 3 OR price_ratio < 1 / 3)"""
