"""The results of `queries` restated in DuckDB SQL, which the tests compare them with."""

from quotemill.operators.sql import (
    FACT_COLUMNS,
    LANDED_RECORDS,
    LOADABLE_ROWS,
    NORMALIZE_MISSING,
    PRICED,
    PROVENANCE_STAMP,
    REPLAY_CLOCK,
    TOO_LONG,
    VISIBLE_LINES,
    iso_time,
    json_measures,
    json_number,
    json_records,
)
from quotemill.schemas import MEASURES, RAW_MEASURES
from quotemill.sources.sql import RAW_JSON_SINK

_PASSES_CHECKS = f"""count(price_usd) > 0 AND count(market_cap_usd) > 0 AND count(volume_24h_usd) > 0
    AND NOT bool_or({TOO_LONG})"""

EXTRACT_RAW_JSON_JOB = f"""
SELECT response_id, polls.watchlist_id,
       CASE WHEN polls.vs_currency <> 'usd' THEN 'skipped' WHEN payload IS NULL THEN 'failed'
            ELSE 'landed' END AS outcome,
       file_name, payload
FROM api_responses polls
LEFT JOIN (SELECT * FROM ({RAW_JSON_SINK}) WHERE vs_currency = 'usd') USING (response_id)"""

EXTRACT_DAILY_CSV_JOB = f"""
SELECT * EXCLUDE (response_id) REPLACE (nullif(coin_id, '') AS coin_id, nullif(symbol, '') AS symbol)
FROM ({PROVENANCE_STAMP})
QUALIFY rank() OVER (
    PARTITION BY watchlist_id, snapshot_date ORDER BY ingestion_timestamp DESC, response_id DESC) = 1"""

_HAS_BAD_MEASURE = " OR ".join(
    f"(json_type(record, '{name}') <> 'NULL' AND {json_number(name, allow_nan=True)} IS NULL)"
    for name in RAW_MEASURES
)

# The form of the evidence is not restated.
QUARANTINE_FINDINGS = rf"""
SELECT object_key, line_no, 0 AS record_no, 'unreadable_line' AS reason
FROM ({VISIBLE_LINES}) WHERE regexp_matches(line, '\S') AND ({json_records("line")}) IS NULL
UNION ALL
SELECT object_key, line_no, record_no, if((record->>'id') IS NULL, 'missing_id', 'bad_measure')
FROM ({LANDED_RECORDS}) WHERE (record->>'id') IS NULL OR {_HAS_BAD_MEASURE}"""

_CSV_MEASURES = ", ".join(
    rf"CASE WHEN regexp_full_match(f[{place}], '[-+\d.eE]+') THEN TRY_CAST(f[{place}] AS DOUBLE) END AS {name}"
    for place, name in enumerate(MEASURES, start=3)
)

SNAPSHOT_CSV_BACKFILL = rf"""
WITH lines AS (SELECT unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS line FROM snapshot_files),
records AS (
    SELECT list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM lines)
SELECT f[1] AS coin_id, f[2] AS coin_symbol, {_CSV_MEASURES},
       {iso_time("f[7]")} AS source_timestamp, {REPLAY_CLOCK} AS load_date
FROM records WHERE len(f) = 8 AND f[1] IS NOT NULL"""

_LOST_MEASURES = ", ".join(
    f"if(count(*) FILTER (NOT isnan({name})) = 0, '{name}', NULL)" for name in MEASURES
)

LOAD_JOB = f"""
WITH zones AS (
    SELECT run_id, count(DISTINCT object_key) AS files, count(*) AS row_count, max(load_date) AS latest,
           nullif(concat_ws(',', {_LOST_MEASURES}), '') AS failed_columns, bool_or({TOO_LONG}) AS too_long
    FROM staged_rows WHERE ends_with(object_key, '.parquet') GROUP BY run_id)
SELECT run_id,
       CASE WHEN files IS NULL THEN 'empty' WHEN failed_columns IS NOT NULL THEN 'rejected'
            WHEN too_long THEN 'failed' ELSE 'loaded' END AS status,
       (status IN ('rejected', 'failed'))::INT AS exit_code, coalesce(files, 0) AS files_read,
       if(status = 'loaded', row_count, 0) AS rows_loaded, failed_columns,
       if(status = 'loaded', latest, NULL) AS max_load_date
FROM (SELECT DISTINCT run_id FROM staged_rows) LEFT JOIN zones USING (run_id)"""

INCREMENTAL_LOAD = f"""
WITH new_rows AS (
    SELECT * FROM ({LOADABLE_ROWS})
    WHERE load_date > (SELECT coalesce(max(load_date), '-infinity') FROM fact_market_data))
SELECT * FROM new_rows WHERE (SELECT {_PASSES_CHECKS} FROM new_rows)"""

RESUME_INTERRUPTED_LOAD = f"SELECT * FROM ({LOADABLE_ROWS}) WHERE NOT {TOO_LONG} EXCEPT ALL {NORMALIZE_MISSING}"

END_TO_END_REFRESH = f"""
WITH staged AS (
    SELECT record->>'id' AS coin_id, record->>'symbol' AS coin_symbol, {json_measures()},
           date_trunc('second', polled_at) AS source_timestamp, {REPLAY_CLOCK} AS load_date
    FROM (SELECT polled_at, unnest({json_records("body")}) AS record
          FROM api_responses WHERE vs_currency = 'usd' AND http_status < 400)
    WHERE coin_id IS NOT NULL)
SELECT * FROM staged WHERE (SELECT {_PASSES_CHECKS} FROM staged)"""

WAREHOUSE_UPSERT = f"""
SELECT {FACT_COLUMNS},
       CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER observation THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (SELECT *, false AS is_stored FROM ({LOADABLE_ROWS}) UNION ALL SELECT *, true FROM ({NORMALIZE_MISSING}))
WHERE coin_id IS NOT NULL AND source_timestamp IS NOT NULL AND NOT {TOO_LONG}
WINDOW observation AS (PARTITION BY coin_id, source_timestamp)
QUALIFY row_number() OVER (observation ORDER BY load_date DESC, is_stored DESC, price_usd DESC,
                           market_cap_usd DESC, volume_24h_usd DESC, coin_symbol DESC) = 1"""

WAREHOUSE_DEDUP = f"""
SELECT * EXCLUDE (load_date), min(load_date) AS load_date, count(*) AS copies
FROM ({NORMALIZE_MISSING}) WHERE source_timestamp IS NOT NULL GROUP BY ALL
UNION ALL
SELECT *, 1 FROM ({NORMALIZE_MISSING}) WHERE source_timestamp IS NULL"""

WAREHOUSE_RETENTION = f"""
WITH aged AS (
    SELECT *, coalesce(coalesce(source_timestamp, load_date) < '2025-03-01', false) AS is_old FROM fact_market_data)
SELECT if(is_old, 'archive', 'warehouse') AS tier, {FACT_COLUMNS} FROM aged
UNION ALL
SELECT 'warehouse', {FACT_COLUMNS} FROM aged WHERE is_old AND {PRICED}
QUALIFY row_number() OVER (
    PARTITION BY coin_id, source_timestamp::DATE
    ORDER BY source_timestamp DESC, price_usd DESC, load_date DESC NULLS LAST, market_cap_usd DESC NULLS LAST,
             volume_24h_usd DESC NULLS LAST, coin_symbol DESC NULLS LAST) = 1"""
