"""DuckDB SQL equivalents of `queries`, plus SQL fragments shared by other packages' queries.

These are simple single-node reference implementations that the tests compare with the Spark code.
"""

from quotemill.schemas import FACT_SCHEMA, MEASURES

FACT_COLUMNS = ", ".join(FACT_SCHEMA.names)
REPLAY_CLOCK = "TIMESTAMP '2025-04-10 02:00:00'"
TOO_LONG = "coalesce(length(coin_id) > 255 OR length(coin_symbol) > 50, false)"
POLL_FILE_NAME = "strftime(polled_at, 'market_data_%Y-%m-%d-%H-%M-%S.json')"
POLL_TIME = r"""try_strptime(
    regexp_extract(object_key, '(^|/)market_data_(\d{4}(-\d\d){5})\.json$', 2), '%Y-%m-%d-%H-%M-%S')"""
NAN_AS_NULL = ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in MEASURES
)
ONLY_FINITE = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in MEASURES
)


def iso_time(text: str) -> str:
    """Build an expression that parses an ISO-8601 string as a UTC timestamp."""
    return rf"""CASE
        WHEN regexp_full_match(trim({text}), '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{{1,6}})?Z?)?')
            THEN TRY_CAST(trim({text}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({text}), '\d{{4}}-\d\d-\d\d[T ][\d:]{{8}}(\.\d{{1,6}})?[+-]\d\d:\d\d')
            THEN make_timestamp(epoch_us(TRY_CAST(trim({text}) AS TIMESTAMPTZ)))
    END"""


def json_objects(text: str) -> str:
    """Build an expression that parses a JSON array containing only objects. Any other input yields null."""
    return f"""CASE WHEN try(json_type({text})) = 'ARRAY' THEN CASE
        WHEN len(list_filter(json_extract({text}, '$[*]'), lambda o: json_type(o) <> 'OBJECT')) = 0
        THEN json_extract({text}, '$[*]') END END"""


def json_records(text: str) -> str:
    """Build an expression that parses a JSON object or array of objects into records. Any other input yields null."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN [{text}::JSON] ELSE {json_objects(text)} END"


def json_number(field: str, *, allow_nan: bool = False) -> str:
    """Build an expression that extracts `field` from the JSON column `record`, or null if it is not numeric."""
    non_finite_clause = (
        f" OR (record->>'{field}') IN ('NaN', 'Infinity', '-Infinity')"
        if allow_nan
        else ""
    )
    return f"""CASE WHEN json_type(record, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'){non_finite_clause}
        THEN (record->>'{field}')::DOUBLE END"""


def json_measures(*, allow_nan: bool = False) -> str:
    """Build a select list of the three measures in the JSON column `record`, aliased to their fact column names."""
    fields = zip(("current_price", "market_cap", "total_volume"), MEASURES, strict=True)
    return ", ".join(
        f"{json_number(field, allow_nan=allow_nan)} AS {name}" for field, name in fields
    )


def daily_value(measure: str, comparison: str = "> 0") -> str:
    """Build a query for the latest valid `measure` per coin and day."""
    return f"""
    SELECT coin_id, source_timestamp::DATE AS quote_day,
           first({measure} ORDER BY source_timestamp DESC, {measure} DESC) AS {measure}
    FROM ({TIMED_QUOTES}) WHERE isfinite({measure}) AND {measure} {comparison} GROUP BY ALL"""


TIMED_QUOTES = "SELECT * FROM fact_market_data WHERE coin_id <> '' AND source_timestamp IS NOT NULL"

PRICED = "coin_id <> '' AND source_timestamp IS NOT NULL AND isfinite(price_usd) AND price_usd > 0"

PRICE_POINTS = f"""
SELECT coin_id, source_timestamp, max(price_usd) AS price_usd
FROM fact_market_data WHERE {PRICED} GROUP BY ALL"""

CLOSES_WITH_RETURNS = f"""
WITH closes AS ({daily_value("price_usd")})
SELECT today.*, today.price_usd / before.price_usd AS price_ratio, ln(price_ratio) AS log_return
FROM closes today
LEFT JOIN closes before ON before.coin_id = today.coin_id AND before.quote_day = today.quote_day - 1"""

DAILY_RETURNS = f"SELECT * FROM ({CLOSES_WITH_RETURNS}) WHERE log_return IS NOT NULL"

LOADABLE_ROWS = f"""
SELECT * REPLACE ({NAN_AS_NULL})
FROM (SELECT {FACT_COLUMNS} FROM staged_rows WHERE ends_with(object_key, '.parquet'))"""

VISIBLE_LINES = """
SELECT object_key, landed_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM landed_files)
WHERE NOT regexp_matches(object_key, '(^|/)[_.][^/]*$')"""

LANDED_RECORDS = f"""
SELECT object_key, landed_at, line_no, generate_subscripts(records, 1)::INT AS record_no,
       unnest(records) AS record
FROM (SELECT *, {json_records("line")} AS records FROM ({VISIBLE_LINES}))"""

ANSWERED_POLLS = f"""
SELECT * FROM (SELECT *, {json_objects("body")} AS coins FROM api_responses)
WHERE http_status < 400 AND len(coins) > 0"""

SNAPSHOT_KEYS = f"SELECT response_id, {POLL_FILE_NAME} AS file_name, polled_at::DATE AS day FROM api_responses"

SNAPSHOT_PROJECT = f"""
SELECT response_id, watchlist_id, polled_at, record->>'id' AS coin_id, record->>'symbol' AS symbol,
       {json_measures()}
FROM (SELECT *, unnest(coins) AS record FROM ({ANSWERED_POLLS}) WHERE vs_currency = 'usd')"""

PROVENANCE_STAMP = f"""
SELECT * EXCLUDE (polled_at), polled_at::DATE AS snapshot_date, polled_at AS ingestion_timestamp,
       'market_api' AS source
FROM ({SNAPSHOT_PROJECT})"""

_RENAMED = """id AS coin_id, symbol AS coin_symbol, current_price AS price_usd,
    market_cap AS market_cap_usd, total_volume AS volume_24h_usd"""

FACT_PROJECT = (
    f"SELECT {_RENAMED}, ingestion_timestamp AS source_timestamp FROM raw_quotes"
)

DROP_NULL_KEYS = f"{FACT_PROJECT} WHERE id IS NOT NULL"

LOAD_STAMP = f"SELECT *, {REPLAY_CLOCK} AS load_date FROM ({FACT_PROJECT})"

PARSE_SOURCE_TIMESTAMP = f"""
SELECT object_key, id, ingestion_timestamp, {iso_time("ingestion_timestamp")} AS source_timestamp
FROM raw_quotes"""

KEYED_QUOTES = f"""
SELECT {_RENAMED}, {iso_time("ingestion_timestamp")} AS source_timestamp, object_key, landed_at
FROM raw_quotes WHERE id IS NOT NULL"""

RECOVER_SOURCE_TIMESTAMPS = f"""
SELECT object_key, coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd,
       coalesce(own, named) AS source_timestamp,
       CASE WHEN own IS NOT NULL THEN 'field' WHEN named IS NOT NULL THEN 'file_name' ELSE 'none' END
           AS time_origin
FROM (SELECT *, source_timestamp AS own, {POLL_TIME} AS named FROM ({KEYED_QUOTES}))"""

CAST_MEASURES = """
SELECT * REPLACE (volume_24h_usd::DOUBLE AS volume_24h_usd, market_cap_usd::DOUBLE AS market_cap_usd)
FROM staged_legacy"""

NORMALIZE_UTC = f"""
SELECT * REPLACE ({iso_time("source_timestamp")} AS source_timestamp, {iso_time("load_date")} AS load_date)
FROM staged_legacy"""

NORMALIZE_MISSING = f"SELECT * REPLACE ({NAN_AS_NULL}) FROM fact_market_data"

UNION_BATCHES = f"{LOADABLE_ROWS} UNION ALL BY NAME SELECT * REPLACE ({NAN_AS_NULL}) FROM ({NORMALIZE_UTC})"

ALL_NULL_GATE = """
SELECT run_id, column_name, count(*) AS total_rows, count(*) FILTER (NOT isnan(value)) AS present_rows,
       present_rows > 0 AS passed, bool_and(passed) OVER (PARTITION BY run_id) AS run_passed
FROM (SELECT run_id, unnest(['price_usd', 'market_cap_usd', 'volume_24h_usd']) AS column_name,
             unnest([price_usd, market_cap_usd, volume_24h_usd]) AS value
      FROM staged_rows WHERE ends_with(object_key, '.parquet'))
GROUP BY run_id, column_name"""

LOAD_COUNTS = """
SELECT run_id, count(DISTINCT object_key) FILTER (ends_with(object_key, '.parquet')) AS files_read,
       count(*) FILTER (ends_with(object_key, '.parquet')) AS rows_read
FROM staged_rows GROUP BY run_id"""
