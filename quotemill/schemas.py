"""Schema definitions for raw, fact and snapshot quotes, and for the tables of a recorded dataset."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()

# Timestamps are stored as UTC without a time zone, so results do not depend on the session time zone.
TIME = TimestampNTZType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the nullable `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A coin record in a quote service response, as read by staging.
RAW_SCHEMA = struct(
    id=TEXT,
    symbol=TEXT,
    ingestion_timestamp=TEXT,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    total_volume=DOUBLE,
)

# A row of the processed zone and of the warehouse table.
FACT_SCHEMA = struct(
    coin_id=TEXT,
    coin_symbol=TEXT,
    price_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    volume_24h_usd=DOUBLE,
    source_timestamp=TIME,
    load_date=TIME,
)

# A row of a daily CSV snapshot.
SNAPSHOT_SCHEMA = struct(
    coin_id=TEXT,
    symbol=TEXT,
    price_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    volume_24h_usd=DOUBLE,
    snapshot_date=DATE,
    ingestion_timestamp=TIME,
    source=TEXT,
)

# Maps raw fields to fact columns, in fact schema order.
RAW_TO_FACT_COLUMNS = {
    "id": "coin_id",
    "symbol": "coin_symbol",
    "current_price": "price_usd",
    "market_cap": "market_cap_usd",
    "total_volume": "volume_24h_usd",
    "ingestion_timestamp": "source_timestamp",
}

RAW_MEASURES = ("current_price", "market_cap", "total_volume")
MEASURES = ("price_usd", "market_cap_usd", "volume_24h_usd")
TIMESTAMP_COLUMNS = ("source_timestamp", "load_date")

# Natural key of an observation: one coin in one poll.
OBSERVATION_KEY = ("coin_id", "source_timestamp")

# Maximum lengths of the warehouse's text columns, in characters.
TEXT_LIMITS = {"coin_id": 255, "coin_symbol": 50}

# Measures are denominated in USD, so only responses in this currency are loaded as facts.
FACT_CURRENCY = "usd"

STORED_FILE_SCHEMA = struct(object_key=TEXT, landed_at=TIME, file_text=TEXT)

TABLE_SCHEMAS = {
    "watchlists": struct(
        watchlist_id=LONG, coin_ids=ArrayType(TEXT), vs_currency=TEXT, poll_minutes=INT
    ),
    "service_quotes": struct(
        id=TEXT,
        symbol=TEXT,
        current_price=DOUBLE,
        market_cap=DOUBLE,
        total_volume=DOUBLE,
    ),
    "api_responses": struct(
        response_id=LONG,
        watchlist_id=LONG,
        polled_at=TIME,
        vs_currency=TEXT,
        ids=TEXT,
        http_status=INT,
        body=TEXT,
    ),
    "landed_files": STORED_FILE_SCHEMA,
    "snapshot_files": STORED_FILE_SCHEMA,
    "raw_quotes": struct(struct(object_key=TEXT, landed_at=TIME), RAW_SCHEMA),
    "staged_rows": struct(struct(run_id=LONG, object_key=TEXT), FACT_SCHEMA),
    "staged_legacy": struct(
        coin_id=TEXT,
        source_timestamp=TEXT,
        volume_24h_usd=LONG,
        market_cap_usd=LONG,
        price_usd=DOUBLE,
        load_date=TEXT,
    ),
    "fact_market_data": FACT_SCHEMA,
}

# An API request as logged by the pollers. A long watchlist is split into `parts` requests that share a `poll_id`,
# and `error` records why a request got no response. In logs without these columns, each request is a separate poll.
POLL_LOG_SCHEMA = struct(
    TABLE_SCHEMAS["api_responses"], poll_id=LONG, parts=INT, error=TEXT
)
