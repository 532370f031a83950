"""Quote tables updated incrementally from a stream: distinct quotes, hourly candles and current prices.

Each micro-batch writes only its own rows; see `MergedTable`. The first two tables are partitioned into time
buckets of `part_hours` (one day by default), which bounds the size of a compaction. Do not change
`part_hours` for an existing table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quotemill.analytics.prices import newest_quotes
from quotemill.functions.times import to_utc_date, reverse_time_key, hour_start
from quotemill.operators.groups import top_row_per_group
from quotemill.operators.series import filter_priced_quotes
from quotemill.operators.staging import (
    get_loadable_rows,
    normalize_missing,
    normalize_utc,
    rename_to_fact_columns,
)
from quotemill.schemas import (
    DOUBLE,
    FACT_SCHEMA,
    LONG,
    MEASURES,
    OBSERVATION_KEY,
    TEXT,
    TIME,
    struct,
)
from quotemill.sources.versioned_table import VersionedTable
from quotemill.streaming.runner import MergedTable, Progress

_DELIVERY_SCHEMA = struct(
    coin_id=TEXT,
    source_timestamp=TIME,
    coin_symbol=TEXT,
    **dict.fromkeys(MEASURES, DOUBLE),
    landed_at=TIME,
)
_CANDLE_SCHEMA = struct(
    coin_id=TEXT,
    hour_start=TIME,
    open_usd=DOUBLE,
    high_usd=DOUBLE,
    low_usd=DOUBLE,
    close_usd=DOUBLE,
    quotes=LONG,
    late_quotes=LONG,
)

# Determines the current-price table's storage layout: changing it requires a new table.
_PRICE_BUCKETS = 8


class DistinctQuotes:
    """Keeps the first delivery per coin and source timestamp, regardless of how late duplicates arrive."""

    def __init__(self, spark: SparkSession, location: str, part_hours: int = 24):
        partition_expr = _time_bucket(col("source_timestamp"), part_hours)
        self._table = MergedTable(
            VersionedTable(spark, location, _DELIVERY_SCHEMA),
            partition_expr,
            _deduplicate_deliveries,
        )

    def follow(self, raw_df: DataFrame, progress: Progress) -> StreamingQuery:
        """Start a query that updates the table from a stream of raw quotes with a `landed_at` column."""
        deliveries = (
            normalize_missing(_normalize_raw_quotes(raw_df))
            .dropna(subset=OBSERVATION_KEY)
            .select(*_DELIVERY_SCHEMA.names)
        )
        return self._table.follow(deliveries, progress)

    def read(self) -> DataFrame:
        return self._table.read()


class HourlyCandles:
    """OHLC candles per coin and UTC hour. A late-arriving quote updates the candle for its hour."""

    def __init__(self, spark: SparkSession, location: str, part_hours: int = 24):
        table = VersionedTable(
            spark, location, struct(_CANDLE_SCHEMA, opened_at=TIME, closed_at=TIME)
        )
        self._table = MergedTable(
            table, _time_bucket(col("hour_start"), part_hours), _merge_candles
        )

    def follow(self, raw_df: DataFrame, progress: Progress) -> StreamingQuery:
        """Start a query that updates the table from a stream of raw quotes with a `landed_at` column."""
        event_time = col("source_timestamp")
        hour = col("hour_start")
        # Treat each quote as a partial candle; candles for the same hour can be merged in any order.
        partial_candles = (
            filter_priced_quotes(_normalize_raw_quotes(raw_df))
            .withColumn("hour_start", hour_start(event_time))
            .select(
                "coin_id",
                hour,
                *(
                    col("price_usd").alias(name)
                    for name in ("open_usd", "high_usd", "low_usd", "close_usd")
                ),
                lit(1).cast("long").alias("quotes"),
                (col("landed_at") >= hour + lit(timedelta(hours=1)))
                .cast("long")
                .alias("late_quotes"),
                event_time.alias("opened_at"),
                event_time.alias("closed_at"),
            )
        )
        return self._table.follow(partial_candles, progress)

    def read(self) -> DataFrame:
        return self._table.read().select(*_CANDLE_SCHEMA.names)


class CurrentPrices:
    """The latest priced quote for each coin. A late-arriving older quote never overwrites it."""

    def __init__(self, spark: SparkSession, location: str):
        bucket = pmod(xxhash64("coin_id"), lit(_PRICE_BUCKETS))
        self._table = MergedTable(
            VersionedTable(spark, location, FACT_SCHEMA), bucket, newest_quotes
        )

    def follow(self, staged_df: DataFrame, progress: Progress) -> StreamingQuery:
        """Start a query that updates the table from a stream of staged rows."""
        return self._table.follow(
            filter_priced_quotes(get_loadable_rows(staged_df)), progress
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _time_bucket(timestamp: Column, hours: int) -> Column:
    return concat_ws("-", to_utc_date(timestamp), floor(F.hour(timestamp) / hours))


def _normalize_raw_quotes(raw_df: DataFrame) -> DataFrame:
    return normalize_utc(rename_to_fact_columns(raw_df, "landed_at"))


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    sort_keys = (
        reverse_time_key(col("landed_at")),
        *MEASURES,
        "coin_symbol",
        "landed_at",
    )
    return top_row_per_group(deliveries, OBSERVATION_KEY, *sort_keys).select(
        *_DELIVERY_SCHEMA.names
    )


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy("coin_id", "hour_start").agg(
        F.max(F.struct(reverse_time_key(col("opened_at")), "open_usd")).open_usd.alias(
            "open_usd"
        ),
        F.max("high_usd").alias("high_usd"),
        F.min("low_usd").alias("low_usd"),
        F.max(F.struct("closed_at", "close_usd")).close_usd.alias("close_usd"),
        F.sum("quotes").alias("quotes"),
        F.sum("late_quotes").alias("late_quotes"),
        F.min("opened_at").alias("opened_at"),
        F.max("closed_at").alias("closed_at"),
    )
