"""Streaming jobs that process all available data in a recorded dataset and then stop."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.dataset import stream_table
from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.delivery import load_stream
from quotemill.streaming.outages import Incidents
from quotemill.streaming.quotes import CurrentPrices, DistinctQuotes, HourlyCandles
from quotemill.streaming.runner import LiveTable, Progress
from quotemill.workspace import new_work_folder


def stream_dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw quotes by coin and source timestamp, keeping the first delivery."""
    return _process_available_data(
        DistinctQuotes, stream_table(spark, data_dir, "raw_quotes")
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw quotes into hourly OHLC candles."""
    return _process_available_data(
        HourlyCandles, stream_table(spark, data_dir, "raw_quotes")
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each coin in the staged rows."""
    return _process_available_data(
        CurrentPrices, stream_table(spark, data_dir, "staged_rows")
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 10% price moves in the staged rows."""
    return _process_available_data(
        PriceAlerts, stream_table(spark, data_dir, "staged_rows")
    )


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed API polls into outage incidents."""
    return _process_available_data(
        Incidents, stream_table(spark, data_dir, "api_responses")
    )


def _process_available_data(kind: type[LiveTable], stream_df: DataFrame) -> DataFrame:
    work_dir = new_work_folder(stream_df.sparkSession, "stream")
    table = kind(stream_df.sparkSession, f"{work_dir}/table")
    table.follow(stream_df, Progress(f"{work_dir}/checkpoint")).awaitTermination()
    return table.read()
