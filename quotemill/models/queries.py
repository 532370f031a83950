"""Queries that fit the models to a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import anomalies, factors, forecasts, segments, volatility
from quotemill.sources.dataset import read_facts


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day volume forecasts for the last two weeks."""
    return forecasts.forecast_volumes(read_facts(spark, data_dir))


def large_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a large price move for each day of the last two weeks."""
    return forecasts.predict_large_moves(read_facts(spark, data_dir))


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per coin and forecast next-day variance."""
    return volatility.fit_volatility(read_facts(spark, data_dir))


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments by market cap, volume and volatility."""
    return segments.segment_coins(read_facts(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors from daily returns."""
    return factors.extract_common_factors(read_facts(spark, data_dir))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's anomaly score relative to its coin's history."""
    return anomalies.score_quotes(read_facts(spark, data_dir))
