"""Queries that run the monitoring reports on a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.monitoring import loads, polls, prices, raw_files, sketches
from quotemill.sources.dataset import read_facts, read_table, read_text_table
from quotemill.sources.raw_zone import explode_file_lines


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls by outcome for each hour."""
    return polls.compute_hourly_poll_health(
        read_text_table(spark, data_dir, "api_responses")
    )


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a watchlist's scheduled polls were missed or failed."""
    return polls.find_polling_gaps(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "watchlists"),
    )


def unanswered_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested coins that are missing from API responses."""
    return polls.find_unanswered_coins(
        read_text_table(spark, data_dir, "api_responses")
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size and poll time."""
    return raw_files.manifest(read_table(spark, data_dir, "landed_files"))


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that are duplicates of earlier ones."""
    return raw_files.find_duplicate_files(read_table(spark, data_dir, "landed_files"))


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed lines, parsed records and staged rows per day."""
    return raw_files.compute_staging_funnel(
        explode_file_lines(read_text_table(spark, data_dir, "landed_files"))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types that landed on each day."""
    return raw_files.profile_field_types(
        explode_file_lines(read_text_table(spark, data_dir, "landed_files"))
    )


def latest_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently loaded warehouse rows."""
    return loads.get_latest_loaded_rows(read_facts(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and data quality metrics for every warehouse load."""
    return loads.profile_loads(read_facts(spark, data_dir))


def reconcile_staged_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the processed zones with the warehouse for each day."""
    return loads.reconcile(
        read_table(spark, data_dir, "staged_rows"), read_facts(spark, data_dir)
    )


def coin_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data freshness lag for each watched coin."""
    return loads.compute_freshness(
        read_table(spark, data_dir, "watchlists"), read_facts(spark, data_dir)
    )


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of a day or more in which a price never changed."""
    return prices.find_frozen_price_runs(read_facts(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that were revised by a later load."""
    return prices.find_price_revisions(read_facts(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from their neighbours' median by more than a factor of three."""
    return prices.find_price_spikes(read_facts(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coin and observation counts per day, per month and overall."""
    return sketches.estimate_distinct_counts(read_facts(spark, data_dir))


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay between polling and loading, per day."""
    return sketches.estimate_load_delays(read_facts(spark, data_dir))


def approx_heavy_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins estimated to account for at least one percent of warehouse rows."""
    return sketches.find_frequent_coins(read_facts(spark, data_dir))
