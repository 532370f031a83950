"""Queries that run individual staging and validation steps on a recorded dataset to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.json_text import encode_json, parse_json_object_array
from quotemill.functions.object_keys import poll_file_name
from quotemill.functions.times import to_utc_date, parse_utc
from quotemill.operators import snapshots, staging
from quotemill.schemas import RAW_SCHEMA
from quotemill.sources.dataset import (
    REPLAY_CLOCK,
    read_facts,
    read_table,
    read_text_table,
)


def snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw file name and snapshot date under which each poll is stored."""
    polled_at = col("polled_at")
    return read_table(spark, data_dir, "api_responses").select(
        "response_id",
        poll_file_name(polled_at).alias("file_name"),
        to_utc_date(polled_at).alias("day"),
    )


def payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each response body to the six fields that staging reads; null unless it is an array of objects."""
    payload = encode_json(parse_json_object_array(col("body"), RAW_SCHEMA))
    return read_text_table(spark, data_dir, "api_responses").select(
        "response_id", payload.alias("payload")
    )


def snapshot_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each successful USD poll into one row per coin."""
    return snapshots.explode_coins(
        snapshots.parse_successful_polls(
            read_text_table(spark, data_dir, "api_responses")
        )
    )


def provenance_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the poll date, timestamp and source to the coin rows of each successful USD poll."""
    return snapshots.add_provenance(snapshot_project(spark, data_dir))


def fact_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw quote columns to match the fact table."""
    return staging.rename_to_fact_columns(read_table(spark, data_dir, "raw_quotes"))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renamed raw quotes with a non-null ID."""
    return staging.drop_null_keys(fact_project(spark, data_dir))


def load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant `load_date` to the renamed raw quotes."""
    return staging.stamp_load(fact_project(spark, data_dir), REPLAY_CLOCK)


def parse_source_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quote's original timestamp string alongside its parsed value."""
    parsed = parse_utc(col("ingestion_timestamp")).alias("source_timestamp")
    return read_table(spark, data_dir, "raw_quotes").select(
        "object_key", "id", "ingestion_timestamp", parsed
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows as staging would write them."""
    return staging.preview_staged(
        read_table(spark, data_dir, "raw_quotes"), REPLAY_CLOCK
    )


def recover_source_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw quote's source timestamp from its own field, falling back to the file name."""
    return staging.recover_source_times(read_table(spark, data_dir, "raw_quotes"))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the integer measures of the legacy staged rows to doubles."""
    return staging.cast_measures(read_table(spark, data_dir, "staged_legacy"))


def normalize_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the timestamp strings of the legacy staged rows to UTC timestamps."""
    return staging.normalize_utc(read_table(spark, data_dir, "staged_legacy"))


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows with NaN replaced by null."""
    return staging.normalize_missing(read_facts(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy staged rows into one load-ready DataFrame."""
    current = staging.filter_finished_files(read_table(spark, data_dir, "staged_rows"))
    return staging.union_staged_batches(
        current, read_table(spark, data_dir, "staged_legacy")
    )
