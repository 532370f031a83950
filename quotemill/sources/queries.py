"""Standalone queries that run each reader and writer on a recorded dataset. Output goes to new work folders."""

from pyspark.sql import DataFrame, SparkSession
from quotemill.operators.staging import (
    conform_to_facts,
    get_loadable_rows,
    stage_quotes,
)
from quotemill.sources.dataset import REPLAY_CLOCK, read_table, read_text_table
from quotemill.sources.jdbc_warehouse import create_scratch_warehouse
from quotemill.sources.quote_service import has_json_response, build_merged_requests
from quotemill.sources.raw_zone import explode_file_lines, find_payloads, land_payloads
from quotemill.workspace import overwrite_parquet, new_work_folder


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all watchlists into the minimum number of requests."""
    return build_merged_requests(read_table(spark, data_dir, "watchlists"))


def raw_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all successful JSON responses, regardless of currency, in a raw zone and read them back."""
    raw_zone = new_work_folder(spark, "raw")
    land_payloads(
        read_text_table(spark, data_dir, "api_responses").filter(has_json_response()),
        raw_zone,
    )
    return find_payloads(spark, raw_zone)


def parquet_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw quotes, write them to a processed zone and read them back."""
    staged_df = stage_quotes(read_table(spark, data_dir, "raw_quotes"), REPLAY_CLOCK)
    return overwrite_parquet(staged_df, new_work_folder(spark, "processed"))
