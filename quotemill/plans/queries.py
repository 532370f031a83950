"""Run the batch jobs against a recorded dataset. Output goes to new work folders, never to the dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.plans import extract, quarantine, salvage, stage, upkeep
from quotemill.plans.refresh import refresh
from quotemill.schemas import FACT_SCHEMA, LONG, struct
from quotemill.sources.dataset import (
    REPLAY_CLOCK,
    read_table,
    read_text_table,
    table_location,
)
from quotemill.sources.jdbc_warehouse import create_scratch_warehouse
from quotemill.workspace import new_work_folder

RETENTION_CUTOFF = datetime(2025, 3, 1)


def extract_raw_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded polls and report each poll's outcome."""
    return extract.extract_raw_json(
        read_text_table(spark, data_dir, "api_responses"), new_work_folder(spark, "raw")
    )


def extract_daily_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily CSV snapshots for the recorded polls and read them back."""
    responses = read_text_table(spark, data_dir, "api_responses")
    return extract.extract_daily_csv(responses, new_work_folder(spark, "snapshots"))


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed lines and records that staging would drop or whose measures it would set to null."""
    files = read_text_table(spark, data_dir, "landed_files")
    return quarantine.quarantine_raw_files(files, new_work_folder(spark, "quarantine"))


def salvage_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete quotes from landed files that staging cannot parse."""
    files = read_text_table(spark, data_dir, "landed_files")
    return salvage.salvage_files(files, new_work_folder(spark, "salvage"), REPLAY_CLOCK)


def snapshot_csv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived CSV snapshots as fact rows."""
    folder = new_work_folder(spark, "backfill")
    files = read_text_table(spark, data_dir, "snapshot_files")
    return stage.backfill_snapshots(
        files, f"{folder}/processed", f"{folder}/rejects", REPLAY_CLOCK
    )


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into daily bundles and return a summary of their contents."""
    return upkeep.compact_files(
        read_table(spark, data_dir, "landed_files"), new_work_folder(spark, "archive")
    )
