"""Extract, stage and load in a single restartable run."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.object_keys import is_hidden, is_parquet
from quotemill.functions.times import parse_path_timestamp, format_path_timestamp
from quotemill.operators.staging import stage_quotes, with_poll_times
from quotemill.plans.extract import filter_landable_polls
from quotemill.plans.load import LoadReport, load_processed_zone
from quotemill.schemas import POLL_LOG_SCHEMA
from quotemill.sources.listing import METADATA_FOLDER, list_files, literal_path
from quotemill.sources.raw_zone import decode_quotes, land_payloads, read_lines
from quotemill.sources.storage import StoragePath
from quotemill.sources.warehouse import Warehouse
from quotemill.workspace import create_empty_df, overwrite_parquet

_log = logging.getLogger(__name__)


def refresh(
    responses: DataFrame,
    raw_zone: str,
    processed_zone: str,
    warehouse: Warehouse,
    load_time: datetime,
) -> LoadReport:
    """Load polls into the warehouse via the raw and processed zones.

    `load_time` identifies the run. Rerunning with the same value is idempotent: completed stages are
    skipped and nothing is loaded twice. A run stages only the data it landed, so pass each run only
    new polls, as `refresh_new_polls` does. An error in one stage aborts the remaining stages.
    """
    spark = responses.sparkSession
    run_id = f"refresh-{format_path_timestamp(load_time)}"

    landing_path = land_payloads(filter_landable_polls(responses), raw_zone, run_id)

    staged_marker = StoragePath(spark, f"{processed_zone}/_{run_id}")
    if not staged_marker.exists():
        quotes = decode_quotes(read_lines(spark, landing_path), allow_nan=False)
        overwrite_parquet(
            stage_quotes(with_poll_times(quotes, keep_own=False), load_time),
            processed_zone,
        )
        staged_marker.create_text(landing_path)

    return load_processed_zone(spark, processed_zone, warehouse, run_id)


def refresh_new_polls(
    spark: SparkSession,
    poll_log: str,
    raw_zone: str,
    processed_zone: str,
    warehouse: Warehouse,
    load_time: datetime,
) -> LoadReport:
    """Run `refresh` incrementally, reading only the poll log files that no earlier run has claimed.

    Each run first writes a manifest of its files to the raw zone. Earlier runs that were interrupted or
    hit a storage error are resumed before the current one, each with its original load time.
    """
    state_folder = f"{raw_zone}/{METADATA_FOLDER}/refresh"
    current_label = format_path_timestamp(load_time)
    _claim_new_files(spark, poll_log, f"{state_folder}/taken", current_label)
    claimed, completed = (
        set(StoragePath(spark, f"{state_folder}/{state}").child_names())
        for state in ("taken", "ended")
    )
    for run_label in [*sorted(claimed - completed - {current_label}), current_label]:
        files = [
            literal_path(key)
            for (key,) in spark.read.parquet(
                f"{state_folder}/taken/{run_label}"
            ).collect()
        ]
        responses = (
            spark.read.schema(POLL_LOG_SCHEMA).parquet(*files)
            if files
            else create_empty_df(spark, POLL_LOG_SCHEMA)
        )
        report = refresh(
            responses,
            raw_zone,
            processed_zone,
            warehouse,
            parse_path_timestamp(run_label),
        )
        if report.exit_code and run_label != current_label:
            _log.warning("the earlier refresh %s ended with %s", run_label, report)
        # A load that failed without reading any files hit an error rather than bad rows, so leave it to be retried.
        if run_label not in completed and (report.files_read or not report.exit_code):
            StoragePath(spark, f"{state_folder}/ended/{run_label}").create_text(
                report.status
            )
    return report


def _claim_new_files(
    spark: SparkSession, poll_log: str, manifest_folder: str, run_label: str
) -> None:
    if not StoragePath(spark, poll_log).exists():
        raise FileNotFoundError(poll_log)
    manifest = StoragePath(spark, f"{manifest_folder}/{run_label}")
    temp_path = f"{manifest_folder}/_draft-{uuid.uuid4().hex}"
    if not manifest.exists():
        StoragePath(spark, manifest_folder).make_folder()
        key = col("object_key")
        claimed_files = spark.read.schema("object_key string").parquet(
            manifest_folder, recursiveFileLookup=True
        )
        log_files = (
            list_files(spark, poll_log)
            .filter(is_parquet(key) & ~is_hidden(key))
            .select(key)
        )
        log_files.join(claimed_files, "object_key", "left_anti").hint(
            "rebalance"
        ).write.parquet(temp_path)
        manifest.publish_from(temp_path)
