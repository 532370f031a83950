"""Readers for the processed zone, which stores staged fact rows as Parquet files."""

import logging
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.object_keys import (
    file_name,
    get_parent_folder,
    is_hidden,
    is_parquet,
)
from quotemill.operators.staging import conform_to_facts
from quotemill.schemas import FACT_SCHEMA, TEXT, struct
from quotemill.sources.listing import (
    STREAM_LOG,
    list_files,
    literal_path,
    copy_to_visible_paths,
)
from quotemill.sources.storage import StoragePath, file_stream_reader
from quotemill.workspace import create_empty_df

_log = logging.getLogger(__name__)

_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
_NO_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_TASK_FILE_NAME = r"\Apart-\d+-\p{XDigit}{8}-"


def read_processed_zone(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read all `.parquet` files as load-ready fact rows with their `object_key`.

    Files may have different schemas, and hidden files are included. Only uncommitted task output
    is skipped. Returns an empty DataFrame if the zone is missing or empty.
    """
    conformed_dfs = [
        conform_to_facts(_with_object_key(scan), "object_key")
        for scan in _build_scans(spark, location)
    ]
    return (
        reduce(DataFrame.unionByName, conformed_dfs)
        if conformed_dfs
        else create_empty_df(spark, struct(FACT_SCHEMA, object_key=TEXT))
    )


def stream_processed_zone(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the zone's `.parquet` files using `FACT_SCHEMA`, adding an `object_key` column."""
    return _with_object_key(
        file_stream_reader(spark, files_per_batch)
        .schema(FACT_SCHEMA)
        .options(**_FILE_OPTIONS)
        .parquet(location)
    )


def _with_object_key(df: DataFrame) -> DataFrame:
    return df.withColumn("object_key", col("_metadata.file_path"))


def _build_scans(spark: SparkSession, location: str) -> list[DataFrame]:
    """Build scans that together read each file in the zone exactly once."""
    object_key = col("object_key")
    files_df = list_files(spark, location).filter(is_parquet(object_key))
    is_stream_output = col("stream_folder") & file_name(object_key).rlike(
        _TASK_FILE_NAME
    )
    stream_file_counts = (
        files_df.filter(is_stream_output)
        .groupBy(get_parent_folder(object_key))
        .count()
        .collect()
    )
    batch_files_df = files_df.filter(~is_stream_output & ~is_hidden(object_key))
    hidden_files_df = files_df.filter(is_hidden(object_key))
    if stream_file_counts or StoragePath(spark, f"{location}/{STREAM_LOG}").exists():
        # A single scan would either read only the files in a stream's metadata log or ignore the log entirely.
        paths = [path for (path,) in batch_files_df.select(object_key).collect()]
    else:
        paths = [
            location,
            *(
                path
                for (path,) in batch_files_df.select("hidden_folder")
                .dropna()
                .distinct()
                .collect()
            ),
        ]
    if not hidden_files_df.isEmpty():
        paths.append(copy_to_visible_paths(hidden_files_df))
    committed_scans = [
        scan
        for folder, count in stream_file_counts
        for scan in _scan_committed_files(spark, folder, count)
    ]
    return committed_scans + (_read_batches(spark, paths) if paths else [])


def _scan_committed_files(
    spark: SparkSession, stream_folder: str, task_file_count: int
) -> list[DataFrame]:
    scans = _read_batches(spark, [stream_folder])
    if (
        uncommitted_count := task_file_count
        - sum(len(scan._jdf.inputFiles()) for scan in scans)
    ) > 0:
        _log.warning(
            "skipping %d task files in %s that its stream has not committed",
            uncommitted_count,
            stream_folder,
        )
    return scans


def _read_batches(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Return one scan per contiguous group of files with compatible schemas.

    Spark's schema merging handles different columns but not conflicting types. Files with the same schema
    version sort together, so bisecting the list on a conflict separates them quickly.
    """
    paths = list(map(literal_path, paths))
    try:
        return [spark.read.options(**_FILE_OPTIONS, mergeSchema="true").parquet(*paths)]
    except AnalysisException as error:
        if error.getCondition() not in _NO_DATA_ERRORS:
            raise
        return []
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    files = sorted(
        map(
            unquote,
            spark.read.schema(FACT_SCHEMA)
            .options(**_FILE_OPTIONS)
            .parquet(*paths)
            .inputFiles(),
        )
    )
    midpoint = len(files) // 2
    return _read_batches(spark, files[:midpoint]) + _read_batches(
        spark, files[midpoint:]
    )
