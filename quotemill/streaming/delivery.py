"""Streaming staging and load jobs that process each file exactly once, even across restarts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.staging import get_loadable_rows, stage_quotes, with_poll_times
from quotemill.operators.validation import is_too_long
from quotemill.sources.raw_zone import decode_quotes, stream_lines
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import Progress
from quotemill.workspace import write_rejected_rows


def stage_new_files(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    progress: Progress,
    load_time: datetime | None = None,
    *,
    recover_times: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stage records from new raw files and append them to the processed zone.

    `load_date` is set to `load_time`, defaulting to the micro-batch timestamp. Existing rows keep
    their `load_date`, which `load_new_rows` relies on to identify new rows.
    """
    raw_df = decode_quotes(stream_lines(spark, raw_zone, files_per_batch))
    staged_df = stage_quotes(
        with_poll_times(raw_df) if recover_times else raw_df, load_time
    )
    return progress.writer(staged_df).format("parquet").start(processed_zone)


def load_stream(
    staged_df: DataFrame, warehouse: Warehouse, reject_folder: str, progress: Progress
) -> StreamingQuery:
    """Append a stream of staged rows to the warehouse with exactly-once semantics.

    Rows that exceed the table's length limits go to `reject_folder`. Batches are not checked for lost
    measures, because the result would depend on arbitrary micro-batch boundaries.
    """

    def load_batch(batch_df: DataFrame, batch_key: str) -> None:
        write_rejected_rows(batch_df.filter(is_too_long()), reject_folder, batch_key)
        warehouse.append(
            batch_df.filter(~is_too_long()),
            batch_key,
            series=progress.stream_id(batch_df.sparkSession),
        )

    warehouse.create_if_absent()
    return progress.for_each_batch(get_loadable_rows(staged_df), load_batch)
