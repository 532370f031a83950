"""CLI commands. Each takes paths and simple options, and returns an exit code if it can fail without raising."""

import inspect
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from quotemill.analytics import queries as analytics_queries
from quotemill.functions.times import utc_now
from quotemill.models import queries as model_queries
from quotemill.monitoring import loads, polls, raw_files
from quotemill.monitoring import queries as monitoring_queries
from quotemill.operators import queries as operator_queries
from quotemill.operators.staging import preview_staged, with_poll_times
from quotemill.plans import extract as extract_jobs
from quotemill.plans import load as load_jobs
from quotemill.plans import queries as job_queries
from quotemill.plans import stage as stage_jobs
from quotemill.plans import upkeep
from quotemill.plans.catalog import catalog_raw_zone
from quotemill.plans.directory import refresh_directory
from quotemill.plans.quarantine import quarantine_raw_files
from quotemill.plans.refresh import refresh_new_polls
from quotemill.plans.salvage import salvage_files
from quotemill.schemas import FACT_SCHEMA, POLL_LOG_SCHEMA, TABLE_SCHEMAS
from quotemill.sources import queries as source_queries
from quotemill.sources.jdbc_warehouse import FACT_TABLE, JdbcSettings, JdbcWarehouse
from quotemill.sources.listing import read_files
from quotemill.sources.processed_zone import read_processed_zone, stream_processed_zone
from quotemill.sources.quote_service import (
    HttpTransport,
    QuoteService,
    build_watchlist_requests,
)
from quotemill.sources.raw_zone import (
    decode_quotes,
    read_lines,
    list_stored_objects,
    stream_lines,
)
from quotemill.sources.storage import file_stream_reader
from quotemill.sources.versioned_table import VersionedTable
from quotemill.sources.warehouse import ParquetWarehouse, Warehouse
from quotemill.streaming import delivery, polling
from quotemill.streaming import queries as stream_queries
from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.outages import Incidents
from quotemill.streaming.quotes import CurrentPrices, DistinctQuotes, HourlyCandles
from quotemill.streaming.runner import Progress

# Read credentials from environment variables to keep them out of process lists and shell history.
_CREDENTIAL_ENV_VARS = {
    "user": "QUOTEMILL_DB_USER",
    "password": "QUOTEMILL_DB_PASSWORD",
}


def extract(
    spark: SparkSession,
    watchlists: str,
    endpoint: str,
    raw_zone: str,
    snapshots: str,
    connections: int = 8,
    per_watchlist: bool = False,
) -> int:
    """Poll every watchlist once, land the responses and update the daily CSV snapshots."""
    service = QuoteService(HttpTransport(endpoint), max_concurrent=connections)
    requests_df = build_watchlist_requests(
        _read(spark, TABLE_SCHEMAS["watchlists"], watchlists)
    )
    report = extract_jobs.extract(
        requests_df,
        service,
        raw_zone,
        snapshots,
        utc_now(),
        per_watchlist=per_watchlist,
    )
    return _report_polls(report)


def land(
    spark: SparkSession, poll_log: str, raw_zone: str, run_id: str | None = None
) -> int:
    """Land recorded polls in the raw zone."""
    return _report_polls(
        extract_jobs.extract_raw_json(
            _read(spark, POLL_LOG_SCHEMA, poll_log), raw_zone, run_id
        )
    )


def snapshot(
    spark: SparkSession, poll_log: str, snapshots: str, per_watchlist: bool = False
) -> None:
    """Update the daily CSV snapshots from recorded polls."""
    extract_jobs.extract_daily_csv(
        _read(spark, POLL_LOG_SCHEMA, poll_log), snapshots, per_watchlist=per_watchlist
    )


def manifest(spark: SparkSession, raw_zone: str, output: str | None = None) -> None:
    """List the raw zone's files and bundled polls with their sizes and poll timestamps."""
    _write_or_show(raw_files.manifest(list_stored_objects(spark, raw_zone)), output)


def confirm(
    spark: SparkSession, poll_log: str, raw_zone: str, output: str | None = None
) -> None:
    """Check that each logged poll's response is in the raw zone, and report the reason if it is missing."""
    _write_or_show(
        polls.get_upload_statuses(_read(spark, POLL_LOG_SCHEMA, poll_log), raw_zone),
        output,
    )


def catalog(
    spark: SparkSession,
    raw_zone: str,
    database: str,
    prefix: str = "raw_",
    output: str | None = None,
) -> None:
    """Infer the raw zone's schema and register the zone as a catalog table."""
    _write_or_show(catalog_raw_zone(spark, raw_zone, database, prefix), output)


def directory(
    spark: SparkSession, poll_log: str, raw_zone: str, database: str, output: str
) -> None:
    """Land new polls, catalog the raw zone, and rebuild the coin directory from it."""
    refresh_directory(
        _read(spark, POLL_LOG_SCHEMA, poll_log), raw_zone, database, output
    )


def stage(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    clock: datetime | None = None,
    recover_times: bool = False,
    preview: bool = False,
) -> None:
    """Stage all records in the raw zone, overwriting the processed zone."""
    load_time = clock or utc_now()
    if preview:
        raw_df = decode_quotes(read_lines(spark, raw_zone))
        _write_or_show(
            preview_staged(
                with_poll_times(raw_df) if recover_times else raw_df, load_time
            ),
            None,
        )
    else:
        stage_jobs.stage_raw_zone(
            spark, raw_zone, processed_zone, load_time, recover_times=recover_times
        )


def stage_new(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    checkpoint: str,
    every: str | None = None,
    recover_times: bool = False,
) -> None:
    """Incrementally stage new raw files, appending to the processed zone."""
    progress = Progress(checkpoint, every)
    stream = delivery.stage_new_files(
        spark, raw_zone, processed_zone, progress, recover_times=recover_times
    )
    stream.awaitTermination()


def restage(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    since: datetime | None = None,
    recover_times: bool = False,
) -> None:
    """Rebuild the processed zone's daily partitions affected by late-arriving files."""
    raw_df = decode_quotes(read_lines(spark, raw_zone))
    stage_jobs.restage_days(
        with_poll_times(raw_df) if recover_times else raw_df,
        processed_zone,
        utc_now(),
        since,
    )


def backfill(
    spark: SparkSession, snapshots: str, processed_zone: str, rejects: str
) -> None:
    """Stage an archive of CSV snapshots as fact rows."""
    stage_jobs.backfill_snapshots(
        read_files(spark, snapshots), processed_zone, rejects, utc_now()
    )


def quarantine(spark: SparkSession, raw_zone: str, output: str) -> None:
    """Quarantine raw records that are dropped or have a measure nulled during staging, with the reasons."""
    quarantine_raw_files(read_files(spark, raw_zone), output).groupBy(
        "reason"
    ).count().show()


def salvage(
    spark: SparkSession, raw_zone: str, output: str, clock: datetime | None = None
) -> None:
    """Recover complete quotes from truncated, pretty-printed or partially malformed raw files."""
    salvage_files(read_files(spark, raw_zone), output, clock or utc_now())


def load(
    spark: SparkSession,
    processed_zone: str,
    warehouse: str,
    table: str = FACT_TABLE,
    run_id: str | None = None,
) -> int:
    """Validate the processed zone and append all of its rows to the warehouse."""
    return _report_load(
        load_jobs.load_processed_zone(
            spark, processed_zone, _open(spark, warehouse, table), run_id
        )
    )


def load_new(
    spark: SparkSession, processed_zone: str, warehouse: str, table: str = FACT_TABLE
) -> int:
    """Validate and append the rows staged since the last successful load."""
    staged_df = read_processed_zone(spark, processed_zone)
    return _report_load(
        load_jobs.load_new_rows(staged_df, _open(spark, warehouse, table))
    )


def load_stream(
    spark: SparkSession,
    processed_zone: str,
    warehouse: str,
    rejects: str,
    checkpoint: str,
    table: str = FACT_TABLE,
    every: str | None = None,
) -> None:
    """Append staged files to the warehouse as they arrive, exactly once."""
    staged_df = stream_processed_zone(spark, processed_zone)
    target = _open(spark, warehouse, table)
    delivery.load_stream(
        staged_df, target, rejects, Progress(checkpoint, every)
    ).awaitTermination()


def resume(
    spark: SparkSession,
    processed_zone: str,
    warehouse: str,
    rejects: str,
    table: str = FACT_TABLE,
) -> None:
    """Resume an interrupted load by appending the staged rows missing from the warehouse."""
    print(
        load_jobs.resume_load(
            read_processed_zone(spark, processed_zone),
            _open(spark, warehouse, table),
            rejects,
        )
    )


def refresh(
    spark: SparkSession,
    poll_log: str,
    raw_zone: str,
    processed_zone: str,
    warehouse: str,
    clock: datetime | None = None,
    table: str = FACT_TABLE,
) -> int:
    """Land, stage and load the recorded polls not processed by an earlier refresh."""
    target = _open(spark, warehouse, table)
    return _report_load(
        refresh_new_polls(
            spark, poll_log, raw_zone, processed_zone, target, clock or utc_now()
        )
    )


def verify(spark: SparkSession, warehouse: str, table: str = FACT_TABLE) -> None:
    """Show the five most recently loaded rows."""
    _write_or_show(loads.verify_load(_open(spark, warehouse, table)), None)


def export(
    spark: SparkSession, warehouse: str, output: str, table: str = FACT_TABLE
) -> None:
    """Export the warehouse table to Parquet."""
    load_jobs.export_warehouse(_open(spark, warehouse, table), output)


def upsert(
    spark: SparkSession, processed_zone: str, warehouse: str, rejects: str
) -> None:
    """Upsert the processed zone into a Parquet warehouse, keeping one row per coin and source timestamp."""
    merged_df = upkeep.upsert(
        read_processed_zone(spark, processed_zone),
        ParquetWarehouse(spark, warehouse),
        rejects,
    )
    merged_df.groupBy("merge_action").count().show()


def dedup(spark: SparkSession, warehouse: str, table: str = FACT_TABLE) -> None:
    """Rewrite the warehouse to remove duplicate rows appended by reruns."""
    upkeep.deduplicate(_open(spark, warehouse, table))


def retain(
    spark: SparkSession,
    warehouse: str,
    archive: str,
    cutoff: datetime,
    table: str = FACT_TABLE,
) -> None:
    """Move old warehouse rows to a Parquet archive, leaving one closing quote per coin and day."""
    upkeep.archive_old_rows(
        _open(spark, warehouse, table), ParquetWarehouse(spark, archive), cutoff
    )


def compact(
    spark: SparkSession, raw_zone: str, archive: str, output: str | None = None
) -> None:
    """Compact the raw zone's small files into a few bundles per day."""
    _write_or_show(upkeep.compact_files(read_files(spark, raw_zone), archive), output)


def unused(spark: SparkSession, location: str) -> None:
    """List the folders that an idle Parquet warehouse or live table no longer needs."""
    for folder in VersionedTable(spark, location, FACT_SCHEMA).unused_folders():
        print(folder)


def poll(
    spark: SparkSession,
    watchlists: str,
    endpoint: str,
    raw_zone: str,
    poll_log: str,
    checkpoint: str,
    every: str = "1 minute",
    connections: int = 8,
) -> None:
    """Continuously poll each watchlist on its own schedule."""
    service = QuoteService(HttpTransport(endpoint), max_concurrent=connections)
    requests_df = build_watchlist_requests(
        _read(spark, TABLE_SCHEMAS["watchlists"], watchlists)
    )
    clock = polling.wall_clock(spark)
    progress = Progress(checkpoint, every)
    polling.poll_on_timers(
        clock, requests_df, service, raw_zone, poll_log, progress
    ).awaitTermination()


def follow(
    spark: SparkSession,
    kind: str,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a live table of distinct quotes, hourly candles, current prices, alerts or incidents."""
    table_class, open_stream = LIVE_TABLES[kind]
    table = table_class(spark, output)
    table.follow(
        open_stream(spark, source), Progress(checkpoint, every)
    ).awaitTermination()
    _write_or_show(table.read(), None)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a report, analysis, model or job by name over a folder of tables."""
    _write_or_show(QUERIES[name](spark, data), output)


def _read(spark: SparkSession, schema: StructType, location: str) -> DataFrame:
    return spark.read.schema(schema).parquet(location, recursiveFileLookup=True)


def _open(spark: SparkSession, warehouse: str, table: str) -> Warehouse:
    if not warehouse.startswith("jdbc:"):
        return ParquetWarehouse(spark, warehouse)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return JdbcWarehouse(spark, JdbcSettings(warehouse, table, credentials))


def _stream_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    return with_poll_times(decode_quotes(stream_lines(spark, raw_zone)))


def _stream_poll_log(spark: SparkSession, poll_log: str) -> DataFrame:
    return (
        file_stream_reader(spark)
        .schema(TABLE_SCHEMAS["api_responses"])
        .parquet(poll_log)
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _report_polls(report: DataFrame) -> int:
    counts = dict(report.groupBy("outcome").count().collect())
    print(counts)
    if "failed" in counts and "cause" in report.columns:
        report.dropna(subset="cause").groupBy("cause").count().orderBy(
            desc("count")
        ).show(truncate=False)
    return int("failed" in counts)


def _report_load(report: load_jobs.LoadReport) -> int:
    print(report)
    return report.exit_code


COMMANDS = (
    extract,
    poll,
    land,
    snapshot,
    manifest,
    confirm,
    catalog,
    directory,
    quarantine,
    salvage,
    stage,
    stage_new,
    restage,
    backfill,
    load,
    load_new,
    load_stream,
    resume,
    refresh,
    verify,
    export,
    upsert,
    dedup,
    retain,
    compact,
    unused,
    follow,
    query,
)

LIVE_TABLES = {
    "quotes": (DistinctQuotes, _stream_raw_zone),
    "candles": (HourlyCandles, _stream_raw_zone),
    "prices": (CurrentPrices, stream_processed_zone),
    "alerts": (PriceAlerts, stream_processed_zone),
    "incidents": (Incidents, _stream_poll_log),
}

QUERIES = {
    name: function
    for module in (
        source_queries,
        operator_queries,
        job_queries,
        stream_queries,
        monitoring_queries,
        analytics_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
