"""Poll the quote service and write the responses to the raw JSON zone and the daily CSV snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when, xxhash64

from quotemill.functions.times import utc_literal
from quotemill.operators.groups import top_row_per_group
from quotemill.operators.snapshots import (
    DEFAULT_SOURCE,
    parse_successful_polls,
    explode_coins,
    get_latest_daily_polls,
    add_provenance,
)
from quotemill.schemas import FACT_CURRENCY, POLL_LOG_SCHEMA
from quotemill.sources.quote_service import QuoteService, has_json_response, is_success
from quotemill.sources.raw_zone import find_payloads, land_payloads
from quotemill.sources.snapshot_csv import read_snapshots, overwrite_day_partitions
from quotemill.sources.storage import StoragePath
from quotemill.workspace import materialize


def poll(
    request_rows: DataFrame,
    service: QuoteService,
    polled_at: datetime,
    poll_log: str | None = None,
) -> DataFrame:
    """Send the watchlist requests once and return `POLL_LOG_SCHEMA` rows, persisted to `poll_log` if given."""
    poll_ts = utc_literal(polled_at)
    id_cols = {
        "poll_id": xxhash64("watchlist_id", poll_ts),
        "response_id": xxhash64("watchlist_id", "ids", poll_ts),
    }
    return service.send(
        request_rows.withColumns({"polled_at": poll_ts, **id_cols}), poll_log
    ).select(*POLL_LOG_SCHEMA.names)


def filter_landable_polls(responses: DataFrame) -> DataFrame:
    """Keep the polls eligible for the raw zone: USD polls with a JSON response."""
    return responses.filter((col("vs_currency") == FACT_CURRENCY) & has_json_response())


def extract_raw_json(
    responses: DataFrame, raw_zone: str, landing_id: str | None = None
) -> DataFrame:
    """Land the full payloads of successful USD polls and report each poll's `outcome`.

    The outcome is 'landed' (with `file_name` and `payload` read back from storage), 'skipped' (another
    currency) or 'failed'. A failed poll writes nothing and does not block the others.
    """
    landing_path = land_payloads(filter_landable_polls(responses), raw_zone, landing_id)
    landed = find_payloads(responses.sparkSession, landing_path).select(
        "response_id",
        "watchlist_id",
        lit("landed").alias("outcome"),
        "file_name",
        "payload",
    )
    outcome = (
        when(col("vs_currency") == FACT_CURRENCY, "failed")
        .otherwise("skipped")
        .alias("outcome")
    )
    not_landed = responses.select("response_id", "watchlist_id", outcome).join(
        landed, "response_id", "left_anti"
    )
    return landed.unionByName(not_landed, allowMissingColumns=True)


def extract_daily_csv(
    responses: DataFrame,
    folder: str,
    source: str = DEFAULT_SOURCE,
    *,
    per_watchlist: bool = False,
) -> DataFrame:
    """Upsert the latest successful poll per watchlist and day as a CSV snapshot, and return all snapshots.

    Only day partitions with a successful poll are rewritten. Within them, a stored snapshot is kept if
    its watchlist has no successful poll in this batch, or only an older one. A multi-request poll is
    successful only if all of its requests succeeded.
    """
    spark = responses.sparkSession
    snapshots = add_provenance(
        explode_coins(get_latest_daily_polls(parse_successful_polls(responses))), source
    )
    if StoragePath(spark, folder).exists():
        stored = read_snapshots(spark, folder)
        snapshots = _merge_stored_snapshots(
            materialize(snapshots.select(*stored.columns), "snapshots"), stored
        )
    overwrite_day_partitions(snapshots, folder, per_watchlist=per_watchlist)
    return read_snapshots(spark, folder)


def _merge_stored_snapshots(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    affected_days = [
        day for (day,) in incoming.select("snapshot_date").distinct().collect()
    ]
    overlapping = stored.filter(col("snapshot_date").isin(affected_days))
    candidates = incoming.withColumn("is_fresh", lit(True)).unionByName(
        overlapping.withColumn("is_fresh", lit(False))
    )
    latest = top_row_per_group(
        candidates, ["watchlist_id", "snapshot_date"], "ingestion_timestamp", "is_fresh"
    )
    return candidates.join(latest, latest.columns, "left_semi")


def extract(
    request_rows: DataFrame,
    service: QuoteService,
    raw_zone: str,
    snapshot_folder: str,
    polled_at: datetime,
    *,
    source: str = DEFAULT_SOURCE,
    per_watchlist: bool = False,
) -> DataFrame:
    """Poll once, land the responses, update the day's snapshots and return the `extract_raw_json` report.

    For a failed request, `cause` is the error that prevented a response, the HTTP status, or 'not JSON'.
    """
    responses = poll(request_rows, service, polled_at)
    report = extract_raw_json(responses, raw_zone)
    extract_daily_csv(responses, snapshot_folder, source, per_watchlist=per_watchlist)
    status = col("http_status")
    cause = coalesce(
        "error",
        when(is_success(status), "not JSON").otherwise(concat(lit("HTTP "), status)),
    )
    report_with_cause = report.join(
        responses.select("response_id", cause.alias("cause")), "response_id"
    )
    return report_with_cause.withColumn(
        "cause", when(col("outcome") == "failed", col("cause"))
    )
