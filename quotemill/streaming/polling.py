"""Continuous polling of the quote service, with a separate timer for each watchlist."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import epoch_seconds, instant_to_utc, utc_literal
from quotemill.plans.extract import poll
from quotemill.sources.quote_service import QuoteService, has_json_response
from quotemill.sources.raw_zone import has_landed, land_payloads
from quotemill.sources.storage import StoragePath
from quotemill.streaming.runner import Progress


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a stream of contiguous one-second wall-clock intervals `(since, until]`."""
    now = instant_to_utc(col("timestamp"))
    ticks_df = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return ticks_df.select(
        (now - lit(timedelta(seconds=1))).alias("since"), now.alias("until")
    )


def poll_on_timers(
    clock: DataFrame,
    requests_df: DataFrame,
    service: QuoteService,
    raw_zone: str,
    poll_log: str,
    progress: Progress,
) -> StreamingQuery:
    """Send the due requests from `build_watchlist_requests` as `clock` advances, and land the responses.

    Every call, including failures, is logged under `poll_log` for the monitoring reports. The service
    only returns current quotes, so a timer that fired several times during an outage triggers one poll.
    """

    def poll_due_watchlists(intervals_df: DataFrame, batch_key: str) -> None:
        since, until = intervals_df.agg(F.min("since"), F.max("until")).first()
        if until is None or has_landed(requests_df.sparkSession, raw_zone, batch_key):
            return
        due_requests_df = requests_df.filter(_timer_count(until) > _timer_count(since))
        if not due_requests_df.isEmpty():
            responses_df = poll(
                due_requests_df, service, until, f"{poll_log}/batch={batch_key}"
            )
            land_payloads(responses_df.filter(has_json_response()), raw_zone, batch_key)

    # Create the folders up front so downstream streams can start before the first timer fires.
    for folder in (raw_zone, poll_log):
        StoragePath(clock.sparkSession, folder).make_folder()
    return progress.for_each_batch(clock, poll_due_watchlists)


def _timer_count(as_of: datetime) -> Column:
    """Return how many times a watchlist's timer has fired by `as_of`, or null if it has no timer.

    Each timer has a fixed phase offset, so watchlists with the same interval are not all polled at once.
    """
    interval_seconds = when(
        col("poll_minutes") > 0, col("poll_minutes").cast("long") * 60
    )
    offset_seconds = pmod(xxhash64("watchlist_id"), interval_seconds)
    return floor(
        (epoch_seconds(utc_literal(as_of)) + offset_seconds) / interval_seconds
    )
