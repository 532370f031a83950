"""Outage detection: sessionizes each watchlist's failed polls into incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import to_utc_date, epoch_seconds
from quotemill.schemas import LONG, TIME, struct
from quotemill.sources.quote_service import is_success
from quotemill.sources.versioned_table import VersionedTable
from quotemill.streaming.runner import BatchUpdate, Progress, list_partitions_since

_COUNT_COLUMNS = ("failures", "rate_limited", "timeouts")
_INCIDENT_SCHEMA = struct(
    watchlist_id=LONG,
    first_failure=TIME,
    last_failure=TIME,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
)


class Incidents:
    """Groups each watchlist's failures into incidents in which consecutive failures are at most `max_gap` apart.

    A late-arriving failure may extend an incident or merge two incidents.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_gap: timedelta = timedelta(minutes=90),
    ):
        self._table = VersionedTable(spark, location, _INCIDENT_SCHEMA)
        self._max_gap = max_gap

    def follow(self, responses_df: DataFrame, progress: Progress) -> StreamingQuery:
        """Start a query that updates the incidents from a stream of logged API responses."""
        status = col("http_status")
        failures_df = responses_df.filter(~is_success(status)).select(
            "watchlist_id",
            col("polled_at").alias("first_failure"),
            col("polled_at").alias("last_failure"),
            lit(1).cast("long").alias("failures"),
            status.eqNullSafe(429).cast("long").alias("rate_limited"),
            status.isNull().cast("long").alias("timeouts"),
        )
        return progress.for_each_batch(failures_df, self._apply)

    def read(self) -> DataFrame:
        return self._table.read()

    def _apply(self, failures_df: DataFrame, batch_key: str) -> None:
        update = BatchUpdate(self._table, to_utc_date(col("last_failure")), batch_key)
        earliest_failure = (
            None
            if update.is_applied()
            else failures_df.agg(F.min("first_failure")).first()[0]
        )
        if earliest_failure:
            affected_partitions = list_partitions_since(
                update.base, (earliest_failure - self._max_gap).date()
            )
            update.replace(
                affected_partitions,
                self._joined(
                    update.stored(affected_partitions).unionByName(failures_df)
                ),
            )

    def _joined(self, incidents_df: DataFrame) -> DataFrame:
        # Incidents that start in the same `max_gap` bucket always merge. Pre-aggregating them bounds each
        # watchlist's window partition by the time range rather than the number of failures.
        time_bucket = floor(
            epoch_seconds(col("first_failure")) / int(self._max_gap.total_seconds())
        )
        watchlist_window = Window.partitionBy("watchlist_id").orderBy("first_failure")
        previous_max_end = F.max("last_failure").over(
            watchlist_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized_df = (
            _combine(incidents_df, time_bucket)
            .withColumn(
                "is_new", col("first_failure") - previous_max_end > lit(self._max_gap)
            )
            .withColumn("number", count_if("is_new").over(watchlist_window))
        )
        return _combine(sessionized_df, col("number"))


def _combine(incidents_df: DataFrame, group_key: Column) -> DataFrame:
    aggregated_df = incidents_df.groupBy("watchlist_id", group_key).agg(
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    return aggregated_df.select(*_INCIDENT_SCHEMA.names)
