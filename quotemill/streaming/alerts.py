"""Streaming alerts for coins whose price has moved past a threshold since their previous alert."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import to_utc_date, start_of_day
from quotemill.operators.anchors import ANCHOR_SCHEMA, PriceBand
from quotemill.operators.series import (
    price_points,
    filter_priced_quotes,
    compute_time_slices,
)
from quotemill.operators.staging import get_loadable_rows
from quotemill.schemas import DOUBLE, OBSERVATION_KEY, TEXT, TIME, struct
from quotemill.sources.versioned_table import VersionedTable
from quotemill.streaming.runner import (
    BatchUpdate,
    MergedTable,
    Progress,
    list_partitions_since,
)
from quotemill.workspace import materialize

_POINT_SCHEMA = struct(coin_id=TEXT, source_timestamp=TIME, price_usd=DOUBLE)
_TEN_PERCENT_BAND = PriceBand(fall=0.9, rise=1.1)


class PriceAlerts:
    """Alerts when a price leaves the band around the coin's anchor (reference price) and becomes the new anchor.

    A late price point can change all subsequent alerts for its coin, so the points are stored too. Each batch
    replays each of its coins from that coin's earliest affected day, starting from the anchor in effect then.
    That anchor comes from the first stored alert on or after that day, falling back to the coin's current
    anchor, which is stored as one row per coin with a null timestamp. Earlier days are never read.
    """

    def __init__(
        self, spark: SparkSession, location: str, band: PriceBand = _TEN_PERCENT_BAND
    ):
        event_date = to_utc_date(col("source_timestamp"))
        self._points = MergedTable(
            VersionedTable(spark, f"{location}/points", _POINT_SCHEMA),
            event_date,
            price_points,
        )
        self._anchors = VersionedTable(spark, f"{location}/anchors", ANCHOR_SCHEMA)
        self._band = band

    def follow(self, staged_df: DataFrame, progress: Progress) -> StreamingQuery:
        """Start a query that updates the alerts from a stream of staged rows."""
        return progress.for_each_batch(
            filter_priced_quotes(get_loadable_rows(staged_df)).select(
                *_POINT_SCHEMA.names
            ),
            self._apply,
        )

    def read(self) -> DataFrame:
        ratio = col("price_usd") / col("anchor_usd")
        direction = when(ratio > 1, "up").otherwise("down").alias("direction")
        alerts_df = self._anchors.read().filter(col("anchor_usd").isNotNull())
        return alerts_df.select(
            *OBSERVATION_KEY,
            direction,
            "price_usd",
            "anchor_usd",
            ratio.alias("price_ratio"),
        )

    def _apply(self, quotes_df: DataFrame, batch_key: str) -> None:
        event_time = col("source_timestamp")
        replay_start = col("since")
        event_date = to_utc_date(event_time)
        update = BatchUpdate(
            self._anchors,
            coalesce(event_date.cast("string"), lit("standing")),
            batch_key,
        )
        if update.is_applied():
            return
        changed_coins_df = materialize(
            quotes_df.groupBy("coin_id").agg(F.min(event_date).alias("since")),
            "changed-coins",
        )
        earliest_date = changed_coins_df.agg(F.min(replay_start)).first()[0]
        if earliest_date is None:
            return
        self._points.add(quotes_df, batch_key)

        affected_partitions = list_partitions_since(update.base, earliest_date)
        existing_df = update.stored(affected_partitions).join(
            changed_coins_df, "coin_id", "left"
        )
        is_stale = replay_start.isNotNull() & (
            event_time.isNull() | (event_date >= replay_start)
        )
        recent_points_df = self._points.read(earliest_date)
        replay_points_df = (
            recent_points_df.join(changed_coins_df, "coin_id")
            .filter(event_date >= replay_start)
            .drop("since")
        )
        seeded_points_df = replay_points_df.unionByName(
            _get_opening_anchors(existing_df.filter(is_stale))
        )
        recomputed_df = materialize(
            self._band.anchors(seeded_points_df, compute_time_slices(recent_points_df)),
            "anchors",
        )

        current_anchors_df = recomputed_df.groupBy("coin_id").agg(
            max_by("price_usd", event_time).alias("price_usd")
        )
        merged_df = existing_df.filter(~is_stale).unionByName(
            recomputed_df.join(changed_coins_df, "coin_id").filter(
                event_date >= replay_start
            )
        )
        update.replace(
            affected_partitions,
            merged_df.drop("since").unionByName(
                current_anchors_df, allowMissingColumns=True
            ),
        )


def _get_opening_anchors(stale_anchors_df: DataFrame) -> DataFrame:
    """Return each coin's anchor as of the start of its `since` day, as a price point just before that day."""
    event_time = col("source_timestamp")
    anchor_price = when(event_time.isNull(), col("price_usd")).otherwise(
        col("anchor_usd")
    )
    previous_day_end = start_of_day(col("since")) - lit(timedelta(microseconds=1))
    opening_anchor = min_by(
        anchor_price, F.struct(event_time.isNull(), event_time)
    ).alias("price_usd")
    return (
        stale_anchors_df.groupBy("coin_id", previous_day_end.alias("source_timestamp"))
        .agg(opening_anchor)
        .filter("price_usd IS NOT NULL")
    )
