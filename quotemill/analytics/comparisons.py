"""Price changes over a lookback period and cross rates between coins.

Both are as-of lookups. They sort probe and reference rows into a single timeline instead of using
a range join, so their cost does not depend on how many points fall within the tolerance.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    when,
)

from quotemill.operators.series import price_points, compute_time_slices
from quotemill.operators.slices import Slices, running_max, next_non_null
from quotemill.schemas import DOUBLE, TEXT, TIME, struct
from quotemill.workspace import materialize, create_empty_df

_MAX_BASE_AGE = timedelta(hours=24)
_CROSS_RATES_SCHEMA = struct(
    coin_id=TEXT,
    source_timestamp=TIME,
    base_id=TEXT,
    base_timestamp=TIME,
    cross_rate=DOUBLE,
)


def compute_price_changes(
    facts: DataFrame,
    lookback: timedelta = timedelta(hours=24),
    tolerance: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compare each price with the same coin's price nearest to `lookback` earlier, if one is within `tolerance`."""
    ts = col("source_timestamp")
    price = col("price_usd")
    is_probe = col("is_asking")

    # Emit each point twice: as a reference row at its own timestamp and as a probe row at its lookback timestamp.
    points = materialize(price_points(facts), "points")
    timeline = points.withColumn("is_asking", explode(lit([False, True]))).withColumns(
        {
            "source_timestamp": when(is_probe, ts - lit(lookback)).otherwise(ts),
            "answer": when(~is_probe, F.struct(ts, price)),
        }
    )
    with_neighbours = compute_time_slices(timeline).with_running(
        timeline, before=running_max(col("answer")), after=next_non_null("answer")
    )
    before, after = col("before"), col("after")
    gap_before = ts - before.source_timestamp
    gap_after = after.source_timestamp - ts
    min_gap = least(gap_before, gap_after)
    base = col("base")
    return (
        with_neighbours.filter(is_probe)
        .withColumn(
            "base",
            when(
                min_gap <= lit(tolerance),
                when(gap_before == min_gap, before).otherwise(after),
            ),
        )
        .select(
            "coin_id",
            (ts + lit(lookback)).alias("source_timestamp"),
            price,
            base.source_timestamp.alias("base_timestamp"),
            base.price_usd.alias("base_usd"),
            (price / base.price_usd).alias("price_ratio"),
        )
    )


def compute_most_quoted_cross_rates(facts: DataFrame, num_bases: int = 2) -> DataFrame:
    """Compute cross rates against the `num_bases` coins with the most price points, breaking ties by smallest id."""
    points = _get_market_price_points(facts)
    point_counts = points.groupBy("coin_id").count().orderBy(desc("count"), "coin_id")
    return _compute_asof_rates(
        points, [coin_id for coin_id, _ in point_counts.take(num_bases)], _MAX_BASE_AGE
    )


def compute_cross_rates(
    facts: DataFrame, base_ids: Sequence[str], max_age: timedelta = _MAX_BASE_AGE
) -> DataFrame:
    """Convert every price to units of each base coin, using the latest base price no older than `max_age`."""
    return _compute_asof_rates(_get_market_price_points(facts), base_ids, max_age)


def _get_market_price_points(facts: DataFrame) -> DataFrame:
    """Return all price points with a constant `market` key so that all coins share a single timeline."""
    return materialize(price_points(facts).withColumn("market", lit(0)), "points")


def _compute_asof_rates(
    points: DataFrame, base_ids: Sequence[str], max_age: timedelta
) -> DataFrame:
    """Forward-fill each base coin's price and divide the other coins' prices by it."""
    if not base_ids:
        return create_empty_df(points.sparkSession, _CROSS_RATES_SCHEMA)
    coin = col("coin_id")
    ts = col("source_timestamp")
    price = col("price_usd")
    base = col("base")
    point = F.struct(ts, price)
    base_cols = {
        f"base_{i}": when(coin == base_id, point) for i, base_id in enumerate(base_ids)
    }
    base_map = map_from_arrays(lit(list(base_ids)), array(*base_cols))
    return (
        Slices.balancing(points, "market", "source_timestamp")
        .with_greatest_as_of(points, base_cols)
        .select(coin, ts, price, explode(base_map).alias("base_id", "base"))
        .filter((coin != col("base_id")) & (ts - base.source_timestamp <= lit(max_age)))
        .select(
            coin,
            ts,
            "base_id",
            base.source_timestamp.alias("base_timestamp"),
            (price / base.price_usd).alias("cross_rate"),
        )
    )
