"""Data quality checks for price errors that load validation does not catch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    lit,
    size,
    struct,
    when,
)

from quotemill.functions.binding import let
from quotemill.functions.measures import array_median
from quotemill.functions.times import reverse_time_key
from quotemill.operators.series import (
    price_points,
    filter_priced_quotes,
    compute_time_slices,
)
from quotemill.schemas import OBSERVATION_KEY


def find_frozen_price_runs(
    facts: DataFrame, min_points: int = 5, min_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find long runs of an unchanged price, which indicate a stale feed or a pegged coin."""
    is_long_run = (col("points") >= min_points) & (
        col("run_end") - col("run_start") >= lit(min_duration)
    )
    runs = compute_time_slices(facts).runs(
        price_points(facts), "price_usd", keep=is_long_run
    )
    return runs.select("coin_id", "run_start", "run_end", "price_usd", "points")


def find_price_revisions(facts: DataFrame) -> DataFrame:
    """Find observations whose price differs between their first and latest load, using each load's highest price."""
    load_date = col("load_date")
    price = col("price_usd")
    first = col("first")
    last = col("last")
    return (
        filter_priced_quotes(facts)
        .filter(load_date.isNotNull())
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(struct(reverse_time_key(load_date), price, load_date)).alias("first"),
            F.max(struct(load_date, price)).alias("last"),
        )
        .filter(first.price_usd != last.price_usd)
        .select(
            *OBSERVATION_KEY,
            first.load_date.alias("first_loaded"),
            first.price_usd.alias("first_usd"),
            last.load_date.alias("last_loaded"),
            last.price_usd.alias("last_usd"),
        )
    )


def find_price_spikes(
    facts: DataFrame, max_ratio: float = 3.0, radius: int = 3
) -> DataFrame:
    """Find prices that differ by a factor above `max_ratio` from the median of the `radius` points on either side.

    A point needs more than `radius` neighbours in total, and so at least one on each side. Otherwise
    a genuine level shift would be flagged.
    """
    price = col("price_usd")

    def is_spike(neighbours: Column) -> Column:
        # A min/max check rules out nearly every point before the sort needed for the median.
        is_candidate = (price / array_min(neighbours) > max_ratio) | (
            price / array_max(neighbours) < 1 / max_ratio
        )
        is_outlier = let(
            price / array_median(neighbours),
            lambda ratio: (ratio > max_ratio) | (ratio < 1 / max_ratio),
        )
        return when(
            is_candidate, (size(array_compact(neighbours)) > radius) & is_outlier
        ).otherwise(False)

    return (
        compute_time_slices(facts)
        .where_neighbours(price_points(facts), "price_usd", radius, is_spike)
        .select(
            *OBSERVATION_KEY,
            price,
            array_median(col("neighbours")).alias("typical_usd"),
        )
        .withColumn("price_ratio", price / col("typical_usd"))
    )
