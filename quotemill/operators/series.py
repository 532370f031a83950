"""Price point and daily time series used by all analytics.

The warehouse contains duplicates, gaps and invalid values. Both series start with a partial aggregation
before the shuffle, so duplicates are cheap and never change a result. A coin's daily series has at most
one row per calendar day regardless of poll frequency, so windows partitioned by coin are safe on it. Its
price points are unbounded and are processed with `Slices`.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    datediff,
    lag,
    log,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from quotemill.functions.measures import is_non_negative, is_positive
from quotemill.functions.times import to_utc_date
from quotemill.operators.slices import Slices
from quotemill.schemas import OBSERVATION_KEY

# Statistics on fewer daily returns than this are mostly noise.
MIN_RETURNS = 30


def filter_timestamped_quotes(facts: DataFrame) -> DataFrame:
    """Keep rows with a non-empty coin ID and a non-null source timestamp."""
    return facts.filter((col("coin_id") != "") & col("source_timestamp").isNotNull())


def filter_priced_quotes(facts: DataFrame) -> DataFrame:
    """Keep timestamped quotes with a finite, positive price."""
    return filter_timestamped_quotes(facts).filter(is_positive(col("price_usd")))


def price_points(facts: DataFrame) -> DataFrame:
    """Deduplicate to one price per coin and source timestamp, keeping the highest when loads conflict."""
    return (
        filter_priced_quotes(facts)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("price_usd").alias("price_usd"))
    )


def compute_time_slices(facts: DataFrame) -> Slices:
    """Compute time slice boundaries for coins with too many quotes for one task."""
    return Slices.balancing(facts, *OBSERVATION_KEY)


def quote_day() -> Column:
    return to_utc_date(col("source_timestamp")).alias("quote_day")


def get_daily_values(
    facts: DataFrame, *measures: str, zero_counts_for: str | None = None
) -> DataFrame:
    """Return each measure's latest finite, positive value per coin and UTC `quote_day`, taking the highest on ties.

    A day is included if any measure has a valid value. Zero is also valid for the measure named by `zero_counts_for`.
    """
    is_valid = {
        name: (is_non_negative if name == zero_counts_for else is_positive)(col(name))
        for name in measures
    }
    latest = [
        F.max(when(is_valid[name], struct("source_timestamp", name)))[name].alias(name)
        for name in measures
    ]
    quotes = filter_timestamped_quotes(facts).filter(
        reduce(operator.or_, is_valid.values())
    )
    return quotes.groupBy("coin_id", quote_day()).agg(*latest)


def coin_day_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by day. Range frames are measured in calendar days."""
    return Window.partitionBy("coin_id").orderBy(unix_date("quote_day"))


def previous_day_value(column: Column | str) -> Column:
    """Return the coin's value of `column` on the previous calendar day, or null if that day is missing."""
    is_adjacent = datediff("quote_day", lag("quote_day").over(coin_day_window())) == 1
    return when(is_adjacent, lag(column).over(coin_day_window()))


def log_return() -> Column:
    """Compute ln(daily price / previous calendar day's price), or null if either is missing."""
    return log(col("price_usd") / previous_day_value("price_usd"))


def daily_returns(facts: DataFrame) -> DataFrame:
    """Return one row per coin and `quote_day` with a non-null `log_return`."""
    returns = get_daily_values(facts, "price_usd").select(
        "coin_id", "quote_day", log_return().alias("log_return")
    )
    return returns.filter(col("log_return").isNotNull())


def return_series(facts: DataFrame) -> DataFrame:
    """Collect date-ordered `returns` and their `days` since the Unix epoch for each coin with a closing price."""
    daily = get_daily_values(facts, "price_usd").withColumn("log_return", log_return())
    entry = when(
        col("log_return").isNotNull(),
        struct(unix_date("quote_day").alias("day"), "log_return"),
    )
    series = daily.groupBy("coin_id").agg(
        sort_array(collect_list(entry)).alias("series")
    )
    return series.select(
        "coin_id",
        col("series.day").alias("days"),
        col("series.log_return").alias("returns"),
    )


def has_enough_returns() -> Column:
    """Check whether a `return_series` row has at least `MIN_RETURNS` returns."""
    return size("returns") >= MIN_RETURNS


def has_nonzero_return() -> Column:
    """Check whether a `return_series` row has any non-zero return."""
    return (array_min("returns") != 0) | (array_max("returns") != 0)
