"""Latest quotes, daily prices and time-weighted average prices per coin."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    try_divide,
    when,
)

from quotemill.functions.measures import is_non_negative, is_positive
from quotemill.functions.times import to_utc_date, start_of_day, seconds_between
from quotemill.operators.groups import top_row_per_group
from quotemill.operators.series import (
    coin_day_window,
    get_daily_values,
    price_points,
    filter_priced_quotes,
    quote_day,
    compute_time_slices,
    filter_timestamped_quotes,
)
from quotemill.operators.slices import next_non_null
from quotemill.operators.staging import normalize_missing
from quotemill.schemas import FACT_SCHEMA, MEASURES, OBSERVATION_KEY


def newest_quotes(facts: DataFrame) -> DataFrame:
    """Return each coin's latest priced quote by source timestamp. Late-arriving older quotes never replace it."""
    quotes = normalize_missing(filter_priced_quotes(facts))
    latest = top_row_per_group(
        quotes, ["coin_id"], "source_timestamp", "load_date", *MEASURES, "coin_symbol"
    )
    return latest.select(*FACT_SCHEMA.names)


def build_daily_candles(facts: DataFrame) -> DataFrame:
    """Build daily OHLC candles per coin. Volume is a rolling total, so the day's last value is used."""
    ts = col("source_timestamp")
    price = col("price_usd")
    volume = col("volume_24h_usd")
    points = (
        filter_timestamped_quotes(facts)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(when(is_positive(price), price)).alias("price_usd"),
            F.max(when(is_non_negative(volume), volume)).alias("volume_24h_usd"),
        )
    )
    priced_at = when(price.isNotNull(), ts)
    return (
        points.groupBy("coin_id", quote_day())
        .agg(
            min_by(price, priced_at).alias("open_usd"),
            F.max(price).alias("high_usd"),
            F.min(price).alias("low_usd"),
            max_by(price, priced_at).alias("close_usd"),
            count(price).alias("points"),
            max_by(volume, when(volume.isNotNull(), ts)).alias("volume_24h_usd"),
        )
        .filter(col("points") > 0)
    )


def forward_fill_closes(facts: DataFrame) -> DataFrame:
    """Forward-fill daily closes between each coin's first and last day; `age_days` is the age of each close."""
    days_held = coalesce(
        datediff(lead("quote_day").over(coin_day_window()), "quote_day"), lit(1)
    )
    return (
        get_daily_values(facts, "price_usd")
        .withColumn("days_held", days_held)
        .withColumn("age_days", explode(sequence(lit(0), col("days_held") - 1)))
        .select(
            "coin_id",
            date_add("quote_day", "age_days").alias("quote_day"),
            col("price_usd").alias("close_usd"),
            "age_days",
        )
    )


def compute_time_weighted_averages(
    facts: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute daily time-weighted average prices (TWAP). Each price is valid until the next, up to `max_age`."""
    start = col("source_timestamp")
    end = col("held_until")
    day = col("quote_day")
    seconds = col("seconds")
    spans = (
        compute_time_slices(facts)
        .with_running(
            price_points(facts),
            filter_priced_quotes(facts),
            next_point=next_non_null("source_timestamp"),
        )
        .withColumn("held_until", least("next_point", start + lit(max_age)))
    )
    day_overlap = seconds_between(
        greatest(start, start_of_day(day)), least(end, start_of_day(date_add(day, 1)))
    )
    weight = seconds.cast("double") / 86_400
    return (
        spans.withColumn(
            "days_on",
            explode(sequence(lit(0), datediff(to_utc_date(end), to_utc_date(start)))),
        )
        .withColumn("quote_day", date_add(to_utc_date(start), "days_on"))
        .withColumn("seconds", day_overlap)
        .groupBy("coin_id", "quote_day")
        .agg(
            try_divide(F.sum(col("price_usd") * weight), F.sum(weight)).alias(
                "average_usd"
            ),
            F.sum(seconds).cast("double").alias("covered_seconds"),
        )
        .filter(col("covered_seconds") > 0)
    )
