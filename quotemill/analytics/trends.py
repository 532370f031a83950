"""Per-coin time series indicators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lag,
    sort_array,
    stddev_samp,
    try_divide,
    when,
)

from quotemill.functions.times import reverse_time_key
from quotemill.operators.matrices import to_padded_matrix
from quotemill.operators.series import (
    coin_day_window,
    get_daily_values,
    log_return,
    price_points,
    filter_priced_quotes,
    compute_time_slices,
)
from quotemill.operators.slices import SLICE_COL, running_max
from quotemill.schemas import DATE, DOUBLE, TEXT, struct

# Coins trade on every day of the year.
_TRADING_DAYS = 365

_EMA_SPANS = (12, 26)
_RSI_DAYS = 14
_TREND_INDICATORS_SCHEMA = struct(
    coin_id=TEXT,
    quote_day=DATE,
    close_usd=DOUBLE,
    ema_12=DOUBLE,
    ema_26=DOUBLE,
    rsi_14=DOUBLE,
)


def compute_rolling_stats(facts: DataFrame) -> DataFrame:
    """Return daily closes with log returns, 7- and 30-day moving averages and annualised 30-day volatility."""
    window_7d = coin_day_window().rangeBetween(-6, 0)
    window_30d = coin_day_window().rangeBetween(-29, 0)
    closes = get_daily_values(facts, "price_usd").withColumn("log_return", log_return())
    return closes.select(
        "coin_id",
        "quote_day",
        col("price_usd").alias("close_usd"),
        "log_return",
        avg("price_usd").over(window_7d).alias("mean_7d_usd"),
        avg("price_usd").over(window_30d).alias("mean_30d_usd"),
        (stddev_samp("log_return").over(window_30d) * _TRADING_DAYS**0.5).alias(
            "volatility_30d"
        ),
    )


def compute_max_drawdowns(facts: DataFrame) -> DataFrame:
    """Return each coin's maximum drawdown with its peak, trough and recovery timestamps."""
    timestamp = col("source_timestamp")
    price = col("price_usd")
    peak = F.struct(
        price.alias("price"), reverse_time_key(timestamp), timestamp.alias("time")
    )
    drawdown = F.struct(
        (1 - price / col("peak.price")).alias("drawdown"),
        reverse_time_key(timestamp),
        col("peak.time").alias("peak_at"),
        timestamp.alias("trough_at"),
    )
    # A recovery is the first point after the trough that is back at the running peak. It is either in
    # the same slice as the trough, or the first such point of a later slice.
    time_at_peak = when(price == col("peak.price"), timestamp)
    per_slice = (
        compute_time_slices(facts)
        .with_running(
            price_points(facts), filter_priced_quotes(facts), peak=running_max(peak)
        )
        .withColumn(
            "worst", F.max(drawdown).over(Window.partitionBy("coin_id", SLICE_COL))
        )
        .groupBy("coin_id", SLICE_COL)
        .agg(
            F.max("worst").alias("worst"),
            array(
                F.min(time_at_peak),
                F.min(when(timestamp > col("worst.trough_at"), time_at_peak)),
            ).alias("highs"),
        )
    )
    per_coin = per_slice.groupBy("coin_id").agg(
        F.max("worst").alias("worst"), flatten(collect_list("highs")).alias("highs")
    )
    max_drawdown = col("worst")
    event_times = {
        "peak_at": max_drawdown.peak_at,
        "trough_at": max_drawdown.trough_at,
        "recovered_at": array_min(
            F.filter("highs", lambda peak_time: peak_time > max_drawdown.trough_at)
        ),
    }
    return per_coin.select(
        "coin_id",
        max_drawdown.drawdown.alias("drawdown"),
        *(
            when(max_drawdown.drawdown > 0, event_time).alias(name)
            for name, event_time in event_times.items()
        ),
    )


def detect_supply_changes(
    facts: DataFrame, min_change: float = 0.02, window_days: int = 3
) -> DataFrame:
    """Return the days with a step change in a coin's supply (market cap / price), i.e. an unlock or a burn.

    To ignore bad ticks, each of the `window_days` values starting on that day must differ by more than
    `min_change` from each of the `window_days` values before it.
    """
    price = col("price_usd")
    market_cap = col("market_cap_usd")
    supply = col("supply")
    before = coin_day_window().rowsBetween(-window_days, -1)
    after = coin_day_window().rowsBetween(0, window_days - 1)
    increase_ratio = F.min(supply).over(after) / F.max(supply).over(before)
    decrease_ratio = F.min(supply).over(before) / F.max(supply).over(after)
    has_full_windows = (
        count(supply).over(before) + count(supply).over(after) == 2 * window_days
    )
    return (
        get_daily_values(
            filter_priced_quotes(facts).withColumn(
                "supply", try_divide(market_cap, price)
            ),
            "supply",
        )
        .withColumn("previous_supply", lag(supply).over(coin_day_window()))
        .withColumn(
            "is_step",
            has_full_windows
            & (greatest(increase_ratio, decrease_ratio) > 1 + min_change),
        )
        .filter("is_step")
        .select("coin_id", "quote_day", "previous_supply", supply)
    )


def compute_trend_indicators(facts: DataFrame) -> DataFrame:
    """Return daily closes with 12- and 26-day EMAs and the 14-day relative strength index (RSI).

    These indicators are recursive, so a window frame cannot express them. Each coin's closes are
    collected into an array, and each task iterates over the days, vectorised across coins.
    """
    histories = (
        get_daily_values(facts, "price_usd")
        .groupBy("coin_id")
        .agg(
            sort_array(collect_list(F.struct("quote_day", "price_usd"))).alias(
                "history"
            )
        )
        .select("coin_id", "history.quote_day", "history.price_usd")
    )
    return histories.mapInArrow(_compute_indicator_batches, _TREND_INDICATORS_SCHEMA)


def _compute_indicator_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        closes, valid_mask = to_padded_matrix(batch["price_usd"])
        changes = np.diff(closes, prepend=closes[:, :1])
        avg_gain = _compute_ema(np.maximum(changes, 0), 1 / _RSI_DAYS)[valid_mask]
        avg_abs_change = (
            avg_gain + _compute_ema(np.maximum(-changes, 0), 1 / _RSI_DAYS)[valid_mask]
        )
        yield pa.record_batch(
            {
                "coin_id": batch["coin_id"].take(
                    pc.list_parent_indices(batch["quote_day"])
                ),
                "quote_day": batch["quote_day"].flatten(),
                "close_usd": closes[valid_mask],
                **{
                    f"ema_{span}": _compute_ema(closes, 2 / (span + 1))[valid_mask]
                    for span in _EMA_SPANS
                },
                "rsi_14": pa.array(
                    100 * avg_gain / np.where(avg_abs_change > 0, avg_abs_change, 1),
                    mask=avg_abs_change == 0,
                ),
            }
        )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the exponential moving average along each row, seeded with the row's first value."""
    ema = np.array(values, order="F")
    for day in range(1, values.shape[1]):
        ema[:, day] = ema[:, day - 1] + (ema[:, day] - ema[:, day - 1]) * alpha
    return ema
