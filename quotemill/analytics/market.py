"""Market-wide analytics. The number of coins is unbounded, so no query shuffles a full day into one task."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    collect_list,
    covar_pop,
    least,
    lit,
    product,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    var_pop,
    when,
)

from quotemill.functions.measures import array_median, snap_to_zero
from quotemill.functions.times import start_of_week
from quotemill.operators.groups import broadcast_days
from quotemill.operators.series import (
    MIN_RETURNS,
    daily_returns,
    get_daily_values,
    previous_day_value,
)
from quotemill.operators.slices import Slices
from quotemill.workspace import materialize


def rank_by_market_cap(facts: DataFrame) -> DataFrame:
    """Return each coin's daily market cap rank and share, along with its previous day's rank."""
    caps = materialize(get_daily_values(facts, "market_cap_usd"), "daily-caps")
    totals = caps.groupBy("quote_day").agg(F.sum("market_cap_usd").alias("market_usd"))
    ranked = Slices.balancing(caps, "quote_day", "market_cap_usd").with_rank(
        caps, "cap_rank", total="coins", descending=True
    )
    rank = col("cap_rank").cast("int")
    return ranked.join(broadcast_days(totals), "quote_day").select(
        "quote_day",
        "coin_id",
        "market_cap_usd",
        rank,
        (col("market_cap_usd") / col("market_usd")).alias("cap_share"),
        previous_day_value(rank).alias("previous_rank"),
    )


def get_top_movers(facts: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top `count` gainers ('up') and losers ('down').

    Spark pushes the rank limit down to each task before shuffling by day.
    """
    ratio = col("price_ratio")
    price_changes = (
        get_daily_values(facts, "price_usd")
        .withColumn("price_ratio", col("price_usd") / previous_day_value("price_usd"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
    )
    rank_window = Window.partitionBy("quote_day", "direction").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "coin_id"
    )
    return (
        price_changes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select(
            "quote_day",
            "direction",
            "place",
            "coin_id",
            col("price_usd").alias("close_usd"),
            ratio,
        )
    )


def compute_weekly_liquidity(facts: DataFrame) -> DataFrame:
    """Compute mean daily volume and median turnover (volume / market cap) per coin and week, starting on Monday."""
    volume = col("volume_24h_usd")
    return (
        get_daily_values(
            facts, "volume_24h_usd", "market_cap_usd", zero_counts_for="volume_24h_usd"
        )
        .filter(volume.isNotNull())
        .groupBy("coin_id", start_of_week(col("quote_day")).alias("week_start"))
        .agg(
            F.count("*").cast("int").alias("volume_days"),
            avg(volume).alias("mean_volume_usd"),
            array_median(collect_list(volume / col("market_cap_usd"))).alias(
                "median_turnover"
            ),
        )
    )


def compute_chained_index(facts: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a daily chain-linked index weighted by the previous day's market caps.

    Daily growth only includes coins priced on both days, so listings and delistings do not move the index.
    """
    constituents = (
        get_daily_values(facts, "price_usd", "market_cap_usd")
        .select(
            "quote_day",
            (col("price_usd") / previous_day_value("price_usd")).alias("ratio"),
            previous_day_value("market_cap_usd").alias("weight"),
        )
        .dropna()
    )
    daily_growth = constituents.groupBy("quote_day").agg(
        F.count("*").alias("members"),
        (F.sum(col("ratio") * col("weight")) / F.sum("weight")).alias("growth"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    return daily_growth.withColumn(
        "index_level", base_level * product("growth").over(Window.orderBy("quote_day"))
    )


def compute_capped_weights(facts: DataFrame, limit: float = 0.1) -> DataFrame:
    """Compute daily market cap index weights, redistributing any excess over `limit` to the other coins.

    If the j largest coins are capped at the limit, the rest share 1 - j * limit in proportion to their
    market caps. The correct j maximises their weight per dollar. Since j is below 1 / limit, each day
    needs only that many top market caps and the sum of the rest, with no iteration.
    """
    cap = col("market_cap_usd")
    top_n = math.ceil(1 / limit)
    caps = get_daily_values(facts, "market_cap_usd")
    top_caps = (
        caps.withColumn(
            "place",
            row_number().over(Window.partitionBy("quote_day").orderBy(cap.desc())),
        )
        .filter(col("place") <= top_n)
        .groupBy("quote_day")
        .agg(
            sort_array(collect_list(cap), asc=False).alias("largest"),
            F.min(cap).alias("cutoff"),
        )
    )
    # Sum the small caps separately: subtracting a very large cap from the daily total would lose them to rounding.
    daily_totals = (
        caps.join(broadcast_days(top_caps), "quote_day")
        .groupBy("quote_day", "largest", "cutoff")
        .agg(
            F.count("*").alias("coins"),
            F.sum(cap).alias("market_usd"),
            F.sum(when(cap <= col("cutoff"), cap)).alias("tail_usd"),
        )
    )
    above_cutoff = F.filter("largest", lambda value: value > col("cutoff"))
    weights_per_dollar = transform(
        sequence(lit(0), size(above_cutoff)),
        lambda num_capped: (1 - num_capped * limit)
        / aggregate(
            F.slice(above_cutoff, num_capped + 1, top_n),
            "tail_usd",
            lambda total, value: total + value,
        ),
    )
    scales = daily_totals.select(
        "quote_day", "coins", "market_usd", array_max(weights_per_dollar).alias("scale")
    )
    capped_weight = when(col("coins") * limit <= 1, 1 / col("coins")).otherwise(
        least(lit(limit), cap * col("scale"))
    )
    return caps.join(broadcast_days(scales), "quote_day").select(
        "quote_day",
        "coin_id",
        (cap / col("market_usd")).alias("raw_weight"),
        capped_weight.alias("capped_weight"),
    )


def compute_market_betas(facts: DataFrame) -> DataFrame:
    """Fit an OLS regression of each coin's daily returns on the equal-weighted market return."""
    returns = daily_returns(facts)
    coin_ret = col("log_return")
    market_ret = col("market_return")
    market_returns = returns.groupBy("quote_day").agg(
        avg(coin_ret).alias("market_return")
    )
    covariance = covar_pop(coin_ret, market_ret)
    beta = try_divide(covariance, var_pop(market_ret))
    r_squared = when(
        F.min(coin_ret) < F.max(coin_ret),
        beta * try_divide(covariance, var_pop(coin_ret)),
    )
    return (
        returns.join(broadcast_days(market_returns), "quote_day")
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("return_days"),
            snap_to_zero(beta).alias("beta"),
            snap_to_zero(avg(coin_ret) - beta * avg(market_ret)).alias("alpha"),
            snap_to_zero(r_squared).alias("r_squared"),
            (F.min(market_ret) < F.max(market_ret)).alias("market_moved"),
        )
        .filter((col("return_days") >= MIN_RETURNS) & col("market_moved"))
        .drop("market_moved")
    )
