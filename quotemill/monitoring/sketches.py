"""Approximate warehouse statistics. Each takes a single scan and shuffles only fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from quotemill.functions.times import to_utc_date, seconds_between
from quotemill.operators.series import quote_day, filter_timestamped_quotes
from quotemill.schemas import OBSERVATION_KEY

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Counts of frequent coins are overestimated by at most 3.5 / 16,384 of all rows, and never underestimated.
_MAX_TRACKED_COINS = 10_000

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_distinct_counts(facts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct coins and observations per day, per month and overall ('all').

    Only the daily HyperLogLog sketches are built from rows; longer periods are unions of those sketches.
    """
    daily_sketches = (
        filter_timestamped_quotes(facts)
        .groupBy(quote_day())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("coin_id", _HLL_BITS).alias("coins"),
            hll_sketch_agg(xxhash64(*OBSERVATION_KEY), _HLL_BITS).alias("observations"),
        )
    )
    day = col("quote_day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        daily_sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("coins", "observations")
            ),
        )
    )


def estimate_load_delays(facts: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of the poll-to-load delay per load day."""
    delay = seconds_between(col("source_timestamp"), col("load_date")).cast("double")
    quantiles = percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.filter(col("source_timestamp").isNotNull() & col("load_date").isNotNull())
        .select(to_utc_date(col("load_date")).alias("load_day"), delay.alias("delay"))
        .groupBy("load_day")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
            F.max("delay").alias("max_seconds"),
        )
    )


def find_frequent_coins(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find coins with at least `min_share` of warehouse rows, using a frequent-items sketch with no false negatives."""
    max_tracked = lit(_MAX_TRACKED_COINS)
    top_k = lit(2 * math.ceil(1 / min_share))
    partial_sketches = (
        facts.filter(col("coin_id") != "")
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            call_function("approx_top_k_accumulate", col("coin_id"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    # Group by a constant so that empty input yields no rows. A global aggregate would fail merging zero sketches.
    summary = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("total_rows").alias("total_rows"),
    )
    coins = summary.select(
        inline("top").alias("coin_id", "estimated_rows"), "total_rows"
    )
    return coins.filter(col("estimated_rows") / col("total_rows") >= min_share)
