"""Audit reports for warehouse loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    explode,
    floor,
    lit,
    row_number,
    when,
)

from quotemill.functions.measures import nan_to_null
from quotemill.functions.times import seconds_between
from quotemill.operators.series import filter_priced_quotes, quote_day
from quotemill.operators.staging import get_loadable_rows, normalize_missing
from quotemill.schemas import FACT_SCHEMA, MEASURES, OBSERVATION_KEY
from quotemill.sources.warehouse import Warehouse

_NULL_COUNT_COLUMNS = {
    "missing_price": "price_usd",
    "missing_cap": "market_cap_usd",
    "missing_volume": "volume_24h_usd",
}


def get_latest_loaded_rows(facts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `limit` rows with the latest `load_date`, ranked in `place`, to spot-check a load.

    A null `load_date` sorts as latest, as in PostgreSQL. All rows of a load share a `load_date`, so
    the other columns break ties to make the result deterministic.
    """
    tie_breakers = [
        asc_nulls_last(name) for name in FACT_SCHEMA.names if name != "load_date"
    ]
    order = [desc_nulls_first("load_date"), *tie_breakers]
    latest_rows = facts.orderBy(*order).limit(limit)
    return latest_rows.select(
        row_number().over(Window.orderBy(*order)).alias("place"), *FACT_SCHEMA.names
    )


def verify_load(warehouse: Warehouse, limit: int = 5) -> DataFrame:
    """Run `get_latest_loaded_rows` on the warehouse, fetching only the rows needed."""
    return get_latest_loaded_rows(warehouse.read_newest(limit), limit)


def profile_loads(facts: DataFrame) -> DataFrame:
    """Summarize row counts, missing values, source time range and reloaded rows per `load_date`."""
    coin_id = col("coin_id")
    source_ts = col("source_timestamp")
    load_date = col("load_date")
    observation_loads = facts.groupBy(coin_id, source_ts, load_date).agg(
        count("*").alias("row_count"),
        *(
            count_if(nan_to_null(col(measure)).isNull()).alias(name)
            for name, measure in _NULL_COUNT_COLUMNS.items()
        ),
    )
    # After aggregation, each observation has one row per load, regardless of duplicates.
    first_load = F.min(load_date).over(Window.partitionBy(*OBSERVATION_KEY))
    is_reload = coin_id.isNotNull() & source_ts.isNotNull() & (load_date > first_load)
    return (
        observation_loads.withColumn(
            "reloaded_rows", when(is_reload, col("row_count")).otherwise(0)
        )
        .groupBy(load_date)
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct(coin_id).alias("coins"),
            *(F.sum(name).alias(name) for name in _NULL_COUNT_COLUMNS),
            F.sum(when(source_ts.isNull(), col("row_count")).otherwise(0)).alias(
                "missing_time"
            ),
            F.min(source_ts).alias("first_source"),
            F.max(source_ts).alias("last_source"),
            F.sum("reloaded_rows").alias("reloaded_rows"),
        )
    )


def reconcile(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Count staged-only, warehouse-only, matching and mismatched observations per source day."""
    combined = (
        get_loadable_rows(staged)
        .withColumn("is_staged", lit(True))
        .unionByName(normalize_missing(facts).withColumn("is_staged", lit(False)))
        .filter(col("coin_id").isNotNull() & col("source_timestamp").isNotNull())
    )
    in_staged = col("in_staged")
    in_warehouse = col("in_warehouse")
    is_match = col("agree")
    versions = combined.groupBy(*OBSERVATION_KEY, "coin_symbol", *MEASURES).agg(
        bool_or("is_staged").alias("in_staged"),
        bool_or(~col("is_staged")).alias("in_warehouse"),
    )
    observations = versions.groupBy(*OBSERVATION_KEY).agg(
        bool_and(in_staged & in_warehouse).alias("agree"),
        bool_or(in_staged).alias("in_staged"),
        bool_or(in_warehouse).alias("in_warehouse"),
    )
    return observations.groupBy(quote_day().alias("source_day")).agg(
        count_if(~in_warehouse).alias("only_staged"),
        count_if(~in_staged).alias("only_warehouse"),
        count_if(is_match).alias("matching"),
        count_if(in_staged & in_warehouse & ~is_match).alias("differing"),
    )


def compute_freshness(watchlists: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the lag between each watched coin's last priced quote and the table's latest source timestamp."""
    watched_coins = (
        watchlists.select(explode(array_distinct("coin_ids")).alias("coin_id"))
        .filter(col("coin_id") != "")
        .groupBy("coin_id")
        .agg(count("*").alias("watchlist_count"))
    )
    quote_stats = (
        filter_priced_quotes(facts)
        .groupBy("coin_id")
        .agg(
            F.max("source_timestamp").alias("last_seen"),
            count_distinct(quote_day()).alias("days_seen"),
        )
    )
    max_source_ts = facts.agg(F.max("source_timestamp")).scalar()
    return watched_coins.join(quote_stats, "coin_id", "left").select(
        "coin_id",
        "watchlist_count",
        "last_seen",
        coalesce("days_seen", lit(0)).alias("days_seen"),
        floor(seconds_between(col("last_seen"), max_source_ts))
        .cast("long")
        .alias("lag_seconds"),
    )
