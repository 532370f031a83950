"""Ticker symbol history and collisions. Symbols can change and are not unique, so they cannot be used as keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, trim

from quotemill.functions.measures import finite_or_null
from quotemill.operators.groups import with_group_totals
from quotemill.operators.series import compute_time_slices, filter_timestamped_quotes
from quotemill.operators.slices import (
    SLICE_COL,
    running_count,
    is_on_slice_boundary,
    next_non_null,
)
from quotemill.schemas import OBSERVATION_KEY
from quotemill.workspace import materialize, overwrite_parquet


def build_symbol_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per coin and symbol version, valid until the next version starts.

    Symbols rarely change, so a time slice with a single symbol is reduced to its first quote.
    Only slices with multiple symbols need all their quotes sorted by timestamp.
    """
    ts = col("source_timestamp")
    symbol = col("coin_symbol")
    slices = compute_time_slices(facts)
    quotes = slices.label(filter_timestamped_quotes(facts).filter(symbol.isNotNull()))
    first_seen = materialize(
        quotes.groupBy("coin_id", SLICE_COL, symbol).agg(F.min(ts).alias("first")),
        "symbol-uses",
    )
    mixed_slices = materialize(
        first_seen.groupBy("coin_id", SLICE_COL).count().filter("count > 1"),
        "mixed-slices",
    )
    # Skip quotes on a slice boundary: they may be heavily duplicated and share a timestamp, so `first_seen` has them.
    symbols = (
        quotes.filter(~is_on_slice_boundary())
        .join(mixed_slices, ["coin_id", SLICE_COL], "left_semi")
        .select(*OBSERVATION_KEY, symbol)
        .union(first_seen.select("coin_id", "first", symbol))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max(symbol).alias("coin_symbol"))
    )
    changes = slices.where_neighbours(
        symbols, "coin_symbol", 1, lambda neighbours: ~symbol.eqNullSafe(neighbours[0])
    )
    versions = slices.with_running(
        materialize(changes.drop("neighbours"), "symbol-changes"),
        version_no=running_count(),
        valid_to=next_non_null("source_timestamp"),
    )
    return versions.select(
        "coin_id",
        col("version_no").cast("int"),
        "coin_symbol",
        ts.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def write_symbol_history(facts: DataFrame, location: str) -> DataFrame:
    """Overwrite the coin table at `location` with the result of `build_symbol_history` and return it."""
    return overwrite_parquet(build_symbol_history(facts), location)


def find_symbol_collisions(facts: DataFrame) -> DataFrame:
    """Find coins that have used the same symbol (case-insensitive), flagging the largest by peak market cap."""
    peak = col("peak_cap_usd")
    variants = (
        facts.filter((col("coin_id") != "") & (trim("coin_symbol") != ""))
        .groupBy("coin_symbol", "coin_id")
        .agg(F.max(finite_or_null(col("market_cap_usd"))).alias("peak_cap_usd"))
    )
    symbol_key = lower(trim("coin_symbol")).alias("symbol_key")
    usages = materialize(
        variants.groupBy(symbol_key, "coin_id").agg(F.max(peak).alias("peak_cap_usd")),
        "symbol-uses",
    )
    sort_key = struct(peak.isNull(), -peak, "coin_id")
    with_totals = with_group_totals(
        usages,
        "symbol_key",
        "coin_id",
        coins=(F.sum, lit(1)),
        largest=(F.min, sort_key),
    )
    is_largest = (col("coin_id") == col("largest.coin_id")).alias("is_largest")
    return with_totals.filter(col("coins") > 1).select(
        "symbol_key", "coin_id", "coins", peak, is_largest
    )
