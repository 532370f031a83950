"""Transform poll responses into daily snapshot rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    format_string,
    inline,
    isnotnull,
    lit,
    map_keys,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import MapType

from quotemill.functions.json_text import parse_json_object_array
from quotemill.functions.times import to_utc_date
from quotemill.operators.groups import top_row_per_group
from quotemill.schemas import FACT_CURRENCY, TABLE_SCHEMAS, TEXT

DEFAULT_SOURCE = "market_api"

_POLL_COLUMNS = ("response_id", "watchlist_id", "polled_at")

# Maps the fields of a coin's JSON object to snapshot column names.
_RAW_TO_SNAPSHOT_COLUMNS = {
    "id": "coin_id",
    "symbol": "symbol",
    "current_price": "price_usd",
    "market_cap": "market_cap_usd",
    "total_volume": "volume_24h_usd",
}


def parse_successful_polls(responses: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the successful USD polls whose body is a non-empty array of objects, parsed into `coins`.

    Responses that share a `poll_id` form one poll, which is kept only if all its `parts` returned an
    array of objects. A missing field becomes null, or fails the job if `strict` is set.
    """
    body = col("body")
    coins = parse_json_object_array(body, TABLE_SCHEMAS["service_quotes"])
    if strict:
        error_message = format_string(
            "response %d has a coin that lacks a field", "response_id"
        )
        coins = when(_has_missing_field(body), raise_error(error_message)).otherwise(
            coins
        )
    successful = responses.filter(
        (col("vs_currency") == FACT_CURRENCY) & (col("http_status") < 400)
    )
    # Drop nulls with a generator, because a pushed-down filter would parse the JSON twice.
    parsed_coins = explode(F.filter(array(coins), isnotnull)).alias("coins")
    if "poll_id" in responses.columns:
        polls = _merge_poll_parts(
            successful.select(*_POLL_COLUMNS, "poll_id", "parts", parsed_coins)
        )
    else:
        polls = successful.select(*_POLL_COLUMNS, parsed_coins)
    return polls.filter(size("coins") > 0)


def _merge_poll_parts(responses: DataFrame) -> DataFrame:
    """Merge each poll's parts into one row under its highest `response_id`, dropping incomplete polls."""
    polls = responses.groupBy(
        "watchlist_id", "polled_at", coalesce("poll_id", "response_id"), "parts"
    ).agg(sort_array(collect_set(struct("response_id", "coins"))).alias("calls"))
    complete = polls.filter(size("calls") == coalesce("parts", lit(1)))
    merged = complete.withColumns(
        {"response_id": array_max("calls.response_id"), "coins": flatten("calls.coins")}
    )
    return merged.select(*_POLL_COLUMNS, "coins")


def _has_missing_field(body: Column) -> Column:
    expected_fields = lit(list(_RAW_TO_SNAPSHOT_COLUMNS))
    coins = parse_json_object_array(body, MapType(TEXT, TEXT))
    return exists(
        coins, lambda coin: size(array_except(expected_fields, map_keys(coin))) > 0
    )


def get_latest_daily_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll per watchlist and UTC day, breaking ties by highest `response_id`."""
    with_day = polls.withColumn("day", to_utc_date(col("polled_at")))
    return top_row_per_group(
        with_day, ["watchlist_id", "day"], "polled_at", "response_id", "coins"
    ).drop("day")


def explode_coins(polls: DataFrame) -> DataFrame:
    """Explode each poll's `coins` into one row per element, using the snapshot column names."""
    exploded = polls.select("response_id", "watchlist_id", "polled_at", inline("coins"))
    return exploded.withColumnsRenamed(_RAW_TO_SNAPSHOT_COLUMNS)


def add_provenance(df: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Add the source, snapshot date and ingestion timestamp. The date and timestamp both derive from `polled_at`."""
    polled_at = col("polled_at")
    provenance = {
        "snapshot_date": to_utc_date(polled_at),
        "ingestion_timestamp": polled_at,
        "source": lit(source),
    }
    return df.withColumns(provenance).drop("polled_at")
