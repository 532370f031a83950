"""Build the coin directory: per-coin metadata from the quote service, read from the catalog table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    flatten,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    map_entries,
    size,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from quotemill.functions.json_text import json_options
from quotemill.functions.measures import decimal_or_null, finite_or_null
from quotemill.functions.times import parse_utc
from quotemill.plans.catalog import catalog_raw_zone, table_name
from quotemill.plans.extract import filter_landable_polls
from quotemill.schemas import TEXT, struct
from quotemill.sources.raw_zone import find_payloads, land_payloads
from quotemill.sources.storage import StoragePath
from quotemill.workspace import create_empty_df, overwrite_parquet


def refresh_directory(
    responses: DataFrame,
    raw_zone: str,
    database: str,
    output_path: str,
    database_location: str | None = None,
) -> DataFrame:
    """Land new polls in the raw zone, catalog the zone, and overwrite `output_path` with the coin directory."""
    spark = responses.sparkSession
    StoragePath(spark, raw_zone).make_folder()
    land_payloads(
        filter_landable_polls(responses).join(
            find_payloads(spark, raw_zone), "response_id", "left_anti"
        ),
        raw_zone,
    )
    columns = catalog_raw_zone(
        spark, raw_zone, database, database_location=database_location
    )
    records = (
        create_empty_df(spark, struct(id=TEXT))
        if columns.isEmpty()
        else spark.table(table_name(database))
    )
    return overwrite_parquet(build_coin_directory(records), output_path)


def build_coin_directory(records: DataFrame) -> DataFrame:
    """Aggregate a catalog table by coin: record count, latest `last_updated`, attributes and distinct tags.

    Each attribute takes its latest non-null value, with ties broken by the greatest value. Numbers may be
    quoted and are ignored unless finite. Input fields may have any inferred type or be missing.
    """
    options = json_options(allow_nan=True)
    roi_entries = map_entries(
        from_json(_as_text(records, "roi"), MapType(TEXT, TEXT), options)
    )
    times_entries = F.filter(
        roi_entries,
        lambda entry: (lower(entry["key"]) == "times") & entry["value"].isNotNull(),
    )
    attributes = {
        "coin_name": _as_text(records, "name"),
        "trading_pairs": _parse_finite_number(_as_text(records, "trading_pairs")),
        "max_supply": _parse_finite_number(_as_text(records, "max_supply")),
        "roi_times": _parse_finite_number(get(times_entries, 0)["value"]),
    }
    parsed = records.select(
        _as_text(records, "id").alias("coin_id"),
        parse_utc(_as_text(records, "last_updated")).alias("updated"),
        from_json(_as_text(records, "tags"), ArrayType(TEXT), options).alias("tags"),
        *(value.alias(name) for name, value in attributes.items()),
    )
    tags = sort_array(array_distinct(array_compact(flatten(collect_set("tags")))))
    return (
        parsed.filter(col("coin_id") != "")
        .groupBy("coin_id")
        .agg(
            count("*").alias("record_count"),
            F.max("updated").alias("last_updated"),
            *(
                F.max(when(isnotnull(name), F.struct("updated", name)))[name].alias(
                    name
                )
                for name in attributes
            ),
            when(size(tags) > 0, array_join(tags, ",")).alias("tags"),
        )
    )


def _as_text(records: DataFrame, name: str) -> Column:
    if name not in records.columns:
        return lit(None).cast(TEXT)
    is_nested = isinstance(records.schema[name].dataType, ArrayType | StructType)
    return to_json(name) if is_nested else col(name).cast(TEXT)


def _parse_finite_number(text: Column) -> Column:
    return finite_or_null(decimal_or_null(text))
