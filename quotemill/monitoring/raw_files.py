"""Reports on landed files and schema drift in the raw zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    schema_of_variant,
    sha2,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from quotemill.functions.binding import let
from quotemill.functions.json_text import is_blank, parse_json_records
from quotemill.functions.object_keys import file_name, poll_time
from quotemill.functions.times import to_utc_date, parse_utc
from quotemill.operators.discovery import untyped_records
from quotemill.operators.groups import broadcast_days, with_group_totals
from quotemill.schemas import RAW_SCHEMA
from quotemill.sources.raw_zone import unpack_lines
from quotemill.workspace import materialize

# Maps variant type name prefixes to JSON types. All other variant types are numbers.
_JSON_KINDS = {
    "VOID": "null",
    "BOOL": "boolean",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}


def manifest(files: DataFrame) -> DataFrame:
    """List each file's size in bytes and the poll time parsed from its name, to verify uploads."""
    size = (
        col("size_bytes")
        if "size_bytes" in files.columns
        else octet_length("file_text").cast("long")
    )
    polled_at = poll_time(col("object_key"))
    return files.select(
        "object_key",
        size.alias("size_bytes"),
        "landed_at",
        polled_at.alias("poll_time"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same name and content as an earlier file under another key. Staging counts them twice."""
    fingerprint = sha2(
        concat_ws("/", file_name(col("object_key")), "file_text"), 256
    ).alias("fingerprint")
    fingerprints = materialize(
        files.select("object_key", "landed_at", fingerprint), "fingerprints"
    )
    sort_key = struct("landed_at", "object_key")
    original = col("original")
    return (
        with_group_totals(
            fingerprints, "fingerprint", "object_key", original=(F.min, sort_key)
        )
        .filter(sort_key > original)
        .select(
            "object_key",
            "landed_at",
            original.object_key.alias("original_key"),
            original.landed_at.alias("original_landed_at"),
        )
    )


def compute_staging_funnel(lines: DataFrame) -> DataFrame:
    """Count raw lines, parsed records and staged rows per landing day, with the number dropped at each step."""
    line = col("line")

    def count_records(records: Column) -> Column:
        with_id = F.filter(records, lambda record: record.id.isNotNull())
        missing_timestamp = F.filter(
            with_id, lambda record: parse_utc(record.ingestion_timestamp).isNull()
        )
        subsets = {
            "records": records,
            "staged_rows": with_id,
            "untimed_rows": missing_timestamp,
        }
        return struct(
            *(array_size(array).alias(name) for name, array in subsets.items())
        )

    def sum_counts(name: str) -> Column:
        return zeroifnull(F.sum(col("tally")[name]))

    return (
        unpack_lines(lines)
        .filter(~is_blank(line))
        .select(
            to_utc_date(col("landed_at")).alias("landed_day"),
            let(parse_json_records(line, RAW_SCHEMA), count_records).alias("tally"),
        )
        .groupBy("landed_day")
        .agg(
            count("*").alias("lines"),
            count_if(col("tally.records").isNull()).alias("unreadable_lines"),
            sum_counts("records").alias("records"),
            (sum_counts("records") - sum_counts("staged_rows")).alias(
                "unkeyed_records"
            ),
            sum_counts("staged_rows").alias("staged_rows"),
            sum_counts("untimed_rows").alias("untimed_rows"),
        )
    )


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Count records by landing day, top-level field and JSON type.

    Staging reads six fields with a fixed schema and nulls incompatible values, so schema drift such
    as a renamed field or a number changed to a string shows up only here.
    """
    record = col("record")
    types = transform(
        map_values(record), lambda value: substring(schema_of_variant(value), 1, 4)
    )
    # There are few distinct record schemas, so aggregating by schema first leaves few rows to explode.
    schema_counts = (
        untyped_records(
            unpack_lines(lines).withColumn("landed_day", to_utc_date(col("landed_at"))),
            "landed_day",
        )
        .groupBy("landed_day", map_keys(record).alias("names"), types.alias("types"))
        .agg(count("*").alias("records"))
    )
    daily_totals = schema_counts.groupBy("landed_day").agg(
        F.sum("records").alias("day_records")
    )
    return (
        schema_counts.select(
            "landed_day",
            "records",
            inline(array_distinct(zip_with("names", "types", _field_type_struct))),
        )
        .groupBy("landed_day", "field_name", "json_kind")
        .agg(F.sum("records").alias("record_count"))
        .join(broadcast_days(daily_totals), "landed_day")
        .withColumn("record_share", col("record_count") / col("day_records"))
        .withColumn(
            "first_day",
            F.min("landed_day").over(Window.partitionBy("field_name", "json_kind")),
        )
        .withColumn("is_read", col("field_name").isin(RAW_SCHEMA.names))
        .drop("day_records")
    )


def _field_type_struct(name: Column, variant_type: Column) -> Column:
    json_types = [
        when(variant_type == prefix, json_type)
        for prefix, json_type in _JSON_KINDS.items()
    ]
    return struct(
        name.alias("field_name"),
        coalesce(*json_types, lit("number")).alias("json_kind"),
    )
