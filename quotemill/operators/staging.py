"""Transform raw quotes into load-ready fact rows. Every step is row-wise, so all of them support streaming."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from quotemill.functions.measures import nan_to_null
from quotemill.functions.object_keys import is_parquet, poll_time
from quotemill.functions.times import coerce_utc, instant_to_utc, parse_utc, utc_literal
from quotemill.schemas import (
    FACT_SCHEMA,
    RAW_TO_FACT_COLUMNS,
    MEASURES,
    TIMESTAMP_COLUMNS,
)


def rename_to_fact_columns(raw_quotes: DataFrame, *extra: str) -> DataFrame:
    """Select the `extra` columns, followed by the six raw fields renamed to their fact column names."""
    return raw_quotes.select(
        *extra, *(col(field).alias(name) for field, name in RAW_TO_FACT_COLUMNS.items())
    )


def drop_null_keys(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `coin_id`. Empty IDs, duplicates and rows with missing measures are kept."""
    return rows.filter(col("coin_id").isNotNull())


def cast_measures(rows: DataFrame) -> DataFrame:
    """Cast the measures to double. Non-numeric values become null."""
    return rows.withColumns({name: col(name).try_cast("double") for name in MEASURES})


def normalize_missing(rows: DataFrame) -> DataFrame:
    """Replace NaN measures with null, the warehouse's only representation of a missing value."""
    return rows.withColumns({name: nan_to_null(col(name)) for name in MEASURES})


def normalize_utc(
    rows: DataFrame, columns: Sequence[str] = TIMESTAMP_COLUMNS
) -> DataFrame:
    """Convert string, timezone-aware or naive `columns` to UTC timestamps, skipping any that do not exist."""
    fields = [field for field in rows.schema if field.name in columns]
    return rows.withColumns(
        {field.name: coerce_utc(col(field.name), field.dataType) for field in fields}
    )


def stamp_load(rows: DataFrame, load_time: datetime | None) -> DataFrame:
    """Set `load_date` on every row to `load_time`, defaulting to the start time of the query or micro-batch."""
    return rows.withColumn(
        "load_date",
        utc_literal(load_time) if load_time else instant_to_utc(current_timestamp()),
    )


def recover_source_times(raw_quotes: DataFrame) -> DataFrame:
    """Return quotes with a non-null ID, filling missing or malformed timestamps from the file name.

    `time_origin` records where the timestamp came from: 'field', 'file_name' or 'none'.
    """
    field_ts = col("own_time")
    file_ts = col("named_time")
    origin = (
        when(field_ts.isNotNull(), "field")
        .when(file_ts.isNotNull(), "file_name")
        .otherwise("none")
    )
    return (
        drop_null_keys(rename_to_fact_columns(raw_quotes, "object_key"))
        .withColumn("own_time", parse_utc(col("source_timestamp"), strict=True))
        .withColumn("named_time", when(field_ts.isNull(), poll_time(col("object_key"))))
        .withColumns(
            {"source_timestamp": coalesce(field_ts, file_ts), "time_origin": origin}
        )
        .drop("own_time", "named_time")
    )


def with_poll_times(raw_quotes: DataFrame, *, keep_own: bool = True) -> DataFrame:
    """Set `ingestion_timestamp` from the file name, preserving valid existing values if `keep_own` is set.

    The service's responses have no timestamp unless the poller added one.
    """
    existing_ts = [parse_utc(col("ingestion_timestamp"))] if keep_own else []
    return raw_quotes.withColumn(
        "ingestion_timestamp", coalesce(*existing_ts, poll_time(col("object_key")))
    )


def stage_quotes(
    raw_quotes: DataFrame, load_time: datetime | None, *extra: str
) -> DataFrame:
    """Convert raw quotes with a non-null ID to fact rows, with the `extra` columns appended."""
    return (
        rename_to_fact_columns(raw_quotes, *extra)
        .transform(drop_null_keys)
        .transform(cast_measures)
        .transform(normalize_utc)
        .transform(stamp_load, load_time)
        .select(*FACT_SCHEMA.names, *extra)
    )


def preview_staged(
    raw_quotes: DataFrame, load_time: datetime, num_rows: int = 5
) -> DataFrame:
    """Return up to `num_rows` arbitrary staged rows. The scan stops once the limit is reached."""
    return stage_quotes(raw_quotes, load_time).limit(num_rows)


def conform_to_facts(batch: DataFrame, *extra: str) -> DataFrame:
    """Conform a processed batch of any schema version to the fact schema, with the `extra` columns appended."""
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in FACT_SCHEMA
        if field.name not in batch.columns
    }
    return (
        batch.withColumns(missing)
        .select(*FACT_SCHEMA.names, *extra)
        .transform(cast_measures)
        .transform(normalize_missing)
        .transform(normalize_utc)
    )


def union_staged_batches(*batches: DataFrame) -> DataFrame:
    """Conform batches with differing schemas to the fact schema and union them by name."""
    return reduce(DataFrame.unionByName, map(conform_to_facts, batches))


def filter_finished_files(staged: DataFrame) -> DataFrame:
    """Keep the staged rows whose `object_key` is a Parquet file, excluding leftover files."""
    return staged.filter(is_parquet(col("object_key")))


def get_loadable_rows(staged: DataFrame) -> DataFrame:
    """Return the rows from completed files, conformed to the fact schema."""
    return conform_to_facts(filter_finished_files(staged))
