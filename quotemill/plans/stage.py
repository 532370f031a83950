"""Staging jobs: transform the raw zone or the CSV archive into fact rows in the processed Parquet zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, when

from quotemill.functions.measures import decimal_or_null
from quotemill.functions.times import to_utc_date, format_path_timestamp, utc_literal
from quotemill.operators.staging import stage_quotes, stamp_load, with_poll_times
from quotemill.schemas import (
    DATE,
    FACT_SCHEMA,
    RAW_TO_FACT_COLUMNS,
    RAW_MEASURES,
    struct,
)
from quotemill.sources.raw_zone import decode_quotes, read_lines
from quotemill.sources.snapshot_csv import parse_archived_snapshots
from quotemill.sources.storage import StoragePath
from quotemill.workspace import materialize, overwrite_parquet, write_rejected_rows


def stage_raw_zone(
    spark: SparkSession,
    raw_zone: str,
    processed_zone: str,
    load_time: datetime,
    *,
    recover_times: bool = False,
) -> DataFrame:
    """Overwrite the processed zone with fact rows staged from the raw zone and return them. Requires no shuffle.

    If `recover_times` is set, records without a valid timestamp fall back to the poll time in their file name.
    """
    raw_df = decode_quotes(read_lines(spark, raw_zone))
    return overwrite_parquet(
        stage_quotes(with_poll_times(raw_df) if recover_times else raw_df, load_time),
        processed_zone,
    )


def restage_days(
    raw_df: DataFrame,
    processed_zone: str,
    load_time: datetime,
    landed_since: datetime | None = None,
) -> DataFrame:
    """Rebuild the `source_day` partitions that received quotes since `landed_since`.

    Only raw files landed since then are read. Earlier quotes come from the processed zone, which stores each
    row's `landed_at` for this purpose and must be up to date through at least `landed_since`. The job is
    idempotent and leaves other partitions untouched. If `landed_since` is not set or the zone does not exist,
    all partitions are built. Returns the entire processed zone.
    """
    spark = raw_df.sparkSession
    landed_at = col("landed_at")
    source_day = to_utc_date(coalesce("source_timestamp", landed_at))
    staged_df = stage_quotes(raw_df, load_time, "landed_at").withColumn(
        "source_day", source_day
    )
    if landed_since and StoragePath(spark, processed_zone).child_names():
        incoming_df = materialize(
            staged_df.filter(landed_at >= utc_literal(landed_since)), "arrivals"
        )
        affected_days = [
            day for (day,) in incoming_df.select("source_day").distinct().collect()
        ]
        existing_df = (
            spark.read.schema(staged_df.schema)
            .parquet(processed_zone)
            .filter(col("source_day").isin(affected_days))
        )
        missing_landed_at_error = raise_error(
            f"{processed_zone} has rows without a landing time; rebuild all of it once"
        )
        earlier_df = existing_df.filter(
            coalesce(landed_at, missing_landed_at_error) < utc_literal(landed_since)
        )
        staged_df = incoming_df.unionByName(stamp_load(earlier_df, load_time))
    rebalanced_df = staged_df.hint("rebalance", "source_day")
    rebalanced_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        processed_zone, "overwrite", "source_day"
    )
    return spark.read.schema(struct(FACT_SCHEMA, source_day=DATE)).parquet(
        processed_zone
    )


def backfill_snapshots(
    files_df: DataFrame, processed_zone: str, reject_folder: str, load_time: datetime
) -> DataFrame:
    """Stage archived CSV snapshots (one input row per file) and return the fact rows written.

    Lines without exactly eight fields are written to `reject_folder` with their object key and line number.
    """
    parsed_df = parse_archived_snapshots(files_df).withColumn(
        "line", when(col("is_malformed"), col("line"))
    )
    records_df = materialize(parsed_df, "snapshot-records")
    malformed_df = records_df.filter("is_malformed").select(
        "object_key", "line_no", "line"
    )
    write_rejected_rows(
        malformed_df, reject_folder, f"backfill-{format_path_timestamp(load_time)}"
    )
    record = col("record")
    raw_df = records_df.filter(~col("is_malformed")).select(
        record.coin_id.alias("id"),
        record.symbol.alias("symbol"),
        record.ingestion_timestamp.alias("ingestion_timestamp"),
        *(
            decimal_or_null(record[RAW_TO_FACT_COLUMNS[name]]).alias(name)
            for name in RAW_MEASURES
        ),
    )
    return overwrite_parquet(stage_quotes(raw_df, load_time), processed_zone)
