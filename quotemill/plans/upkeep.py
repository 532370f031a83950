"""Maintenance jobs: warehouse upserts, deduplication and retention, and raw zone compaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from quotemill.functions.times import to_utc_date, utc_literal, start_of_week
from quotemill.operators.groups import top_row_per_group, broadcast_days, subtract_rows
from quotemill.operators.series import filter_priced_quotes, quote_day
from quotemill.operators.staging import get_loadable_rows, normalize_missing
from quotemill.operators.validation import is_too_long
from quotemill.schemas import (
    DATE,
    FACT_SCHEMA,
    MEASURES,
    OBSERVATION_KEY,
    STORED_FILE_SCHEMA,
    TEXT,
    struct,
)
from quotemill.sources.warehouse import ParquetWarehouse, Warehouse
from quotemill.workspace import write_rejected_rows

BUNDLE_BYTES = 64 * 1024 * 1024

_MERGED_PARTITION_PREFIX = "week-"


def upsert(
    staged_df: DataFrame, warehouse: ParquetWarehouse, reject_folder: str
) -> DataFrame:
    """Upsert staged rows into the warehouse, keeping one row per coin and source timestamp.

    The row with the latest `load_date` is kept, and ties favor the existing row. Rows with a null key or
    oversized text are moved to `reject_folder`. The merged table is partitioned by week so that later
    upserts rewrite only the affected partitions. Returns the table with each row's `merge_action`.
    """
    table = warehouse.table
    version = table.current()
    merged_parts = {
        name for name in version.parts if name.startswith(_MERGED_PARTITION_PREFIX)
    }
    unmerged_parts = version.parts.keys() - merged_parts

    def read_existing_rows(parts: set[str]) -> DataFrame:
        return normalize_missing(table.read(version, parts)).withColumn(
            "is_stored", lit(True)
        )

    incoming_df = (
        get_loadable_rows(staged_df)
        .withColumn("is_stored", lit(False))
        .unionByName(read_existing_rows(unmerged_parts))
    )
    is_invalid = (
        col("coin_id").isNull() | col("source_timestamp").isNull() | is_too_long()
    )
    write_rejected_rows(
        incoming_df.filter(is_invalid), reject_folder, f"upsert-{version.number + 1}"
    )
    incoming_df = incoming_df.filter(~is_invalid)

    week_partition = concat(
        lit(_MERGED_PARTITION_PREFIX),
        start_of_week(col("source_timestamp")).cast("string"),
    )
    affected_parts = (
        {name for (name,) in incoming_df.select(week_partition).distinct().collect()}
        if merged_parts
        else set()
    )
    written_parts = table.write_parts(
        _resolve_upsert_conflicts(
            incoming_df.unionByName(read_existing_rows(affected_parts))
        ),
        week_partition,
    )
    table.commit(version, written_parts, removed=unmerged_parts)

    rewritten_df = table.with_schema(struct(FACT_SCHEMA, merge_action=TEXT)).read(
        parts=written_parts
    )
    return rewritten_df.unionByName(
        table.read(version, merged_parts - affected_parts).withColumn(
            "merge_action", lit("kept")
        )
    )


def _resolve_upsert_conflicts(candidates_df: DataFrame) -> DataFrame:
    latest_row = F.max(
        F.struct("load_date", "is_stored", *MEASURES, "coin_symbol")
    ).alias("best")
    merge_action = (
        when(col("is_stored"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        candidates_df.groupBy(*OBSERVATION_KEY)
        .agg(latest_row, bool_or("is_stored").alias("was_stored"))
        .select(*OBSERVATION_KEY, "best.*", "was_stored")
        .select(*FACT_SCHEMA.names, merge_action.alias("merge_action"))
    )


def deduplicate_facts(facts_df: DataFrame) -> DataFrame:
    """Return one row per group of duplicates, with the earliest `load_date` and the group's size in `copies`.

    Duplicates match on every column except `load_date`. Rows without a source timestamp may come from
    separate polls, so all of them are kept.
    """
    normalized_df = normalize_missing(facts_df)
    has_timestamp = col("source_timestamp").isNotNull()
    deduplicated_df = (
        normalized_df.filter(has_timestamp)
        .groupBy(*(name for name in FACT_SCHEMA.names if name != "load_date"))
        .agg(F.min("load_date").alias("load_date"), count("*").alias("copies"))
    )
    return deduplicated_df.unionByName(
        normalized_df.filter(~has_timestamp).withColumn("copies", lit(1))
    )


def deduplicate(warehouse: Warehouse) -> None:
    """Rewrite the warehouse without duplicates. Existing rows remain readable until the rewrite completes."""
    warehouse.replace(deduplicate_facts(warehouse.read()))


def archive_old_rows(
    warehouse: Warehouse, archive: ParquetWarehouse, cutoff: datetime
) -> None:
    """Move rows older than `cutoff` to the archive, retaining a copy of each coin's daily closing quote.

    Age is based on `source_timestamp`, falling back to `load_date`. Only row occurrences missing from the archive
    are appended, so reruns and restarts add no duplicates. Rows are removed only once verified in the archive.
    """
    is_old = coalesce(
        coalesce("source_timestamp", "load_date") < utc_literal(cutoff), lit(False)
    )
    facts_df = warehouse.read()
    old_df = facts_df.filter(is_old)
    receipt = archive.append(subtract_rows(old_df, archive.read()))
    if receipt.row_count and (
        missing_count := subtract_rows(old_df, archive.read()).count()
    ):
        raise OSError(
            f"the archive lacks {missing_count} of the old rows; the warehouse is unchanged"
        )
    order_columns = (
        "source_timestamp",
        "price_usd",
        "load_date",
        "market_cap_usd",
        "volume_24h_usd",
        "coin_symbol",
    )
    daily_closes_df = top_row_per_group(
        filter_priced_quotes(old_df).select("*", quote_day()),
        ["coin_id", "quote_day"],
        *order_columns,
    )
    warehouse.replace(
        facts_df.filter(~is_old).unionByName(daily_closes_df.drop("quote_day"))
    )


def compact_files(
    files_df: DataFrame, archive_path: str, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Compact stored files into Parquet bundles of about `bundle_bytes`, partitioned by `landed_day`.

    Overwrites the archive partition for each day in `files_df` and leaves the source files untouched.
    Returns the source file count, total size and checksum sum per day, as read back from the archive,
    for reconciliation before the source files are expired.
    """
    total_bytes = F.sum(octet_length("file_text"))
    dated_df = files_df.select(
        *STORED_FILE_SCHEMA.names, to_utc_date(col("landed_at")).alias("landed_day")
    )
    bundle_counts_df = dated_df.groupBy("landed_day").agg(
        (floor(total_bytes / bundle_bytes) + 1).alias("bundles")
    )
    (
        dated_df.join(broadcast_days(bundle_counts_df), "landed_day")
        .repartition("landed_day", pmod(xxhash64("object_key"), col("bundles")))
        .drop("bundles")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(archive_path, "overwrite", "landed_day", compression="zstd")
    )
    archived_df = files_df.sparkSession.read.schema(
        struct(STORED_FILE_SCHEMA, landed_day=DATE)
    ).parquet(archive_path)
    return archived_df.groupBy("landed_day").agg(
        count("*").alias("source_files"),
        total_bytes.alias("total_bytes"),
        F.sum(crc32(col("file_text").cast("binary"))).alias("crc_sum"),
        count_distinct("_metadata.file_path").alias("bundle_files"),
    )
