"""Readers and writers for daily CSV snapshots.

Snapshots are partitioned by `day=yyyy-MM-dd`. Each file has a header and exactly the eight `SNAPSHOT_SCHEMA`
columns, in order. One file per watchlist per day would create millions of small files, so watchlists share
files and a sidecar Parquet index maps each row hash to its watchlists. When there are few watchlists, the
data can be partitioned by watchlist as well, with no index.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    from_csv,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    split,
    transform,
    xxhash64,
)

from quotemill.schemas import DATE, LONG, SNAPSHOT_SCHEMA, TEXT, TIME, struct
from quotemill.sources.listing import METADATA_FOLDER
from quotemill.sources.storage import StoragePath
from quotemill.workspace import create_empty_df

_INDEX_SCHEMA = struct(
    watchlist_id=LONG, ingestion_timestamp=TIME, row_hash=LONG, day=DATE
)

# RFC 4180 quoting, preserving leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_FORMAT = _DIALECT | {
    "header": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
}
_MALFORMED_COL = "malformed_line"


def overwrite_day_partitions(
    snapshots_df: DataFrame, location: str, *, per_watchlist: bool = False
) -> None:
    """Write snapshot rows, overwriting only the partitions present in `snapshots_df`.

    Always use the same `per_watchlist` value for a given location. A failure between the index write and
    the CSV write hides only the snapshots being overwritten, until the job is rerun.
    """
    partition_cols = ["day", "watchlist_id"] if per_watchlist else ["day"]

    def build_overwrite_writer(df: DataFrame) -> DataFrameWriter:
        writer = df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        )
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")

    output_df = snapshots_df.withColumn("day", col("snapshot_date")).persist()
    try:
        if not per_watchlist:
            build_overwrite_writer(
                output_df.withColumn("row_hash", _row_hash()).select(
                    *_INDEX_SCHEMA.names
                )
            ).parquet(_index_folder(location))
        build_overwrite_writer(
            output_df.select(*SNAPSHOT_SCHEMA.names, *partition_cols)
        ).options(**_FILE_FORMAT).csv(location)
    finally:
        output_df.unpersist()


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Read the rows written by `overwrite_day_partitions`. Filtering on `snapshot_date` prunes partitions."""
    reader = spark.read.options(**_FILE_FORMAT, multiLine="true")
    schema_with_day = struct(SNAPSHOT_SCHEMA, day=DATE)
    if StoragePath(spark, _index_folder(location)).exists():
        # Rows duplicated across watchlists each have an index entry, so the join restores each watchlist's copy.
        deduplicated_df = (
            reader.csv(location, schema_with_day)
            .distinct()
            .withColumn("row_hash", _row_hash())
        )
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(_index_folder(location))
        snapshots_df = deduplicated_df.join(
            index_df, ["day", "ingestion_timestamp", "row_hash"]
        )
    elif StoragePath(spark, location).exists():
        snapshots_df = reader.csv(location, struct(schema_with_day, watchlist_id=LONG))
    else:
        snapshots_df = create_empty_df(
            spark, struct(schema_with_day, watchlist_id=LONG)
        )
    return snapshots_df.withColumn("snapshot_date", col("day")).select(
        "watchlist_id", *SNAPSHOT_SCHEMA.names
    )


def _index_folder(location: str) -> str:
    return f"{location}/{METADATA_FOLDER}/watchlists"


def _row_hash() -> Column:
    """Compute a row hash that is stable across a CSV round trip, which turns empty strings into nulls."""
    values = [
        nullif(field.name, lit("")) if field.dataType == TEXT else col(field.name)
        for field in SNAPSHOT_SCHEMA
    ]
    return xxhash64(*values, *map(isnull, values))


def parse_archived_snapshots(files_df: DataFrame) -> DataFrame:
    """Parse archived snapshot files from a DataFrame of `object_key` and `file_text`.

    Returns one row per non-empty line after the header, with `line_no`, the raw `line`, its eight fields
    as strings in `record`, and an `is_malformed` flag for lines with the wrong field count.
    """
    line, lines = col("line"), col("lines")
    header_no = array_position(transform(lines, lambda text: text != ""), True).cast(
        "int"
    )
    return (
        files_df.withColumn("lines", split("file_text", r"\r?\n|\r\z"))
        .withColumn("header_no", header_no)
        .select(
            "object_key", "header_no", posexplode_outer(lines).alias("position", "line")
        )
        .filter((col("position") >= col("header_no")) & (line != ""))
        .select(
            "object_key",
            (col("position") + 1).alias("line_no"),
            line,
            _fields(line).alias("record"),
        )
        .withColumn("is_malformed", col("record")[_MALFORMED_COL].isNotNull())
    )


def _fields(line: Column) -> Column:
    string_schema = struct(
        **dict.fromkeys([*SNAPSHOT_SCHEMA.names, _MALFORMED_COL], TEXT)
    )
    return from_csv(
        line,
        string_schema.simpleString(),
        _DIALECT | {"columnNameOfCorruptRecord": _MALFORMED_COL},
    )
