"""Expressions for object keys and the poll timestamps encoded in file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

POLL_FILE_PREFIX = "market_data_"

# File name of a landed poll response: market_data_yyyy-MM-dd-HH-mm-ss.json.
_POLL_FILE_PATTERN = (
    rf"\A{POLL_FILE_PREFIX}((?!0000)\d{{4}}-\d\d-\d\d)-(\d\d)-(\d\d)-(\d\d)\.json\z"
)


def file_name(object_key: Column) -> Column:
    """Return the part of an object key after its last slash."""
    return substring_index(object_key, "/", -1)


def get_parent_folder(object_key: Column) -> Column:
    """Return the part of an object key before its last slash."""
    return left(object_key, length(object_key) - length(file_name(object_key)) - 1)


def is_hidden(object_key: Column) -> Column:
    """Check whether the key is a hidden file that readers skip by convention, such as a marker or checksum."""
    return substring(file_name(object_key), 1, 1).isin("_", ".")


def is_parquet(object_key: Column) -> Column:
    """Check whether the key is a completed Parquet file, excluding temporary files such as `.parquet.tmp`."""
    return object_key.endswith(".parquet")


def poll_file_name(polled_at: Column) -> Column:
    """Build the raw zone file name for a poll response."""
    truncated_timestamp = substring_index(polled_at.cast("string"), ".", 1)
    return concat(
        lit(POLL_FILE_PREFIX), translate(truncated_timestamp, " :", "--"), lit(".json")
    )


def poll_time(object_key: Column) -> Column:
    """Parse the UTC timestamp from a poll file name, returning null for other names or invalid timestamps."""
    name = file_name(object_key)
    timestamp_str = regexp_replace(name, _POLL_FILE_PATTERN, "$1 $2:$3:$4")
    return when(name.rlike(_POLL_FILE_PATTERN), timestamp_str.try_cast("timestamp_ntz"))
