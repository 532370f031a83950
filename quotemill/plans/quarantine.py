"""Quarantine the lines and records that staging silently drops or whose measures it sets to null."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    from_json,
    lit,
    posexplode,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from quotemill.functions.json_text import (
    as_json_array,
    is_blank,
    json_options,
    parse_json_records,
)
from quotemill.schemas import RAW_SCHEMA, RAW_MEASURES, TEXT, struct
from quotemill.sources.raw_zone import explode_file_lines, unpack_lines
from quotemill.workspace import overwrite_parquet

_RAW_AS_TEXT_SCHEMA = ArrayType(struct(**dict.fromkeys(RAW_SCHEMA.names, TEXT)))


def quarantine_raw_files(files: DataFrame, quarantine_folder: str) -> DataFrame:
    """Overwrite the quarantine folder with the findings for the given raw files, and return them."""
    return overwrite_parquet(find_staging_losses(files), quarantine_folder)


def find_staging_losses(files: DataFrame) -> DataFrame:
    """Return a row with `reason` and `evidence` for each line or record that staging drops or partially nulls.

    The reasons are 'unreadable_line' (`record_no` 0), 'missing_id' and 'bad_measure'. Lines are parsed
    exactly as in staging, and re-parsed with an all-string schema only if an ID or measure is null.
    """
    line, records = col("line"), col("records")
    as_text = from_json(
        as_json_array(line), _RAW_AS_TEXT_SCHEMA, json_options(allow_nan=True)
    )
    unreadable = array(_finding_struct(lit("unreadable_line"), line))
    findings = when(records.isNull(), unreadable).when(
        exists(records, _has_null_field), zip_with(records, as_text, _diagnose_record)
    )
    return (
        unpack_lines(explode_file_lines(files))
        .filter(~is_blank(line))
        .withColumn("records", parse_json_records(line, RAW_SCHEMA))
        .select(
            "object_key", "line_no", posexplode(findings).alias("position", "finding")
        )
        .filter(col("finding.reason").isNotNull())
        .select(
            "object_key",
            "line_no",
            when(col("finding.reason") == "unreadable_line", 0)
            .otherwise(col("position") + 1)
            .alias("record_no"),
            "finding.*",
        )
    )


def _has_null_field(record: Column) -> Column:
    return reduce(
        operator.or_, [record[name].isNull() for name in ("id", *RAW_MEASURES)]
    )


def _diagnose_record(record: Column, as_text: Column) -> Column:
    parse_failures = [
        record[name].isNull() & as_text[name].isNotNull() for name in RAW_MEASURES
    ]
    reason = when(record.id.isNull(), "missing_id").when(
        reduce(operator.or_, parse_failures), "bad_measure"
    )
    return _finding_struct(reason, when(reason.isNotNull(), to_json(as_text)))


def _finding_struct(reason: Column, evidence: Column) -> Column:
    return F.struct(reason.alias("reason"), evidence.alias("evidence"))
