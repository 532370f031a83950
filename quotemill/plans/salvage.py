"""Salvage job: recover complete quotes from malformed raw files that yield no rows in staging."""

import json
import re
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, exists, inline, posexplode, split
from pyspark.sql.types import ArrayType

from quotemill.functions.json_text import parse_json_records
from quotemill.operators.staging import stage_quotes
from quotemill.schemas import FACT_SCHEMA, RAW_SCHEMA, TEXT, struct
from quotemill.sources.raw_zone import unpack_files
from quotemill.workspace import overwrite_parquet

_OPENING = re.compile(r"\s*\[[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")


def salvage_files(
    files_df: DataFrame, output_path: str, load_time: datetime
) -> DataFrame:
    """Overwrite `output_path` with fact rows recovered from malformed files, including `object_key` and `element_no`.

    A file is malformed if it starts as a JSON array but has no parseable line: it is truncated, pretty-printed, or
    contains non-object elements. Elements are recovered up to the first parse error.
    """
    text = col("file_text")
    element = col("element")
    has_parseable_line = exists(
        split(text, "\n"),
        lambda line: parse_json_records(line, struct(id=TEXT)).isNotNull(),
    )
    malformed_df = unpack_files(files_df).filter(
        text.rlike(r"\A\s*\[") & ~has_parseable_line
    )
    elements = posexplode(
        arrow_udf(_parse_elements_batch, ArrayType(TEXT))(text)
    ).alias("position", "element")
    raw_df = (
        malformed_df.select("object_key", elements)
        .filter(element.startswith("{"))
        .select(
            "object_key",
            (col("position") + 1).alias("element_no"),
            inline(parse_json_records(element, RAW_SCHEMA)),
        )
    )
    lineage_columns = ["object_key", "element_no"]
    return overwrite_parquet(
        stage_quotes(raw_df, load_time, *lineage_columns).select(
            *lineage_columns, *FACT_SCHEMA.names
        ),
        output_path,
    )


def _parse_elements_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_parse_complete_elements, texts.to_pylist()), pa.list_(pa.string())
    )


def _parse_complete_elements(text: str) -> list[str]:
    """Return the source text of each JSON array element, stopping at the first incomplete or invalid one."""
    decoder = json.JSONDecoder(parse_int=str)
    elements = []
    separator = _OPENING.match(text)
    while separator:
        try:
            _, end = decoder.raw_decode(text, separator.end())
        except (json.JSONDecodeError, RecursionError):
            break
        elements.append(text[separator.end() : end])
        separator = _COMMA.match(text, end)
    return elements
