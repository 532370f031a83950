"""Readers and writers for the raw zone, which stores full quote service responses as JSON lines.

The zone can contain a mix of two file types:

* Plain files, uploaded by a standalone poller. Each holds one poll and is named after the poll time.
* Packed files, written by `land_payloads` to `landing=ID/poll_day=DAY/`. Each line is an envelope
  with the poll's file name and, as the last field, its verbatim payload. Packing keeps the file count
  proportional to the data volume rather than the number of polls.
"""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    instr,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    rtrim,
    split,
    substring_index,
    when,
)

from quotemill.functions.json_text import (
    encode_json,
    parse_json_records,
    remove_line_breaks,
)
from quotemill.functions.object_keys import (
    POLL_FILE_PREFIX,
    file_name,
    is_hidden,
    poll_file_name,
    poll_time,
)
from quotemill.functions.quoting import quote_identifier
from quotemill.functions.times import as_utc, to_utc_date, instant_to_utc, utc_literal
from quotemill.schemas import FACT_CURRENCY, LONG, RAW_SCHEMA, TEXT, struct
from quotemill.sources.listing import list_files, literal_path
from quotemill.sources.storage import StoragePath, file_stream_reader

_ENVELOPE_SCHEMA = struct(
    file_name=TEXT, response_id=LONG, watchlist_id=LONG, vs_currency=TEXT
)
_ENVELOPE_START = f'{{"file_name":"{POLL_FILE_PREFIX}'
_PACKED_FOLDER = "/poll_day="
_PAYLOAD_FIELD = ',"payload":'

# Keeps packed files small enough for jobs that read whole files.
_POLLS_PER_FILE = 20_000


def land_payloads(
    responses_df: DataFrame, raw_zone: str, landing_id: str | None = None
) -> str:
    """Write the JSON response bodies to the raw zone as one landing and return its folder.

    Landings are atomic and immutable. The write is idempotent for a given `landing_id`, so callers
    that may be restarted should pass one.
    """
    location = _landing_folder(raw_zone, landing_id or uuid.uuid4().hex)
    landing_path = StoragePath(responses_df.sparkSession, location)
    if not landing_path.exists():
        polls_df = responses_df.withColumn(
            "file_name", poll_file_name(col("polled_at"))
        )
        header = rtrim(encode_json(F.struct(*_ENVELOPE_SCHEMA.names)), lit("}"))
        line = concat(
            header, lit(_PAYLOAD_FIELD), remove_line_breaks(col("body")), lit("}")
        )
        temp_path = f"{raw_zone}/_draft-{uuid.uuid4().hex}"
        lines_df = polls_df.select(
            line.alias("value"), to_utc_date(col("polled_at")).alias("poll_day")
        )
        lines_df.write.option("maxRecordsPerFile", _POLLS_PER_FILE).partitionBy(
            "poll_day"
        ).text(temp_path)
        landing_path.publish_from(temp_path)
    return location


def has_landed(spark: SparkSession, raw_zone: str, landing_id: str) -> bool:
    """Check whether the landing with this ID has been committed."""
    return StoragePath(spark, _landing_folder(raw_zone, landing_id)).exists()


def _landing_folder(raw_zone: str, landing_id: str) -> str:
    return f"{raw_zone}/landing={landing_id}"


def find_payloads(
    spark: SparkSession,
    location: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read packed payloads polled in `[start, end)` from a zone or landing, with their envelope fields.

    Files for days outside the range are pruned.
    """
    poll_day = regexp_extract("object_key", "/poll_day=([^/]+)/", 1)
    polled_at = col("poll_time")
    predicate = poll_day != ""
    if start:
        predicate &= (poll_day >= as_utc(start).date().isoformat()) & (
            polled_at >= utc_literal(start)
        )
    if end:
        predicate &= (poll_day <= as_utc(end).date().isoformat()) & (
            polled_at < utc_literal(end)
        )
    line = col("line")
    return (
        _read_folders(spark, [location])
        .select(
            "object_key",
            _parse_envelope(line).alias("envelope"),
            _extract_payload(line).alias("payload"),
        )
        .withColumn("poll_time", poll_time(col("envelope.file_name")))
        .filter(predicate)
        .select("envelope.*", "payload", polled_at)
    )


def read_lines(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Recursively read all visible files, even in hidden folders, as `(object_key, landed_at, line)` rows."""
    return _read_folders(spark, list_scan_roots(spark, raw_zone))


def list_scan_roots(spark: SparkSession, raw_zone: str) -> list[str]:
    """List the zone root and the hidden folders that Spark's file listing would otherwise skip."""
    hidden_folders = (
        list_files(spark, raw_zone)
        .select("hidden_folder")
        .dropna()
        .distinct()
        .collect()
    )
    return list(
        map(
            literal_path,
            [
                StoragePath(spark, raw_zone).absolute(),
                *sorted(name for (name,) in hidden_folders),
            ],
        )
    )


def stream_lines(
    spark: SparkSession, raw_zone: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines like `read_lines`, reading each file once however late it arrives. Skips hidden folders."""
    return _with_file_metadata(
        file_stream_reader(spark, files_per_batch).text(raw_zone, lineSep="\n")
    )


def _read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    return _with_file_metadata(
        spark.read.text(folders, lineSep="\n", recursiveFileLookup=True)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.select(
        col("_metadata.file_path").alias("object_key"),
        instant_to_utc(col("_metadata.file_modification_time")).alias("landed_at"),
        col("value").alias("line"),
    )
    return lines_df.filter(~is_hidden(col("object_key")))


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode whole files into rows in the `read_lines` format, adding a 1-based `line_no`."""
    exploded_lines = posexplode(split("file_text", "\n")).alias("position", "line")
    return (
        files_df.filter(~is_hidden(col("object_key")))
        .select("object_key", "landed_at", exploded_lines)
        .select(
            "object_key", "landed_at", (col("position") + 1).alias("line_no"), "line"
        )
    )


def unpack_lines(lines_df: DataFrame) -> DataFrame:
    """Convert packed lines to the plain format: extract the payload and append its file name to `object_key`.

    Packed responses in a currency other than `FACT_CURRENCY` are dropped.
    """
    line, envelope = col("line"), col("envelope")
    is_packed = col("object_key").contains(_PACKED_FOLDER) & line.startswith(
        _ENVELOPE_START
    )
    return (
        lines_df.withColumn("envelope", when(is_packed, _parse_envelope(line)))
        .filter(coalesce(envelope.vs_currency == FACT_CURRENCY, lit(True)))
        .withColumns(
            {
                "object_key": concat_ws("/", "object_key", envelope.file_name),
                "line": when(is_packed, _extract_payload(line)).otherwise(line),
            }
        )
        .drop("envelope")
    )


def unpack_files(files_df: DataFrame) -> DataFrame:
    """Return `(object_key, file_text)` for visible files, treating each packed poll as a separate file."""
    plain_files_df = files_df.filter(
        ~_is_packed_file() & ~is_hidden(col("object_key"))
    ).select("object_key", "file_text")
    return plain_files_df.union(
        unpack_lines(explode_file_lines(files_df.filter(_is_packed_file()))).select(
            "object_key", "line"
        )
    )


def unpacked_lines_sql(roots: list[str]) -> str:
    """Build catalog view SQL for the `line` column of `unpack_lines(read_lines(...))` over `list_scan_roots` paths."""
    scan_sql = " UNION ALL ".join(
        f"SELECT value, _metadata.file_path AS path FROM text.{quote_identifier(root)} "
        "WITH ('recursiveFileLookup' = 'true', 'lineSep' = '\\n')"
        for root in roots
    )
    is_packed = (
        f"contains(path, '{_PACKED_FOLDER}') AND startswith(value, '{_ENVELOPE_START}')"
    )
    envelope = f"from_json(substring_index(value, '{_PAYLOAD_FIELD}', 1) || '}}', 'vs_currency STRING')"
    payload_start = f"(instr(value, '{_PAYLOAD_FIELD}') + {len(_PAYLOAD_FIELD)})"
    return f"""
        SELECT if({is_packed}, substr(value, {payload_start}, length(value) - {payload_start}), value) AS line FROM ({scan_sql})
        WHERE left(substring_index(path, '/', -1), 1) NOT IN ('_', '.')
          AND if({is_packed}, coalesce({envelope}.vs_currency = '{FACT_CURRENCY}', true), true)"""


def list_stored_objects(spark: SparkSession, raw_zone: str) -> DataFrame:
    """List `(object_key, landed_at, size_bytes)` for each plain file and each poll in a packed file.

    A packed poll's key combines the file's key, the `response_id` and the poll's file name. Its size is the payload size.
    """
    object_key = col("object_key")
    line = col("line")
    envelope = col("envelope")
    plain_files_df = (
        list_files(spark, raw_zone)
        .filter(~_is_packed_file())
        .select("object_key", "landed_at", "size_bytes")
    )
    packed_polls_df = (
        read_lines(spark, raw_zone)
        .filter(_is_packed_file())
        .withColumn("envelope", _parse_envelope(line))
    )
    poll_key = concat_ws("/", object_key, envelope.response_id, envelope.file_name)
    return plain_files_df.union(
        packed_polls_df.select(
            poll_key, "landed_at", octet_length(_extract_payload(line))
        )
    )


def decode_quotes(lines_df: DataFrame, *, allow_nan: bool = True) -> DataFrame:
    """Parse lines into one row per record, with the six `RAW_SCHEMA` fields plus `object_key` and `landed_at`.

    Extra fields are ignored, missing or invalid fields become null, and malformed lines are dropped.
    """
    records = parse_json_records(col("line"), RAW_SCHEMA, allow_nan=allow_nan)
    return unpack_lines(lines_df).select("object_key", "landed_at", inline(records))


def _is_packed_file() -> Column:
    object_key = col("object_key")
    return object_key.contains(_PACKED_FOLDER) & file_name(object_key).startswith(
        "part-"
    )


def _parse_envelope(line: Column) -> Column:
    return from_json(
        concat(substring_index(line, _PAYLOAD_FIELD, 1), lit("}")), _ENVELOPE_SCHEMA
    )


def _extract_payload(line: Column) -> Column:
    payload_start = instr(line, _PAYLOAD_FIELD) + len(_PAYLOAD_FIELD)
    return line.substr(payload_start, length(line) - payload_start)
