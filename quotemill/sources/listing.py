"""Recursively list and read the files under a folder, including those that Spark's readers skip.

Spark skips empty files and any file or folder whose name starts with `_` or `.`. These functions use
`pyarrow.fs`, which also works on executors. They exclude only uncommitted output and writer metadata.
"""

import re
from collections.abc import Iterator
from datetime import UTC

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType

from quotemill.schemas import LONG, TEXT, TIME, struct
from quotemill.sources.storage import StoragePath
from quotemill.workspace import create_local_df, target_parallelism, new_work_folder

# Folders where this library's jobs and Spark streaming queries store metadata alongside the data.
METADATA_FOLDER = "_quotemill"
STREAM_LOG = "_spark_metadata"

_NON_DATA_PATTERN = re.compile(
    rf"{METADATA_FOLDER}|{STREAM_LOG}|_temporary|_draft-.*|\.spark-staging-.*|__magic.*|\..*\.crc"
)
_SPARK_HIDDEN_PATTERN = re.compile(r"_[^=]*|\..*")
_FILE_SCHEMA = struct(object_key=TEXT, landed_at=TIME, size_bytes=LONG)
_LISTING_SCHEMA = struct(_FILE_SCHEMA, hidden_folder=TEXT, stream_folder=BooleanType())
_FOLDER_SCHEMA = struct(folder=TEXT, hidden_folder=TEXT)

# The driver lists up to this many folders; any remaining ones are listed in parallel on executors.
_PARALLEL_LISTING_THRESHOLD = 32
_BYTES_PER_BATCH = 2**24

# Cache one client per bucket or cluster, since creating one can require a network round trip.
_FILE_SYSTEM_CACHE: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


def resolve_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style location to a PyArrow file system and path."""
    if location.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    root_uri = "/".join(location.split("/")[:3])
    if root_uri not in _FILE_SYSTEM_CACHE:
        _FILE_SYSTEM_CACHE[root_uri] = pyarrow.fs.FileSystem.from_uri(
            root_uri.replace("s3a://", "s3://")
        )
    fs, root_path = _FILE_SYSTEM_CACHE[root_uri]
    return fs, root_path.rstrip("/") + location.removeprefix(root_uri)


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list files as `(object_key, landed_at, size_bytes)`. Returns no rows if the location is missing.

    `hidden_folder` is the innermost folder below the location that hides a file from Spark, if any. `stream_folder`
    indicates whether the file's parent folder is a streaming sink.
    """
    pending_folders = [(StoragePath(spark, location).absolute(), None)]
    files = []
    for _ in range(_PARALLEL_LISTING_THRESHOLD):
        if pending_folders:
            files += _list_folder(*pending_folders.pop(0), pending_folders)
    files_df = create_local_df(spark, files, _LISTING_SCHEMA)
    if not pending_folders:
        return files_df
    folders_df = create_local_df(spark, pending_folders, _FOLDER_SCHEMA).repartition(
        min(len(pending_folders), target_parallelism(spark))
    )
    return files_df.union(folders_df.mapInArrow(_list_trees, _LISTING_SCHEMA))


def with_file_text(files_df: DataFrame) -> DataFrame:
    """Read listed files as `(object_key, landed_at, size_bytes, file_text)`. Each file must fit in memory."""
    repartitioned_df = files_df.select(*_FILE_SCHEMA.names).repartition(
        target_parallelism(files_df.sparkSession), "object_key"
    )
    contents_df = repartitioned_df.mapInArrow(
        _read_contents, struct(_FILE_SCHEMA, file_text=BinaryType())
    )
    return contents_df.withColumn("file_text", col("file_text").cast("string"))


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read every file under a location as text. Raises `FileNotFoundError` if the location does not exist."""
    if not StoragePath(spark, location).exists():
        raise FileNotFoundError(location)
    return with_file_text(list_files(spark, location))


def copy_to_visible_paths(files_df: DataFrame) -> str:
    """Copy listed files to a new work folder under names that Spark does not skip, preserving file extensions."""
    folder = StoragePath(
        files_df.sparkSession, new_work_folder(files_df.sparkSession, "visible")
    )
    folder.make_folder()
    object_key = col("object_key")
    target_path = concat(
        lit(f"{folder.absolute()}/"),
        md5(object_key),
        substring_index(object_key, "/", -1),
    )
    paths_df = files_df.select(object_key, target_path.alias("target")).repartition(
        target_parallelism(files_df.sparkSession), object_key
    )
    paths_df.mapInArrow(_copy_files, paths_df.schema).write.format("noop").mode(
        "overwrite"
    ).save()
    return folder.absolute()


def _list_folder(
    folder: str, hidden_folder: str | None, subfolders: list
) -> list[tuple]:
    """Return the files directly in a folder and append its subfolders to `subfolders`."""
    fs, path = resolve_file_system(folder)
    path_info = fs.get_file_info(path)
    if path_info.is_file:
        folder, entries = folder.rpartition("/")[0], [path_info]
    else:
        entries = fs.get_file_info(pyarrow.fs.FileSelector(path, allow_not_found=True))
    is_streaming_sink = any(entry.base_name == STREAM_LOG for entry in entries)
    files = []
    for entry in (
        entry for entry in entries if not _NON_DATA_PATTERN.fullmatch(entry.base_name)
    ):
        object_key = f"{folder}/{entry.base_name}"
        if entry.is_file:
            landed_at = entry.mtime.astimezone(UTC).replace(tzinfo=None)
            files.append(
                (object_key, landed_at, entry.size, hidden_folder, is_streaming_sink)
            )
        else:
            subfolders.append(
                (
                    object_key,
                    (
                        object_key
                        if _SPARK_HIDDEN_PATTERN.fullmatch(entry.base_name)
                        else hidden_folder
                    ),
                )
            )
    return files


def _list_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending_folders = [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ]
    while pending_folders:
        if files := _list_folder(*pending_folders.pop(), pending_folders):
            yield pa.record_batch(
                list(map(list, zip(*files, strict=True))),
                to_arrow_schema(_LISTING_SCHEMA),
            )


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, object_key in enumerate(batch["object_key"].to_pylist(), start=1):
            fs, path = resolve_file_system(object_key)
            with fs.open_input_file(path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "file_text", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            (source_fs, source_path), (target_fs, target_path) = resolve_file_system(
                row["object_key"]
            ), resolve_file_system(row["target"])
            pyarrow.fs.copy_files(source_path, target_path, source_fs, target_fs)
        yield batch
