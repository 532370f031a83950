"""A versioned Parquet table with atomic commits.

Spark's built-in overwrite deletes before it writes, so a failure midway loses the table. Here, new
rows are written to new folders, and a small numbered JSON manifest then lists the folders that make
up the table. Data folders are immutable, so readers of earlier versions are unaffected.
Only one writer is supported at a time; a commit fails if its version number already exists.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.sources.storage import StoragePath
from quotemill.workspace import create_empty_df

# Number of small partitions that incremental writers compact into one.
COMPACTION_THRESHOLD = 8

_PARTITION_COL = "part"
_DATA_PREFIX = "data/"


@dataclass(frozen=True)
class Version:
    """A table snapshot: `parts` maps partition names to folders, and `notes` holds writer metadata."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A table stored at `location`, with data files under `data/` and version manifests under `versions/`."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    def with_schema(self, schema: StructType) -> "VersionedTable":
        """Return this table with a different read schema. Columns missing from a partition are read as null."""
        return VersionedTable(self.spark, self.location, schema)

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been committed."""

        def is_version_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        # Version numbers are contiguous, so exponential search avoids listing months of streaming commits.
        upper_bound = next(
            2**power for power in count() if is_version_missing(2**power)
        )
        number = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=is_version_missing,
            )
            - 1
        )
        return (
            Version(number, **json.loads(self._version_file(number).read_text()))
            if number
            else Version()
        )

    def read(
        self, version: Version | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally limited to `parts`. Unknown partitions are ignored."""
        partition_folders = (version or self.current()).parts
        folders = [
            partition_folders[name]
            for name in (partition_folders if parts is None else parts)
            if name in partition_folders
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._resolve, folders))

    def write_folder(self, df: DataFrame) -> str:
        """Write `df` to a new folder, which is not visible to readers until it is committed."""
        folder = _DATA_PREFIX + uuid.uuid4().hex
        df.write.parquet(self._resolve(folder))
        return folder

    def write_parts(self, df: DataFrame, partition_expr: Column) -> dict[str, str]:
        """Write one uncommitted folder per value of `partition_expr`. Large partitions are split across tasks."""
        folder = _DATA_PREFIX + uuid.uuid4().hex
        rebalanced_df = df.withColumn(_PARTITION_COL, partition_expr).hint(
            "rebalance", _PARTITION_COL
        )
        rebalanced_df.write.partitionBy(_PARTITION_COL).parquet(self._resolve(folder))
        return self._parts_in(folder)

    def commit(
        self,
        base: Version,
        added: dict[str, str],
        removed: Iterable[str] = (),
        notes: dict | None = None,
    ) -> None:
        """Commit the version after `base`: drop the `removed` partitions, include `added` and merge in `notes`."""
        retained_partitions = {
            name: base.parts[name] for name in sorted(base.parts.keys() - set(removed))
        }
        manifest = {
            "parts": retained_partitions | added,
            "notes": base.notes | (notes or {}),
        }
        self._version_file(base.number + 1).create_text(json.dumps(manifest))

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and failed writes, for a retention job to expire.

        An in-progress write is indistinguishable from a failed one, so call this only when no writer is active.
        """
        referenced = set(self.current().parts.values())
        unreferenced = []
        for name in StoragePath(self.spark, self._resolve(_DATA_PREFIX)).child_names():
            folders = self._parts_in(_DATA_PREFIX + name).values() or [
                _DATA_PREFIX + name
            ]
            unreferenced += [
                self._resolve(folder) for folder in folders if folder not in referenced
            ]
        return unreferenced

    def _parts_in(self, folder: str) -> dict[str, str]:
        names = StoragePath(self.spark, self._resolve(folder)).child_names()
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COL}=")
        }

    def _version_file(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/versions/{number:010d}.json")

    def _resolve(self, folder: str) -> str:
        return (
            f"{self.location}/{folder}" if folder.startswith(_DATA_PREFIX) else folder
        )
