"""Helpers for starting streaming queries and applying each micro-batch to a table exactly once."""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.sources.storage import StoragePath
from quotemill.sources.versioned_table import (
    COMPACTION_THRESHOLD,
    Version,
    VersionedTable,
)

_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    `every` is a trigger interval such as '1 minute'. If unset, the query processes all available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)

    def stream_id(self, spark: SparkSession) -> str:
        """Return a stream ID that is stable across restarts. The query must already have been started."""
        metadata = StoragePath(spark, f"{self.checkpoint}/metadata").read_text()
        return f"stream-{json.loads(metadata)['id']}"

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls `handler(batch_df, batch_key)` for each micro-batch.

        A batch replayed after a restart has the same rows and key. The key includes the stream ID because
        batch IDs start at 0 in every stream.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"{self.stream_id(batch_df.sparkSession)}-{batch_id}")

        return self.writer(stream_df).foreachBatch(process_batch).start()


class LiveTable(Protocol):
    """A stored table that is updated by a single streaming query and can be read at any time."""

    def __init__(self, spark: SparkSession, location: str): ...

    def follow(self, stream_df: DataFrame, progress: Progress, /) -> StreamingQuery: ...

    def read(self) -> DataFrame: ...


class BatchUpdate:
    """A single micro-batch update to a table partitioned by the expression `part`."""

    def __init__(self, table: VersionedTable, part: Column, batch_key: str):
        self._table = table
        self._part = part.cast("string")
        self._batch_key = batch_key
        self.base = table.current()

    def is_applied(self) -> bool:
        """Return whether this batch is already committed, i.e. the query stopped before checkpointing it."""
        return self.base.notes.get(_LAST_BATCH_KEY) == self._batch_key

    def stored(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table as it was before this batch, optionally limited to `partitions`."""
        return self._table.read(self.base, partitions)

    def replace(self, partitions: Iterable[str], df: DataFrame) -> None:
        """Overwrite `partitions` with `df` and record the batch key in a single commit."""
        written_partitions = self._table.write_parts(df, self._part)
        self._table.commit(
            self.base,
            written_partitions,
            removed=partitions,
            notes={_LAST_BATCH_KEY: self._batch_key},
        )


def list_partitions_since(version: Version, start_date: date) -> list[str]:
    """List a date-partitioned table's partitions from `start_date` onwards. Alphabetic names sort after all dates."""
    return [name for name in version.parts if name >= start_date.isoformat()]


class MergedTable:
    """A merge-on-read table equal to `merge_fn` applied to all rows ever added. Write cost scales with batch size.

    `merge_fn` reduces rows with the table's schema to one row per key. It must be idempotent and must not
    merge rows with different values of the partition expression `part`.

    Each batch is written as one small segment per affected partition. When a partition has
    `COMPACTION_THRESHOLD` segments at one level, they are compacted into one segment at the next level. After
    n batches, each row has been written O(log n) times and each partition has O(log n) segments to merge on read.
    """

    def __init__(
        self,
        table: VersionedTable,
        part: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._table = table
        self._part = part.cast("string")
        self._combine = merge_fn

    def follow(self, stream_df: DataFrame, progress: Progress) -> StreamingQuery:
        """Start a query that adds each micro-batch to the table. `stream_df` must have the table's columns."""
        return progress.for_each_batch(stream_df, self.add)

    def add(self, df: DataFrame, batch_key: str) -> None:
        """Add a batch in a single commit, skipping a replay of the last committed batch."""
        base_version = self._table.current()
        if base_version.notes.get(_LAST_BATCH_KEY) == batch_key:
            return
        segments = dict(base_version.parts)
        for level in count():
            written_partitions = self._table.write_parts(self._combine(df), self._part)
            segments |= {
                f"{partition}@{level}@{base_version.number + 1}": path
                for partition, path in written_partitions.items()
            }
            if not (
                to_compact := _find_runs_to_compact(
                    segments,
                    lambda name: name.rpartition("@")[0] or name,
                    COMPACTION_THRESHOLD,
                )
            ):
                break
            df = self._table.read(
                Version(parts={name: segments.pop(name) for name in to_compact})
            )
        self._table.commit(
            base_version,
            segments,
            removed=base_version.parts,
            notes={_LAST_BATCH_KEY: batch_key},
        )

    def read(self, since: date | None = None) -> DataFrame:
        """Return the merged rows. For a time-partitioned table, `since` prunes partitions before that date."""
        version = self._table.current()
        segments = (
            list_partitions_since(version, since) if since else list(version.parts)
        )
        overlapping = _find_runs_to_compact(
            segments, lambda name: name.partition("@")[0], 2
        )
        compacted_df = self._table.read(
            version, sorted(set(segments) - set(overlapping))
        )
        return (
            compacted_df.unionByName(
                self._combine(self._table.read(version, overlapping))
            )
            if overlapping
            else compacted_df
        )


def _find_runs_to_compact(
    segments: Collection[str], key_fn: Callable[[str], str], min_count: int
) -> list[str]:
    """Group segments (runs) by `key_fn` and return those in groups of at least `min_count`."""
    group_sizes = Counter(map(key_fn, segments))
    return [name for name in segments if group_sizes[key_fn(name)] >= min_count]
