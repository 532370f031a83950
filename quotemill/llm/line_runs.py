"""LSM-style store of previously seen line hashes, organized as levels of sorted runs.

A run is a Parquet directory bucketed and sorted by hash, and hashes are unique across live runs. Each batch adds one
run at level 0. A level with `fanout` runs is compacted into one run at the next, so n batches leave O(log n) runs.
All runs share the same bucketing, so a batch is sort-merge joined against them without shuffling the runs.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from quotemill.functions.quoting import sql_text
from quotemill.sources.storage import StoragePath
from quotemill.workspace import target_parallelism

# The two halves of a line's 128-bit hash.
HASH_COLUMNS = ["high", "low"]


class LineRunStore:
    """Sorted runs of line hashes stored under `location`. Supports only one writer at a time.

    A batch is committed when its manifest is written, so an interrupted batch is safe to retry. The first batch
    fixes the number of `buckets`. Compacted runs are not deleted; each batch's manifest lists the live runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int | None = None,
        fanout: int = 2,
    ):
        if fanout < 2:
            raise ValueError("a merge needs at least two runs")
        self._spark, self._fanout = spark, fanout
        self._location = StoragePath(spark, location).absolute()
        self._buckets = (
            self._record(0)["buckets"]
            if self._path(0).exists()
            else buckets or target_parallelism(spark)
        )

    def admit(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch of `(high, low, doc_id)` and return the new hashes, each with its lowest id as `owner`.

        Batch ids must be consecutive from 0. Replaying a committed batch writes nothing and returns the same result.
        """
        if not self._path(batch_id).exists():
            levels = self._compacted(self.levels(batch_id - 1)) if batch_id else [[]]
            owners = lines.groupBy(*HASH_COLUMNS).agg(
                F.min("doc_id").cast("long").alias("owner")
            )
            new_hashes = owners.repartition(self._buckets, *HASH_COLUMNS)
            for run in (run for level in levels for run in level):
                new_hashes = new_hashes.join(
                    self._read(run).hint("merge"), HASH_COLUMNS, "left_anti"
                )
            levels[0].append(self._write(new_hashes))
            self._path(batch_id).create_text(
                json.dumps({"buckets": self._buckets, "levels": levels})
            )
        return self._read(self.levels(batch_id)[0][-1])

    def levels(self, batch_id: int) -> list[list[str]]:
        """Return the names of the live runs as of a batch, grouped by level and ordered oldest first."""
        if not self._path(batch_id).exists():
            raise ValueError(f"batch {batch_id} has not been admitted")
        return self._record(batch_id)["levels"]

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        compacted, promoted = [], []
        for level in levels:
            runs, promoted = level + promoted, []
            if len(runs) >= self._fanout:
                runs, promoted = [], [
                    self._write(reduce(_merge_runs, map(self._read, runs)))
                ]
            compacted.append(runs)
        return [*compacted, promoted] if promoted else compacted

    def _write(self, hashes: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with self._table_name() as table:
            writer = hashes.write.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            )
            writer.saveAsTable(table, format="parquet", path=f"{self._location}/{run}")
        return run

    def _read(self, run: str) -> DataFrame:
        location = sql_text(f"{self._location}/{run}")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (high BIGINT, low BIGINT, owner BIGINT) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._buckets} BUCKETS LOCATION {location}"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a short-lived external table, since Spark only tracks bucketing in its catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _path(self, batch_id: int) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/batches/{batch_id:08d}.json")

    def _record(self, batch_id: int) -> dict:
        return json.loads(self._path(batch_id).read_text())


def _merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    joined = older.join(
        newer.withColumnRenamed("owner", "newer_owner").hint("merge"),
        HASH_COLUMNS,
        "full",
    )
    return joined.select(*HASH_COLUMNS, coalesce("owner", "newer_owner").alias("owner"))
