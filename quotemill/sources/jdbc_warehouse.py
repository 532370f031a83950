"""JDBC-backed warehouse table, written for PostgreSQL and tested on embedded Derby.

Spark commits JDBC writes per task, so a failed job leaves partial data and a retried task can write
duplicates. Rows are therefore written to a private staging table first, tagged with a shard ID (`share`),
and any duplicated shard is rewritten individually. A single transaction then copies the rows into the
fact table and records the load receipt, committing only if the row count matches.
"""

import logging
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from quotemill.functions.measures import finite_or_null
from quotemill.operators.validation import is_too_long
from quotemill.schemas import FACT_SCHEMA, MEASURES, TEXT_LIMITS, TIMESTAMP_COLUMNS
from quotemill.sources.warehouse import Receipt, Warehouse
from quotemill.workspace import is_single_process, materialize

_log = logging.getLogger(__name__)

FACT_TABLE = "fact_market_data"

_STAGING_RETRIES = 2
_TABLE_NAME = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)
_COLUMNS = ", ".join(f'"{name}"' for name in FACT_SCHEMA.names)
_RECEIPT_COLUMNS = "series VARCHAR(255) PRIMARY KEY, load_id VARCHAR(255), row_count BIGINT, max_load_date VARCHAR(32)"
_POSTGRESQL_DEFAULTS = {"connectTimeout": "10", "reWriteBatchedInserts": "true"}
_SCRATCH_URL_SETTING = "spark.quotemill.scratchJdbcUrl"


@dataclass(frozen=True)
class JdbcSettings:
    """JDBC connection, batching and parallelism settings. `properties` holds driver options such as credentials."""

    url: str = field(repr=False)
    table: str = FACT_TABLE
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1_000
    connections: int = 8

    def __post_init__(self):
        if not _TABLE_NAME.fullmatch(self.table):
            raise ValueError(f"not a plain [schema.]table name: {self.table!r}")

    def connection_properties(self) -> dict[str, str]:
        defaults = (
            _POSTGRESQL_DEFAULTS if self.url.startswith("jdbc:postgresql:") else {}
        )
        return defaults | self.properties


@dataclass(frozen=True)
class _ShardedRows:
    """Materialized rows tagged with a shard ID (`share`), and the row count of each shard."""

    rows: DataFrame
    sizes: dict[int, int]
    max_load_date: str | None


class _Transaction:
    """Runs single statements and small lookups on one connection. Not used for bulk data transfer."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, sql: str, *parameters: str | int | None) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepare(sql, parameters) as statement:
            return statement.executeLargeUpdate()

    def query(self, sql: str, *parameters: str) -> list[list[str | None]]:
        """Execute a query and return its rows with values as strings."""
        with self._prepare(sql, parameters) as statement:
            cursor = statement.executeQuery()
            columns = range(1, cursor.getMetaData().getColumnCount() + 1)
            return [
                [cursor.getString(column) for column in columns]
                for _ in iter(cursor.next, False)
            ]

    def has_table(self, table: str) -> bool:
        metadata = self._connection.getMetaData()
        identifier = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        schema, _, name = identifier.rpartition(".")
        matches = metadata.getTables(
            None, schema or self._connection.getSchema(), name, None
        )
        return any(
            matches.getString("TABLE_NAME") == name for _ in iter(matches.next, False)
        )

    def _prepare(self, sql: str, parameters: tuple) -> closing:
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            (statement.setLong if isinstance(value, int) else statement.setString)(
                position, value
            )
        return closing(statement)


class JdbcWarehouse(Warehouse):
    """Warehouse backed by the table in `settings`. Load receipts are stored in `<table>_loads`."""

    def __init__(self, spark: SparkSession, settings: JdbcSettings):
        self.spark = spark
        self.settings = settings
        self._receipts = f"{settings.table}_loads"
        self._is_derby = settings.url.startswith("jdbc:derby:")
        time_zone_class = spark._jvm.java.util.TimeZone
        self._runs_in_utc = time_zone_class.getDefault().hasSameRules(
            time_zone_class.getTimeZone("UTC")
        )
        if not self._runs_in_utc:
            _log.warning(
                "JDBC passes times through the JVM's zone, which can move them; set -Duser.timezone=UTC"
            )

    def create_if_absent(self) -> None:
        with self._transaction() as txn:
            if not txn.has_table(self.settings.table):
                txn.run(
                    f"CREATE TABLE {self.settings.table} ({self.column_definitions()})"
                )
                # Parallel reads filter on ranges of this column.
                index_name = f"{self.settings.table.rpartition('.')[2]}_time"
                txn.run(
                    f'CREATE INDEX {index_name} ON {self.settings.table} ("source_timestamp")'
                )
            if not txn.has_table(self._receipts):
                txn.run(f"CREATE TABLE {self._receipts} ({_RECEIPT_COLUMNS})")

    def column_definitions(self) -> str:
        """Return the fact table's column DDL. Derby measures text in UTF-16 code units, up to two per character.

        Character limits are enforced separately on every write.
        """
        units_per_char = 2 if self._is_derby else 1
        sql_types = {
            name: f"VARCHAR({limit * units_per_char})"
            for name, limit in TEXT_LIMITS.items()
        }
        sql_types |= dict.fromkeys(MEASURES, "DOUBLE PRECISION") | dict.fromkeys(
            TIMESTAMP_COLUMNS, "TIMESTAMP"
        )
        return ", ".join(f'"{name}" {sql_types[name]}' for name in FACT_SCHEMA.names)

    def read(self) -> DataFrame:
        """Read all rows over parallel connections, preserving the table's column names."""
        return self._scan(self.settings.table, self._reader_ranges())

    def read_newest(self, count: int) -> DataFrame:
        """Read the latest `count` rows by `load_date`, pushing the sort and limit down to the database.

        Ties are broken by the remaining columns, comparing text by code point. Derby supports only its own
        collation, which ignores trailing spaces and compares UTF-16 code units.
        """
        collation = dict.fromkeys(TEXT_LIMITS, "" if self._is_derby else ' COLLATE "C"')
        tiebreakers = (
            f'"{name}"{collation.get(name, "")} ASC NULLS LAST'
            for name in FACT_SCHEMA.names
            if name != "load_date"
        )
        order_by = ", ".join(['"load_date" DESC NULLS FIRST', *tiebreakers])
        query = f"SELECT {_COLUMNS} FROM {self.settings.table} ORDER BY {order_by} FETCH FIRST {int(count)} ROWS ONLY"
        return self._scan(f"({query}) newest", ["1 = 1"])

    def latest_load_date(self) -> datetime | None:
        with self._transaction() as txn:
            [[max_load_date]] = txn.query(
                f'SELECT MAX("load_date") FROM {self.settings.table}'
            )
        return datetime.fromisoformat(max_load_date) if max_load_date else None

    def last_receipt(self, series: str) -> Receipt | None:
        query = f"SELECT load_id, row_count, max_load_date FROM {self._receipts} WHERE series = ?"
        with self._transaction() as txn:
            rows = txn.query(query, series)
        return Receipt.parse(*rows[0]) if rows else None

    def replace(self, df: DataFrame) -> None:
        self._insert(
            self._dealt(df), lambda txn: txn.run(f"DELETE FROM {self.settings.table}")
        )

    def _commit_load(self, df: DataFrame, load_id: str, series: str) -> Receipt:
        shards = self._dealt(df)
        load_stats = {
            "row_count": sum(shards.sizes.values()),
            "max_load_date": shards.max_load_date,
        }

        def record_receipt(txn: _Transaction) -> None:
            # Keep any receipt with the same load ID so that the primary key rejects a concurrent run of this load.
            txn.run(
                f"DELETE FROM {self._receipts} WHERE series = ? AND load_id <> ?",
                series,
                load_id,
            )
            txn.run(
                f"INSERT INTO {self._receipts} VALUES (?, ?, ?, ?)",
                series,
                load_id,
                *load_stats.values(),
            )

        self._insert(shards, record_receipt)
        return Receipt.parse(load_id, **load_stats)

    def _dealt(self, df: DataFrame) -> _ShardedRows:
        """Materialize the rows with shard IDs. Raises on oversized text and warns about unsupported values."""
        sharded_df = materialize(
            df.select(*FACT_SCHEMA.names, spark_partition_id().alias("share")), "intake"
        )
        infinity_count_expr = sum(
            count_if(F.abs(name) == math.inf) for name in MEASURES
        )
        count_exprs = {
            "size": F.count("*"),
            "too_long": count_if(is_too_long()),
            "infinities": infinity_count_expr,
        }
        agg_exprs = [
            F.max("load_date").cast("string").alias("latest"),
            *(count_exprs[name].alias(name) for name in count_exprs),
        ]
        shard_stats = sharded_df.groupBy("share").agg(*agg_exprs).collect()
        if too_long_count := sum(shard.too_long for shard in shard_stats):
            raise ValueError(
                f"{too_long_count} rows have more text than the limits {TEXT_LIMITS}; none were stored"
            )
        if self._is_derby:
            sharded_df = sharded_df.withColumns(
                {name: finite_or_null(col(name)) for name in MEASURES}
            )
            if infinity_count := sum(shard.infinities for shard in shard_stats):
                _log.warning(
                    "Derby has no infinity: storing %d infinite measures as null",
                    infinity_count,
                )
        max_load_date = max(
            (shard.latest for shard in shard_stats if shard.latest), default=None
        )
        return _ShardedRows(
            sharded_df,
            {shard.share: shard.size for shard in shard_stats},
            max_load_date,
        )

    def _insert(
        self, shards: _ShardedRows, before_insert: Callable[[_Transaction], object]
    ) -> None:
        """Run `before_insert` and insert the rows of `shards` exactly once, in a single transaction."""
        staging_table = f"{self.settings.table}_in_{uuid.uuid4().hex[:12]}"
        row_count = sum(shards.sizes.values())
        with self._dropped_afterwards(staging_table):
            self._write(shards.rows, staging_table)
            for _ in range(_STAGING_RETRIES):
                if not (
                    invalid_shard_ids := self._discard_spoiled(shards, staging_table)
                ):
                    break
                _log.warning(
                    "sending %d of %d shares again after a repeated task",
                    len(invalid_shard_ids),
                    len(shards.sizes),
                )
                self._write(
                    shards.rows.filter(col("share").isin(invalid_shard_ids)),
                    staging_table,
                )
            with self._transaction() as txn:
                before_insert(txn)
                inserted_count = txn.run(
                    f"INSERT INTO {self.settings.table} ({_COLUMNS}) SELECT {_COLUMNS} FROM {staging_table}"
                )
                if inserted_count != row_count:
                    raise OSError(
                        f"{inserted_count} rows arrived for {row_count} sent; none were kept"
                    )

    def _discard_spoiled(self, shards: _ShardedRows, staging_table: str) -> list[int]:
        """Delete shards with mismatched row counts from the staging table and return their IDs."""
        with self._transaction() as txn:
            staged_counts = dict(
                txn.query(
                    f'SELECT "share", COUNT(*) FROM {staging_table} GROUP BY "share"'
                )
            )
            invalid_shard_ids = [
                shard_id
                for shard_id, size in shards.sizes.items()
                if staged_counts.get(str(shard_id)) != str(size)
            ]
            if invalid_shard_ids:
                txn.run(
                    f'DELETE FROM {staging_table} WHERE "share" IN ({", ".join(map(str, invalid_shard_ids))})'
                )
        return invalid_shard_ids

    @contextmanager
    def _dropped_afterwards(self, table: str) -> Iterator[None]:
        try:
            yield
        finally:
            with self._transaction() as txn:
                if txn.has_table(table):
                    txn.run(f"DROP TABLE {table}")

    def _write(self, df: DataFrame, table: str) -> None:
        settings = self.settings
        write_options = {
            "batchsize": settings.batch_size,
            "numPartitions": settings.connections,
        }
        df.write.options(**write_options).jdbc(
            settings.url, table, "append", settings.connection_properties()
        )

    def _scan(self, relation: str, predicates: list[str]) -> DataFrame:
        settings = self.settings
        # Outside UTC, Spark converts fetched timestamps but not those in pushed-down predicates.
        reader = self.spark.read.options(
            preferTimestampNTZ=True,
            fetchsize=settings.batch_size,
            pushDownPredicate=self._runs_in_utc,
        )
        properties = settings.connection_properties()
        return reader.jdbc(
            settings.url, relation, predicates=predicates, properties=properties
        )

    def _reader_ranges(self) -> list[str]:
        """Return disjoint partition predicates that cover the table, balanced using its daily row counts."""
        timestamp_col = '"source_timestamp"'
        day_expr = 'CAST("source_timestamp" AS DATE)'
        with self._transaction() as txn:
            rows = txn.query(
                f"SELECT {day_expr}, COUNT(*) FROM {self.settings.table} WHERE {timestamp_col} IS NOT NULL GROUP BY {day_expr}"
            )
        daily_counts = {date.fromisoformat(day): int(count) for day, count in rows}
        boundaries = [
            _timestamp_literal(boundary)
            for boundary in compute_range_boundaries(
                daily_counts, self.settings.connections - 1
            )
        ]
        if not boundaries:
            return ["1 = 1"]
        inner_predicates = [
            f"{timestamp_col} >= {start} AND {timestamp_col} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{timestamp_col} IS NULL",
            f"{timestamp_col} < {boundaries[0]}",
            *inner_predicates,
            f"{timestamp_col} >= {boundaries[-1]}",
        ]

    @contextmanager
    def _transaction(self) -> Iterator[_Transaction]:
        # Use Spark's JDBC connection factory so that drivers added with --jars are also found.
        jvm, settings = self.spark._jvm, self.settings
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings.url,
            settings.table,
            jvm.PythonUtils.toScalaMap(settings.connection_properties()),
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(settings.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield _Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def compute_range_boundaries(
    daily_counts: dict[date, int], num_ranges: int
) -> list[datetime]:
    """Return timestamps that split rows into `num_ranges` similar-sized ranges, assuming uniformity within a day."""
    days = sorted(daily_counts)
    if not days:
        return []
    cumulative_counts = np.cumsum([0, *(daily_counts[day] for day in days)])
    positions = np.interp(
        cumulative_counts[-1] * np.arange(1, num_ranges) / max(num_ranges, 1),
        cumulative_counts,
        range(len(days) + 1),
    )
    return [
        datetime.fromordinal(days[int(position)].toordinal())
        + timedelta(days=position % 1)
        for position in positions
    ]


def _timestamp_literal(timestamp: datetime | str) -> str:
    return f"CAST('{timestamp}' AS TIMESTAMP)"


def create_scratch_warehouse(spark: SparkSession) -> JdbcWarehouse:
    """Create an empty JDBC warehouse for trial runs.

    Uses a new table in the database configured by `spark.quotemill.scratchJdbcUrl`. If that is not set,
    falls back to an embedded Derby database, which is accessible only from a single-process session.
    """
    url = spark.conf.get(_SCRATCH_URL_SETTING, None)
    if not url:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {_SCRATCH_URL_SETTING} to a database that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="quotemill-derby-")
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        url = f"jdbc:derby:{folder}/warehouse;create=true"
        spark.conf.set(_SCRATCH_URL_SETTING, url)
    return JdbcWarehouse(
        spark, JdbcSettings(url, f"{FACT_TABLE}_{uuid.uuid4().hex[:12]}")
    )
