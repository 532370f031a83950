"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.operators.sql import DAILY_RETURNS
from quotemill.schemas import OBSERVATION_KEY, TABLE_SCHEMAS
from quotemill.sources.quote_service import QuoteService

# Falls in New York's DST gap to expose unintended conversions through the session time zone.
NOW = datetime(2025, 3, 9, 2, 30, 15, 123456)


def make_fact_row(**overrides) -> dict:
    row = {
        "coin_id": "aurum",
        "coin_symbol": "aur",
        "price_usd": 1.5,
        "market_cap_usd": 900.0,
    }
    return (
        row
        | {"volume_24h_usd": 40.0, "source_timestamp": NOW, "load_date": NOW}
        | overrides
    )


def make_staged_row(**overrides) -> dict:
    return make_fact_row(run_id=1, object_key="zone/part.parquet") | overrides


def make_response_row(response_id: int, body: str | None, **overrides) -> dict:
    defaults = {
        "watchlist_id": 1,
        "polled_at": NOW,
        "vs_currency": "usd",
        "ids": "aurum",
        "http_status": 200,
    }
    return defaults | {"response_id": response_id, "body": body} | overrides


def make_watchlist_row(watchlist_id: int, coin_ids: list, **overrides) -> dict:
    return {
        "watchlist_id": watchlist_id,
        "coin_ids": coin_ids,
        "vs_currency": "usd",
        "poll_minutes": 5,
    } | overrides


def make_facts_with_returns(returns: dict[str, list[float]]) -> list[dict]:
    """Build one fact row per coin and day, with prices that produce the given log returns."""
    return [
        make_fact_row(
            coin_id=coin_id,
            price_usd=math.exp(log_price),
            source_timestamp=NOW + timedelta(days=day),
        )
        for coin_id in returns
        for day, log_price in enumerate(accumulate(returns[coin_id], initial=0.0))
    ]


def make_fake_service() -> QuoteService:
    """Create a fake service that returns every requested coin except 'unknown' and simulates failures for 'causes-...' IDs."""

    def transport(request, timeout):
        coin_ids = request["ids"].split(",")
        if "causes-timeout" in coin_ids:
            raise TimeoutError
        if "causes-html" in coin_ids:
            return 200, "<html>"
        if "causes-error-object" in coin_ids:
            return 200, '{"status": "rebuilding"}'
        return 429 if "causes-429" in coin_ids else 200, json.dumps(
            [{"id": coin_id} for coin_id in coin_ids if coin_id != "unknown"]
        )

    return QuoteService(transport, max_concurrent=2)


def stop(*_, **__):
    """Raise InterruptedError to simulate a process crash at the patched step."""
    raise InterruptedError


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of `table_name`. Missing columns are set to null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def at(hours: float) -> datetime:
    return datetime(2025, 3, 8) + timedelta(hours=hours)


def create_quote_history_df(
    spark: SparkSession, values: dict, column: str = "price_usd"
) -> DataFrame:
    """Create a single coin's quote history from a mapping of hour offsets to `column` values."""
    return table(
        spark,
        "fact_market_data",
        [
            make_fact_row(source_timestamp=at(h)) | {column: v}
            for h, v in values.items()
        ],
    )


def write_parquet(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name, rows in tables.items():
        write_parquet(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def write_files(base_dir: Path, contents_by_path: dict[str, str]) -> str:
    for relative_path, content in contents_by_path.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content.encode())
    return str(base_dir)


def snapshot_file_states(base_dir: Path | str) -> dict[Path, tuple[int, bytes]]:
    """Return each file's modification time and content, so tests can verify that a job did not modify it."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(base_dir).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def compute_reference_anchors(observations: list[dict]) -> list[dict]:
    """Scan sequentially for each coin's first observation and every price move of more than 10% from the previous anchor."""
    anchor_prices, anchors = {}, []
    for row in sorted(observations, key=lambda row: row["source_timestamp"]):
        anchor_price = anchor_prices.get(row["coin_id"])
        if anchor_price is None or not 0.9 <= row["price_usd"] / anchor_price <= 1.1:
            anchor_prices[row["coin_id"]] = row["price_usd"]
            anchors.append(
                {column: row[column] for column in (*OBSERVATION_KEY, "price_usd")}
                | {"anchor_usd": anchor_price}
            )
    return anchors


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted((row[column] for row in collect_rows(df)), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    return run_sql(data_dir, sql).to_pylist()


def build_return_matrix(data_dir: str) -> tuple[list, list, np.ndarray]:
    """Return (coin IDs, days, coin-by-day log return matrix) for coins with at least 30 returns, filling gaps with 0."""
    returns = run_sql(
        data_dir, f"{DAILY_RETURNS} QUALIFY count(*) OVER (PARTITION BY coin_id) >= 30"
    ).to_pandas()
    matrix = returns.pivot(
        index="coin_id", columns="quote_day", values="log_return"
    ).fillna(0.0)
    return list(matrix.index), list(matrix.columns), matrix.to_numpy()


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a small tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _row_sort_key(row: dict) -> list:
    return [_sort_key(row[column]) for column in sorted(row)]


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (
            (2, 0)
            if math.isnan(value)
            else (1, float(f"{value:.7g}") if abs(value) > 1e-12 else 0)
        )
    return (0, 0) if value is None else (1, value)
