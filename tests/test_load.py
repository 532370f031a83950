import json
import math
from datetime import date, datetime, timedelta

import pytest

from quotemill.monitoring.loads import verify_load
from quotemill.sources.jdbc_warehouse import (
    JdbcSettings,
    JdbcWarehouse,
    compute_range_boundaries,
    create_scratch_warehouse,
)
from quotemill.sources.processed_zone import read_processed_zone
from quotemill.streaming.delivery import stage_new_files
from quotemill.streaming.runner import Progress
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    make_fact_row,
    make_response_row,
    stop,
    table,
    write_files,
    write_parquet,
)

DAY = timedelta(days=1)


def create_facts_df(spark, *rows):
    return table(spark, "fact_market_data", rows)


def test_loads_hidden_paths_but_skips_uncommitted_output(spark, tmp_path):
    paths = [
        "a.parquet",
        "_late/b.parquet",
        "_c.parquet",
        "x [1]/.y/.d.parquet",
        "_temporary/0/e.parquet",
    ]
    for path in paths:
        write_parquet(
            tmp_path / path, "fact_market_data", [make_fact_row(coin_id=path)]
        )
    assert collect_sorted_column(
        read_processed_zone(spark, str(tmp_path)), "coin_id"
    ) == sorted(paths[:-1])


@pytest.mark.parametrize("stream_folder", ["zone", "zone/streamed"])
def test_streamed_and_backfilled_files_are_both_loaded(
    spark, tmp_path, caplog, stream_folder
):
    raw_zone = write_files(tmp_path / "raw", {"a.json": '{"id": "streamed"}'})
    stage_new_files(
        spark, raw_zone, f"{tmp_path}/{stream_folder}", Progress(f"{tmp_path}/progress")
    ).awaitTermination()
    for name in ("backfill/a", "b"):
        write_parquet(
            tmp_path / f"zone/{name}.parquet",
            "fact_market_data",
            [make_fact_row(coin_id=name)],
        )
    write_files(
        tmp_path / stream_folder, {"part-00000-0123abcd-lost-task.parquet": "cut off"}
    )
    assert collect_sorted_column(
        read_processed_zone(spark, f"{tmp_path}/zone"), "coin_id"
    ) == ["b", "backfill/a", "streamed"]
    assert "skipping 1 task files" in caplog.text


def test_rewrites_only_partition_duplicated_by_task_retry(spark, monkeypatch):
    warehouse = create_scratch_warehouse(spark)
    original_write = JdbcWarehouse._write
    row_counts = []

    def write_with_duplicate_partition(self, df, table_name):
        original_write(
            self, df if row_counts else df.union(df.filter("share = 1")), table_name
        )
        row_counts.append(df.count())

    monkeypatch.setattr(JdbcWarehouse, "_write", write_with_duplicate_partition)
    assert (
        warehouse.append(
            create_facts_df(spark, *[make_fact_row()] * 40).coalesce(1).repartition(4)
        ).row_count
        == 40
    )
    assert (row_counts, warehouse.read().count()) == ([40, 10], 40)


def test_jdbc_append_enforces_varchar_limits_and_logs_nulled_infinities(spark, caplog):
    warehouse = create_scratch_warehouse(spark)
    for oversized_row in (
        make_fact_row(coin_id="x" * 256),
        make_fact_row(coin_symbol="x" * 51),
    ):
        with pytest.raises(ValueError, match="more text than the limits"):
            warehouse.append(create_facts_df(spark, make_fact_row(), oversized_row))
    warehouse.append(
        create_facts_df(
            spark,
            make_fact_row(
                coin_symbol="🌙" * 50, price_usd=math.inf, volume_24h_usd=-math.inf
            ),
        )
    )
    assert_same_rows(
        warehouse.read(),
        [make_fact_row(coin_symbol="🌙" * 50, price_usd=None, volume_24h_usd=None)],
    )
    assert "2 infinite measures as null" in caplog.text


def test_column_definitions_include_varchar_limits(spark):
    definitions = JdbcWarehouse(
        spark, JdbcSettings("jdbc:postgresql:quotes")
    ).column_definitions()
    assert definitions.startswith(
        '"coin_id" VARCHAR(255), "coin_symbol" VARCHAR(50), "price_usd" DOUBLE PRECISION'
    )


def test_settings_reject_invalid_table_names_and_hide_credentials():
    # Simulated SQL injection attempt.
    with pytest.raises(ValueError, match="table name"):
        JdbcSettings("jdbc:postgresql:quotes", "facts; DROP TABLE facts")
    # Dummy password.
    assert "hunter2" not in repr(
        JdbcSettings(
            "jdbc:postgresql:q?password=hunter2", properties={"password": "hunter2"}
        )
    )


def test_range_boundaries_follow_row_distribution_and_ignore_outlier_date():
    boundaries = compute_range_boundaries(
        {date(1970, 1, 1): 0, date(2025, 3, 9): 300, date(2025, 3, 20): 100}, 4
    )
    assert boundaries == [
        datetime(2025, 3, 9, 8),
        datetime(2025, 3, 9, 16),
        datetime(2025, 3, 20),
    ]


def create_valid_response_df(spark, coin_id):
    coin = {"id": coin_id, "current_price": 1, "market_cap": 2, "total_volume": 3}
    return table(
        spark, "api_responses", [make_response_row(1, json.dumps([coin], indent=2))]
    )
