"""Test streaming queries with out-of-order data, multiple batches, restarts and replays."""

import random
from datetime import timedelta
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotemill.operators.sql import LOADABLE_ROWS, PRICED
from quotemill.schemas import TABLE_SCHEMAS, TIME, struct
from quotemill.sources.quote_service import build_watchlist_requests
from quotemill.sources.raw_zone import find_payloads
from quotemill.sources.storage import file_stream_reader
from quotemill.sources.versioned_table import COMPACTION_THRESHOLD, VersionedTable
from quotemill.streaming import sql
from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.delivery import load_stream, stage_new_files
from quotemill.streaming.outages import Incidents
from quotemill.streaming.polling import poll_on_timers, wall_clock
from quotemill.streaming.queries import stream_latest_prices, stream_price_alerts
from quotemill.streaming.quotes import CurrentPrices, DistinctQuotes, HourlyCandles
from quotemill.streaming.runner import MergedTable, Progress
from tests.support import (
    NOW,
    assert_same_rows,
    collect_sorted_column,
    make_fake_service,
    make_response_row,
    compute_reference_anchors,
    fetch_sql_rows,
    make_staged_row,
    table,
    make_watchlist_row,
    write_files,
    write_parquet,
)

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)


def compute_expected_alerts(data_dir: str) -> list[dict]:
    points_sql = f"SELECT coin_id, source_timestamp, max(price_usd) AS price_usd FROM ({LOADABLE_ROWS}) WHERE {PRICED}"
    price_moves = [
        row
        for row in compute_reference_anchors(
            fetch_sql_rows(data_dir, f"{points_sql} GROUP BY ALL")
        )
        if row["anchor_usd"]
    ]
    ratios = [row["price_usd"] / row["anchor_usd"] for row in price_moves]
    return [
        row | {"price_ratio": ratio, "direction": "up" if ratio > 1 else "down"}
        for row, ratio in zip(price_moves, ratios, strict=True)
    ]


def simulate_crash_after(patch, target_cls: type, method_name: str) -> None:
    """Patch `method_name` to raise InterruptedError right after it completes, simulating a process crash."""
    original = getattr(target_cls, method_name)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise InterruptedError

    patch.setattr(target_cls, method_name, call_then_crash)


@pytest.mark.parametrize(
    ("kind", "source", "order", "expected_sql"),
    [
        (DistinctQuotes, "raw_quotes", "landed_at", sql.STREAM_DEDUP_QUOTES),
        (
            partial(HourlyCandles, part_hours=12),
            "raw_quotes",
            "landed_at",
            sql.STREAM_HOURLY_CANDLES,
        ),
        (CurrentPrices, "staged_rows", "source_timestamp", sql.STREAM_LATEST_PRICES),
        (Incidents, "api_responses", "polled_at", sql.STREAM_OUTAGE_SESSIONS),
        (PriceAlerts, "staged_rows", "source_timestamp", None),
    ],
    ids=["quotes", "candles", "prices", "incidents", "alerts"],
)
def test_stream_matches_batch_result_with_late_data_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch, kind, source, order, expected_sql
):
    rng = random.Random(7)
    rows = fetch_sql_rows(awkward_dir, f"FROM {source} ORDER BY {order}")
    midpoint = len(rows) // 2
    recent_rows = rng.sample(rows[midpoint:], len(rows) - midpoint)
    # The oldest rows arrive in the second batch, and the last batch interleaves with rows already processed.
    batches = [recent_rows[::2], rows[:midpoint], recent_rows[1::2]]
    sink = kind(spark, f"{tmp_path}/table")

    def process_available():
        stream = spark.readStream.schema(TABLE_SCHEMAS[source]).parquet(
            f"{tmp_path}/input"
        )
        sink.follow(stream, Progress(f"{tmp_path}/checkpoint")).awaitTermination()

    for batch_id, batch in enumerate(batches):
        write_parquet(tmp_path / "input" / f"{batch_id}.parquet", source, batch)
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                simulate_crash_after(patch, VersionedTable, "commit")
                process_available()
        process_available()
    expected = (
        fetch_sql_rows(awkward_dir, expected_sql)
        if expected_sql
        else compute_expected_alerts(awkward_dir)
    )
    assert len(expected) > 10
    assert_same_rows(sink.read(), expected)


def test_small_batches_are_written_incrementally_and_compacted(spark, tmp_path):
    day_df = spark.range(5000).withColumn("total", lit(1).cast("long"))
    versioned_table = VersionedTable(spark, str(tmp_path), day_df.schema)
    merged_table = MergedTable(
        versioned_table,
        lit("day"),
        lambda df: df.groupBy("id").agg(F.sum("total").alias("total")),
    )
    merged_table.add(day_df, "first")
    merged_table.add(day_df.filter("id = 7"), "late")
    assert (
        spark.read.parquet(f"{tmp_path}/data", recursiveFileLookup=True).count()
        == 5000 + 1
    )
    for i in range(COMPACTION_THRESHOLD):
        merged_table.add(day_df.filter("id = 7"), f"later-{i}")
    assert len(versioned_table.current().parts) == 3
    assert dict(merged_table.read().groupBy("total").count().collect()) == {
        1: 4999,
        COMPACTION_THRESHOLD + 2: 1,
    }


def test_alerts_resume_from_latest_anchor_without_reading_earlier_partitions(
    spark, tmp_path
):
    alerts = PriceAlerts(spark, f"{tmp_path}/alerts")
    for day, prices in enumerate([[100.0, 120.0, 125.0], [130.0], [133.0]]):
        rows = [
            make_staged_row(
                price_usd=price, source_timestamp=NOW + day * DAY + price * MINUTE
            )
            for price in prices
        ]
        write_parquet(tmp_path / f"input/{day}.parquet", "staged_rows", rows)
        stream = spark.readStream.schema(TABLE_SCHEMAS["staged_rows"]).parquet(
            f"{tmp_path}/input"
        )
        backups = {
            path: path.read_bytes()
            for path in tmp_path.glob("alerts/*/data/*/part=2025*/*.parquet")
        }
        for path in backups:
            # Deliberately corrupt the file; it is restored below.
            path.write_text("damaged")
        alerts.follow(stream, Progress(f"{tmp_path}/checkpoint")).awaitTermination()
        for path, content in backups.items():
            path.write_bytes(content)
    assert sorted(alerts.read().select("anchor_usd", "price_usd").collect()) == [
        (100, 120),
        (120, 133),
    ]


def test_alerts_match_sequential_reference(spark, data_dir):
    assert_same_rows(
        stream_price_alerts(spark, data_dir), compute_expected_alerts(data_dir)
    )


def test_table_stored_as_directory_can_be_streamed(spark, tmp_path):
    for coin in ("a", "b"):
        write_parquet(
            tmp_path / f"my data/staged_rows.parquet/{coin}.parquet",
            "staged_rows",
            [make_staged_row(coin_id=coin)],
        )
    assert collect_sorted_column(
        stream_latest_prices(spark, f"{tmp_path}/my data"), "coin_id"
    ) == ["a", "b"]


def test_late_failure_merges_incidents_across_midnight(spark, tmp_path):
    incidents = Incidents(spark, f"{tmp_path}/table")
    for batch_id, (offsets, expected_counts) in enumerate(
        [([-180, 0], [1, 1]), ([-90], [3])]
    ):
        failures = [
            make_response_row(
                0, None, http_status=None, polled_at=NOW + offset * MINUTE
            )
            for offset in offsets
        ]
        write_parquet(
            tmp_path / "input" / f"{batch_id}.parquet", "api_responses", failures
        )
        stream = spark.readStream.schema(TABLE_SCHEMAS["api_responses"]).parquet(
            f"{tmp_path}/input"
        )
        incidents.follow(stream, Progress(f"{tmp_path}/checkpoint")).awaitTermination()
        assert collect_sorted_column(incidents.read(), "failures") == expected_counts


def test_each_watchlist_is_polled_at_its_own_interval(spark, tmp_path):
    watchlists = [
        make_watchlist_row(1, ["a"], poll_minutes=5),
        make_watchlist_row(2, ["a", "b"], poll_minutes=10, vs_currency="eur"),
        make_watchlist_row(3, ["a"], poll_minutes=None),
        make_watchlist_row(4, ["causes-timeout"], poll_minutes=20),
    ]
    requests_df = build_watchlist_requests(table(spark, "watchlists", watchlists))
    raw_zone = f"{tmp_path}/raw"
    log_path = f"{tmp_path}/log"
    progress = Progress(f"{tmp_path}/checkpoint")
    for since, until in pairwise(NOW + minutes * MINUTE for minutes in range(0, 25, 5)):
        ticks_dir = write_files(
            tmp_path / "clock",
            {f"{until:%H%M}.csv": f"{since.isoformat()},{until.isoformat()}"},
        )
        clock = spark.readStream.schema(struct(since=TIME, until=TIME)).csv(ticks_dir)
        poll_on_timers(
            clock, requests_df, make_fake_service(), raw_zone, log_path, progress
        ).awaitTermination()
    assert collect_sorted_column(find_payloads(spark, raw_zone), "watchlist_id") == [
        1,
        1,
        1,
        1,
        2,
        2,
    ]
    assert collect_sorted_column(spark.read.parquet(log_path), "http_status") == [
        None,
        *[200] * 6,
    ]


def test_wall_clock_triggers_polls_and_failures_become_incidents(spark, tmp_path):
    watchlists = [
        make_watchlist_row(watchlist_id, ["causes-429"], poll_minutes=1)
        for watchlist_id in range(300)
    ]
    requests_df = build_watchlist_requests(table(spark, "watchlists", watchlists))
    log_path = tmp_path / "log"
    progress = Progress(f"{tmp_path}/checkpoint", every="1 second")
    query = poll_on_timers(
        wall_clock(spark),
        requests_df,
        make_fake_service(),
        f"{tmp_path}/raw",
        str(log_path),
        progress,
    )
    try:
        for _ in range(60):
            if list(tmp_path.glob("raw/landing=*")) or query.awaitTermination(1):
                break
    finally:
        query.stop()
    incidents = Incidents(spark, f"{tmp_path}/incidents")
    responses = (
        file_stream_reader(spark)
        .schema(TABLE_SCHEMAS["api_responses"])
        .parquet(str(log_path))
    )
    incidents.follow(responses, Progress(f"{tmp_path}/following")).awaitTermination()
    assert set(collect_sorted_column(incidents.read(), "rate_limited")) == {1}
