"""End-to-end tests that chain CLI commands as an operator would."""

import json
from datetime import timedelta

import pytest

from quotemill import commands
from quotemill.cli import main
from quotemill.plans import refresh
from quotemill.schemas import SNAPSHOT_SCHEMA, TIME, struct
from quotemill.sources.jdbc_warehouse import create_scratch_warehouse
from quotemill.sources.snapshot_csv import read_snapshots
from quotemill.streaming import polling
from quotemill.streaming.runner import Progress
from tests.support import (
    NOW,
    collect_sorted_column,
    make_fact_row,
    make_fake_service,
    make_response_row,
    stop,
    make_watchlist_row,
    write_files,
    write_parquet,
)

RESPONSE_BODY = json.dumps(
    [
        {"id": coin, "current_price": 1, "market_cap": 2, "total_volume": 3}
        for coin in ("one", "two")
    ]
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    write_parquet(
        tmp_path / "log/0.parquet",
        "api_responses",
        [make_response_row(1, RESPONSE_BODY)],
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_recorded_polls_round_trip_through_jdbc_warehouse(run, spark, tmp_path, capsys):
    settings = create_scratch_warehouse(spark).settings
    warehouse_args = f"--warehouse {settings.url} --table {settings.table}"
    assert run("land --poll-log @log --raw-zone @raw") == 0
    assert (
        run(
            "stage --raw-zone @raw --processed-zone @processed --preview --recover-times"
        )
        == 0
    )
    assert "2025-03-09 02:30:15" in capsys.readouterr().out
    assert not (tmp_path / "processed").exists()
    assert (
        run(
            "stage --raw-zone @raw --processed-zone @processed --recover-times --clock 2025-04-01T12:00+02:00"
        )
        == 0
    )
    for _ in range(2):
        assert run(f"load --processed-zone @processed {warehouse_args}") == 0
    assert run(f"dedup {warehouse_args}") == 0
    assert (
        run(f"resume --processed-zone @processed --rejects @rejects {warehouse_args}")
        == 0
    )
    capsys.readouterr()
    assert run(f"verify {warehouse_args}") == 0
    assert "2025-04-01 10:00:00" in capsys.readouterr().out
    assert run(f"export --output @data/fact_market_data.parquet {warehouse_args}") == 0
    assert run("query --name load_profile --data @data --output @profile") == 0
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/profile"), "row_count"
    ) == [2]


@pytest.mark.parametrize(
    ("kind", "source"), [("prices", "processed"), ("candles", "raw")]
)
def test_refresh_feeds_live_tables(run, capsys, kind, source):
    zone_args = "--raw-zone @raw --processed-zone @processed"
    assert (
        run(
            f"refresh --poll-log @log {zone_args} --warehouse @warehouse --clock {NOW.isoformat()}"
        )
        == 0
    )
    capsys.readouterr()
    run(
        f"follow --kind {kind} --source @{source} --output @live --checkpoint @progress"
    )
    assert "two" in capsys.readouterr().out


def test_rejected_load_exits_with_code_1(run, tmp_path):
    write_parquet(
        tmp_path / "processed/a.parquet",
        "fact_market_data",
        [make_fact_row(price_usd=None)],
    )
    assert run("load --processed-zone @processed --warehouse @warehouse") == 1


def test_failed_poll_exits_with_code_1_after_landing_successful_polls(
    run, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        commands, "HttpTransport", lambda _: make_fake_service().transport
    )
    write_parquet(
        tmp_path / "lists/0.parquet",
        "watchlists",
        [make_watchlist_row(1, ["a"]), make_watchlist_row(2, ["causes-timeout"])],
    )
    assert (
        run(
            "extract --watchlists @lists --endpoint unused --raw-zone @raw --snapshots @csv"
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert "'landed': 1" in stdout
    assert "TimeoutError" in stdout


def test_large_watchlist_is_complete_in_snapshot_catalog_and_manifest(
    run, spark, tmp_path, monkeypatch
):
    clock_reader = spark.readStream.schema(struct(since=TIME, until=TIME))
    monkeypatch.setattr(
        polling, "wall_clock", lambda _: clock_reader.csv(f"{tmp_path}/clock")
    )
    monkeypatch.setattr(
        commands, "Progress", lambda checkpoint, _: Progress(checkpoint)
    )
    monkeypatch.setattr(
        commands, "HttpTransport", lambda _: make_fake_service().transport
    )
    coins = [f"coin-{i:03}" for i in range(250)]
    for hour, requested_coins in enumerate([coins, [*coins[:200], "causes-429"]]):
        since, until = (
            (NOW + timedelta(hours=hours)).isoformat() for hours in (hour, hour + 1)
        )
        write_files(tmp_path / "clock", {f"{hour}.csv": f"{since},{until}"})
        write_parquet(
            tmp_path / "lists/0.parquet",
            "watchlists",
            [make_watchlist_row(1, requested_coins)],
        )
        run(
            "poll --watchlists @lists --endpoint unused --raw-zone @raw --poll-log @calls --checkpoint @polling"
        )
        run("snapshot --poll-log @calls --snapshots @csv")
        assert (
            collect_sorted_column(read_snapshots(spark, f"{tmp_path}/csv"), "coin_id")
            == coins
        )

    run("catalog --raw-zone @raw --database polled --output @columns")
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/columns"), "column_path"
    ) == ["id"]
    assert spark.sql("SELECT count(id) FROM polled.raw_market_data").first() == (450,)
    run("manifest --raw-zone @raw --output @manifest")
    poll_times = collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/manifest").dropna(), "poll_time"
    )
    assert [poll_time.hour for poll_time in poll_times] == [3, 3, 3, 4, 4]


def test_maintenance_commands_process_plain_files(run, spark, tmp_path):
    write_files(
        tmp_path / "raw",
        {
            "a.json": RESPONSE_BODY,
            "b.json": "not JSON",
            "_hidden.json": "[]",
            "empty.json": "",
        },
    )
    write_files(
        tmp_path / "old",
        {"prices.csv": f"{','.join(SNAPSHOT_SCHEMA.names)}\r\none,o,1,2,3,,,feed\r\n"},
    )
    run("manifest --raw-zone @raw --output @manifest")
    run("quarantine --raw-zone @raw --output @quarantine")
    run("compact --raw-zone @raw --archive @archive --output @checksums")
    run("restage --raw-zone @raw --processed-zone @days")
    run("backfill --snapshots @old --processed-zone @backfill --rejects @rejects")
    expected_counts = {
        "manifest": 4,
        "quarantine": 1,
        "archive": 4,
        "checksums": 1,
        "days": 2,
        "backfill": 1,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts
