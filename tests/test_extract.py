import csv
import json
import random
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from quotemill.monitoring.polls import get_upload_statuses
from quotemill.operators.queries import payload_json
from quotemill.operators.snapshots import parse_successful_polls
from quotemill.plans.extract import extract_daily_csv, extract_raw_json
from quotemill.plans.stage import backfill_snapshots
from quotemill.schemas import RAW_SCHEMA, SNAPSHOT_SCHEMA
from quotemill.sources.listing import read_files
from quotemill.sources.raw_zone import find_payloads
from tests.support import (
    NOW,
    assert_same_rows,
    collect_sorted_column,
    make_fact_row,
    snapshot_file_states,
    make_response_row,
    stop,
    table,
    write_dataset,
)

DAY = timedelta(days=1)


def create_responses_df(spark, *rows):
    return table(spark, "api_responses", rows)


def make_response_body(*coin_ids):
    return json.dumps([{"id": coin_id} for coin_id in coin_ids])


def test_landing_appends_without_modifying_existing_files(spark, tmp_path):
    extract_raw_json(
        create_responses_df(
            spark, make_response_row(1, "[]"), make_response_row(2, "[]")
        ),
        str(tmp_path),
    )
    files_before = snapshot_file_states(tmp_path)
    report_df = extract_raw_json(
        create_responses_df(spark, make_response_row(3, '{\r\n "payload": "币"}')),
        str(tmp_path),
    )
    assert collect_sorted_column(report_df, "payload") == ['{ "payload": "币"}']
    assert files_before.items() <= snapshot_file_states(tmp_path).items()
    assert collect_sorted_column(
        find_payloads(spark, str(tmp_path)), "response_id"
    ) == [1, 2, 3]


def test_landed_files_are_json_lines(spark, tmp_path):
    extract_raw_json(
        create_responses_df(
            spark, make_response_row(1, '[{"id": "a",\n"unknown": {"x": 1}}]')
        ),
        str(tmp_path),
    )
    [line] = [
        line
        for path in tmp_path.rglob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert json.loads(line)["payload"] == [{"id": "a", "unknown": {"x": 1}}]


def test_landing_with_same_id_is_idempotent(spark, tmp_path):
    for _ in range(2):
        extract_raw_json(
            create_responses_df(spark, make_response_row(1, "[]")),
            str(tmp_path),
            landing_id="night",
        )
    assert find_payloads(spark, str(tmp_path)).count() == 1


def test_find_payloads_filters_by_poll_time_with_partition_pruning(spark, tmp_path):
    extract_raw_json(
        create_responses_df(
            spark,
            *(
                make_response_row(n, "[]", polled_at=NOW + n * DAY / 2)
                for n in range(6)
            ),
        ),
        str(tmp_path),
    )
    for path in tmp_path.glob("*/poll_day=2025-03-11/part-*"):
        # Deliberately corrupt the file so that reading it would fail checksum validation.
        path.write_text("damaged")
    payloads_df = find_payloads(spark, str(tmp_path), NOW + DAY / 4, NOW + DAY * 1.25)
    assert collect_sorted_column(payloads_df, "response_id") == [1, 2]


def test_upload_is_confirmed_only_when_payload_matches(spark, tmp_path):
    for _ in range(2):
        extract_raw_json(
            create_responses_df(
                spark, make_response_row(1, '[\n"币"]'), make_response_row(2, "[]")
            ),
            str(tmp_path),
        )
    poll_log_df = create_responses_df(
        spark,
        make_response_row(1, '[\n"币"]'),
        make_response_row(2, "[1]"),
        make_response_row(3, "[]"),
        make_response_row(4, "<html>"),
    )
    assert [
        (row.status, row.size_bytes)
        for row in sorted(get_upload_statuses(poll_log_df, str(tmp_path)).collect())
    ] == [
        ("confirmed", 7),
        ("missing", None),
        ("missing", None),
        ("not_json", None),
    ]


def test_snapshot_files_match_snapshot_schema(spark, tmp_path):
    coin = {
        "id": "a",
        "symbol": "b",
        "current_price": 41234,
        "market_cap": 1234567890123,
        "total_volume": 2.5,
    }
    extract_daily_csv(
        create_responses_df(spark, make_response_row(1, json.dumps([coin]))),
        str(tmp_path),
        source="feed",
    )
    [path] = tmp_path.glob("day=2025-03-09/*.csv")
    header, row = csv.reader(path.read_text().splitlines())
    assert header == SNAPSHOT_SCHEMA.names
    assert row[:2] + [float(text) for text in row[2:5]] == list(coin.values())
    assert row[5:] == ["2025-03-09", "2025-03-09T02:30:15.123456+00:00", "feed"]


def test_duplicate_rows_across_watchlists_keep_their_watchlist_id(spark, tmp_path):
    responses_df = create_responses_df(
        spark,
        make_response_row(1, make_response_body("a", "a", "")),
        make_response_row(2, make_response_body("a", None), watchlist_id=2),
    )
    snapshots_df = (
        extract_daily_csv(responses_df, f"{tmp_path}/csv")
        .fillna("none")
        .select("watchlist_id", "coin_id")
    )
    assert sorted(snapshots_df.collect()) == [
        (1, "a"),
        (1, "a"),
        (1, "none"),
        (2, "a"),
        (2, "none"),
    ]
    assert [len(path.read_text().splitlines()) for path in tmp_path.rglob("*.csv")] == [
        1 + 5
    ]


def test_rerun_recovers_from_failure_between_index_and_csv_writes(
    spark, tmp_path, monkeypatch
):
    extract_daily_csv(
        create_responses_df(
            spark,
            *(
                make_response_row(n, make_response_body(f"old-{n}"), watchlist_id=n)
                for n in (1, 2)
            ),
        ),
        str(tmp_path),
    )
    new_responses_df = create_responses_df(
        spark, make_response_row(3, make_response_body("new"), polled_at=NOW + DAY / 24)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "csv", stop)
        extract_daily_csv(new_responses_df, str(tmp_path))
    assert collect_sorted_column(
        extract_daily_csv(new_responses_df, str(tmp_path)), "coin_id"
    ) == ["new", "old-2"]


def test_files_partitioned_by_watchlist_match_snapshot_schema(spark, tmp_path):
    for n in (1, 2):
        responses_df = create_responses_df(
            spark, make_response_row(n, make_response_body("a"), watchlist_id=n)
        )
        snapshots_df = extract_daily_csv(
            responses_df, str(tmp_path), per_watchlist=True
        )
    assert collect_sorted_column(snapshots_df, "watchlist_id") == [1, 2]
    [path] = tmp_path.glob("day=2025-03-09/watchlist_id=2/*.csv")
    assert path.read_text().splitlines()[0] == ",".join(SNAPSHOT_SCHEMA.names)


@pytest.mark.parametrize("per_watchlist", [False, True])
def test_snapshots_can_be_backfilled_as_facts(spark, tmp_path, per_watchlist):
    coin = {
        "id": "aurum",
        "symbol": "aur",
        "current_price": 1.5,
        "market_cap": 9e11,
        "total_volume": 40,
    }
    extract_daily_csv(
        create_responses_df(spark, make_response_row(1, json.dumps([coin]))),
        f"{tmp_path}/csv",
        per_watchlist=per_watchlist,
    )
    facts_df = backfill_snapshots(
        read_files(spark, f"{tmp_path}/csv"), f"{tmp_path}/out", f"{tmp_path}/bad", NOW
    )
    assert_same_rows(facts_df, [make_fact_row(market_cap_usd=9e11)])


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(6)
    coin_ids = [
        "".join(rng.choices(' \t,"\\\r\n#a🌙\0', k=rng.randrange(1, 5)))
        for _ in range(2000)
    ]
    snapshots_df = extract_daily_csv(
        create_responses_df(spark, make_response_row(1, make_response_body(*coin_ids))),
        str(tmp_path),
    )
    assert collect_sorted_column(snapshots_df, "coin_id") == sorted(coin_ids)


def test_rerun_overwrites_only_snapshots_with_newer_successful_poll(spark, tmp_path):
    initial_rows = [
        make_response_row(n, make_response_body(f"old-{n}", "both"), watchlist_id=n)
        for n in range(1, 5)
    ]
    extract_daily_csv(
        create_responses_df(
            spark,
            *initial_rows,
            make_response_row(5, make_response_body("yesterday"), polled_at=NOW - DAY),
        ),
        str(tmp_path),
    )
    previous_day_files = snapshot_file_states(tmp_path / "day=2025-03-08")
    later = NOW + timedelta(hours=1)
    rerun_df = create_responses_df(
        spark,
        make_response_row(
            6, make_response_body("new"), watchlist_id=1, polled_at=later
        ),
        make_response_row(
            7,
            make_response_body("failed"),
            watchlist_id=2,
            polled_at=later,
            http_status=500,
        ),
        make_response_row(8, "[]", watchlist_id=3, polled_at=later),
        make_response_row(
            9,
            make_response_body("stale"),
            watchlist_id=4,
            polled_at=NOW - timedelta(hours=1),
        ),
    )
    for _ in range(2):
        snapshots_df = extract_daily_csv(rerun_df, str(tmp_path))
        assert collect_sorted_column(snapshots_df, "coin_id") == [
            *["both"] * 3,
            "new",
            "old-2",
            "old-3",
            "old-4",
            "yesterday",
        ]
    assert snapshot_file_states(tmp_path / "day=2025-03-08") == previous_day_files


def test_strict_mode_rejects_missing_fields_but_allows_nulls(spark):
    all_null_body = json.dumps([dict.fromkeys(RAW_SCHEMA.names)])
    assert (
        parse_successful_polls(
            create_responses_df(spark, make_response_row(1, all_null_body)), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="response 2"):
        parse_successful_polls(
            create_responses_df(spark, make_response_row(2, make_response_body("a"))),
            strict=True,
        ).collect()


def test_payloads_are_projected_to_staged_fields(spark, tmp_path):
    rows = [
        make_response_row(1, '[{"id": "a", "market_cap": 7, "extra": 1}]'),
        make_response_row(2, "<html>"),
    ]
    malformed_payload, payload = collect_sorted_column(
        payload_json(spark, write_dataset(tmp_path, {"api_responses": rows})), "payload"
    )
    assert malformed_payload is None
    assert json.loads(payload) == [
        dict.fromkeys(RAW_SCHEMA.names) | {"id": "a", "market_cap": 7.0}
    ]
