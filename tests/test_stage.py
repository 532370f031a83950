import os
from datetime import UTC, timedelta

from quotemill.monitoring.raw_files import manifest
from quotemill.operators.queries import preview
from quotemill.plans import queries
from quotemill.plans.quarantine import quarantine_raw_files
from quotemill.plans.salvage import salvage_files
from quotemill.plans.sql import QUARANTINE_FINDINGS
from quotemill.plans.stage import backfill_snapshots, restage_days, stage_raw_zone
from quotemill.schemas import FACT_SCHEMA
from quotemill.sources.dataset import read_table
from quotemill.sources.listing import read_files
from quotemill.sources.raw_zone import (
    decode_quotes,
    land_payloads,
    read_lines,
    list_stored_objects,
)
from quotemill.sources.sql import PARQUET_OVERWRITE_SINK
from tests.support import (
    NOW,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_column,
    make_fact_row,
    snapshot_file_states,
    make_response_row,
    collect_rows,
    fetch_sql_rows,
    table,
    write_files,
)

DAY = timedelta(days=1)

# Synthetic raw files with some deliberately corrupt lines.
RAW_FILES = {
    "a/b/market_data_2025-03-01-10-00-00.json": (
        '[{"id": "aurum", "symbol": "aur", "current_price": 1.5, "market_cap": 900, "total_volume": 4e1,'
        ' "ingestion_timestamp": "2025-03-09T02:30:15.123456Z", "other": {}},\r {"id": 7, "current_price": "1.5"}]'
    ),
    "notes.txt": '{"id": ""}\r\n\r\n{"ID": "x"}\n[{"id": "lost"}, null]\n{"id": "lost"},\n[{"id": "lo',
    "_hidden=1.json": '{"id": "hidden"}',
    ".hidden.json": '{"id": "hidden"}',
}


def test_staging_keeps_exactly_the_parseable_records_with_ids(spark, tmp_path):
    staged_df = stage_raw_zone(
        spark, write_files(tmp_path / "raw", RAW_FILES), f"{tmp_path}/out", NOW
    )
    default_row = dict.fromkeys(FACT_SCHEMA.names) | {"load_date": NOW}
    assert_same_rows(
        staged_df,
        [
            make_fact_row(),
            default_row | {"coin_id": "7"},
            default_row | {"coin_id": ""},
        ],
    )


def test_staging_overwrites_previous_output(spark, tmp_path):
    stage_raw_zone(
        spark, write_files(tmp_path / "raw", RAW_FILES), f"{tmp_path}/out", NOW
    )
    staged_df = stage_raw_zone(
        spark, write_files(tmp_path / "other", {"a.json": "[]"}), f"{tmp_path}/out", NOW
    )
    assert staged_df.count() == 0


def test_missing_timestamps_fall_back_to_poll_time_for_plain_and_packed_files(
    spark, tmp_path
):
    raw_zone = write_files(
        tmp_path / "raw", {"market_data_2025-03-09-02-30-15.json": '{"id": "plain"}'}
    )
    responses = [
        make_response_row(1, '[{"id": "packed"}]'),
        make_response_row(2, '[{"id": "in-euros"}]', vs_currency="eur"),
    ]
    land_payloads(table(spark, "api_responses", responses), raw_zone)
    staged_df = stage_raw_zone(
        spark, raw_zone, f"{tmp_path}/out", NOW, recover_times=True
    )
    poll_time = NOW.replace(microsecond=0)
    assert sorted(staged_df.select("coin_id", "source_timestamp").collect()) == [
        ("packed", poll_time),
        ("plain", poll_time),
    ]


def test_preview_shows_five_staged_rows(spark, data_dir):
    preview_rows = [repr(row) for row in collect_rows(preview(spark, data_dir))]
    assert len(preview_rows) == 5
    assert set(preview_rows) <= set(
        map(repr, fetch_sql_rows(data_dir, PARQUET_OVERWRITE_SINK))
    )


def test_restaging_rebuilds_only_partitions_with_late_quotes(spark, tmp_path):
    def make_quote(coin_id, source_day, landed_day):
        timestamp = None if source_day is None else str(NOW + source_day * DAY)
        return {
            "id": coin_id,
            "ingestion_timestamp": timestamp,
            "landed_at": NOW + landed_day * DAY,
        }

    early_quotes = [make_quote("quiet", 0, 0), make_quote("revisited", 1, 1)]
    late_quotes = [
        make_quote("late", 1, 5),
        make_quote("untimed", None, 5),
        make_quote(None, 0, 5),
    ]
    restage_days(table(spark, "raw_quotes", early_quotes), str(tmp_path), NOW)
    states_before = snapshot_file_states(tmp_path / "source_day=2025-03-09")
    for _ in range(2):
        staged_df = restage_days(
            table(spark, "raw_quotes", early_quotes + late_quotes),
            str(tmp_path),
            NOW + DAY,
            NOW + 5 * DAY,
        )
        assert {
            row["coin_id"]: (row["source_day"].day, row["load_date"])
            for row in collect_rows(staged_df)
        } == {
            "quiet": (9, NOW),
            "revisited": (10, NOW + DAY),
            "late": (10, NOW + DAY),
            "untimed": (14, NOW + DAY),
        }
        assert staged_df.count() == 4
    assert snapshot_file_states(tmp_path / "source_day=2025-03-09") == states_before


def test_restaging_skips_raw_files_landed_before_cutoff(spark, tmp_path):
    def restage(since=None):
        return restage_days(
            decode_quotes(read_lines(spark, f"{tmp_path}/raw")),
            f"{tmp_path}/days",
            NOW,
            since,
        )

    def land_quotes(name, *days):
        responses = [
            make_response_row(
                0, f'{{"id": "{name}", "ingestion_timestamp": "{NOW + day * DAY}"}}'
            )
            for day in days
        ]
        land_payloads(table(spark, "api_responses", responses), f"{tmp_path}/raw", name)

    land_quotes("early", 0, 1)
    early_files = list(tmp_path.glob("raw/*/*/part-*"))
    backdated_times = (NOW.replace(tzinfo=UTC).timestamp(),) * 2
    for path in early_files:
        os.utime(path, backdated_times)
    restage()
    for path in early_files:
        # Deliberately corrupt the file so that reading it would fail checksum verification.
        path.write_text("damaged")
        os.utime(path, backdated_times)
    land_quotes("late", 1)
    assert collect_sorted_column(restage(NOW + DAY), "coin_id") == [
        "early",
        "early",
        "late",
    ]


def test_staging_reads_visible_files_in_hidden_dirs_but_skips_uncommitted_output(
    spark, tmp_path
):
    directories = ["_late", "a/.b/c", "_late/_later [1]", "_temporary/0", "_draft-1"]
    raw_zone = write_files(
        tmp_path / "raw",
        {
            f"{directory}/a.json": f'{{"id": "{directory}"}}'
            for directory in directories
        },
    )
    assert collect_sorted_column(
        stage_raw_zone(spark, raw_zone, f"{tmp_path}/out", NOW), "coin_id"
    ) == sorted(directories[:3])


def test_backfill_quarantines_malformed_lines(spark, awkward_dir, tmp_path):
    backfill_snapshots(
        read_table(spark, awkward_dir, "snapshot_files"),
        f"{tmp_path}/out",
        f"{tmp_path}/bad",
        NOW,
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/bad").drop("run").collect()) == [
        ("data/3.csv", 8, "coin-2,abc,1,2,3,2025-03-09,2025-03-09,feed,"),
        ("data/3.csv", 9, 'coin-2,"ab'),
    ]


def test_quarantine_matches_sql(spark, data_dir):
    findings = queries.raw_quarantine(spark, data_dir)
    assert_matches_sql(findings.drop("evidence"), data_dir, QUARANTINE_FINDINGS)
    assert all(collect_sorted_column(findings, "evidence"))


def test_quarantine_overwrites_output_without_modifying_raw_zone(spark, tmp_path):
    raw_zone = write_files(tmp_path / "raw", RAW_FILES)
    states_before = snapshot_file_states(raw_zone)
    for _ in range(2):
        findings = quarantine_raw_files(
            read_files(spark, raw_zone), f"{tmp_path}/quarantine"
        )
    assert sorted(findings.select("line_no", "record_no", "reason").collect()) == [
        (1, 2, "bad_measure"),
        (3, 1, "missing_id"),
        *((line_no, 0, "unreadable_line") for line_no in (4, 5, 6)),
    ]
    assert snapshot_file_states(raw_zone) == states_before


def test_salvage_recovers_complete_objects_from_unparseable_files(spark, tmp_path):
    # Synthetic, deliberately corrupt files.
    corrupt_files = {
        "cut.json": ' [{"id": "a]", "x": {"id": "nested"}}, null, {"id": 7, "market_cap": NaN}, {"id": "unfini',
        "indented.json": '[\n  {\n    "id": "b"\n  },\n  [{"id": "inner"}],\n  {"ID": 1\n}\n]',
        "broken.json": '[{"id": "c"} {"id": "after the break"}]',
        "deep.json": "[" * 100_000,
        "readable.json": '[{"id": "cut"}, \n{"id": "staged"}',
        "_hidden.json": '[{"id": "hidden"},',
    }
    raw_zone = write_files(tmp_path / "raw", corrupt_files)
    land_payloads(
        table(
            spark, "api_responses", [make_response_row(1, '[null, {"id": "packed"}]')]
        ),
        raw_zone,
    )
    states_before = snapshot_file_states(raw_zone)
    for _ in range(2):
        salvaged_df = salvage_files(
            read_files(spark, raw_zone), f"{tmp_path}/out", NOW
        ).select("coin_id", "element_no")
    assert sorted(salvaged_df.collect()) == [
        ("7", 3),
        ("a]", 1),
        ("b", 1),
        ("c", 1),
        ("packed", 2),
    ]
    assert snapshot_file_states(raw_zone) == states_before


def test_manifest_lists_every_plain_file_and_packed_poll(spark, tmp_path):
    raw_zone = write_files(
        tmp_path,
        {
            "a/market_data_2025-03-09-02-30-15.json": "币",
            "_hidden": "x",
            "empty.json": "",
        },
    )
    land_payloads(
        table(
            spark,
            "api_responses",
            [make_response_row(1, "[]"), make_response_row(2, '[\n"币"]')],
        ),
        raw_zone,
    )
    entries = [
        row
        for row in collect_rows(manifest(list_stored_objects(spark, raw_zone)))
        if "_SUCCESS" not in row["object_key"]
    ]
    poll_time_by_size = dict.fromkeys([2, 3, 7], NOW.replace(microsecond=0))
    assert {row["size_bytes"]: row["poll_time"] for row in entries} == {
        0: None,
        1: None,
        **poll_time_by_size,
    }
    assert len({row["object_key"] for row in entries}) == len(entries) == 5


def test_read_files_returns_all_files_in_large_directory_tree(spark, tmp_path):
    contents_by_path = {f"{i % 50}/_{i % 3}/.file {i}": "币" * i for i in range(150)}
    files = collect_rows(read_files(spark, write_files(tmp_path, contents_by_path)))
    actual = [
        (row["object_key"].partition(f"{tmp_path}/")[2], row["file_text"])
        for row in files
    ]
    assert sorted(actual) == sorted(contents_by_path.items())
