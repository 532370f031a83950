import zlib
from collections import defaultdict
from datetime import timedelta

import pytest

from quotemill.plans.queries import compact_raw_zone
from quotemill.plans.upkeep import archive_old_rows, compact_files, deduplicate, upsert
from quotemill.schemas import FACT_SCHEMA
from quotemill.sources.versioned_table import VersionedTable
from tests.support import NOW, assert_same_rows, fetch_sql_rows, stop, table

WEEK = timedelta(days=7)


def test_current_returns_latest_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), FACT_SCHEMA)
    for expected_version in range(19):
        current = versioned_table.current()
        assert current.number == expected_version
        versioned_table.commit(current, {})


def test_compaction_summary_matches_source_counts_sizes_and_checksums(spark, data_dir):
    contents_by_day = defaultdict(list)
    for file in fetch_sql_rows(data_dir, "FROM landed_files"):
        contents_by_day[file["landed_at"].date()].append(file["file_text"].encode())
    expected = [
        (day, len(contents), sum(map(len, contents)), sum(map(zlib.crc32, contents)), 1)
        for day, contents in contents_by_day.items()
    ]
    assert sorted(compact_raw_zone(spark, data_dir).collect()) == sorted(expected)


def test_compaction_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    files = [
        {
            "object_key": f"_{i}",
            "landed_at": NOW + i % 2 * WEEK,
            "file_text": "币\r\n" * i,
        }
        for i in range(20)
    ]
    compact_files(table(spark, "landed_files", files), str(tmp_path), bundle_bytes=200)
    summary = compact_files(
        table(spark, "landed_files", files[::2]), str(tmp_path), bundle_bytes=200
    )
    assert all(
        1 <= row.bundle_files <= 1 + row.total_bytes / 200 for row in summary.collect()
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("landed_day"), files)
