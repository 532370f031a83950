import json
from datetime import datetime

import pytest

from quotemill.monitoring.raw_files import profile_field_types
from quotemill.plans.directory import refresh_directory
from tests.support import make_response_row, table, write_files

# Synthetic raw files. Some lines are intentionally malformed.
SAMPLE_FILES = {
    "a/one.json": '[{"id": 1, "whole": 1, "price": 1, "roi": null, "mixed": true, "tags": [], "big": 1}]',
    "a/b/two.json": (
        '{"ID": "x", "whole": -9223372036854775808, "price": NaN, "mixed": {"a": 1}, "none": null}\n'
        '{"roi": {"Times": 1.0, "deep": {"OBJECT<": true}}, "tags": [{"x": 1}], "big": 9223372036854775808}\n'
        '{"ROI": {"times": 2, "unit": "usd"}, "Only Upper": 1e3, "empty": {}}\n'
        '[{"lost": 1}, null]\n{"cut": '
    ),
    "a/_hidden.json": '{"hidden": 1}',
}
EXPECTED_SCHEMA = {
    "big": "double",
    "empty": "struct",
    "id": "string",
    "mixed": "string",
    "none": "string",
    "only upper": "double",
    "price": "double",
    "roi": "struct",
    "roi.deep": "struct",
    "roi.deep.object<": "boolean",
    "roi.times": "double",
    "roi.unit": "string",
    "tags": "array",
    "whole": "bigint",
}


def test_refresh_directory_keeps_latest_attributes_and_is_idempotent(spark, tmp_path):
    old_record = {
        "ID": "a",
        "name": "Old",
        "max_supply": "21",
        "ROI": {"Times": 2},
        "tags": ["z", None],
        "trading_pairs": 9,
    }
    new_record = {
        "id": "a",
        "name": "New",
        "max_supply": "n/a",
        "roi": "none",
        "tags": ["b", "z"],
        "trading_pairs": 3,
    }
    raw_dir = write_files(
        tmp_path / "raw", {"a.json": json.dumps([old_record, {"id": 7}, {"id": ""}])}
    )
    responses_df = table(
        spark,
        "api_responses",
        [
            make_response_row(
                1, json.dumps([new_record | {"last_updated": "2025-03-09T02:00+02:00"}])
            )
        ],
    )
    for _ in range(2):
        assert sorted(
            refresh_directory(
                responses_df, raw_dir, "directory", f"{tmp_path}/coins"
            ).collect()
        ) == [
            ("7", 1, None, None, None, None, None, None),
            ("a", 2, datetime(2025, 3, 9), "New", 3, 21, 2, "b,z"),
        ]
