"""Tests for the physical plan and work folder properties required to run at scale."""

import re

import pytest

from quotemill import workspace
from quotemill.commands import QUERIES
from quotemill.operators.staging import stage_quotes
from quotemill.sources.raw_zone import decode_quotes, read_lines
from tests.support import NOW, table, write_files


def get_executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_staging_plan_has_no_shuffle_or_python_udf(spark, tmp_path):
    staged_df = stage_quotes(
        decode_quotes(read_lines(spark, write_files(tmp_path, {"a.json": "[]"}))), NOW
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(staged_df))


@pytest.mark.parametrize(
    "name", ["staging_funnel", "poll_health", "unanswered_coins", "snapshot_project"]
)
def test_json_is_parsed_once(spark, sample_dir, name):
    assert (
        get_executed_plan(QUERIES[name](spark, sample_dir)).count(
            "from_json(StructField(arrays"
        )
        == 1
    )


def test_landing_report_does_not_reparse_response_bodies(spark, sample_dir):
    assert "body#" not in get_executed_plan(
        QUERIES["extract_raw_json_job"](spark, sample_dir)
    )


def test_latest_loaded_uses_top_k_instead_of_global_sort(spark, sample_dir):
    plan = get_executed_plan(QUERIES["latest_loaded"](spark, sample_dir))
    assert "TakeOrderedAndProject(limit=5" in plan
    assert "Exchange" not in plan


def test_daily_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    for name in ("top_movers", "capped_index_weights"):
        assert re.search(
            r"WindowGroupLimit .*Partial",
            get_executed_plan(QUERIES[name](spark, sample_dir)),
        )


def test_price_series_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_executed_plan(QUERIES["rolling_price_stats"](spark, sample_dir))
    assert re.search(
        r"FileScan parquet \[coin_id#\d+,price_usd#\d+,source_timestamp#\d+\]", plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(price_usd\)", plan)


@pytest.mark.parametrize(
    "name", ["market_beta", "capped_index_weights", "schema_drift"]
)
def test_totals_reuse_shuffle_exchange(spark, sample_dir, name):
    assert get_executed_plan(QUERIES[name](spark, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["time_weighted_price", "price_change_24h", "cross_rates", "max_drawdown"]
)
def test_time_series_windows_use_slices_and_avoid_range_joins(spark, sample_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    window_nodes = [line for line in plan.splitlines() if "Window [" in line]
    assert window_nodes
    assert all("_slice" in line for line in window_nodes)
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.new_work_folder(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_work_folder(spark, "trial")
