"""Test boundary conditions with small hand-computed cases, independently of the reference SQL."""

import math

import pytest

from quotemill.analytics import backtest, comparisons, market, prices, symbols, trends
from quotemill.monitoring.polls import find_polling_gaps
from quotemill.monitoring.prices import find_frozen_price_runs, find_price_spikes
from tests.support import (
    at,
    make_fact_row,
    create_quote_history_df,
    make_response_row,
    table,
    make_watchlist_row,
)


def test_time_weighted_average_carries_price_across_midnight(spark):
    daily_rows = sorted(
        prices.compute_time_weighted_averages(
            create_quote_history_df(spark, {18: 10.0, 30: 20.0})
        ).collect()
    )
    assert [(row.average_usd, row.covered_seconds / 3600) for row in daily_rows] == [
        (10, 6),
        (17.5, 24),
        (20, 6),
    ]


def test_price_change_uses_earlier_baseline_on_tie_with_inclusive_one_hour_tolerance(
    spark,
):
    changes = comparisons.compute_price_changes(
        create_quote_history_df(spark, {0: 1.0, 2: 2.0, 25: 4.0, 27.5: 8.0})
    )
    assert [row.price_ratio for row in sorted(changes.collect())] == [
        None,
        None,
        4.0,
        None,
    ]


def test_drawdown_uses_earliest_peak_and_trough_on_ties(spark):
    [row] = trends.compute_max_drawdowns(
        create_quote_history_df(
            spark, dict(enumerate([8.0, 8.0, 4.0, 7.0, 8.0, 4.0, 9.0]))
        )
    ).collect()
    assert row == ("aurum", 0.5, at(0), at(2), at(4))


def test_weight_cap_holds_after_redistributing_excess(spark):
    market_caps = {"a": 700.0, "b": 200.0, "c": 60.0, "d": 40.0}
    facts = table(
        spark,
        "fact_market_data",
        [
            make_fact_row(coin_id=coin, market_cap_usd=cap)
            for coin, cap in market_caps.items()
        ],
    )
    weights = [
        row.capped_weight
        for row in sorted(market.compute_capped_weights(facts, limit=0.35).collect())
    ]
    assert weights == pytest.approx([0.35, 0.35, 0.18, 0.12])


def test_ema_and_rsi_ignore_gaps_between_closes(spark):
    daily_rows = sorted(
        trends.compute_trend_indicators(
            create_quote_history_df(spark, {0: 13.0, 240: 26.0, 264: 15.0})
        ).collect()
    )
    assert [row.ema_12 for row in daily_rows] == pytest.approx([13, 15, 15])
    assert [row.rsi_14 for row in daily_rows] == [
        None,
        100,
        pytest.approx(100 * 169 / (169 + 154)),
    ]


def test_backtest_charges_fee_per_trade_and_does_not_trade_on_last_close(spark):
    closes = create_quote_history_df(
        spark,
        {24 * day: price for day, price in enumerate([1.0, 2.0, 8.0, 4.0, 2.0, 6.0])},
    )
    [row] = backtest.backtest_crossover_strategies(
        closes, fast=[1], slow=[2, 6], fee=0.5
    ).collect()
    assert row == ("aurum", 1, 2, 2, 0.5, 3.0)


def test_reverted_symbol_starts_new_version(spark):
    versions = symbols.build_symbol_history(
        create_quote_history_df(
            spark, dict(enumerate(["a", None, "a", "b", "a"])), "coin_symbol"
        )
    )
    assert [row[1:] for row in sorted(versions.collect())] == [
        (1, "a", at(0), at(3), False),
        (2, "b", at(3), at(4), False),
        (3, "a", at(4), None, True),
    ]


def test_frozen_price_detection_includes_exact_one_day_run_and_ignores_nan(spark):
    runs = find_frozen_price_runs(
        create_quote_history_df(
            spark, {0: 2.0, 1: 2.0, 2: math.nan, 3: 2.0, 4: 2.0, 24: 2.0, 25: 3.0}
        )
    )
    assert runs.collect() == [("aurum", at(0), at(24), 2.0, 5)]


def test_spike_must_exceed_threshold_and_cannot_be_first_point(spark):
    spikes = find_price_spikes(
        create_quote_history_df(
            spark, dict(enumerate([50.0, 1.0, 1.0, 1.0, 3.0, 1.0, 1.0, 1.0, 3.5, 1.0]))
        )
    )
    assert spikes.collect() == [("aurum", at(8), 3.5, 1.0, 3.5)]


def test_polling_gap_must_exceed_one_and_a_half_intervals_and_rounds_half_up(spark):
    responses = table(
        spark,
        "api_responses",
        [make_response_row(0, None, polled_at=at(hours)) for hours in (0, 1.5, 4)],
    )
    gaps = find_polling_gaps(
        responses,
        table(spark, "watchlists", [make_watchlist_row(1, [], poll_minutes=60)]),
    )
    assert gaps.collect() == [(1, at(1.5), at(4), 60, 2)]
