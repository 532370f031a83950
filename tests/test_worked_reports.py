"""Test reports and daily analytics against hand-computed results on small synthetic inputs."""

import math
from datetime import date

import pytest

from quotemill.analytics import market, prices, symbols, trends
from quotemill.monitoring import loads, polls, raw_files
from quotemill.monitoring.prices import find_price_revisions
from quotemill.sources.raw_zone import explode_file_lines
from tests.support import (
    at,
    make_fact_row,
    make_facts_with_returns,
    create_quote_history_df,
    make_response_row,
    make_staged_row,
    table,
    make_watchlist_row,
)

SATURDAY, SUNDAY, MONDAY = (date(2025, 3, day) for day in (8, 9, 10))


def create_facts_df(spark, *rows):
    return table(spark, "fact_market_data", rows)


def make_quote_row(coin_id, hours, price=1.0, cap=1.0):
    return make_fact_row(
        coin_id=coin_id, source_timestamp=at(hours), price_usd=price, market_cap_usd=cap
    )


def create_landed_files_df(spark, *files):
    rows = [
        {"object_key": key, "landed_at": at(hours), "file_text": text}
        for key, hours, text in files
    ]
    return table(spark, "landed_files", rows)


def test_duplicate_files_require_same_name_and_content(spark):
    files_df = create_landed_files_df(
        spark, ("x/a", 0, "[]"), ("y/a", 1, "[]"), ("y/b", 2, "[]"), ("z/a", 3, "{}")
    )
    assert raw_files.find_duplicate_files(files_df).collect() == [
        ("y/a", at(1), "x/a", at(0))
    ]


def test_staging_funnel_counts_every_line_and_record(spark):
    text = (
        '[{"id": "a", "ingestion_timestamp": "2025-03-08"}, {"id": "b"}, {}]\n\n{"cut'
    )
    assert raw_files.compute_staging_funnel(
        explode_file_lines(create_landed_files_df(spark, ("a", 0, text)))
    ).collect() == [(SATURDAY, 2, 1, 3, 1, 2, 1)]


def test_field_profile_detects_type_drift_from_number_to_string(spark):
    drifted_json = '[{"market_cap": NaN}, {"market_cap": "1", "x": []}]'
    files_df = create_landed_files_df(
        spark, ("a", 0, '{"market_cap": 1}'), ("b", 24, drifted_json)
    )
    columns = (
        "landed_day",
        "field_name",
        "json_kind",
        "record_share",
        "first_day",
        "is_read",
    )
    assert sorted(
        raw_files.profile_field_types(explode_file_lines(files_df))
        .select(*columns)
        .collect()
    ) == [
        (SATURDAY, "market_cap", "number", 1.0, SATURDAY, True),
        (SUNDAY, "market_cap", "number", 0.5, SATURDAY, True),
        (SUNDAY, "market_cap", "string", 0.5, SUNDAY, True),
        (SUNDAY, "x", "array", 0.5, SUNDAY, False),
    ]


def test_each_poll_has_exactly_one_outcome(spark):
    outcomes = [
        (None, None),
        (429, "[{}]"),
        (500, "[{}]"),
        (200, "{}"),
        (200, "[null]"),
        (200, "[]"),
        (200, "[{}, {}]"),
    ]
    responses = table(
        spark,
        "api_responses",
        [make_response_row(0, body, http_status=status) for status, body in outcomes],
    )
    assert polls.compute_hourly_poll_health(responses).collect() == [
        (at(26), 7, 1, 1, 1, 2, 1, 1, 2)
    ]


def test_missing_coins_are_counted_only_in_successful_non_empty_responses(spark):
    bodies = ['[{"id": "a"}, {"id": "7"}]', '[{"id": "a"}, {"id": 7}]', "[]"]
    responses = [
        make_response_row(hour, body, ids="a,7,7", polled_at=at(hour))
        for hour, body in enumerate(bodies)
    ]
    assert polls.find_unanswered_coins(
        table(spark, "api_responses", responses)
    ).collect() == [(1, "7", 2, 1, at(0))]


def test_load_profile_counts_missing_values_and_previously_loaded_rows(spark):
    first_load = [make_quote_row("a", 0) | {"load_date": at(10)}] * 2
    later_rows = (
        make_quote_row("a", 0),
        make_quote_row("b", 1, math.nan),
        make_fact_row(source_timestamp=None),
    )
    second_load = [row | {"load_date": at(20)} for row in later_rows]
    assert sorted(
        loads.profile_loads(create_facts_df(spark, *first_load, *second_load)).collect()
    ) == [
        (at(10), 2, 1, 0, 0, 0, 0, at(0), at(0), 0),
        (at(20), 3, 3, 1, 0, 0, 1, at(0), at(1), 1),
    ]


def test_reconcile_matches_observations_only_if_both_sides_have_same_versions(spark):
    staged_rows = [
        make_staged_row(coin_id=coin, price_usd=math.nan)
        for coin in ("new", "same", "same", "revised")
    ]
    fact_rows = [
        make_fact_row(coin_id=coin, price_usd=None)
        for coin in ("old", "older", "same", "revised")
    ]
    fact_rows.append(make_fact_row(coin_id="revised"))
    assert loads.reconcile(
        table(spark, "staged_rows", staged_rows), create_facts_df(spark, *fact_rows)
    ).collect() == [(SUNDAY, 1, 2, 1, 1)]


def test_freshness_is_relative_to_latest_timestamp_across_all_coins(spark):
    watchlists = table(
        spark,
        "watchlists",
        [make_watchlist_row(1, ["a", "a", "never"]), make_watchlist_row(2, ["a", ""])],
    )
    facts = create_facts_df(
        spark,
        make_quote_row("a", 0),
        make_quote_row("a", 24),
        make_quote_row("a", 25, 0.0),
        make_quote_row("other", 26),
    )
    assert sorted(loads.compute_freshness(watchlists, facts).collect()) == [
        ("a", 2, at(24), 2, 7200),
        ("never", 1, None, 0, None),
    ]


def test_reverted_price_is_not_reported_as_revision(spark):
    prices_by_coin = {"back": [1.0, 2.0, 1.0], "changed": [1.0, 1.0, 3.0]}
    rows = [
        make_quote_row(coin, 0, price) | {"load_date": at(run)}
        for coin in prices_by_coin
        for run, price in enumerate(prices_by_coin[coin])
    ]
    assert find_price_revisions(create_facts_df(spark, *rows)).collect() == [
        ("changed", at(0), at(0), 1.0, at(2), 3.0)
    ]


def test_detects_sustained_supply_change_and_ignores_single_day_spike(spark):
    supplies = [100.0] * 3 + [900.0] + [100.0] * 3 + [110.0] * 3
    facts = create_facts_df(
        spark,
        *(
            make_quote_row("a", 24 * day, 2.0, 2 * supply)
            for day, supply in enumerate(supplies)
        )
    )
    assert trends.detect_supply_changes(facts).collect() == [
        ("a", date(2025, 3, 15), 100, 110)
    ]


def test_symbol_collisions_ignore_case_and_padding(spark):
    listings = [
        ("a", "X ", 5.0),
        ("a", "x", math.inf),
        ("b", "x", 7.0),
        ("c", "y", 9.0),
    ]
    facts = create_facts_df(
        spark,
        *(
            make_fact_row(coin_id=coin, coin_symbol=symbol, market_cap_usd=cap)
            for coin, symbol, cap in listings
        )
    )
    assert sorted(symbols.find_symbol_collisions(facts).collect()) == [
        ("x", "a", 2, 5, False),
        ("x", "b", 2, 7, True),
    ]


def test_latest_quote_uses_source_timestamp_and_requires_valid_price(spark):
    facts = create_facts_df(
        spark,
        make_quote_row("a", 0, 9.0) | {"load_date": at(999)},
        make_quote_row("a", 1, 2.0),
        make_quote_row("a", 2, math.nan),
    )
    assert prices.newest_quotes(facts).select(
        "source_timestamp", "price_usd"
    ).collect() == [(at(1), 2)]


def test_daily_candle_uses_max_price_per_timestamp(spark):
    quotes = [(0, 1.0), (0, 3.0), (1, 9.0), (2, 2.0), (3, 4.0), (4, -1.0)]
    facts = create_facts_df(
        spark, *(make_quote_row("a", hour, price) for hour, price in quotes)
    )
    assert prices.build_daily_candles(facts).collect() == [
        ("a", SATURDAY, 3, 9, 2, 4, 4, 40)
    ]


def test_forward_fill_covers_gaps_and_stops_at_last_close(spark):
    filled_df = prices.forward_fill_closes(
        create_quote_history_df(spark, {0: 1.0, 5: 2.0, 48: 3.0})
    ).drop("coin_id")
    assert sorted(filled_df.collect()) == [
        (SATURDAY, 2, 0),
        (SUNDAY, 2, 1),
        (MONDAY, 3, 0),
    ]


def test_rolling_windows_count_calendar_days(spark):
    latest_row = max(
        trends.compute_rolling_stats(
            create_quote_history_df(spark, {0: 1.0, 24: 2.0, 48: 1.0, 7 * 24: 6.0})
        ).collect()
    )
    assert latest_row[3:] == (
        None,
        3.0,
        2.5,
        pytest.approx(math.log(2) * math.sqrt(2 * 365)),
    )


def test_equal_market_caps_share_rank(spark):
    market_caps = {
        ("a", 0): 1.0,
        ("b", 0): 3.0,
        ("a", 24): 4.0,
        ("b", 24): 2.0,
        ("c", 24): 4.0,
    }
    ranking = market.rank_by_market_cap(
        create_facts_df(
            spark, *(make_quote_row(*key, cap=cap) for key, cap in market_caps.items())
        )
    )
    sunday_rows = [
        row[1:] for row in sorted(ranking.collect()) if row.quote_day == SUNDAY
    ]
    assert sunday_rows == [
        ("a", 4, 1, 0.4, 2),
        ("b", 2, 3, 0.2, 1),
        ("c", 4, 1, 0.4, None),
    ]


def test_top_movers_are_ranked_by_ratio_then_coin_id(spark):
    closes = {"a": 2.0, "b": 3.0, "c": 2.0, "flat": 1.0, "d": 0.5}
    facts = create_facts_df(
        spark,
        *(make_quote_row(coin, 0) for coin in closes),
        *(make_quote_row(coin, 24, closes[coin]) for coin in closes)
    )
    movers = market.get_top_movers(facts, count=2).select(
        "direction", "place", "coin_id"
    )
    assert sorted(movers.collect()) == [
        ("down", 1, "d"),
        ("up", 1, "b"),
        ("up", 2, "a"),
    ]


def test_weekly_liquidity_starts_on_monday_and_includes_zero_volume(spark):
    weekly_df = market.compute_weekly_liquidity(
        create_quote_history_df(spark, {0: 0.0, 24: 90.0, 48: 450.0}, "volume_24h_usd")
    )
    assert sorted(weekly_df.drop("coin_id").collect()) == [
        (date(2025, 3, 3), 2, 45, 0.05),
        (MONDAY, 1, 450, 0.5),
    ]


def test_new_listing_does_not_change_index_level(spark):
    existing_quotes = [
        make_quote_row("a", 0, 1.0, 1.0),
        make_quote_row("b", 0, 1.0, 3.0),
        make_quote_row("a", 24, 2.0),
        make_quote_row("b", 24, 1.0),
    ]
    index_df = market.compute_chained_index(
        create_facts_df(
            spark,
            *existing_quotes,
            make_quote_row("new", 24, 8.0, 999.0),
            make_quote_row("new", 48, 4.0)
        )
    )
    assert sorted(index_df.collect()) == [
        (SUNDAY, 2, 1.25, 125),
        (MONDAY, 1, 0.5, 62.5),
    ]


def test_betas_in_two_coin_market(spark):
    base_returns = [0.01, -0.02, 0.03] * 10
    returns = {
        "calm": [r - 0.001 for r in base_returns],
        "wild": [3 * r + 0.001 for r in base_returns],
    }
    low_beta_row, high_beta_row = sorted(
        market.compute_market_betas(
            create_facts_df(spark, *make_facts_with_returns(returns))
        ).collect()
    )
    assert (*low_beta_row[1:], *high_beta_row[1:]) == pytest.approx(
        (30, 0.5, -0.001, 1, 30, 1.5, 0.001, 1)
    )
