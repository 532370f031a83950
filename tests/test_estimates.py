"""Tests that compare approximate queries with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np

from quotemill.analytics.queries import approx_twin_coins
from quotemill.analytics.twins import choose_lsh_params
from quotemill.monitoring.queries import (
    approx_distinct_counts,
    approx_heavy_coins,
    approx_load_delay,
)
from quotemill.monitoring.sketches import find_frequent_coins
from quotemill.operators.sql import TIMED_QUOTES
from tests.support import (
    make_facts_with_returns,
    build_return_matrix,
    fetch_sql_rows,
    write_dataset,
)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""SELECT label, count(*) AS row_count, count(DISTINCT coin_id) AS coins,
                   count(DISTINCT (coin_id, source_timestamp)) AS observations
            FROM (SELECT *, strftime(source_timestamp, '%Y-%m-%d') AS day, unnest([day, day[:7], 'all']) AS label
                  FROM ({TIMED_QUOTES}))
            GROUP BY label ORDER BY label""",
    )
    for estimate, exact in zip(
        sorted(approx_distinct_counts(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert (estimate.period_label, estimate.row_count) == (
            exact["label"],
            exact["row_count"],
        )
        for column in ("coins", "observations"):
            assert abs(estimate[column] - exact[column]) <= max(2, 0.05 * exact[column])


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_by_day = defaultdict(list)
    for row in fetch_sql_rows(
        data_dir,
        "FROM fact_market_data WHERE source_timestamp IS NOT NULL AND load_date IS NOT NULL",
    ):
        delays_by_day[row["load_date"].date()].append(
            (row["load_date"] - row["source_timestamp"]).total_seconds()
        )
    daily_stats = approx_load_delay(spark, data_dir).collect()
    assert sorted(stats.load_day for stats in daily_stats) == sorted(delays_by_day)
    for stats in daily_stats:
        delays = sorted(delays_by_day[stats.load_day])
        assert (stats.row_count, stats.max_seconds) == (len(delays), delays[-1])
        for quantile, value in (
            (0.5, stats.p50_seconds),
            (0.9, stats.p90_seconds),
            (0.99, stats.p99_seconds),
        ):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - quantile * len(delays)) <= 0.005 * len(delays) + 1
                for rank in ranks
            )


def test_heavy_hitters_are_coins_with_at_least_one_percent_of_rows(spark, data_dir):
    count_sql = "SELECT coin_id, count(*) AS size FROM fact_market_data WHERE coin_id <> '' GROUP BY ALL"
    row_counts = {
        row["coin_id"]: row["size"] for row in fetch_sql_rows(data_dir, count_sql)
    }
    total = sum(row_counts.values())
    expected = [
        (coin, count, total)
        for coin, count in row_counts.items()
        if count >= total / 100
    ]
    assert sorted(approx_heavy_coins(spark, data_dir).collect()) == sorted(expected)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    coin_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 1000 BETWEEN 1 AND 8 THEN 'light' ELSE string(id) END"
    [heavy_hitter] = find_frequent_coins(
        spark.range(600_000).selectExpr(f"{coin_expr} AS coin_id")
    ).collect()
    assert heavy_hitter.coin_id == "heavy"
    assert 6_000 <= heavy_hitter.estimated_rows <= 6_600


def assert_finds_correlated_pairs(spark, data_dir: str) -> int:
    coins, _, returns = build_return_matrix(data_dir)
    norms = np.linalg.norm(returns, axis=1, keepdims=True)
    unit_vectors = returns / np.where(norms > 0, norms, 1)
    similarities = unit_vectors @ unit_vectors.T
    expected_pairs = {
        (coins[a], coins[b]): similarities[a, b]
        for a, b in np.argwhere(np.triu(similarities > 0.8, k=1))
    }
    actual_pairs = approx_twin_coins(spark, data_dir).collect()
    assert (
        len({(a, b) for a, b, _ in actual_pairs})
        == len(actual_pairs)
        >= int(0.9 * len(expected_pairs))
    )
    assert all(
        abs(expected_pairs[a, b] - similarity) < 1e-12
        for a, b, similarity in actual_pairs
    )
    return len(expected_pairs)


def test_correlated_pairs_have_high_recall_and_no_false_positives(spark, data_dir):
    assert_finds_correlated_pairs(spark, data_dir)


def test_finds_correlated_pairs_near_similarity_threshold(spark, tmp_path):
    rng = random.Random(8)
    returns = {}
    for i in range(150):
        returns[f"coin-{i}"] = base_returns = [rng.gauss(0, 0.03) for _ in range(40)]
        returns[f"wrapped-{i}"] = [
            base_return + rng.gauss(0, 0.02) for base_return in base_returns
        ]
    assert (
        assert_finds_correlated_pairs(
            spark,
            write_dataset(
                tmp_path, {"fact_market_data": make_facts_with_returns(returns)}
            ),
        )
        > 80
    )


def test_lsh_cost_per_coin_grows_sublinearly_with_coin_count():
    _, small_market_cost = choose_lsh_params(10**5, 0.8, 0.99)
    _, large_market_cost = choose_lsh_params(10**8, 0.8, 0.99)
    assert large_market_cost < 12 * small_market_cost
