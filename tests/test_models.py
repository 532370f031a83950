"""Tests that validate the models against brute-force references and on held-out data."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, substring_index, when

from quotemill.models import queries
from quotemill.models.anomalies import score_quotes
from quotemill.models.factors import extract_common_factors
from quotemill.models.forecasts import forecast_volumes, predict_large_moves
from quotemill.models.segments import segment_coins
from quotemill.operators.sql import DAILY_RETURNS, TIMED_QUOTES, daily_value
from quotemill.sources.dataset import read_facts
from tests.support import (
    NOW,
    assert_matches_sql,
    collect_sorted_column,
    make_fact_row,
    make_facts_with_returns,
    build_return_matrix,
    collect_rows,
    fetch_sql_rows,
    table,
)

VOLUMES = daily_value("volume_24h_usd")


def test_volume_forecasts_beat_previous_day_baseline(spark, data_dir):
    forecasts_df = queries.volume_forecast(spark, data_dir)
    holdout_sql = f"""
        SELECT today.coin_id, today.quote_day, ln(today.volume_24h_usd) AS actual_log,
               ln(before.volume_24h_usd) AS previous_log
        FROM ({VOLUMES}) today
        JOIN ({VOLUMES}) before ON before.coin_id = today.coin_id AND before.quote_day = today.quote_day - 1
        WHERE today.quote_day > (SELECT max(quote_day) - 14 FROM ({VOLUMES}))"""
    assert_matches_sql(forecasts_df.drop("predicted_log"), data_dir, holdout_sql)
    actual, previous, predicted = np.array(
        [row[2:] for row in forecasts_df.collect()]
    ).T
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        previous - actual
    )


def test_large_move_classifier_auc_beats_random_baseline(spark, sample_dir):
    predictions_df = queries.large_move_classifier(spark, sample_dir)
    holdout_sql = f"""
        SELECT coin_id, quote_day, abs(log_return) > 0.05 AS is_large FROM ({DAILY_RETURNS})
        QUALIFY quote_day > max(quote_day) OVER () - 14"""
    assert_matches_sql(predictions_df.drop("probability"), sample_dir, holdout_sql)
    is_large, probabilities = np.array([row[2:] for row in predictions_df.collect()]).T
    assert ((probabilities > 0) & (probabilities < 1)).all()
    assert (
        probabilities[is_large == 1][:, None] > probabilities[is_large == 0]
    ).mean() >= 0.6


def test_large_move_probability_increases_with_volatility_and_is_intermediate_for_new_coin(
    spark,
):
    rng = random.Random(10)
    volatilities = {
        f"{group}-{i}": stddev
        for group, stddev in {"calm": 0.02, "wild": 0.1}.items()
        for i in range(10)
    }
    quotes = make_facts_with_returns(
        {
            coin: [rng.gauss(0, stddev) for _ in range(50)]
            for coin, stddev in volatilities.items()
        }
    )
    quotes += [
        make_fact_row(coin_id="new", source_timestamp=NOW + timedelta(days=day))
        for day in (49, 50)
    ]
    quotes += [
        *quotes[:30],
        make_fact_row(coin_id=None),
        make_fact_row(coin_id="calm-0", price_usd=math.nan),
    ]
    predictions_df = predict_large_moves(table(spark, "fact_market_data", quotes))
    means = dict(
        predictions_df.groupBy(substring_index("coin_id", "-", 1))
        .avg("probability")
        .collect()
    )
    assert means["calm"] < 0.1 and means["wild"] > 0.5
    assert means["calm"] < means["new"] < means["wild"]


@pytest.mark.parametrize("model", [forecast_volumes, predict_large_moves])
def test_predictions_have_no_lookahead_bias(spark, awkward_dir, model):
    facts_df = read_facts(spark, awkward_dir)
    cutoff_date = lit("2025-03-20").cast("date")
    multiplier = when(col("source_timestamp").cast("date") >= cutoff_date, 3).otherwise(
        1
    )
    perturbed_df = facts_df.withColumns(
        {name: col(name) * multiplier for name in ("price_usd", "volume_24h_usd")}
    )
    on_or_before_cutoff = col("quote_day") <= cutoff_date
    original_rows, perturbed_rows = (
        sorted(model(df).filter(on_or_before_cutoff).collect())
        for df in (facts_df, perturbed_df)
    )
    assert original_rows != perturbed_rows
    assert [row[-1] for row in original_rows] == pytest.approx(
        [row[-1] for row in perturbed_rows], rel=1e-6
    )


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    facts_df = table(
        spark, "fact_market_data", make_facts_with_returns({"a": [0.1, 0.0]})
    )
    assert collect_sorted_column(predict_large_moves(facts_df), "probability") == [
        0.5,
        0.5,
    ]
    assert collect_sorted_column(
        forecast_volumes(facts_df), "predicted_log"
    ) == pytest.approx([math.log(40)] * 2)


@pytest.mark.parametrize("days", [15, 30])
def test_forecast_matches_constant_volume_even_with_one_training_day(spark, days):
    facts_df = table(
        spark, "fact_market_data", make_facts_with_returns({"a": [0.0] * days})
    )
    assert collect_sorted_column(
        forecast_volumes(facts_df), "predicted_log"
    ) == pytest.approx([math.log(40)] * 14)


def compute_reference_garch(
    returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    base_variance = variance = sum(r * r for r in returns) / len(returns)
    loss = 0.0
    for r in returns:
        loss += math.log(variance) + r * r / variance
        variance = base_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
    return loss, variance


def test_garch_fits_are_at_least_as_good_as_grid_search(spark, data_dir):
    returns_by_coin = defaultdict(list)
    for row in fetch_sql_rows(data_dir, f"{DAILY_RETURNS} ORDER BY quote_day"):
        returns_by_coin[row["coin_id"]].append(row["log_return"])
    fits = queries.volatility_model(spark, data_dir).collect()
    assert sorted(fit.coin_id for fit in fits) == sorted(
        c for c, r in returns_by_coin.items() if len(r) >= 30 and any(r)
    )
    for fit in fits:
        returns = returns_by_coin[fit.coin_id]
        assert (fit.return_days, fit.base_variance) == pytest.approx(
            (len(returns), np.mean(np.square(returns)))
        )
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        assert (fit.loss, fit.next_variance) == pytest.approx(
            compute_reference_garch(returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert (
            fit.loss
            <= min(
                compute_reference_garch(returns, a / 20, b / 20)[0]
                for a in range(20)
                for b in range(20 - a)
            )
            + 1e-9
        )


def test_segments_are_compact_clusters_of_median_features(spark, data_dir):
    segments_df = queries.coin_segments(spark, data_dir)
    features_sql = f"""
        FROM (SELECT coin_id, median(ln(market_cap_usd)) AS log_cap FROM ({daily_value("market_cap_usd")}) GROUP BY ALL)
        JOIN (SELECT coin_id, median(ln(volume_24h_usd)) AS log_volume FROM ({VOLUMES}) GROUP BY ALL) USING (coin_id)
        JOIN (SELECT coin_id, median(abs(log_return)) AS typical_move FROM ({DAILY_RETURNS})
              GROUP BY ALL HAVING count(*) >= 30) USING (coin_id)"""
    assert_matches_sql(segments_df.drop("segment"), data_dir, features_sql)
    rows = np.array([row[1:] for row in segments_df.collect()])
    points = rows[:, :3] / rows[:, :3].std(axis=0)
    labels = rows[:, 3].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_segment_count_matches_distinct_feature_vectors(spark, kinds):
    returns = {f"coin-{i}": [0.001 * 3 ** min(i, kinds - 1)] * 30 for i in range(40)}
    segments_df = segment_coins(
        table(spark, "fact_market_data", make_facts_with_returns(returns))
    )
    assert set(collect_sorted_column(segments_df, "segment")) == set(range(kinds))


def test_factors_match_leading_singular_vectors(spark, data_dir):
    _, days, returns = build_return_matrix(data_dir)
    _, singular_values, singular_vectors = np.linalg.svd(np.clip(returns, -0.5, 0.5))
    factors = sorted(queries.return_factors(spark, data_dir).collect())
    assert [row[:2] for row in factors] == [
        (factor_number, day) for factor_number in (1, 2, 3) for day in days
    ]
    expected = [
        (
            value * np.sign(vector[np.abs(vector).argmax()]),
            singular_value**2 / (singular_values**2).sum(),
        )
        for singular_value, vector in zip(
            singular_values[:3], singular_vectors, strict=False
        )
        for value in vector
    ]
    np.testing.assert_allclose([row[2:] for row in factors], expected, atol=1e-10)


def test_rank_one_returns_yield_single_factor(spark):
    returns = {
        f"coin-{scale}": [scale * math.sin(day) / 100 for day in range(30)]
        for scale in (1, 2, -3, 4)
    }
    factors_df = extract_common_factors(
        table(spark, "fact_market_data", make_facts_with_returns(returns))
    )
    assert collect_sorted_column(factors_df, "explained_share") == pytest.approx(
        [1.0] * 30
    )


def test_every_timestamped_quote_has_finite_anomaly_score(spark, data_dir):
    scores = collect_rows(queries.quote_anomaly_scores(spark, data_dir))
    assert sum(row["copies"] for row in scores) == len(
        fetch_sql_rows(data_dir, TIMED_QUOTES)
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)


def test_injected_anomalies_are_flagged_against_per_coin_baseline(spark):
    rng = random.Random(9)
    injected_faults = {
        ("calm", 50): ({"price_usd": 1.2, "market_cap_usd": 1.2}, "price"),
        ("wild", 50): ({"price_usd": 1.2, "market_cap_usd": 1.2}, None),
        ("wild", 90): ({"market_cap_usd": 1.2}, "supply"),
        ("wild", 130): ({"volume_24h_usd": 500}, "volume"),
        ("calm", 170): ({"price_usd": -1}, "price"),
        ("calm", 200): ({"volume_24h_usd": math.nan}, None),
    }
    quotes, expected_causes = [], {}
    for coin, volatility in {"calm": 0.002, "wild": 0.15}.items():
        for step in range(240):
            price = rng.lognormvariate(0, volatility)
            timestamp = NOW + timedelta(hours=6 * step)
            values = {
                "price_usd": price,
                "market_cap_usd": price * 1e6,
                "volume_24h_usd": rng.lognormvariate(9, 0.2),
            }
            multipliers, expected_causes[coin, timestamp] = injected_faults.get(
                (coin, step), ({}, None)
            )
            values = {
                name: value * multipliers.get(name, 1) for name, value in values.items()
            }
            quotes.append(
                make_fact_row(coin_id=coin, source_timestamp=timestamp, **values)
            )
    scores = score_quotes(table(spark, "fact_market_data", quotes)).collect()
    assert {
        (row.coin_id, row.source_timestamp): row.main_cause for row in scores
    } == expected_causes


def test_supply_level_shift_is_not_flagged_as_anomaly(spark):
    quotes = [
        make_fact_row(
            source_timestamp=NOW + timedelta(hours=6 * step),
            market_cap_usd=900.0 if step < 42 else 1500.0,
        )
        for step in range(80)
    ]
    assert not any(
        collect_sorted_column(
            score_quotes(table(spark, "fact_market_data", quotes)), "is_anomaly"
        )
    )
