"""Test the skew-safe operators against simple single-machine reference implementations."""

import operator
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, spark_partition_id, when
from pyspark.sql.types import ArrayType

from quotemill.analytics.comparisons import compute_price_changes, compute_cross_rates
from quotemill.analytics.correlations import compute_watchlist_correlations
from quotemill.analytics.sql import RETURN_CORRELATIONS
from quotemill.functions.times import utc_literal
from quotemill.operators.anchors import PriceBand
from quotemill.operators.components import find_component_roots
from quotemill.operators.groups import salted_join, subtract_rows
from quotemill.operators.series import price_points, compute_time_slices
from quotemill.operators.slices import (
    SLICE_COL,
    Slices,
    running_count,
    running_max,
    next_non_null,
)
from quotemill.schemas import LONG, TEXT, TIME, struct
from quotemill.sources.dataset import read_facts, read_table
from quotemill.workspace import create_local_df
from tests.support import (
    NOW,
    assert_matches_sql,
    assert_same_rows,
    make_fact_row,
    collect_rows,
    compute_reference_anchors,
    settings,
    table,
)

ROW_SCHEMA = struct(key=TEXT, time=LONG, value=LONG)
COIN_BOUNDARIES_SCHEMA = struct(coin_id=TEXT, cuts=ArrayType(TIME))

# Slice boundaries: none; on, between and outside the row times; and so many that most slices are empty or have one row.
BOUNDARY_CASES = {
    "none": [],
    "few": [-5, 20, 41, 42, 500],
    "many": list(range(0, 120, 3)),
}


@pytest.fixture(params=BOUNDARY_CASES)
def slices(request, spark):
    boundaries = BOUNDARY_CASES[request.param]
    boundaries_df = create_local_df(
        spark,
        [("big", boundaries)] if boundaries else [],
        struct(key=TEXT, cuts=ArrayType(LONG)),
    )
    return Slices("key", "time", boundaries_df, len(boundaries))


@pytest.fixture(scope="module")
def series():
    """Map each key to its values at times 0, 2, 4 and so on."""
    rng = random.Random(2)
    sizes = {"big": 60, "a": 9, "b": 1}
    return {
        key: [rng.choice([1, 1, 1, 1, 2, 9]) for _ in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, series):
    return create_local_df(
        spark,
        [(key, 2 * i, v) for key in series for i, v in enumerate(series[key])],
        ROW_SCHEMA,
    )


def test_running_aggregates_span_slice_boundaries(slices, rows, series):
    result = slices.with_running(
        rows,
        top=running_max(col("value")),
        after=next_non_null("time"),
        number=running_count(),
    )
    expected = [
        (key, 2 * i, max_value, 2 * i + 2 if i + 1 < len(values) else None, i + 1)
        for key, values in series.items()
        for i, max_value in enumerate(accumulate(values, max))
    ]
    assert sorted(
        result.select("key", "time", "top", "after", "number").collect()
    ) == sorted(expected)


def test_neighbour_windows_span_slice_boundaries(slices, rows, series):
    result = slices.where_neighbours(
        rows, "value", 2, lambda neighbours: array_max(neighbours) > col("value")
    )
    expected = []
    for key, values in series.items():
        padded = [None, None, *values, None, None]
        for i, value in enumerate(values):
            neighbours = padded[i : i + 2] + padded[i + 3 : i + 5]
            if max(filter(None, neighbours), default=0) > value:
                expected.append((key, 2 * i, value, neighbours))
    assert sorted(result.collect()) == sorted(expected)


def test_runs_are_merged_across_slice_boundaries(slices, rows, series):
    result = slices.runs(rows, "value", keep=col("points") >= 3)
    expected = []
    for key, values in series.items():
        for value, run in groupby(enumerate(values), key=lambda entry: entry[1]):
            times = [2 * i for i, _ in run]
            if len(times) >= 3:
                expected.append((key, value, times[0], times[-1], len(times)))
    assert sorted(result.collect()) == sorted(expected)


def test_ties_on_slice_boundary_share_rank(spark, slices):
    times = [42] * 30 + [20, 20, 7, 7, 8, 300, 600]
    tied_df = create_local_df(
        spark,
        [("big", time, i) for i, time in enumerate(times)] + [("a", 1, 0)],
        ROW_SCHEMA,
    )
    result = slices.with_rank(tied_df, "rank", total="size", descending=True)
    expected = [
        (time, 1 + sum(other > time for other in times), len(times)) for time in times
    ] + [(1, 1, 1)]
    assert sorted(result.select("time", "rank", "size").collect()) == sorted(expected)


def test_as_of_lookups_include_ties_on_slice_boundary(spark, slices):
    entries = [(42, None)] * 30 + [
        (42, 7),
        (1, None),
        (20, None),
        (19, 3),
        (19, None),
        (43, None),
        (600, 2),
    ]
    tied_df = create_local_df(spark, [("big", *entry) for entry in entries], ROW_SCHEMA)
    result = slices.with_greatest_as_of(tied_df, {"known": col("value")})
    expected = [
        (time, max((v for t, v in entries if v and t <= time), default=None))
        for time, _ in entries
    ]
    assert sorted(result.select("time", "known").collect()) == sorted(expected)


def test_bursty_hot_key_is_balanced_across_slices(spark):
    row_id = col("id")
    skewed_df = spark.range(90_000).select(
        when(row_id < 30_000, "hot")
        .otherwise((row_id % 5_000).cast("string"))
        .alias("key"),
        when(row_id < 29_000, row_id).otherwise(row_id * 1_000_000).alias("time"),
    )
    slice_sizes = (
        Slices.balancing(skewed_df, "key", "time")
        .label(skewed_df)
        .groupBy("key", SLICE_COL)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 90_000 / 16


def test_subtract_rows_returns_multiset_difference(spark):
    left_df = spark.range(250_004).select(when(col("id") < 3, col("id")).alias("value"))
    right_df = create_local_df(spark, [(None,), (1,), (1,), (7,)], struct(value=LONG))
    assert dict(
        subtract_rows(left_df, right_df).groupBy("value").count().collect()
    ) == {None: 250_000, 0: 1, 2: 1}


def test_blockwise_watchlist_correlations_match_sql(spark, awkward_dir):
    watchlists = read_table(spark, awkward_dir, "watchlists")
    result = compute_watchlist_correlations(
        read_facts(spark, awkward_dir), watchlists, block_size=3
    )
    assert_matches_sql(result, awkward_dir, RETURN_CORRELATIONS)


def test_cross_rates_exclude_future_and_stale_base_prices(spark):
    hour = timedelta(hours=1)
    quotes = [
        make_fact_row(coin_id="base", price_usd=3.0),
        *(make_fact_row(source_timestamp=NOW + i * hour) for i in range(-1, 4)),
    ]
    rates = compute_cross_rates(
        table(spark, "fact_market_data", quotes), ["base"], max_age=2 * hour
    )
    assert sorted(rates.collect()) == [
        ("aurum", NOW + i * hour, "base", NOW, 0.5) for i in range(3)
    ]


def test_connected_components_span_many_partitions(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03}" for i in range(300)]
    rng.shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:298]
    pair = nodes[298:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = find_component_roots(
            create_local_df(spark, edges, struct(one=TEXT, other=TEXT))
        ).collect()
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert Counter(map(tuple, roots)) == Counter(expected)


def generate_single_coin_series(spark, num_points, growth):
    """Generate quotes for one coin at 0.1-second intervals, with the price growing by a total factor of `growth`."""
    return spark.range(num_points).select(
        lit("aurum").alias("coin_id"),
        (utc_literal(NOW) + col("id") * lit(timedelta(seconds=0.1))).alias(
            "source_timestamp"
        ),
        F.pow(lit(growth), col("id") / num_points).alias("price_usd"),
    )


def test_burst_lookback_rows_are_balanced_across_slices(spark, monkeypatch):
    original_label, labelled_dfs = Slices.label, []
    monkeypatch.setattr(
        Slices,
        "label",
        lambda self, rows: labelled_dfs.append(original_label(self, rows))
        or labelled_dfs[-1],
    )
    assert (
        compute_price_changes(generate_single_coin_series(spark, 100_000, 2.0)).count()
        == 100_000
    )
    assert (
        labelled_dfs[0].groupBy(SLICE_COL).count().agg(F.max("count")).first()[0]
        < 100_000 / 10
    )


@pytest.mark.parametrize("growth", [1.15, 30.0, 1e-3])
def test_anchor_search_prunes_rows_for_trending_coin(spark, monkeypatch, growth):
    facts = generate_single_coin_series(spark, 200_000, growth)
    rows_sent = spark.sparkContext.accumulator(0)
    boundaries = [
        NOW + timedelta(seconds=seconds + 0.05) for seconds in range(1000, 20_000, 1000)
    ]
    slices = Slices(
        "coin_id",
        "source_timestamp",
        create_local_df(spark, [("aurum", boundaries)], COIN_BOUNDARIES_SCHEMA),
        len(boundaries),
    )
    original_excerpt = PriceBand._excerpt
    pass_count = spark.sparkContext.accumulator(0)

    def spy_excerpt(self, records, entry):
        selected = original_excerpt(self, records, entry)
        rows_sent.add(len(selected))
        pass_count.add(int(records["price"][0] == 1))
        return selected

    monkeypatch.setattr(PriceBand, "_excerpt", spy_excerpt)
    assert_same_rows(
        PriceBand(0.9, 1.1).anchors(facts, slices),
        compute_reference_anchors(collect_rows(facts)),
    )
    assert pass_count.value <= 5
    assert rows_sent.value < 200_000 / 10


def test_parallel_anchors_match_sequential_reference(spark):
    rng = random.Random(4)
    prices = {
        "climbing": [1.003**step for step in range(400)],
        "edge": [100.0, 110.0, 90.0, 111.0],
    }
    for coin, volatility in {"calm": 0.005, "lively": 0.03, "wild": 0.2}.items():
        prices[coin] = list(
            accumulate(
                (rng.lognormvariate(0, volatility) for _ in range(900)), operator.mul
            )
        )
    quotes = [
        make_fact_row(
            coin_id=coin, price_usd=price, source_timestamp=NOW + timedelta(seconds=i)
        )
        for coin in prices
        for i, price in enumerate(prices[coin])
    ]
    facts = table(spark, "fact_market_data", quotes)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert compute_time_slices(facts).most_cuts > 3
        assert_same_rows(
            PriceBand(0.9, 1.1).anchors(
                price_points(facts), compute_time_slices(facts)
            ),
            compute_reference_anchors(quotes),
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(spark, how):
    row_id = col("id")
    skewed_df = spark.range(0, 8000, 1, 16).select(
        when(row_id % 2 == 0, 7).when(row_id % 101 > 0, row_id).alias("key")
    )
    lookup_df = spark.range(6000).select(
        row_id.cast("int").alias("key"), (row_id * 2).alias("value")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_rows = (
            salted_join(skewed_df, lookup_df, "key", how)
            .select("key", "value", spark_partition_id())
            .collect()
        )
    assert Counter(row[:2] for row in joined_rows) == Counter(
        map(tuple, skewed_df.join(lookup_df, "key", how).collect())
    )
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in joined_rows if key == 7
            ).values()
        )
        < 2000
    )
    assert salted_join(skewed_df.limit(0), lookup_df, "key", how).collect() == []
