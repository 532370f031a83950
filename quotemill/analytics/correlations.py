"""Correlations of daily returns between coins that share a watchlist."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from quotemill.functions.measures import snap_to_zero
from quotemill.operators.components import find_component_roots
from quotemill.operators.groups import with_group_totals
from quotemill.operators.pairs import BLOCK_SIZE, score_pairs
from quotemill.operators.series import MIN_RETURNS, has_enough_returns, return_series
from quotemill.schemas import DOUBLE, LONG, struct
from quotemill.workspace import materialize

_CORRELATION_SCHEMA = struct(common_days=LONG, correlation=DOUBLE)

# A variance below this fraction of its sum of squares risks catastrophic cancellation and is recomputed per pair.
_CANCELLATION_THRESHOLD = 1e-3

# Recompute those pairs in chunks of this many returns so each chunk fits in the CPU cache.
_RETURNS_PER_CHUNK = 50_000


def compute_watchlist_correlations(
    facts: DataFrame, watchlists: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the Pearson correlation of daily returns for each pair of coins that share a watchlist."""
    pair_scores = _correlate_watchlists(
        materialize(return_series(facts), "returns"), watchlists, -np.inf, block_size
    )
    return pair_scores.groupBy("coin_a", "coin_b").agg(
        F.sum("group.copies").alias("shared_lists"),
        F.min("common_days").alias("common_days"),
        snap_to_zero(F.min("correlation")).alias("correlation"),
    )


def find_correlated_groups(
    facts: DataFrame, watchlists: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Group coins into connected components, where edges are watchlist pairs correlated above `threshold`."""
    series = materialize(return_series(facts), "returns")
    edges = _correlate_watchlists(series, watchlists, threshold, BLOCK_SIZE).select(
        "coin_a", "coin_b"
    )
    roots = find_component_roots(edges).withColumnRenamed("member", "coin_id")
    grouped = series.join(roots, "coin_id", "left").select(
        "coin_id", coalesce("root", "coin_id").alias("group_id")
    )
    with_sizes = with_group_totals(
        grouped, "group_id", "coin_id", group_size=(F.sum, lit(1))
    )
    return with_sizes.select("coin_id", "group_id", "group_size")


def _correlate_watchlists(
    series: DataFrame, watchlists: DataFrame, above: float, block_size: int
) -> DataFrame:
    """Return one row per distinct watchlist and coin pair whose correlation is defined and exceeds `above`.

    Watchlists with the same coins are deduplicated before scoring; `group.copies` holds their count.
    """
    distinct_lists = watchlists.groupBy(
        sort_array(array_distinct("coin_ids")).alias("coins")
    ).agg(
        F.struct(
            F.min("watchlist_id").alias("first"), count("*").alias("copies")
        ).alias("group")
    )
    members = (
        distinct_lists.withColumn("group_size", size("coins"))
        .withColumn("coin_id", explode("coins"))
        .drop("coins")
    )
    scorer = partial(_correlate_tile, above=above)
    return score_pairs(
        members,
        series.filter(has_enough_returns()),
        scorer,
        _CORRELATION_SCHEMA,
        block_size,
    )


def _correlate_tile(
    returns: np.ndarray, candidates: np.ndarray, above: float
) -> tuple[np.ndarray, ...]:
    """Correlate a tile's candidate pairs, using masked matrix products to sum over each pair's common days."""
    has_return = (~np.isnan(returns)).astype(float)
    common_days = (has_return @ has_return.T).astype(np.int64)
    idx_a, idx_b = np.nonzero(candidates & (common_days >= MIN_RETURNS))
    returns = np.where(has_return, returns, 0.0)

    symmetric_idx = (np.array([idx_a, idx_b]), np.array([idx_b, idx_a]))
    num_days = common_days[idx_a, idx_b]
    sums = (returns @ has_return.T)[symmetric_idx]
    sum_squares = (returns**2 @ has_return.T)[symmetric_idx]
    centred_sum_squares = sum_squares - sums**2 / num_days
    with np.errstate(invalid="ignore", divide="ignore"):
        comoment = (returns @ returns.T)[idx_a, idx_b] - sums.prod(axis=0) / num_days
        correlation = np.clip(
            comoment / np.sqrt(centred_sum_squares.prod(axis=0)), -1, 1
        )

    unstable_pairs = np.flatnonzero(
        (centred_sum_squares <= _CANCELLATION_THRESHOLD * sum_squares).any(axis=0)
    )
    chunk_size = max(_RETURNS_PER_CHUNK // returns.shape[1], 1)
    for chunk in (
        unstable_pairs[start : start + chunk_size]
        for start in range(0, len(unstable_pairs), chunk_size)
    ):
        a, b = idx_a[chunk], idx_b[chunk]
        correlation[chunk] = _pearson(
            returns[a], returns[b], has_return[a] * has_return[b]
        )
    keep_mask = correlation > above
    return (
        idx_a[keep_mask],
        idx_b[keep_mask],
        common_days[idx_a, idx_b][keep_mask],
        correlation[keep_mask],
    )


def _pearson(
    left: np.ndarray, right: np.ndarray, common_mask: np.ndarray
) -> np.ndarray:
    """Compute row-wise correlation over days where `common_mask` is 1; NaN if either side is constant on them."""
    first_common_idx = common_mask.argmax(axis=1, keepdims=True)
    num_days = common_mask.sum(axis=1, keepdims=True)

    def demean(values: np.ndarray) -> np.ndarray:
        # Shift each row by one of its own values so a constant row becomes exactly zero, with no rounding error.
        shifted = (
            values - np.take_along_axis(values, first_common_idx, axis=1)
        ) * common_mask
        return (shifted - shifted.sum(axis=1, keepdims=True) / num_days) * common_mask

    def dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", x, y)

    left, right = demean(left), demean(right)
    with np.errstate(invalid="ignore"):
        return np.clip(
            dot(left, right) / np.sqrt(dot(left, left) * dot(right, right)), -1, 1
        )
