"""Find coin pairs with nearly identical daily returns, such as wrapped coins or duplicate listings.

An all-pairs comparison is quadratic. Random-hyperplane LSH (Charikar, 2002) hashes similar return
series to the same bucket in at least one of several bands, and exact similarity is computed only within
buckets. The number of buckets grows with the number of coins, keeping bucket size roughly constant.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotemill.operators.groups import with_group_totals
from quotemill.operators.matrices import to_daily_matrix
from quotemill.operators.pairs import score_pairs
from quotemill.operators.series import (
    has_enough_returns,
    has_nonzero_return,
    return_series,
)
from quotemill.schemas import DOUBLE, LONG, TEXT, struct
from quotemill.workspace import materialize

# Comparing a coin with this many others costs about as much as shuffling it to one more bucket.
_BUCKET_SIZE = 512
_MIN_BITS = 4


def find_similar_coin_pairs(
    facts: DataFrame, threshold: float = 0.8, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Return coin pairs whose daily returns have a cosine similarity above `threshold`.

    Missing returns count as zero. A pair at the threshold is found with probability `recall`, and more
    similar pairs with higher probability.
    """
    series = materialize(
        return_series(facts).filter(has_enough_returns() & has_nonzero_return()),
        "returns",
    )
    bits, bands = choose_lsh_params(series.count(), threshold, recall)
    buckets = series.mapInArrow(
        partial(_assign_buckets, bits=bits, bands=bands, seed=seed),
        struct(group=LONG, coin_id=TEXT),
    )
    bucket_members = with_group_totals(
        materialize(buckets, "buckets"), "group", "coin_id", group_size=(F.sum, lit(1))
    )
    scorer = partial(_compute_tile_similarities, threshold=threshold)
    scored_pairs = score_pairs(
        bucket_members,
        series,
        scorer,
        struct(similarity=DOUBLE),
        block_size=2 * _BUCKET_SIZE,
    )
    return scored_pairs.groupBy("coin_a", "coin_b").agg(
        F.min("similarity").alias("similarity")
    )


def choose_lsh_params(
    num_coins: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the bits per band needed to keep buckets small and the number of bands needed to reach `recall`."""
    bits = max(_MIN_BITS, math.ceil(math.log2(max(num_coins, 1) / _BUCKET_SIZE)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log1p(-collision_prob))


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], bits: int, bands: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        returns, days = to_daily_matrix(batch, missing=0.0)
        # Seeding by day gives every task the same hyperplanes without a shared date index.
        planes = np.array(
            [
                np.random.default_rng([seed, int(day) % 2**32]).normal(
                    size=bands * bits
                )
                for day in days
            ]
        )
        for band, band_planes in enumerate(np.hsplit(planes, bands)):
            signature = (returns @ band_planes > 0) @ (1 << np.arange(bits))
            yield pa.record_batch(
                {"group": (band << bits) + signature, "coin_id": batch["coin_id"]}
            )


def _compute_tile_similarities(
    returns: np.ndarray, candidates: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    returns = np.nan_to_num(returns)
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    left_idx, right_idx = np.nonzero(candidates & (similarities > threshold))
    return left_idx, right_idx, np.minimum(similarities[left_idx, right_idx], 1.0)
