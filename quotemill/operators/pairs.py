"""Pairwise scoring of coins within a group, such as a watchlist or a hash bucket.

Each group is hash-partitioned into blocks of bounded size, and each pair of blocks forms a tile that one
task scores with matrix operations. A large group is therefore spread across many tasks, a series is shuffled
once per tile rather than once per pair, and only the pairs that the scorer accepts are materialized as rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotemill.operators.matrices import to_daily_matrix, list_lengths
from quotemill.schemas import TEXT, struct
from quotemill.workspace import target_parallelism

BLOCK_SIZE = 256

_PAIRS_PER_BATCH = 50_000

# Takes a tile's coin-by-day returns (NaN where missing) and a square mask of candidate pairs.
# Returns two arrays of row indices for the coins in the accepted pairs, followed by one array per score.
Scorer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def score_pairs(
    members: DataFrame,
    series: DataFrame,
    scorer: Scorer,
    score_schema: StructType,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row `(group, coin_a, coin_b, *scores)` per group and accepted pair, with `coin_a < coin_b`.

    `members` has one row per `group` and `coin_id`, with the `group_size` or an upper bound on it.
    `series` contains `return_series` rows.
    """
    block_count = ceil(col("group_size") / block_size).cast("int")
    # A coin may be in every group, so salt the join to avoid skew. Its series is replicated once per salt it uses.
    salted = members.withColumn(
        "salt", pmod(xxhash64("group"), lit(target_parallelism(members.sparkSession)))
    )
    replicated_series = (
        salted.select("coin_id", "salt").distinct().join(series, "coin_id")
    )
    tile_members = (
        salted.join(replicated_series, ["coin_id", "salt"])
        .withColumn("block", pmod(F.hash("coin_id"), block_count))
        .withColumn("partner", explode(sequence(lit(0), block_count - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    tile_keys = ("group", "low", "high")
    # Tiles are small but compute-heavy, so Spark's size-based partitioning would create too few tasks.
    tiles = (
        tile_members.repartition(target_parallelism(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            sort_array(
                collect_list(F.struct("coin_id", "block", "partner", "days", "returns"))
            ).alias("seats")
        )
    )
    schema = struct(
        struct(group=members.schema["group"].dataType, coin_a=TEXT, coin_b=TEXT),
        score_schema,
    )
    return tiles.mapInArrow(
        partial(_score_tiles, scorer=scorer, names=schema.names), schema
    )


def _score_tiles(
    batches: Iterator[pa.RecordBatch], scorer: Scorer, names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["seats"].flatten())
        returns, _ = to_daily_matrix(members, missing=np.nan)
        coins = members["coin_id"]
        block = members["block"].to_numpy()
        partner_block = members["partner"].to_numpy()
        groups = batch["group"].take(pc.list_parent_indices(batch["seats"]))
        buffer, pair_count = [], 0
        for start, end in pairwise([0, *np.cumsum(list_lengths(batch["seats"]))]):
            candidate_mask = np.triu(
                partner_block[start:end, None] == block[start:end], k=1
            )
            a_idx, b_idx, *scores = scorer(returns[start:end], candidate_mask)
            buffer.append((start + a_idx, start + b_idx, *scores))
            pair_count += len(a_idx)
            if pair_count >= _PAIRS_PER_BATCH or end == members.num_rows:
                a_idx, b_idx, *scores = map(np.concatenate, zip(*buffer, strict=True))
                yield pa.record_batch(
                    [groups.take(a_idx), coins.take(a_idx), coins.take(b_idx), *scores],
                    names,
                )
                buffer, pair_count = [], 0
