"""Find near-duplicate embeddings by exact cosine similarity search, using tiled int8 matrix multiplication.

A unit vector u is represented as scale * codes + r, with int8 codes and a known `error` = |r|. For two vectors with
quantised approximations a and b, the Cauchy-Schwarz inequality gives

    u.v  <=  a.b + |r_u| |v| + |a| |r_v|  <=  a.b + error_u + (1 + error_u) * error_v

so any pair whose upper bound is below the threshold can be pruned. Distinct vectors are hash-partitioned into blocks,
and each pair of blocks forms a tile. The first pass shuffles only the quantised vectors and selects candidates in each
tile. The second fetches the full candidate vectors and verifies their pairs in double precision. Each tile returns one
row per matched vector, never one per pair.

The search is exhaustive, so compute cost is quadratic in the number of distinct vectors. Each vector's codes are
replicated once per block, so blocks are as large as task memory allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.clusters import UnionFind, with_component_ids
from quotemill.operators.groups import salted_join
from quotemill.workspace import materialize, target_parallelism

_QUANTISATION_LEVELS = 127
# Dot products of codes are exact in float32 as long as the sum stays within 2**24.
_MAX_EXACT_DIMENSIONS = 2**24 // _QUANTISATION_LEVELS**2
# Added to every error bound to cover rounding when scaling a dot product and when computing the bound itself.
_ROUNDING_TOLERANCE = 1e-5
_STRIP_ROWS, _STRIP_COLUMNS = 128, 4096


@dataclass(frozen=True)
class TileSearchConfig:
    """Similarity search settings. Two vectors match if their cosine similarity is at least `threshold`.

    Each task holds two blocks, each limited to roughly `block_rows` vectors and `block_components` total elements.
    """

    threshold: float = 0.95
    block_rows: int = 2**17
    block_components: int = 2**23

    def __post_init__(self):
        if self.threshold > 1 or self.block_rows < 1 or self.block_components < 1:
            raise ValueError("no cosine exceeds 1, and a block needs a row")

    def blocks(self, n_rows: int, n_elements: int, cores: int) -> int:
        """Return the minimum block count that satisfies the size limits and yields at least one tile per core."""
        min_blocks = math.ceil(
            max(n_rows / self.block_rows, n_elements / self.block_components)
        )
        return max(min_blocks, math.isqrt(2 * cores) + 1)


def find_embedding_duplicates(
    embeddings_df: DataFrame, config: TileSearchConfig = TileSearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings_df` (`vec_id`, `embedding`).

    `n_links` counts the other rows that match directly, `component_id` is the minimum id in the connected component,
    and `kept` is true if that is the row's own id. Vectors that are null, empty or zero, or contain a null or
    non-finite element, never match, nor do vectors of different dimensions. Duplicate rows match each other and each
    produce an output row. A row with a null id can match, but never supplies a `component_id` and is never kept.
    """
    vector = when(_is_finite_nonzero(col("embedding")), col("embedding"))
    vectors_df = embeddings_df.select("vec_id", vector.alias("vector"))
    by_vector = vectors_df.filter(col("vector").isNotNull()).groupBy("vector")
    counts_df = by_vector.agg(
        count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    distinct_df = materialize(
        counts_df.withColumn("node", monotonically_increasing_id()), "distinct-vectors"
    )

    matches_df = materialize(_link_similar_vectors(distinct_df, config), "vector-links")
    match_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    nodes_df = distinct_df.select("node", "least_id", "copies", _hash_vector()).join(
        match_counts_df, "node", "left"
    )
    components_df = with_component_ids(
        nodes_df, matches_df.filter("node != root").select("node", "root")
    )

    joined_df = salted_join(
        materialize(vectors_df.select("vec_id", _hash_vector()), "vector-digests"),
        components_df,
        "digest",
        "left",
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("partners", lit(0))
    component_id = coalesce("component_id", "vec_id")
    is_canonical = coalesce(component_id == col("vec_id"), lit(False))
    return joined_df.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def quantise(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the int8 codes, scale and quantisation error bound for each row of `unit_vectors`."""
    scales = np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return (
        codes,
        scales,
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        + _ROUNDING_TOLERANCE,
    )


def iter_candidate_pairs(
    codes: np.ndarray,
    scales: np.ndarray,
    errors: np.ndarray,
    first_block_size: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, column indices and a mask of the pairs that may reach the threshold, one chunk at a time.

    The first `first_block_size` vectors are paired with the remaining ones. If none remain, each vector is paired
    with those after it.
    """
    exact_dtype = np.float32 if codes.shape[1] <= _MAX_EXACT_DIMENSIONS else np.float64
    codes = codes.astype(exact_dtype)
    scales = scales.astype(exact_dtype)
    errors = errors.astype(exact_dtype)
    max_error = errors.max()
    for chunk_rows, chunk_cols in _iter_tile_chunks(first_block_size, len(codes)):
        products = codes[chunk_rows] @ codes[chunk_cols].T
        products *= scales[chunk_cols]
        if chunk_cols.start <= chunk_rows[-1]:
            products[np.tril_indices(len(chunk_rows), -1)] = -np.inf
        # Prune before building the mask: most rows miss the threshold even with the maximum product and error.
        max_similarity = products.max(axis=1) * scales[chunk_rows]
        is_candidate = (
            max_similarity + errors[chunk_rows] + (1 + errors[chunk_rows]) * max_error
            >= threshold
        )
        rows = chunk_rows[is_candidate]
        row_errors = errors[rows, None]
        mask = (
            products[is_candidate] * scales[rows, None]
            + row_errors
            + (1 + row_errors) * errors[chunk_cols]
            >= threshold
        )
        if mask.any():
            row_mask = mask.any(axis=1)
            col_mask = mask.any(axis=0)
            yield rows[row_mask], chunk_cols.start + np.flatnonzero(col_mask), mask[
                row_mask
            ][:, col_mask]


def _iter_tile_chunks(
    first_block_size: int, tile_size: int
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield row indices and column slices that cover a tile, sized so their dot products fit in the CPU cache."""
    for row_start in range(0, first_block_size, _STRIP_ROWS):
        rows = np.arange(row_start, min(row_start + _STRIP_ROWS, first_block_size))
        for col_start in range(
            row_start + 1 if first_block_size == tile_size else first_block_size,
            tile_size,
            _STRIP_COLUMNS,
        ):
            yield rows, slice(col_start, col_start + _STRIP_COLUMNS)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _hash_vector() -> Column:
    """Return a 128-bit hash of `vector` for use as a join key."""
    return struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    ).alias("digest")


def _link_similar_vectors(
    distinct_df: DataFrame, config: TileSearchConfig
) -> DataFrame:
    """Return one row per tile and matched `node`, with its tile-local `root` and matching row count (`partners`)."""
    n_rows, n_elements = distinct_df.agg(count("*"), F.sum(size("vector"))).first()
    n_blocks = config.blocks(
        n_rows,
        n_elements or 0,
        distinct_df.sparkSession.sparkContext.defaultParallelism,
    )
    block = col("block")
    other_block = col("partner")
    tile_id = least(block, other_block) * n_blocks + greatest(block, other_block)
    quantised_df = distinct_df.select("node", "vector").mapInArrow(
        _quantise_batches,
        "node long, dimensions int, codes binary, scale double, error double",
    )
    bucketed_df = quantised_df.withColumn(
        "block", pmod(xxhash64("node"), lit(n_blocks))
    )
    replicated_df = bucketed_df.withColumn(
        "partner", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    tiled_df = replicated_df.withColumns(
        {"tile": tile_id, "is_diagonal": block == other_block}
    ).drop("partner")

    # Tiles are small but compute-heavy, so Spark's size-based partitioning would create too few tasks.
    partitioned_df = tiled_df.repartition(
        target_parallelism(distinct_df.sparkSession), "dimensions", "tile"
    )
    candidates_df = partitioned_df.groupBy("dimensions", "tile").applyInArrow(
        lambda tile: _select_candidates(tile, config.threshold),
        "dimensions int, tile long, block long, node long",
    )
    by_tile = candidates_df.join(
        distinct_df.select("node", "vector", "copies"), "node"
    ).groupBy("dimensions", "tile")
    return by_tile.applyInArrow(
        lambda tile: _verify_candidates(tile, config.threshold),
        "node long, root long, partners long",
    )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            codes, scales, errors = quantise(_normalize_rows(rows["vector"]))
            columns = [
                rows["node"],
                np.full(len(rows), length, np.int32),
                list(map(bytes, codes)),
                scales,
                errors,
            ]
            yield pa.record_batch(
                columns, ["node", "dimensions", "codes", "scale", "error"]
            )


def _sort_by_block(tile: pa.Table) -> tuple[pa.Table, int]:
    """Return the tile sorted deterministically by block and node, and the size of its first block."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    block_ids = tile["block"].to_numpy()
    return tile, int(np.searchsorted(block_ids, block_ids[0], side="right"))


def _select_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    tile, first_block_size = _sort_by_block(tile)
    is_candidate = np.zeros(len(tile), bool)
    if first_block_size < len(tile) or tile["is_diagonal"][0].as_py():
        codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(
            len(tile), -1
        )
        scales = tile["scale"].to_numpy()
        errors = tile["error"].to_numpy()
        for rows, cols, _ in iter_candidate_pairs(
            codes, scales, errors, first_block_size, threshold
        ):
            is_candidate[rows] = is_candidate[cols] = True
    return tile.filter(is_candidate).select(["dimensions", "tile", "block", "node"])


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    tile, first_block_size = _sort_by_block(tile)
    unit_vectors = _normalize_rows(tile["vector"].combine_chunks())
    copies = tile["copies"].to_numpy()
    union_find = UnionFind(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    for rows, cols, is_candidate in iter_candidate_pairs(
        *quantise(unit_vectors), first_block_size, threshold
    ):
        is_match = is_candidate & (
            unit_vectors[rows] @ unit_vectors[cols].T >= threshold
        )
        match_counts[rows] += is_match @ copies[cols]
        match_counts[cols] += copies[rows] @ is_match
        row_idx, col_idx = np.nonzero(is_match)
        union_find.link(rows[row_idx], cols[col_idx])
    nodes = tile["node"].to_numpy()
    return pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "partners": match_counts}
    ).filter(match_counts > 0)
