"""Near-duplicate detection with SimHash, using a table of Hamming distances to pivot fingerprints.

If two fingerprints are within k bits of each other, their distances to any pivot differ by at most k. A pair is
therefore pruned if any of its pivot distances differ by more than k, and only the remaining candidates are compared.

The pivots also provide blocking keys. Each pivot is a common anchor with some bits flipped, and each pivot family
flips bits only in its own bit block. A row's distances to a family, minus its distance to the anchor, then depend
only on that block. k differing bits affect at most k families, so matching rows agree on all the others. Rows that
agree on those families form a cell, and candidate pairs are generated only within a cell. No matches are missed.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from quotemill.llm.clusters import UnionFind, with_component_ids
from quotemill.llm.frames import document_key
from quotemill.llm.texts import map_texts
from quotemill.operators.groups import salted_join
from quotemill.workspace import materialize

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42
_SHINGLES_AT_ONCE = 2**15


@dataclass(frozen=True)
class PivotSearchConfig:
    """Search settings. Fingerprints match within Hamming distance `max_distance`; the rest only affect performance.

    Each cell is keyed by `shared_families` families; higher values give smaller cells but replicate each row more.
    Cells with more than `tile_rows` rows are split into blocks, and each pair of blocks is searched as its own tile.
    """

    max_distance: int = 2
    shared_families: int = 2
    pivots_per_family: int = 8
    tile_rows: int = 1024

    def __post_init__(self):
        if (
            self.max_distance < 0
            or self.shared_families < 1
            or self.families > _FINGERPRINT_BITS
        ):
            raise ValueError(
                f"need a distance of 0 or more, a shared family, and at most {_FINGERPRINT_BITS} families in all"
            )

    @property
    def families(self) -> int:
        return self.max_distance + self.shared_families

    def pivots(self) -> list[int]:
        """Return the anchor followed by each family's pivots, as signed 64-bit integers."""
        random_bits = partial(random.Random(0).getrandbits, _FINGERPRINT_BITS)
        anchor = random_bits()
        masks = [
            sum(1 << bit for bit in range(family, _FINGERPRINT_BITS, self.families))
            for family in range(self.families)
        ]
        pivots = [
            anchor,
            *(
                anchor ^ (random_bits() & mask)
                for mask in masks
                for _ in range(self.pivots_per_family)
            ),
        ]
        return np.array(pivots, np.uint64).view(np.int64).tolist()

    def distances(self, fingerprint: Column) -> list[Column]:
        """Return the Hamming distance from `fingerprint` to each pivot."""
        return [
            bit_count(fingerprint.bitwiseXOR(lit(pivot).cast("long")))
            for pivot in self.pivots()
        ]

    def cells(self, distances: list[Column]) -> Column:
        """Return the cell keys for a row's pivot distances. Matching rows share at least one cell."""
        anchor_distance, *pivot_distances = distances
        size = self.pivots_per_family
        family_hashes = [
            xxhash64(
                lit(start),
                *(
                    dist - anchor_distance
                    for dist in pivot_distances[start : start + size]
                ),
            )
            for start in range(0, len(pivot_distances), size)
        ]
        return array(
            *(
                xxhash64(*subset)
                for subset in combinations(family_hashes, self.shared_families)
            )
        )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of `text` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    the shingles, counting duplicates. Text shorter than a shingle forms one shingle; null or blank text returns 0.
    """
    return map_texts(
        lambda texts: [_compute_fingerprint(value, shingle_words) for value in texts],
        LongType(),
        text,
    )


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    config: PivotSearchConfig = PivotSearchConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its `text`, and its cluster's lowest id as `component_id`.

    Duplicate rows are preserved. Blank texts have fingerprint 0 and are matched as usual. Rows with a null id are
    also matched but never supply the cluster id; a cluster with only null ids has a null `component_id`.
    """
    clustered = _assign_components(docs, shingle_words, config)
    return clustered.select(
        "key.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    config: PivotSearchConfig = PivotSearchConfig(),
) -> DataFrame:
    """Return the lowest-id row of each `find_simhash_duplicates` cluster, unchanged. On a tie, one row is kept."""
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    clusters = _assign_components(docs, shingle_words, config).groupBy("root")
    min_keys = materialize(
        clusters.agg(F.min(sort_key)["key"].alias("key")), "simhash-firsts"
    )
    # An inner join on identically typed keys preserves partitioning by key, so the texts are shuffled only once.
    keyed = docs.select(
        document_key().cast(min_keys.schema["key"].dataType).alias("key"),
        struct("*").alias("row"),
    )
    return keyed.join(min_keys, "key").dropDuplicates(["key"]).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, config: PivotSearchConfig = PivotSearchConfig()
) -> DataFrame:
    """Return edges over the distinct fingerprints in `node` that preserve the match graph's connected components."""
    distances = config.distances(col("node"))
    members = fingerprints.select(
        "node", explode(config.cells(distances)).alias("cell")
    )
    candidate_cells = materialize(
        members.groupBy("cell").count().filter("count > 1"), "simhash-cells"
    )

    n_blocks = greatest(ceil(2 * col("count") / config.tile_rows), lit(2))
    block = pmod(xxhash64("node"), n_blocks)
    other_block = col("partner")
    other_blocks = array_remove(sequence(lit(0).cast("long"), n_blocks - 1), block)
    tile_id = xxhash64("cell", least(block, other_block), greatest(block, other_block))
    replicated = members.join(candidate_cells, "cell").withColumn(
        "partner", explode(other_blocks)
    )
    tiled = replicated.select(tile_id.alias("tile"), "node").repartition("tile")

    with_distances = tiled.withColumn(
        "distances", array(*distances).cast("array<tinyint>")
    )
    ordered = with_distances.sortWithinPartitions("tile", col("distances")[0], "node")
    return ordered.mapInArrow(
        partial(_link_tiles, max_distance=config.max_distance), "node long, root long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, config: PivotSearchConfig
) -> DataFrame:
    """Return each row's `key`, fingerprint and component. Fingerprints are deduplicated before the search."""
    fingerprint = simhash(col("text"), shingle_words)
    hashed = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("node")),
        "simhash-rows",
    )
    nodes = materialize(
        hashed.groupBy("node").agg(F.min("key.doc_id").alias("least_id")),
        "simhash-nodes",
    )
    edges = materialize(link_fingerprints(nodes, config), "simhash-links")
    return salted_join(hashed, with_component_ids(nodes, edges), "node")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(_SHINGLE_SEED),
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(digests, _SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), signed=True
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search each batch's complete tiles together, buffering the last tile as it may continue in the next batch."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = rows[last_tile_start:]
        if last_tile_start:
            yield _link_rows(rows[:last_tile_start], max_distance)
    if pending is not None:
        yield _link_rows(pending, max_distance)


def _link_rows(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each row with the following rows until its tile ends or the anchor distance alone prunes the rest."""
    tiles = rows["tile"].to_numpy()
    nodes = rows["node"].to_numpy()
    distances = rows["distances"].flatten().to_numpy().reshape(len(rows), -1)
    union_find = UnionFind(len(rows))
    idx = np.arange(len(rows))
    for step in range(1, len(rows)):
        idx = idx[idx + step < len(rows)]
        idx = idx[
            (tiles[idx] == tiles[idx + step])
            & (distances[idx + step, 0] - distances[idx, 0] <= max_distance)
        ]
        if not len(idx):
            break
        candidates = idx[
            np.abs(distances[idx] - distances[idx + step]).max(axis=1) <= max_distance
        ]
        diff_bits = (nodes[candidates] ^ nodes[candidates + step]).view(np.uint64)
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        union_find.link(matches, matches + step)
    non_roots = np.flatnonzero(nodes[union_find.roots] != nodes)
    return pa.record_batch(
        {"node": nodes[non_roots], "root": nodes[union_find.roots[non_roots]]}
    )
