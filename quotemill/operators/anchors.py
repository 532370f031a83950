"""Parallel detection of anchor prices.

A coin's first price point is its initial anchor, and each point outside the band around the current anchor
becomes the next one. This is sequential, but a large series can still be processed in parallel: for any entry
anchor, a slice's first out-of-band point is a record (a new running high or low) of that slice. The steps are:

1. for each record in each slice, compute the exit anchor that the slice would end with;
2. scan a small sample of each slice's records in order to find each slice's entry anchor;
3. scan all slices in parallel, starting from their entry anchors.

A trending slice has too many records to fit in its sample. If step 2 needs a record that was not sampled, it
approximates with a neighbour, then reruns with denser samples around that position. Each iteration resolves
at least the first such slice, and the result is used only once every lookup is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import BinaryType, BooleanType

from quotemill.operators.slices import IS_SLICED_COL, SLICE_COL, Slices
from quotemill.schemas import DOUBLE, INT, TEXT, TIME, struct
from quotemill.workspace import materialize, create_empty_df

ANCHOR_SCHEMA = struct(
    coin_id=TEXT, source_timestamp=TIME, price_usd=DOUBLE, anchor_usd=DOUBLE
)

_SLICE_KEY_SCHEMA = struct(coin_id=TEXT, **{SLICE_COL: INT})
_RECORDS_SCHEMA = struct(_SLICE_KEY_SCHEMA, records=BinaryType())
_ENTRY_SCHEMA = struct(_SLICE_KEY_SCHEMA, entry_usd=DOUBLE, is_exact=BooleanType())

# A record high or low: its sequence number, its price, and the slice's exit anchor if it is the first anchor.
_RECORD_DTYPE = np.dtype([("number", "<i8"), ("price", "<f8"), ("exit", "<f8")])

# A sample has this many evenly spaced records, plus those at these offsets from the previous lookup position.
_EVENLY_SPACED_RECORDS = 64
_DISTANCES = np.unique(np.geomspace(1, 2**31, 200).astype(np.int64)) - 1


@dataclass(frozen=True)
class PriceBand:
    """Bounds on the price-to-anchor ratio. A price outside them becomes the new anchor."""

    fall: float
    rise: float

    def anchors(self, points: DataFrame, slices: Slices) -> DataFrame:
        """Return the `price_points` that are anchors, with the previous anchor as `anchor_usd` (null for the first)."""
        labelled = slices.label(points)
        entry_anchors = create_empty_df(points.sparkSession, _ENTRY_SCHEMA)
        if slices.most_cuts:
            per_slice = labelled.where(IS_SLICED_COL).groupBy(*_SLICE_KEY_SCHEMA.names)
            records = per_slice.applyInArrow(
                lambda points_table: self._records(points_table), _RECORDS_SCHEMA
            )
            entry_anchors = self._settled_entries(
                materialize(records, "slice-records"), entry_anchors
            )
        return (
            labelled.join(broadcast(entry_anchors), _SLICE_KEY_SCHEMA.names, "left")
            .select("coin_id", "source_timestamp", "price_usd", SLICE_COL, "entry_usd")
            .repartition("coin_id", SLICE_COL)
            .sortWithinPartitions("coin_id", "source_timestamp")
            .mapInArrow(self._walk, ANCHOR_SCHEMA)
        )

    def _settled_entries(
        self, records: DataFrame, entry_anchors: DataFrame
    ) -> DataFrame:
        """Iterate until all entry anchors are exact (step 2). There is one per slice, so `Slices` bounds the count."""
        while True:
            samples = records.join(
                broadcast(entry_anchors), _SLICE_KEY_SCHEMA.names, "left"
            ).mapInArrow(self._excerpts, _RECORDS_SCHEMA)
            sorted_samples = samples.repartition("coin_id").sortWithinPartitions(
                *_SLICE_KEY_SCHEMA.names
            )
            entry_table = sorted_samples.mapInArrow(
                self._entries, _ENTRY_SCHEMA
            ).toArrow()
            entry_anchors = records.sparkSession.createDataFrame(
                entry_table, _ENTRY_SCHEMA
            )
            if pc.all(entry_table["is_exact"], min_count=0).as_py():
                return entry_anchors

    def _is_outside(self, price: np.ndarray, anchor: float | np.ndarray) -> np.ndarray:
        """Return a mask of out-of-band prices. A NaN anchor means no anchor, so every price is out of band."""
        ratio = price / anchor
        return ~((ratio >= self.fall) & (ratio <= self.rise))

    def _first_outside(
        self, prices: np.ndarray, starts: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Return the first index at or after each start that is outside its anchor's band, or `len(prices)` if none.

        The searches are vectorized over a segment tree of range maxima and minima.
        """
        leaf_count = 1 << len(prices).bit_length()
        max_tree, min_tree = np.full((2, 2 * leaf_count), np.inf)
        for tree, combine in ((max_tree, np.maximum), (min_tree, np.minimum)):
            tree[leaf_count : leaf_count + len(prices)] = prices
            for width in (
                leaf_count >> level for level in range(1, leaf_count.bit_length())
            ):
                tree[width : 2 * width] = combine(
                    *tree[2 * width : 4 * width].reshape(-1, 2).T
                )
        nodes = starts + leaf_count
        active = np.arange(len(starts))
        while len(active):
            node, anchor = nodes[active], anchors[active]
            has_breach = self._is_outside(max_tree[node], anchor) | self._is_outside(
                min_tree[node], anchor
            )
            is_found = has_breach & (node >= leaf_count)
            next_node = node + 1
            nodes[active] = np.select(
                [is_found, has_breach],
                [node, 2 * node],
                next_node // (next_node & -next_node),
            )
            active = active[~is_found]
        return nodes - leaf_count

    def _records(self, points_table: pa.Table) -> pa.Table:
        """Compute one slice's record highs and lows, each with its exit anchor (step 1)."""
        prices = points_table.sort_by("source_timestamp")["price_usd"].to_numpy()
        indices = np.arange(len(prices))
        next_idx = self._first_outside(prices, indices + 1, prices)
        exit_idx = np.where(next_idx < len(prices), next_idx, indices)
        while (exit_idx != exit_idx[exit_idx]).any():
            exit_idx = exit_idx[exit_idx]
        is_new_extreme = (prices[1:] > np.maximum.accumulate(prices)[:-1]) | (
            prices[1:] < np.minimum.accumulate(prices)[:-1]
        )
        is_record = np.r_[True, is_new_extreme]
        records = np.rec.fromarrays(
            [
                indices[: is_record.sum()],
                prices[is_record],
                prices[exit_idx[is_record]],
            ],
            _RECORD_DTYPE,
        )
        return points_table.select(_SLICE_KEY_SCHEMA.names)[:1].append_column(
            "records", [[records.tobytes()]]
        )

    def _excerpts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_anchors = batch["entry_usd"].to_numpy(zero_copy_only=False)
            samples = map(
                self._excerpt, map(_unpack_records, batch["records"]), entry_anchors
            )
            yield batch.select(_SLICE_KEY_SCHEMA.names).append_column(
                "records", [sample.tobytes() for sample in samples]
            )

    def _excerpt(self, records: np.ndarray, entry_anchor: float) -> np.ndarray:
        """Return a bounded sample of a slice's records, including its extremes and those near the first band breach."""
        prices = records["price"]
        breach_idx = self._is_outside(prices, entry_anchor).argmax()
        grid_idx = (
            np.linspace(0, len(records) - 1, _EVENLY_SPACED_RECORDS)
            .round()
            .astype(np.int64)
        )
        sample_idx = np.r_[
            grid_idx,
            breach_idx - _DISTANCES,
            breach_idx + _DISTANCES,
            prices.argmin(),
            prices.argmax(),
        ]
        return records[np.unique(sample_idx.clip(0, len(records) - 1))]

    def _entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute entry anchors from samples sorted by coin and slice (one iteration of step 2)."""
        current_coin, anchor = None, math.nan
        for batch in batches:
            entry_anchors = np.empty(len(batch))
            is_exact = np.ones(len(batch), bool)
            for i, coin_id in enumerate(batch["coin_id"].to_pylist()):
                current_coin, anchor = coin_id, (
                    anchor if coin_id == current_coin else math.nan
                )
                entry_anchors[i], sample = anchor, _unpack_records(batch["records"][i])
                if (is_outside := self._is_outside(sample["price"], anchor)).any():
                    breach_idx = is_outside.argmax()
                    is_exact[i] = (
                        breach_idx == 0
                        or sample["number"][breach_idx - 1] + 1
                        == sample["number"][breach_idx]
                    )
                    # Alternate between the earlier and later neighbour so approximation errors do not accumulate.
                    anchor = sample["exit"][
                        breach_idx if is_exact[i] else breach_idx - i % 2
                    ]
            yield pa.record_batch(
                [
                    *batch.select(_SLICE_KEY_SCHEMA.names).columns,
                    entry_anchors,
                    is_exact,
                ],
                _ENTRY_SCHEMA.names,
            )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchors from price points grouped by slice and sorted by time (step 3)."""
        current_slice = current_anchor = None
        for batch in batches:
            coins = batch["coin_id"]
            slice_ids = batch[SLICE_COL].to_numpy()
            prices = batch["price_usd"].to_numpy()
            is_new_coin = pc.not_equal(coins[1:], coins[:-1]).to_numpy(
                zero_copy_only=False
            )
            is_slice_start = np.r_[
                True, is_new_coin | (slice_ids[1:] != slice_ids[:-1])
            ]
            starts = np.flatnonzero(is_slice_start)
            slice_idx = is_slice_start.cumsum() - 1
            entry_anchors = batch["entry_usd"].to_numpy(zero_copy_only=False)[starts]
            if current_slice == (coins[0], slice_ids[0]):
                entry_anchors[0] = current_anchor

            anchor_idx = self._chains(prices, starts, slice_idx, entry_anchors)
            is_first_in_slice = np.diff(slice_idx[anchor_idx], prepend=-1) > 0
            prev_anchors = np.where(
                is_first_in_slice,
                entry_anchors[slice_idx[anchor_idx]],
                np.roll(prices[anchor_idx], 1),
            )
            current_slice = (coins[-1], slice_ids[-1])
            current_anchor = np.r_[
                entry_anchors[-1], prices[anchor_idx[anchor_idx >= starts[-1]]]
            ][-1]
            anchor_rows = batch.select(ANCHOR_SCHEMA.names[:-1]).take(anchor_idx)
            yield anchor_rows.append_column(
                "anchor_usd", pa.array(prev_anchors, from_pandas=True)
            )

    def _chains(
        self,
        prices: np.ndarray,
        starts: np.ndarray,
        slice_idx: np.ndarray,
        entry_anchors: np.ndarray,
    ) -> np.ndarray:
        """Return the sorted anchor indices of consecutive slices, using pointer doubling."""
        sentinel = len(prices)
        ends = np.r_[starts[1:], sentinel]
        first_idx = self._first_outside(prices, starts, entry_anchors)
        next_idx = self._first_outside(prices, np.arange(sentinel) + 1, prices)
        jumps = np.r_[
            np.where(next_idx < ends[slice_idx], next_idx, sentinel), sentinel
        ]
        anchor_idx = first_idx[first_idx < ends]
        while (targets := jumps[anchor_idx]).min(initial=sentinel) < sentinel:
            anchor_idx = np.r_[anchor_idx, targets[targets < sentinel]]
            jumps = jumps[jumps]
        return np.sort(anchor_idx)


def _unpack_records(records: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(records.as_py(), _RECORD_DTYPE)
