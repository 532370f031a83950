"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Each key has two independent 64-bit hashes. The first selects a bucket; the second is mixed with the bucket's pilot
to select a slot. Pilots are chosen so that n keys map one-to-one onto slots 0 to n - 1. Singleton buckets skip the
search: their pilot is the bitwise complement of a free slot, and is therefore negative.
"""

from itertools import count

import numpy as np

_KEYS_PER_BUCKET = 2
_UINT64_MASK = 2**64 - 1


def bucket_count(key_count: int) -> int:
    return key_count // _KEYS_PER_BUCKET + 1


def compute_slot(slot_hash: int, pilot: int, key_count: int) -> int:
    """Return a key's slot given its bucket's `pilot`. An unknown key collides with an existing key's slot."""
    return ~pilot if pilot < 0 else _mix_hash(slot_hash, pilot) % key_count


def find_pilots(
    bucket_hashes: np.ndarray, slot_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's pilot and each key's slot. Buckets of equal size are searched together, largest first."""
    key_count = len(slot_hashes)
    pilots = np.zeros(bucket_count(key_count), np.int32)
    slots = np.empty(key_count, np.int64)
    buckets = (bucket_hashes % len(pilots)).astype(np.int64)
    order = np.lexsort((slot_hashes, buckets))
    if ((np.diff(buckets[order]) == 0) & (np.diff(slot_hashes[order]) == 0)).any():
        raise ValueError("keys must be distinct")
    sizes = np.bincount(buckets)[buckets[order]]
    is_free = np.ones(key_count, bool)

    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending = order[sizes == size].reshape(-1, size)
        for pilot in count():
            candidate_slots = (
                _mix_hash(slot_hashes[pending], pilot) % key_count
            ).astype(np.int64)
            can_place = is_free[candidate_slots].all(axis=1)
            can_place[can_place] = _is_first_occurrence(candidate_slots[can_place]).all(
                axis=1
            )
            pilots[buckets[pending[can_place, 0]]] = pilot
            slots[pending[can_place]] = candidate_slots[can_place]
            is_free[candidate_slots[can_place]] = False
            pending = pending[~can_place]
            if not len(pending):
                break

    singletons = order[sizes == 1]
    slots[singletons] = np.flatnonzero(is_free)
    pilots[buckets[singletons]] = ~slots[singletons]
    return pilots, slots


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    is_first = np.zeros(values.size, bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first.reshape(values.shape)


def _mix_hash(hashes, pilot: int):
    """Mix `pilot` into a Python integer or an unsigned integer array using the SplitMix64 finalizer."""
    mixed = hashes ^ (pilot * 0x9E3779B97F4A7C15 & _UINT64_MASK)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return mixed ^ mixed >> 31
