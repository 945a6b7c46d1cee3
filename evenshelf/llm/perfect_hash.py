"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets, and each bucket has a displacement that maps its keys to slots without
collisions. With ``n`` keys there are ``n`` buckets and exactly ``n`` slots.
"""

from itertools import count

import numpy as np

from evenshelf.llm.hashing import mix64
from evenshelf.llm.ragged import Ragged, lengths_to_offsets

_DISPLACEMENT_BATCH_SIZE = 32


def find_displacements(hashes: np.ndarray) -> np.ndarray:
    """Find per-bucket displacements that map each of the distinct 64-bit hashes to a unique slot.

    The largest buckets are placed first, while most slots are free. Each single-key bucket is then
    assigned a free slot directly, encoded as a negative number (the slot's bitwise complement).
    """
    size = len(hashes)
    if len(set(hashes.tolist())) < size:
        raise ValueError("the keys of a perfect hash must be distinct")
    bucket_ids = (hashes % np.uint64(size)).astype(np.int64)
    buckets = Ragged(
        hashes[np.argsort(bucket_ids)],
        lengths_to_offsets(np.bincount(bucket_ids, minlength=size)),
    )
    bucket_sizes = buckets.lengths
    bucket_hashes = buckets.rows()
    displacements = np.zeros(size, np.int64)
    occupied = np.zeros(size, bool)

    for bucket in np.argsort(-bucket_sizes, kind="stable")[
        : np.count_nonzero(bucket_sizes > 1)
    ]:
        for batch_start in count(0, _DISPLACEMENT_BATCH_SIZE):
            candidates = np.arange(batch_start, batch_start + _DISPLACEMENT_BATCH_SIZE)
            slots = np.sort(
                _compute_displaced_slots(
                    bucket_hashes[bucket], candidates[:, None], size
                )
            )
            is_collision_free = ~occupied[slots].any(axis=1) & np.diff(slots).all(
                axis=1
            )
            if is_collision_free.any():
                displacements[bucket] = candidates[is_collision_free.argmax()]
                occupied[slots[is_collision_free.argmax()]] = True
                break
    displacements[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return displacements


def lookup_slots(hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
    """Return each hash's slot. Unknown keys also map to a slot, so callers must check the stored key."""
    size = len(displacements)
    key_displacements = displacements[hashes % np.uint64(size)]
    return np.where(
        key_displacements < 0,
        ~key_displacements,
        _compute_displaced_slots(hashes, key_displacements, size),
    )


def _compute_displaced_slots(
    hashes: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    return (mix64(hashes + displacements.astype(np.uint64)) % np.uint64(size)).astype(
        np.int64
    )
