"""Hash functions that are deterministic across machines and runs."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash_items(items: Sequence[bytes | np.ndarray]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each item's bytes."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer. Different seeds give uncorrelated results."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * _INCREMENT % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(_FIRST)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(_SECOND)
    return mixed ^ (mixed >> np.uint64(31))
