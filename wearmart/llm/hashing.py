"""Word and n-gram hashing that is deterministic across machines and runs."""

from collections.abc import Collection

import numpy as np
import xxhash

# Odd constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_HALF_WIDTH_BITS = np.uint64(32)


def hash_items(items: Collection[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def combine_hashes(*hash_arrays: np.ndarray) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise into order-dependent hashes."""
    combined = np.full(hash_arrays[0].shape, len(hash_arrays), np.uint64)
    for hashes in hash_arrays:
        combined ^= hashes
        combined *= _GOLDEN_GAMMA
    combined ^= combined >> _HALF_WIDTH_BITS
    combined *= _MIX_MULTIPLIER
    return combined ^ (combined >> _HALF_WIDTH_BITS)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items. Shorter input gives an empty array."""
    num_windows = max(len(hashes) - width + 1, 0)
    return combine_hashes(
        *(hashes[offset : offset + num_windows] for offset in range(width))
    )


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the unique values, ascending. Much faster than ``np.unique`` on short arrays."""
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
