"""A minimal perfect hash function over SHA-256 digests, built as a cascade of bit arrays (Limasset et al., 2017).

Each level sets the bit of every key that hashes without a collision, and passes colliding keys to the next level. A
key's slot is the rank of its bit (the number of set bits before it), so ``n`` keys map to slots ``0`` to ``n - 1``,
using about 3.3 bits per key.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from dawncast.llm.batches import lengths_to_offsets, splitmix64_mix

_BITS_PER_KEY = 2
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """``words`` holds the concatenated bit arrays of all levels, and ``level_words`` their lengths in 64-bit words."""

    words: np.ndarray
    level_words: list[int]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys, each a row of unsigned 64-bit integers."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        bit_offset = 0
        for level, n_words in enumerate(self.level_words):
            word_indices, bit_indices = np.divmod(
                bit_offset + _hash_positions(keys[unresolved], level, 64 * n_words), 64
            )
            prefix_bits = self.words[word_indices] << (63 - bit_indices).astype(
                np.uint64
            )
            found = (prefix_bits >> 63).astype(bool)
            slots[unresolved[found]] = (
                self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[found]
            unresolved = unresolved[~found]
            bit_offset = bit_offset + 64 * n_words
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words).astype(np.int64))


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for column in keys.T:
        hashes = splitmix64_mix(hashes + column)
    return (hashes % np.uint64(n_bits)).astype(np.int64)
