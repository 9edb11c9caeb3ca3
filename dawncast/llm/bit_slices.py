"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Each block of 64 fingerprints is transposed into 64 bit planes, where plane ``b`` holds bit ``b`` of every fingerprint.
The distance counters are also bit-sliced, one word per counter bit, so a few bitwise operations update all 64 lanes.
"""

from collections.abc import Iterator

import numpy as np

from dawncast.llm.batches import expand_ranges

_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 13


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose each block of 64: bit ``i`` of ``planes[b, block]`` is bit ``b`` of fingerprint ``64 * block + i``."""
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, "<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``(i, j)`` within Hamming distance ``radius``, for ``starts[i] <= j < ends[i]``."""
    planes = to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(starts < ends)
    n_blocks = (ends[query_indices] - 1) // 64 - starts[query_indices] // 64 + 1
    all_queries = np.repeat(query_indices, n_blocks)
    all_blocks = expand_ranges(starts[query_indices] // 64, n_blocks)
    for offset in range(0, len(all_queries), _BLOCKS_PER_BATCH):
        queries = all_queries[offset : offset + _BLOCKS_PER_BATCH]
        blocks = all_blocks[offset : offset + _BLOCKS_PER_BATCH]
        skipped_before = np.maximum(starts[queries] - 64 * blocks, 0).astype(np.uint64)
        skipped_after = np.maximum(64 * blocks + 64 - ends[queries], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << skipped_before) & (_ALL_LANES >> skipped_after)
        matched_indices, lane_masks = _match_lanes(
            fingerprints[queries], planes, blocks, lane_masks, radius
        )
        mask_indices, lanes = np.divmod(
            np.flatnonzero(np.unpackbits(lane_masks.view(np.uint8), bitorder="little")),
            64,
        )
        yield queries[matched_indices[mask_indices]], 64 * blocks[
            matched_indices[mask_indices]
        ] + lanes


def _match_lanes(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``queries[k]`` with the lanes of ``blocks[k]`` selected by ``lane_masks[k]``.

    Returns the indices ``k`` that have matches, and a bitmask of the matching lanes for each.
    """
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    n_counter_bits = max(radius.bit_length(), 1)
    bias = 2**n_counter_bits - 1 - radius
    counter_bits = np.array(
        [
            np.full(len(queries), _ALL_LANES * (bias >> i & 1))
            for i in range(n_counter_bits)
        ]
    )
    indices = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[b].take(blocks) ^ -(queries >> b & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder adds two difference planes to the lowest counter bit and produces one carry.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counter_bits[0])
        counter_bits[0] ^= partial_sum
        for counter_bit in counter_bits[1:]:
            counter_bit ^= carry
            carry &= ~counter_bit
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks = (
                indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counter_bits = counter_bits.take(active, axis=1)
    return indices, lane_masks
