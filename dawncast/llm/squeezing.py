"""Compact encodings for integer and word arrays that are shuffled or stored within a single row."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from dawncast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)


def compress_ints(values: np.ndarray) -> bytes:
    """Split non-negative integers into as few byte planes as needed and compress them with Zstandard."""
    n_planes = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    planes = (
        values.astype("<i8", order="C").view(np.uint8).reshape(-1, 8)[:, :n_planes].T
    )
    return bytes([n_planes]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def decompress_ints(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_ints`."""
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for plane_index, plane in enumerate(planes):
        values[:, plane_index] = plane
    return values.view("<i8").ravel()


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Varint-encode segments of non-negative integers, one row per segment.

    Each byte holds seven data bits. The high bit is set on every byte of a value except the first.
    """
    byte_lengths = np.ones(len(values), np.uint8)
    continuations = []
    pending_indices = np.flatnonzero(values > 127)
    remaining_bits = values.take(pending_indices) >> 7
    while len(pending_indices):
        continuations.append((pending_indices, remaining_bits.astype(np.uint8) | 128))
        byte_lengths[pending_indices] = 1 + len(continuations)
        overflow_indices = np.flatnonzero(remaining_bits > 127)
        pending_indices = pending_indices.take(overflow_indices)
        remaining_bits = remaining_bits.take(overflow_indices) >> 7
    starts = lengths_to_offsets(byte_lengths)
    content = np.empty(starts[-1], np.uint8)
    content[starts[:-1]] = values.astype(np.uint8) & 127
    for byte_index, (pending_indices, continuation_bytes) in enumerate(
        continuations, start=1
    ):
        content[byte_index:][starts.take(pending_indices)] = continuation_bytes
    return pack_binary(content, starts.take(offsets))


def from_varints(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_varints` into values and offsets."""
    content, byte_offsets = unpack_binary(rows)
    starts = np.flatnonzero(content < 128)
    padded = np.append(content, np.uint8(0))
    values = content.take(starts).astype(np.int64)
    byte_index = 1
    pending_indices = np.flatnonzero(padded[1:].take(starts) > 127)
    while len(pending_indices):
        pending_starts = starts.take(pending_indices)
        values[pending_indices] |= (
            padded[byte_index:].take(pending_starts) & 127
        ).astype(np.int64) << 7 * byte_index
        byte_index += 1
        pending_indices = pending_indices[
            padded[byte_index:].take(pending_starts) > 127
        ]
    return values, starts.searchsorted(byte_offsets)


def to_gaps(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode ascending segments and pack the gaps with :func:`to_varints`."""
    gaps = np.diff(values, prepend=0)
    segment_starts = offsets[offsets < len(values)]
    gaps[segment_starts] = values[segment_starts]
    return to_varints(gaps, offsets)


def from_gaps(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_gaps` into values and offsets."""
    gaps, offsets = from_varints(rows)
    prefix_sums = lengths_to_offsets(gaps)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def compress_words(words: pa.BinaryArray) -> bytes:
    """Compress words with Zstandard. Words must be non-empty and contain no spaces."""
    return zstandard.compress(
        pc.binary_join(to_list_array(words, np.array([0, len(words)])), b" ")[
            0
        ].as_py(),
        1,
    )


def decompress_words(compressed: bytes) -> pa.BinaryArray:
    """Decompress the output of :func:`compress_words`."""
    joined = zstandard.decompress(compressed)
    return pc.split_pattern(
        pa.array([joined] if joined else [], pa.binary()), b" "
    ).flatten()
