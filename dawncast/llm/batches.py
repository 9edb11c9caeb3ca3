"""Helpers for code that runs inside a task, on one bounded Arrow batch at a time."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs within which no column changes."""
    opens = np.ones(len(columns[0]) + 1, bool)
    opens[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(opens)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values: the finaliser of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column as a NumPy array, copied if need be."""
    return values.to_numpy(zero_copy_only=False)


def unpack_binary(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The content of a string or binary column as one flat array, and each row's offset in it. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return content, (offsets - offsets[0]) // content.itemsize


def pack_binary(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The binary column whose rows are the stretches of ``content`` between ``offsets``. No content is copied."""
    _, byte_offsets = pa.array(offsets * content.itemsize).cast(pa.int32()).buffers()
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(content)]
    )


def extract_ranges(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """The binary column of the given stretches of ``content``, which must be in order and must not overlap."""
    edges = np.append(np.column_stack([starts, ends]).ravel(), len(content))
    return pack_binary(content, edges).take(np.arange(0, 2 * len(starts), 2))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The list column whose rows are the stretches of ``values`` between ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def slice_bounds(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Row ranges of a string or binary column, each with at most ``max_bytes`` plus one row of content."""
    lengths = to_numpy(pc.binary_length(values).fill_null(0))
    return pairwise(run_offsets(lengths_to_offsets(lengths)[:-1] // max_bytes).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are small enough for work that takes many bytes per byte of ``column``."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], max_bytes):
            yield batch[start:end]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-cut batches that are sorted by ``keys`` so that none ends inside a group; also give the groups' offsets."""
    held = None
    for batch in filter(len, batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        offsets = run_offsets(*(to_numpy(batch[key]) for key in keys))
        held = batch[offsets[-2] :]
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
    if held is not None:
        yield held, np.array([0, len(held)])
