"""Exact corpus-wide counts of integer keys, which blocks of documents contribute to and look up without a collect.

Keys are hash-partitioned into buckets, whose number grows with the corpus. A block sends each bucket one message with
its distinct keys for that bucket, so a hot key costs the block no more than a rare one. All messages of a block or an
input batch are encoded and decoded in one vectorized pass. Messages never outnumber keys and need no per-message Python
loop, so the cost is linear in corpus size regardless of the number of buckets.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dawncast.llm.batches import slice_batches, run_offsets, splitmix64_mix, to_numpy
from dawncast.llm.squeezing import from_gaps, from_varints, to_gaps, to_varints

KEY_BITS = 62
MESSAGE_SCHEMA = "bucket long, block long, keys binary, counts binary"

_KEYS_AT_ONCE = 1_000_000


class _Entries(NamedTuple):
    """Keys stored as positions (``places``) in the bucket-ordered key space, with one row of ``counts`` each."""

    places: np.ndarray
    counts: np.ndarray

    def part(self, rows: slice | np.ndarray) -> "_Entries":
        return _Entries(self.places[rows], self.counts[rows])


@dataclass(frozen=True)
class CounterBuckets:
    """Partitions keys below ``2 ** KEY_BITS`` into ``n_buckets`` buckets, with ``n_counters`` counters per key."""

    n_buckets: int
    n_counters: int = 1

    def messages(
        self, block: int, keys: np.ndarray, counts: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Build the messages for a block's distinct, ascending ``keys``. Omit ``counts`` for a lookup-only request."""
        order, positions = self._route(keys)
        return self._pack(
            block,
            _Entries(positions, None if counts is None else counts.take(order, axis=0)),
        )

    def totals(self, messages: DataFrame) -> DataFrame:
        """Sum the counts across all blocks, returning one message per bucket with a null ``block``."""
        return (
            messages.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(self._add_up, MESSAGE_SCHEMA)
        )

    def answers(self, messages: DataFrame, totals: DataFrame) -> DataFrame:
        """Return one row per message with its ``block`` and the totals for its keys. Unknown keys get zeros."""
        # A bucket's totals have a null block, so they sort before its lookup requests.
        combined = messages.drop("counts").unionByName(totals, allowMissingColumns=True)
        combined = combined.repartition("bucket").sortWithinPartitions(
            "bucket", "block"
        )
        return combined.mapInArrow(
            self._answer, "bucket long, block long, counts binary"
        )

    def received(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode all of a block's lookup responses into one row of totals for each of the ``keys`` it sent."""
        counts = from_varints(responses.sort_by("bucket")["counts"].combine_chunks())[
            0
        ].reshape(-1, self.n_counters)
        inverse_order = np.empty(len(keys), np.intp)
        inverse_order[self._route(keys)[0]] = np.arange(len(keys))
        return counts.take(inverse_order, axis=0)

    @property
    def _span(self) -> int:
        return (1 << KEY_BITS) // self.n_buckets + 1

    def _route(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the keys by bucket-ordered position, and the sorted positions.

        A key's bucket determines its remainder, so only the quotient is shuffled and adding buckets never widens deltas.
        """
        quotients = keys // self.n_buckets
        buckets = (
            keys + (splitmix64_mix(quotients.view(np.uint64)) >> 32).view(np.int64)
        ) % self.n_buckets
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        return order, (buckets * self._span + quotients).take(order)

    def _pack(self, block: int | None, entries: _Entries) -> pa.RecordBatch:
        buckets = entries.places // self._span
        offsets = run_offsets(buckets)
        counts = pa.nulls(len(offsets) - 1, pa.binary())
        if entries.counts is not None:
            counts = to_varints(entries.counts.ravel(), offsets * self.n_counters)
        return pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]],
                "block": pa.repeat(pa.scalar(block, pa.int64()), len(counts)),
                "keys": to_gaps(entries.places - buckets * self._span, offsets),
                "counts": counts,
            }
        )

    def _places(self, messages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        quotients, offsets = from_gaps(messages["keys"])
        return (
            np.repeat(to_numpy(messages["bucket"]) * self._span, np.diff(offsets))
            + quotients,
            offsets,
        )

    def _unpack(self, messages: pa.RecordBatch) -> _Entries:
        return _Entries(
            self._places(messages)[0],
            from_varints(messages["counts"])[0].reshape(-1, self.n_counters),
        )

    def _start_of_last_bucket(self, entries: _Entries) -> int:
        return entries.places.searchsorted(
            entries.places[-1] // self._span * self._span
        )

    def _add_up(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in slice_batches(batches, "keys"):
            buffer.append(self._unpack(batch))
            n_buffered += len(buffer[-1].places)
            if n_buffered > _KEYS_AT_ONCE:
                sums = _sum_entries(buffer)
                n_complete = self._start_of_last_bucket(sums)
                yield self._pack(None, sums.part(slice(n_complete)))
                buffer = [sums.part(slice(n_complete, None))]
                n_buffered = 0
        if buffer:
            yield self._pack(None, _sum_entries(buffer))

    def _answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _Entries(np.array([-1]), np.zeros((1, self.n_counters), np.int64))
        for batch in slice_batches(batches, "keys"):
            if batch["block"].null_count:
                new_totals = self._unpack(batch.filter(batch["block"].is_null()))
                totals = _concat_entries(
                    [
                        totals.part(slice(self._start_of_last_bucket(totals), None)),
                        new_totals,
                    ]
                )
            requests = batch.filter(batch["block"].is_valid())
            positions, offsets = self._places(requests)
            indices = np.minimum(
                totals.places.searchsorted(positions), len(totals.places) - 1
            )
            counts = totals.counts.take(indices, axis=0)
            counts[totals.places.take(indices) != positions] = 0
            encoded_counts = to_varints(counts.ravel(), offsets * self.n_counters)
            yield requests.select(["bucket", "block"]).append_column(
                "counts", encoded_counts
            )


def _concat_entries(parts: Sequence[_Entries]) -> _Entries:
    return _Entries(*map(np.concatenate, zip(*parts)))


def _sum_entries(parts: Sequence[_Entries]) -> _Entries:
    positions, counts = _concat_entries(parts)
    order = np.argsort(positions, kind="stable")
    positions = positions.take(order)
    starts = run_offsets(positions)[:-1]
    return _Entries(
        positions[starts],
        np.column_stack([np.add.reduceat(col.take(order), starts) for col in counts.T]),
    )
