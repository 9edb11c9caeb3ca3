from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dawncast.llm import counting
from dawncast.llm.batches import lengths_to_offsets
from dawncast.llm.counting import KEY_BITS, MESSAGE_SCHEMA, CounterBuckets
from dawncast.llm.squeezing import from_gaps, from_varints, to_gaps, to_varints
from tests.support import settings


@given(st.lists(st.lists(st.integers(0, 2**63 - 1)).map(sorted)))
def test_varint_and_delta_encodings_round_trip(sorted_runs):
    values = np.array(sum(sorted_runs, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, sorted_runs)))
    for encode, decode in ((to_varints, from_varints), (to_gaps, from_gaps)):
        assert [array.tolist() for array in decode(encode(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]


@pytest.mark.parametrize("n_buckets", [1, 7, 24_000])
def test_each_block_receives_global_totals(spark, monkeypatch, n_buckets):
    monkeypatch.setattr(counting, "_KEYS_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    buckets = CounterBuckets(n_buckets, n_counters=2)
    key_pool = np.r_[np.arange(200), rng.integers(0, 2**KEY_BITS, 200), 2**KEY_BITS - 1]
    block_keys = [np.unique(rng.choice(key_pool, 150)) for _ in range(9)]
    counts = [
        buckets.messages(block, keys, np.column_stack([keys % 5, keys * 0 + 300]))
        for block, keys in enumerate(block_keys[:6])
    ]
    lookups = [buckets.messages(block, keys) for block, keys in enumerate(block_keys)]
    counts, lookups = (
        spark.createDataFrame(pa.Table.from_batches(batches), MESSAGE_SCHEMA)
        for batches in (counts, lookups)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        responses = buckets.answers(lookups, buckets.totals(counts)).toArrow()
    blocks_per_key = Counter(np.concatenate(block_keys[:6]).tolist())
    for block, keys in enumerate(block_keys):
        expected = [
            [key % 5 * blocks_per_key[key], 300 * blocks_per_key[key]]
            for key in keys.tolist()
        ]
        assert (
            buckets.received(
                keys, responses.filter(pc.field("block") == block)
            ).tolist()
            == expected
        )


def test_encoded_key_size_does_not_grow_with_bucket_count():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**36, 300_000))
    few_buckets_size, many_buckets_size = (
        pc.sum(pc.binary_length(CounterBuckets(n).messages(0, keys)["keys"])).as_py()
        for n in (240, 24_000)
    )
    assert many_buckets_size <= few_buckets_size < 3 * len(keys)
