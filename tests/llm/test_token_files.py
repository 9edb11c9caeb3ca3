from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from dawncast.llm.queries import TOKENIZER_FILE
from dawncast.llm.token_files import (
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)
from dawncast.llm.tokenizing import TokenIds, vocabulary_path
from tests.llm.brute_force import library_ids
from tests.llm.corpora import documents, edge_case_rows, random_text


def serialize_shard(ids, block_size=64, plane_bits=8) -> bytes:
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, block_size, plane_bits, level=1)
    writer.add(
        pa.array([7, None]),
        TokenIds(np.array(ids, "<u4"), np.array([0, len(ids) // 2, len(ids)])),
    )
    writer.finish()
    return sink.getvalue().to_pybytes()


def write(spark, rows, output_dir, **options):
    return write_token_files(
        documents(spark, rows),
        str(output_dir),
        vocabulary_path(TOKENIZER_FILE),
        2,
        **options,
    )


@settings(deadline=None)
@given(
    ids=st.lists(st.integers(0, 2**32 - 1)),
    block_size=st.integers(1, 20),
    plane_bits=st.sampled_from([1, 8]),
    start=st.integers(0, 30),
    length=st.integers(0, 30),
)
def test_arbitrary_token_ranges_round_trip(ids, block_size, plane_bits, start, length):
    reader = ShardReader(pa.BufferReader(serialize_shard(ids, block_size, plane_bits)))
    assert reader.read(start, start + length).tolist() == ids[start : start + length]
    assert reader.read(0, len(ids)).tolist() == ids
    assert reader.doc_ids.to_pylist() == [7, None]


def test_byte_planes_compress_better_than_interleaved_ids():
    ids = np.random.default_rng(0).zipf(1.2, 200_000) % 50_000
    assert len(serialize_shard(ids, 1 << 16)) < 0.9 * len(
        zstandard.compress(ids.astype("<u4").tobytes(), 1)
    )


def test_detects_truncated_and_corrupted_shards():
    shard = serialize_shard(range(1000))
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shard[:-3]))
    # One bit is flipped on purpose.
    reader = ShardReader(
        pa.BufferReader(shard[:30] + bytes([shard[30] ^ 1]) + shard[31:])
    )
    assert reader.read(900, 902).tolist() == [900, 901]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 2)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_round_trip_in_id_order_across_shards(spark, tmp_path, plane_bits):
    rows = edge_case_rows() + [
        (n, random_text(n % 2, 25_000)) for n in range(12, 0, -1)
    ]
    output_dir = tmp_path / "with space"
    manifest = write(
        spark, rows, output_dir, block_size=1000, plane_bits=plane_bits, shard_tokens=1
    )
    assert manifest.count() > 1
    (output_dir / "shards" / "left-by-a-lost-executor.planes").write_bytes(b"cut off")
    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.start for row in stored] == np.cumsum(
        [0, *(len(row.ids) // 4 for row in stored)]
    )[:-1].tolist()
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    ids = {
        text: np.array([*library_ids(text), 2], "<u4").tobytes()
        for text in {text for _, text in rows}
    }
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored) == Counter(
        (doc_id, ids[text]) for doc_id, text in rows
    )


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    assert write(spark, [], tmp_path).count() == 0
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write(spark, [(1, "more")], tmp_path)
