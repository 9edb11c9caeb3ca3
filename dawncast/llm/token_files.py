"""Compact binary shards of token ids, with random access for training data loaders.

The high bits of token ids vary far less than the low bits, so a block compresses better as separate planes than
interleaved. A shard contains whole documents and has the following little-endian layout:

1. the planes of each block of ``block_size`` ids, least significant first, each a checksummed Zstandard frame.
   All-zero planes take no space;
2. the index, another frame of 64-bit integers: the file offset of every plane and of the index itself, then the
   documents' ids, null flags for those ids, and token counts;
3. the trailer: ``plane_bits``, ``block_size``, the document count, the index offset and the magic bytes ``PLANES01``.

Shards are stored under ``shards/``, and ``manifest.parquet`` lists the committed ones in order. Each task attempt
writes to unique file names and Spark commits the manifest last, so a lost executor leaves only unreferenced files.
"""

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from dawncast.llm.batches import (
    slice_batches,
    lengths_to_offsets,
    pack_binary,
    run_offsets,
    to_numpy,
)
from dawncast.llm.frames import select_id_and_text
from dawncast.llm.tokenizing import ChunkEncoder, TokenIds, library_encoder
from dawncast.operators.relational import spread_by
from dawncast.session import resolve_hadoop_path, materialize, cache_per_worker

_MAGIC = b"PLANES01"
_TRAILER_FORMAT = "<4Q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_IDS_PER_READ = 1 << 20
_SHARD_METADATA_SCHEMA = (
    "task long, number long, file string, n_documents long, n_tokens long, n_bytes long"
)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Transpose unsigned 32-bit ids into 4 byte planes or 32 bit planes, least significant first."""
    byte_planes = [(ids >> shift).astype(np.uint8) for shift in range(0, 32, 8)]
    if plane_bits == 8:
        return byte_planes
    return [
        np.packbits(plane & (1 << bit), bitorder="little")
        for plane in byte_planes
        for bit in range(8)
    ]


def from_planes(planes: Iterable[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct ids from the output of :func:`to_planes`. An empty plane is treated as all zeros."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, plane in enumerate(planes):
        if plane:
            values = np.frombuffer(plane, np.uint8)
            values = (
                values
                if plane_bits == 8
                else np.unpackbits(values, count=n_ids, bitorder="little")
            )
            ids |= values.astype("<u4") << (plane_index * plane_bits)
    return ids


class ShardWriter:
    """Streams documents into one shard, buffering only the index and a partial block of token ids."""

    def __init__(
        self, sink: pa.NativeFile, block_size: int, plane_bits: int, level: int
    ):
        self._sink = sink
        self._block_size = block_size
        self._plane_bits = plane_bits
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._pending = np.empty(0, "<u4")
        self._plane_offsets = [0]
        self._documents: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, tokens: TokenIds) -> None:
        """Append whole documents."""
        columns = (
            to_numpy(doc_ids.fill_null(0)),
            to_numpy(doc_ids.is_null()),
            np.diff(tokens.offsets),
        )
        self._documents.append(np.array(columns, "<i8"))
        self.n_tokens += len(tokens.ids)
        self._pending = np.concatenate([self._pending, tokens.ids])
        while len(self._pending) >= self._block_size:
            self._write_block()

    def finish(self) -> dict[str, int]:
        """Write the last block, the index and the trailer, and return the document, token and byte counts."""
        if len(self._pending):
            self._write_block()
        doc_metadata = np.hstack(self._documents)
        n_documents = doc_metadata.shape[1]
        index_offset = self._plane_offsets[-1]
        self._sink.write(
            self._compress(
                np.append(self._plane_offsets, doc_metadata).astype("<i8").tobytes()
            )
        )
        self._sink.write(
            struct.pack(
                _TRAILER_FORMAT,
                self._plane_bits,
                self._block_size,
                n_documents,
                index_offset,
                _MAGIC,
            )
        )
        return {
            "n_documents": n_documents,
            "n_tokens": self.n_tokens,
            "n_bytes": self._sink.tell(),
        }

    def _write_block(self) -> None:
        block, self._pending = (
            self._pending[: self._block_size],
            self._pending[self._block_size :],
        )
        for plane in to_planes(block, self._plane_bits):
            if plane.any():
                self._sink.write(self._compress(plane.tobytes()))
            self._plane_offsets.append(self._sink.tell())


class ShardReader:
    """Random-access shard reader. Document ``i`` has id ``doc_ids[i]``, and its tokens start at ``offsets[i]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompress = zstandard.ZstdDecompressor().decompress
        index_end = source.size() - _TRAILER_BYTES
        trailer = source.read_at(_TRAILER_BYTES, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("The file is not a complete token shard.")
        self._plane_bits, self._block_size, n_documents, index_offset, _ = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        index = np.frombuffer(
            self._decompress(source.read_at(index_end - index_offset, index_offset)),
            "<i8",
        )
        self._plane_offsets, doc_metadata = np.split(
            index, [len(index) - 3 * n_documents]
        )
        doc_ids, is_null, lengths = doc_metadata.reshape(3, -1)
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        self.offsets = lengths_to_offsets(lengths)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, fetching only the blocks that contain them."""
        first_block, stop = start // self._block_size, min(stop, self.offsets[-1])
        blocks = [
            self._block(block_index)
            for block_index in range(first_block, -(-stop // self._block_size))
        ]
        base_offset = first_block * self._block_size
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            start - base_offset : stop - base_offset
        ]

    def _block(self, block_index: int) -> np.ndarray:
        n_planes = 32 // self._plane_bits
        offsets = self._plane_offsets[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ]
        frames = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = (
            self._decompress(frames[start:end]) if end > start else b""
            for start, end in pairwise(offsets - offsets[0])
        )
        n_ids = min(self._block_size, self.offsets[-1] - block_index * self._block_size)
        return from_planes(planes, self._plane_bits, n_ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_size: int = 1 << 16,
    plane_bits: int = 8,
    level: int = 1,
    shard_tokens: int = 1 << 26,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize texts, append ``end_id`` to each, write shards in ascending document id order, and return the manifest.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. A shard is closed once it reaches ``shard_tokens`` tokens.
    ``folder`` must be accessible to PyArrow on every executor and must not already contain a manifest. The manifest
    has ``file``, ``start`` (the token count of all earlier shards), ``n_documents``, ``n_tokens`` and ``n_bytes``.

    Every row is written. A null or empty text produces only ``end_id``, and a long text spans as many blocks as
    needed. Null ids sort first, and ties are broken by a hash of the text. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    if plane_bits not in (1, 8) or block_size < 1:
        raise ValueError("plane_bits must be 1 or 8, and block_size must be positive.")
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    file_system, manifest_path = resolve_hadoop_path(
        spark, f"{folder}/manifest.parquet"
    )
    if file_system.exists(manifest_path):
        raise FileExistsError(f"{folder} already holds token files.")
    write_shards = partial(
        _write_shards,
        encoder=cache_per_worker(spark, partial(library_encoder, definition)),
        end_id=end_id,
        shards_uri=_shards_uri(spark, folder),
        new_writer=partial(
            ShardWriter, block_size=block_size, plane_bits=plane_bits, level=level
        ),
        shard_tokens=shard_tokens,
    )
    # The two tiebreakers let the range partitioner split even a heavily skewed id across partitions.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    texts = select_id_and_text(docs, id_col, text_col).withColumns(tiebreakers)
    sorted_texts = texts.repartitionByRange(
        "doc_id", *tiebreakers
    ).sortWithinPartitions("doc_id", "text_hash")
    shard_metadata = materialize(
        sorted_texts.drop(*tiebreakers).mapInArrow(write_shards, _SHARD_METADATA_SCHEMA)
    )
    # There is only one row per shard, so an unpartitioned window is safe for the running total.
    start = F.sum("n_tokens").over(Window.orderBy("task", "number")) - col("n_tokens")
    manifest = shard_metadata.select(
        "file", start.alias("start"), "n_documents", "n_tokens", "n_bytes"
    )
    manifest.write.parquet(f"{folder}/manifest.parquet")
    return spark.read.parquet(f"{folder}/manifest.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, and ``ids`` as little-endian uint32."""
    shards = spread_by(
        spark.read.parquet(f"{folder}/manifest.parquet").select("file", "start"), "file"
    )
    read_shards = partial(_read_shards, shards_uri=_shards_uri(spark, folder))
    return shards.mapInArrow(read_shards, "doc_id long, start long, ids binary")


def _shards_uri(spark: SparkSession, folder: str) -> str:
    """Return the shard folder's fully qualified URI, so that PyArrow and Spark resolve the same file system."""
    file_system, path = resolve_hadoop_path(spark, f"{folder}/shards")
    return file_system.makeQualified(path).toUri().toASCIIString()


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], ChunkEncoder],
    end_id: int,
    shards_uri: str,
    new_writer: Callable[[pa.NativeFile], ShardWriter],
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(shards_uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    encoded_batches = (
        (batch["doc_id"], encoder()(batch["text"]).ended_by(end_id))
        for batch in slice_batches(batches, "text")
    )
    for shard_index, documents in enumerate(encoded_batches):
        file_name = f"{partition_id:06d}-{shard_index:04d}-{attempt_id}.planes"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
            writer = new_writer(sink)
            writer.add(*documents)
            while writer.n_tokens < shard_tokens and (
                documents := next(encoded_batches, None)
            ):
                writer.add(*documents)
            shard_stats = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [
                {"task": partition_id, "number": shard_index, "file": file_name}
                | shard_stats
            ]
        )


def _read_shards(
    batches: Iterable[pa.RecordBatch], shards_uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(shards_uri)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{folder}/{shard['file']}") as source:
            reader = ShardReader(source)
            for doc_start, doc_end in pairwise(
                run_offsets(reader.offsets[:-1] // _IDS_PER_READ)
            ):
                offsets = reader.offsets[doc_start : doc_end + 1]
                ids = pack_binary(
                    reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                starts = shard["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_start:doc_end],
                        "start": starts,
                        "ids": ids,
                    }
                )
