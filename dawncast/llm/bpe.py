"""Byte-level BPE encoding, using dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own bytes. Of
the tokens that end at a given byte, only one is therefore compatible with the last token of the preceding prefix. The
encoder fills a table with the last token of every prefix from left to right, then backtracks to recover the ids.
Appending bytes only extends the table, and an edit only changes nearby entries.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dawncast.llm.batches import (
    to_list_array,
    slice_batches,
    lengths_to_offsets,
    to_numpy,
)
from dawncast.llm.frames import select_id_and_text
from dawncast.llm.tokenizing import ChunkEncoder, find_safe_split_offsets
from dawncast.llm.words import is_space
from dawncast.session import cache_per_worker

# Split pattern used with the public byte-level rank files: contractions, words, numbers, symbols and whitespace.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 18


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single bytes have no rank.")
    return ranks


class PrefixCoder:
    """BPE codec for one vocabulary. Entry ``i`` of a prefix table is the last token of the first ``i + 1`` bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = STANDARD_PATTERN):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()} | {
            _NO_TOKEN: b""
        }
        self._endings = {
            token[start:]: None for token in ranks for start in range(1, len(token))
        } | ranks
        self._pattern = regex.compile(pattern)
        self._standard = pattern == STANDARD_PATTERN
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._by_id = pa.array(
            [self._spellings.get(rank) for rank in range(max(self._spellings) + 1)],
            pa.binary(),
        )
        self.encode_texts = ChunkEncoder(self._encode_chunks, cut=self._standard)

    def extend(self, table: list[int], piece: bytes) -> None:
        """Extend ``table`` in place from a prefix of ``piece``, one split pattern match, to the whole piece."""
        for end in range(len(table) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = self._endings[piece[start:end]]
                if token is not None and self._can_follow(
                    table[start - 1] if start else _NO_TOKEN, token
                ):
                    table.append(token)
                    break

    def table_of(self, content: bytes, cached_prefix: Sequence[int] = ()) -> list[int]:
        """Build a text's prefix table, restarting at each match and reusing ``cached_prefix`` for the first."""
        table: list[int] = []
        for piece in self._pieces(content):
            piece_table = [] if table else list(cached_prefix[: len(piece)])
            self.extend(piece_table, piece)
            table += piece_table
            table[-1] = self._ranks.get(piece, table[-1])
        return table

    def ids_of(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through a prefix table."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self._spellings[ids[-1]])
        return ids[::-1]

    def edit(
        self, table: list[int], start: int, end: int, replacement: bytes
    ) -> list[int]:
        """Return the prefix table after replacing the byte range ``[start, end)``.

        Only entries between the nearest safe split offsets are recomputed, excluding those before the edit in the
        same match. Safe offsets are only known for the standard pattern; other patterns re-encode every match.
        """
        content = b"".join(self._spellings[token] for token in self.ids_of(table))
        left, right = 0, len(content)
        if self._standard:
            # A split offset depends on its adjacent bytes, so those must lie outside the edit. Whitespace splits
            # differently depending on what follows it, so the recomputed range must not end in whitespace.
            byte_values = np.frombuffer(content, np.uint8)
            split_offsets = find_safe_split_offsets(
                byte_values, np.array([left, right])
            )
            offsets_after_edit = split_offsets[split_offsets > end]
            left = split_offsets[split_offsets < start - 1].max(initial=left)
            right = offsets_after_edit[
                ~is_space(byte_values[offsets_after_edit - 1])
            ].min(initial=right)
        first_piece = next(self._pieces(content[left:right]), b"")
        cached_prefix = table[left : max(left, min(start, left + len(first_piece) - 1))]
        recomputed = self.table_of(
            content[left:start] + replacement + content[end:right], cached_prefix
        )
        return table[:left] + recomputed + table[right:]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._by_id))
        )
        tokens = self._by_id.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(
            to_list_array(
                tokens, lengths_to_offsets(to_numpy(ids.value_lengths().fill_null(0)))
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _pieces(self, content: bytes) -> Iterator[bytes]:
        matches = self._pattern.finditer(content.decode(errors="surrogateescape"))
        return (
            match[0].encode(errors="surrogateescape") for match in matches if match[0]
        )

    def _encode_chunks(self, chunks: Sequence[bytes]) -> Iterable[list[int]]:
        """Encode chunks in sorted order, so consecutive matches can reuse the entries of their common prefix."""
        table: list[int] = []
        previous_piece = b""
        ids_by_chunk = {chunk: [] for chunk in sorted(chunks)}
        for chunk, ids in ids_by_chunk.items():
            for piece in self._pieces(chunk):
                if piece in self._ranks:
                    ids.append(self._ranks[piece])
                    continue
                del table[len(commonprefix([previous_piece, piece])) :]
                self.extend(table, piece)
                ids += self.ids_of(table)
                previous_piece = piece
        return map(ids_by_chunk.get, chunks)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE merging of two tokens' bytes, lowest rank first, reproduces the same two tokens."""
        expected = [
            token for token in (self._spellings[left], self._spellings[right]) if token
        ]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while merges := [
            (rank, i)
            for i in range(len(parts) - 1)
            if (rank := self._ranks.get(parts[i] + parts[i + 1])) is not None
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected


def encode(
    docs: DataFrame,
    ranks_path: str | Path,
    pattern: str = STANDARD_PATTERN,
    also_decode: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text without a shuffle, returning ``doc_id`` and ``ids`` with no special tokens.

    Each match of ``pattern`` is encoded independently, and a match found in the vocabulary maps directly to its token.
    ``also_decode`` adds the decoded bytes as ``decoded``, which is cheaper than a separate call to :func:`decode`.

    Returns one row per input row, including duplicates and null ids. Null or empty text produces no ids, and runtime
    is linear in the length of a text or match. Other columns are ignored, and empty input gives an empty result.
    """
    get_coder = _shared_coder(docs.sparkSession, ranks_path, pattern)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens = get_coder().encode_texts(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(tokens.ids.view("<i4"), tokens.offsets),
            }
            yield pa.record_batch(
                columns
                | (
                    {"decoded": get_coder().decode(columns["ids"])}
                    if also_decode
                    else {}
                )
            )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if also_decode else "")
    return select_id_and_text(docs, id_col, text_col).mapInArrow(encode_batches, schema)


def decode(
    encoded: DataFrame,
    ranks_path: str | Path,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes per row. A null list, null token id or unknown id decodes to null."""
    get_coder = _shared_coder(encoded.sparkSession, ranks_path, STANDARD_PATTERN)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": get_coder().decode(batch["ids"])}
            )

    input_df = encoded.select(
        col(id_col).cast("long").alias("doc_id"), col(ids_col).alias("ids")
    )
    return input_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def apply_edits(
    edits: DataFrame, ranks_path: str | Path, pattern: str = STANDARD_PATTERN
) -> DataFrame:
    """Edit encoded texts incrementally, returning ``doc_id`` and the updated ``last_tokens`` and ``ids``.

    ``edits`` contains ``doc_id``, ``last_tokens`` from a previous call, and the ``replacement`` text for the byte range
    ``[start, end)``. A null table or replacement is treated as empty, a null ``start`` appends, a null ``end`` inserts,
    and out-of-range offsets are clamped. To encode a new text, append it to a null ``last_tokens``.

    Rows are edited independently and produce one output row each, including duplicate rows and null or duplicate ids.
    Long texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    get_coder = _shared_coder(edits.sparkSession, ranks_path, pattern)

    def apply_edit(row: dict) -> list[int]:
        table = row["last_tokens"] or []
        start = (
            len(table)
            if row["start"] is None
            else min(max(row["start"], 0), len(table))
        )
        end = min(max(row["end"] or 0, start), len(table))
        return get_coder().edit(table, start, end, (row["replacement"] or "").encode())

    def edit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_batch in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            table = apply_edit(*row_batch.to_pylist())
            columns = {"last_tokens": table, "ids": get_coder().ids_of(table)}
            list_arrays = {
                name: pa.array([values], pa.list_(pa.int32()))
                for name, values in columns.items()
            }
            yield pa.record_batch({"doc_id": row_batch["doc_id"]} | list_arrays)

    input_df = edits.select(
        col("doc_id").cast("long"), "last_tokens", "start", "end", "replacement"
    )
    return input_df.mapInArrow(
        edit_batches, "doc_id long, last_tokens array<int>, ids array<int>"
    )


def _shared_coder(
    spark: SparkSession, ranks_path: str | Path, pattern: str
) -> Callable[[], PrefixCoder]:
    return cache_per_worker(
        spark, partial(PrefixCoder, read_ranks(ranks_path), pattern)
    )
