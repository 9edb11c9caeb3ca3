"""Batch tokenization that encodes each distinct word only once.

Byte-level BPE never merges across matches of its split pattern. Texts are therefore split at guaranteed match
boundaries, each distinct chunk is encoded once, and each worker caches recently seen chunks.
"""

import codecs
import json
import os
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dawncast.llm.batches import (
    expand_ranges,
    pack_binary,
    splitmix64_mix,
    to_numpy,
    unpack_binary,
)
from dawncast.llm.word_merges import WordMerges
from dawncast.llm.words import is_letter_or_digit, is_space

_REMEMBERED_BYTES = 64 << 20
_SLOT_BITS = 22
_POSITION_WEIGHTS = splitmix64_mix(np.arange(1, 65, dtype=np.uint64)).astype(np.uint32)

# Byte-level BPE alphabet: printable Latin-1 bytes map to themselves, the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class TokenIds(NamedTuple):
    """A flat uint32 array of token ids for a batch of texts, with each text's offset into it."""

    ids: np.ndarray
    offsets: np.ndarray

    def ended_by(self, end_id: int) -> "TokenIds":
        """Return a copy with ``end_id`` appended to each text."""
        return TokenIds(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, as an argument or in TOKENIZER_DIR."
        )
    return Path(folder, name)


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level token to its raw bytes. Any other token is encoded as UTF-8."""
    return (
        bytes(map(_BYTE_ALPHABET.index, token))
        if set(token) <= set(_BYTE_ALPHABET)
        else token.encode()
    )


def find_safe_split_offsets(
    content: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return byte offsets where the standard split pattern always ends a match, regardless of context.

    These occur before a whitespace byte followed by a visible character (and also after that byte, unless it is a
    space), between an ASCII alphanumeric and a following non-alphanumeric ASCII character, and at text boundaries.
    """
    # Exclude the UTF-8 lead bytes of all non-ASCII whitespace characters.
    is_visible = (content > 0x20) & (content != 0xC2) & (content - np.uint8(0xE1) > 2)
    is_last_space = is_space(content) & np.append(is_visible[1:], False)
    is_last_space[text_offsets[text_offsets > 0] - 1] = False
    is_alnum = is_letter_or_digit(content)
    is_boundary = np.append(is_last_space, True)
    is_boundary[1:] |= is_last_space & (content != 0x20)
    is_boundary[1:-1] |= is_alnum[:-1] & ~is_alnum[1:] & (content[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encodes text columns using ``encode_chunks``, which returns the token ids for each chunk in a list.

    With ``cut=False``, for tokenizers with a non-standard split pattern, each text is a single chunk. If the
    tokenizer's ``merges`` are provided, they are used instead to encode plain-word chunks in bulk.
    """

    def __init__(
        self,
        encode_chunks: Callable[[Sequence[bytes]], Iterable[Sequence[int]]],
        cut: bool = True,
        merges: WordMerges | None = None,
    ):
        self._encode_chunks = encode_chunks
        self._cut = cut
        self._merges = merges
        self._forget()

    def __call__(self, texts: pa.Array) -> TokenIds:
        content, text_offsets = unpack_binary(texts)
        split_offsets = (
            find_safe_split_offsets(content, text_offsets)
            if self._cut
            else np.unique(text_offsets)
        )
        chunks = pack_binary(content, split_offsets).dictionary_encode()
        ids, offsets = unpack_binary(
            self._packed_ids(chunks.dictionary).take(chunks.indices), "<u4"
        )
        return TokenIds(ids, offsets[np.searchsorted(split_offsets, text_offsets)])

    def _forget(self) -> None:
        """Reset the cache.

        Each slot holds the row of the latest chunk with that hash. Row 0 is an empty sentinel, which never matches
        because chunks are non-empty.
        """
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._chunks = self._ids = pa.array([b""])

    def _packed_ids(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of distinct chunks, encoding only the cache misses."""
        if self._chunks.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        content, offsets = unpack_binary(chunks)
        weight_indices = expand_ranges(
            np.zeros(len(chunks), np.int64), np.diff(offsets)
        ) & (len(_POSITION_WEIGHTS) - 1)
        hashes = np.add.reduceat(
            content * _POSITION_WEIGHTS.take(weight_indices),
            offsets[:-1],
            dtype=np.uint32,
        )
        slots = hashes >> (32 - _SLOT_BITS)
        cache_rows = self._slots.take(slots)
        cache_misses = np.flatnonzero(
            to_numpy(pc.not_equal(self._chunks.take(cache_rows), chunks))
        )
        cache_rows[cache_misses] = self._slots[slots[cache_misses]] = len(
            self._chunks
        ) + np.arange(len(cache_misses))
        new_chunks = chunks.take(cache_misses)
        encoded = (
            self._merges.encode(new_chunks, self._one_by_one)
            if self._merges
            else self._one_by_one(new_chunks)
        )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), pa.concat_arrays([self._ids, encoded])
        return self._ids.take(cache_rows)

    def _one_by_one(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        encoded = pa.array(
            list(self._encode_chunks(to_numpy(chunks).tolist())), pa.list_(pa.uint32())
        )
        return pack_binary(to_numpy(encoded.values), to_numpy(encoded.offsets))


def library_encoder(definition: str, in_bulk: bool = False) -> ChunkEncoder:
    """Build an encoder from the contents of a ``tokenizers`` JSON file.

    No special tokens are added, special token strings are treated as plain text, and nothing is truncated or padded.
    ``in_bulk`` produces the same ids, but applies the BPE merges to plain words without a library call per word.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    uses_standard_split = _uses_standard_split_pattern(tokenizer)
    tokenize_word = tokenizer.model.tokenize

    def encode_chunk(chunk: bytes) -> list[int]:
        text = chunk.decode(errors="replace")
        if uses_standard_split and text.removeprefix(" ").isalpha():
            # A word is a single pre-token, so pass it directly to the model at a third of the cost.
            return [
                token.id
                for token in tokenize_word(
                    codecs.charmap_decode(chunk, "strict", _BYTE_ALPHABET)[0]
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    merges = (
        WordMerges.of(definition, _BYTE_ALPHABET)
        if uses_standard_split and in_bulk
        else None
    )
    return ChunkEncoder(
        partial(map, encode_chunk), cut=uses_standard_split, merges=merges
    )


def _uses_standard_split_pattern(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
