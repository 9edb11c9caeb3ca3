"""Vectorised word splitting for batches of texts, with no per-word Python loop."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dawncast.llm.batches import (
    to_list_array,
    extract_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_numpy,
    unpack_binary,
)


@dataclass(frozen=True)
class Words:
    """Word spans: word ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` has words ``offsets[t]:offsets[t + 1]``."""

    content: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    def values(self) -> pa.BinaryArray:
        """Return the words as a binary array."""
        return extract_ranges(self.content, self.starts, self.ends)

    def numbered(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words, returning each word's id and the vocabulary."""
        encoded = self.values().dictionary_encode()
        return to_numpy(encoded.indices), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        word_ids, vocab = self.numbered()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_numpy(vocab)), np.uint64, len(vocab)
        )[word_ids]

    def joined(self, mask: np.ndarray | None = None) -> pa.BinaryArray:
        """Join each text's words with single spaces, keeping only those selected by ``mask`` if it is given."""
        values, offsets = self.values(), self.offsets
        if mask is not None:
            values = values.filter(mask)
            offsets = lengths_to_offsets(mask)[offsets]
        return pc.binary_join(to_list_array(values, offsets), b" ")


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (content == 0x20) | (content - np.uint8(0x09) < 5)


def is_letter_or_digit(content: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII alphanumeric bytes."""
    return ((content | 0x20) - np.uint8(ord("a")) < 26) | (
        content - np.uint8(ord("0")) < 10
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising the words."""
    content, text_offsets = unpack_binary(texts)
    return _words_from_masks(content, text_offsets, ~is_space(content))


def split_on_ascii_punctuation(texts: pa.Array) -> Words:
    """Split texts into maximal runs of ASCII letters, digits and non-ASCII characters, lower-casing only A-Z."""
    content, text_offsets = unpack_binary(pc.ascii_lower(texts))
    return _words_from_masks(
        content, text_offsets, is_letter_or_digit(content) | (content >= 0x80)
    )


def split_on_punctuation(
    texts: pa.Array, extra_word_chars: bytes = b"", keep_signs: bool = False
) -> Words:
    """Split texts into lower-cased alphanumeric runs in any script, treating ``extra_word_chars`` as letters.

    With ``keep_signs``, each ASCII punctuation character and line break becomes a separate word.
    """
    content, text_offsets = unpack_binary(pc.utf8_lower(_as_valid_utf8(texts)))
    word_mask = is_letter_or_digit(content) | (content >= 0x80)
    for char in extra_word_chars:
        word_mask |= content == char
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80, and CJK punctuation with E3 80.
    latin_starts = np.flatnonzero(content == 0xC2)
    punct_starts = np.flatnonzero(content[:-2] >> 1 == 0xE2 >> 1)
    punct_starts = punct_starts[content[punct_starts + 1] == 0x80]
    word_mask[
        np.concatenate(
            [
                latin_starts,
                latin_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return _words_from_masks(
        content,
        text_offsets,
        word_mask,
        keep_signs and (content - np.uint8(0x21) < 94) | (content == 0x0A),
    )


def _as_valid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, since Spark allows arbitrary bytes in string columns."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in to_numpy(texts.cast(pa.binary()).fill_null(b""))
            ]
        )
    return texts


def _words_from_masks(
    content: np.ndarray,
    text_offsets: np.ndarray,
    word_mask: np.ndarray,
    standalone_mask: np.ndarray | bool = False,
) -> Words:
    """Build words from runs of bytes in ``word_mask``. Other bytes in ``standalone_mask`` become single-byte words."""
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_offsets] = False
    word_mask |= standalone_mask
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(
        content, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
