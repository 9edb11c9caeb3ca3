"""Vectorised BPE encoding for batches of uncached words.

Most distinct chunks in a corpus are rare words that miss any cache, and the overhead of a tokenizer call exceeds the
cost of the few merges such a word needs. This module stacks all words with the same number of symbols into one matrix
and applies the best merge to every row at once.
"""

import json
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dawncast.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    to_numpy,
    unpack_binary,
)

# A single match of the standard pre-tokenizer pattern. Longer words are too rare to be worth batching.
_WORD_PATTERN = r"^ ?\pL+$"
_MAX_WORD_LENGTH = 24


class WordMerges:
    """Merge table for a byte-level BPE ``model`` in ``tokenizers`` format. ``alphabet`` maps each byte to its symbol."""

    def __init__(self, model: dict, alphabet: str):
        vocab = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._byte_ids = np.array([vocab[symbol] for symbol in alphabet])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], dtype="int64"
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

    @classmethod
    def of(cls, tokenizer_json: str, alphabet: str) -> "WordMerges | None":
        """Load the merges from ``tokenizers`` JSON, or return None if the model is not plain byte-level BPE."""
        model = json.loads(tokenizer_json)["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            "merges" not in model
            or any(map(model.get, unsupported_options))
            or not model["vocab"].keys() >= set(alphabet)
        ):
            return None
        merges = cls(model, alphabet)
        return merges if merges._pairs.is_unique else None

    def encode(
        self,
        chunks: pa.BinaryArray,
        fallback: Callable[[pa.BinaryArray], pa.BinaryArray],
    ) -> pa.BinaryArray:
        """Encode each chunk as little-endian uint32 token ids. Chunks that are not plain words use ``fallback``."""
        is_short = pc.less_equal(pc.binary_length(chunks), _MAX_WORD_LENGTH)
        is_word = to_numpy(
            pc.and_(
                is_short,
                pc.match_substring_regex(chunks.view(pa.string()), _WORD_PATTERN),
            )
        )
        fallback_rows = np.flatnonzero(~is_word)
        rows = [fallback_rows]
        encoded = [fallback(chunks.take(fallback_rows))]

        content, offsets = unpack_binary(chunks)
        lengths = np.diff(offsets) * is_word
        active_rows = ids = np.empty(0, np.int64)
        for width in range(lengths.max(initial=0), 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            byte_ids = self._byte_ids.take(
                content.take(offsets[new_rows, None] + np.arange(width))
            )
            active_rows = np.append(active_rows, new_rows)
            ids = np.append(ids, byte_ids).reshape(-1, width)
            has_merge, merged_ids = self._merge_once(ids)
            final_ids = ids[~has_merge].astype("<u4")
            rows.append(active_rows[~has_merge])
            encoded.append(
                pack_binary(
                    final_ids.ravel(),
                    lengths_to_offsets(np.full(len(final_ids), width)),
                )
            )
            active_rows = active_rows[has_merge]
            ids = merged_ids
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(rows)))

    def _merge_once(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's leftmost lowest-rank merge. Return a mask of the merged rows and their flattened ids."""
        n_words, width = ids.shape
        # An unknown pair gets -1, which is the worst rank when read as unsigned.
        ranks = np.full(ids.shape, -1, np.int32)
        ranks[:, :-1] = self._pairs.get_indexer(
            (ids[:, :-1] << 32 | ids[:, 1:]).ravel()
        ).reshape(n_words, width - 1)
        positions = np.arange(n_words) * width + ranks.view(np.uint32).argmin(axis=1)
        best_ranks = ranks.take(positions)
        has_merge = best_ranks >= 0
        flat_ids = ids.flatten()
        keep_mask = np.repeat(has_merge, width)
        positions = positions[has_merge]
        flat_ids[positions], keep_mask[positions + 1] = (
            self._merged.take(best_ranks[has_merge]),
            False,
        )
        return has_merge, flat_ids[keep_mask]
