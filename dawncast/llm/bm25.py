"""BM25 retrieval within one shard of tokenized documents, weighted by corpus-wide statistics."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from dawncast.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from dawncast.llm.counting import KEY_BITS
from dawncast.llm.tokenizing import TokenIds, token_to_bytes

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_K1 = 1.2
_B = 0.75

# For terms in at least this fraction of a shard's documents, adding a dense weight row is faster than scanning postings.
_DENSE_FRACTION = 1 / 20
# Up to this many documents, dense row sums are precomputed for all seeds by matrix multiplication (at most 64 MB).
_MAX_PRESUMMED = 4096
_SEEDS_PER_PRODUCT = 512

# Sized so that the working arrays fit in the CPU cache.
_TOKENS_PER_BATCH = 1 << 15

_BASE, _MODULUS = 0x9E3779B97F4A7C15, 1 << 64
# Reserved keys for the total document and word counts, which are aggregated alongside the terms.
_TOTAL_KEYS = (0, 1)


class Postings(NamedTuple):
    """Posting lists: the distinct ``terms`` in ascending order, each with its documents and term frequencies."""

    terms: np.ndarray
    list_sizes: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, offsets: np.ndarray) -> "Postings":
        """Build posting lists from the term of each word and each document's offset into ``words``."""
        order, words = _sort_terms(words)
        documents = (
            offsets_to_segment_ids(offsets)
            .astype(np.min_scalar_type(len(offsets)))
            .take(order)
        )
        runs = run_offsets(words, documents)
        terms = words.take(runs[:-1])
        list_offsets = run_offsets(terms)
        return cls(
            terms.take(list_offsets[:-1]),
            np.diff(list_offsets),
            documents.take(runs[:-1]),
            np.diff(runs),
            np.diff(offsets),
        )

    def statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and counts to sum across shards: document count, word count and per-term document frequency."""
        return np.append(_TOTAL_KEYS, self.terms), np.append(
            [len(self.lengths), self.lengths.sum()], self.list_sizes
        )

    def weights(self, totals: np.ndarray) -> np.ndarray:
        """Compute each posting's BM25 weight from the corpus-wide ``totals`` for the keys of :meth:`statistics`."""
        (n_documents, n_words), doc_freqs = np.split(totals, [len(_TOTAL_KEYS)])
        idf = np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        length_norms = (
            _K1 * (1 - _B + _B * self.lengths * n_documents / max(n_words, 1))
        ).astype(np.float32)
        term_freqs = self.frequencies.astype(np.float32)
        saturated_tf = (
            term_freqs * (_K1 + 1) / (term_freqs + length_norms.take(self.documents))
        )
        return np.repeat(idf, self.list_sizes) * saturated_tf


def _sort_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of ``terms`` and the sorted terms.

    ``sort`` is much faster than ``argsort``, so each term's low bits are replaced with its index before sorting.
    """
    index_mask = (1 << len(terms).bit_length()) - 1
    order = np.sort(terms & ~index_mask | np.arange(len(terms))) & index_mask
    sorted_terms = terms.take(order)
    if (sorted_terms[1:] < sorted_terms[:-1]).any():
        order = order.take(np.argsort(sorted_terms, kind="stable"))
        sorted_terms = terms.take(order)
    return order, sorted_terms


class TermExtractor:
    """Extracts terms directly from token ids, so the raw text does not have to be shuffled with them.

    A word is a run of tokens containing letters or digits, where only the first may start with another character. Its
    term is a 62-bit polynomial hash of its lowercased text, so it is independent of how the word was tokenized. The
    exception is a character split across tokens, which keeps its case.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        normalized_tokens, continues_word = [], []
        for token_id, text in enumerate(
            tokenizer.decode_batch([[token_id] for token_id in range(self.n_ids)])
        ):
            # A token containing a partial character decodes to the Unicode replacement character.
            is_word_char = [
                character.isalnum() or character == "\ufffd" for character in text
            ]
            has_partial_char = "\ufffd" in text
            token_bytes = (
                token_to_bytes(tokenizer.id_to_token(token_id)).lower()
                if has_partial_char
                else text.lower().encode()
            )
            normalized_tokens.append(token_bytes.strip() if any(is_word_char) else b"")
            continues_word.append(any(is_word_char[:1]))
        lengths = np.array(list(map(len, normalized_tokens)))
        powers, inverses = (
            np.array(
                [pow(_BASE, sign * n, _MODULUS) for n in range(lengths.max() + 1)],
                np.uint64,
            )
            for sign in (1, -1)
        )
        weighted_bytes = (
            np.frombuffer(b"".join(normalized_tokens), np.uint8)
            * powers[expand_ranges(np.ones_like(lengths), lengths)]
        )
        self._hashes = np.diff(
            np.append(np.uint64(0), weighted_bytes.cumsum())[
                lengths_to_offsets(lengths)
            ]
        )
        self._powers = powers[lengths]
        self._inverses = inverses[lengths]
        self._in_word = lengths > 0
        self._continues = np.array(continues_word)

    def __call__(self, tokens: TokenIds) -> Postings:
        bounds = pairwise(
            run_offsets(tokens.offsets[:-1] // _TOKENS_PER_BATCH).tolist()
        )
        batch_results = (
            self._terms(tokens.ids, tokens.offsets[start : end + 1])
            for start, end in bounds
        )
        terms, lengths = map(np.concatenate, zip(*batch_results))
        return Postings.of(terms, lengths_to_offsets(lengths))

    def _terms(
        self, all_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term of each word in a range of consecutive documents, and each document's word count."""
        ids = all_ids[offsets[0] : offsets[-1]].astype(np.intp)
        offsets = offsets - offsets[0]
        in_word = self._in_word.take(ids)
        continues_word = np.zeros(len(ids) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & self._continues.take(ids[1:])
        continues_word[offsets] = False
        word_starts = np.flatnonzero(in_word & ~continues_word[:-1])

        def compute_prefix_products(factors: np.ndarray) -> np.ndarray:
            products = np.ones(len(ids) + 1, np.uint64)
            factors.take(ids, out=products[1:], mode="wrap")
            return products.cumprod(out=products)

        # Compute prefix hashes over all tokens, then shift each word's hash to position 0 using the modular inverse.
        shifted_hashes = compute_prefix_products(self._powers)[:-1]
        shifted_hashes *= self._hashes.take(ids)
        prefix_hashes = shifted_hashes.cumsum(out=shifted_hashes).take(
            np.append(word_starts, len(ids))[1:] - 1
        )
        hashes = np.diff(prefix_hashes, prepend=np.uint64(0)) * compute_prefix_products(
            self._inverses
        ).take(word_starts)
        terms = np.maximum((hashes >> (64 - KEY_BITS)).view(np.int64), len(_TOTAL_KEYS))
        return terms, np.diff(word_starts.searchsorted(offsets))


class ShardIndex:
    """An inverted index over one shard's documents, each of which can also serve as a query.

    ``totals`` are the corpus-wide counts for the keys of :meth:`Postings.statistics`.
    """

    def __init__(self, postings: Postings, totals: np.ndarray):
        self.n_documents = len(postings.lengths)
        # Drop terms that occur in only one document, since they cannot match any other.
        is_shared = postings.list_sizes > 1
        shared_indices = np.flatnonzero(np.repeat(is_shared, postings.list_sizes))
        self._documents = postings.documents.take(shared_indices)
        self._list_sizes = postings.list_sizes[is_shared]
        self._list_starts = lengths_to_offsets(self._list_sizes)[:-1]
        self._list_of = np.repeat(
            np.arange(len(self._list_sizes), dtype=np.int32), self._list_sizes
        )

        self._weights = postings.weights(totals).take(shared_indices)
        self._by_document = np.argsort(self._documents, kind="stable")
        self._document_offsets = lengths_to_offsets(
            np.bincount(self._documents, minlength=self.n_documents)
        )

        is_dense = self._list_sizes >= _DENSE_FRACTION * self.n_documents
        self._row_of = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._rows = np.zeros((is_dense.sum(), self.n_documents), np.float32)
        is_dense_posting = np.repeat(is_dense, self._list_sizes)
        row_starts = np.repeat(
            np.arange(len(self._rows)) * self.n_documents, self._list_sizes[is_dense]
        )
        self._rows.ravel()[row_starts + self._documents[is_dense_posting]] = (
            self._weights[is_dense_posting]
        )
        self._row_sums = (
            self._summed_rows() if self.n_documents <= _MAX_PRESUMMED else None
        )

    def _summed_rows(self) -> np.ndarray:
        """Sum each seed's dense rows in double precision, so that CPU-dependent summation order does not affect ties."""
        rows = self._rows.astype(float)
        sums = np.empty((self.n_documents, self.n_documents), np.float32)
        for start in range(0, self.n_documents, _SEEDS_PER_PRODUCT):
            seeds = slice(start, start + _SEEDS_PER_PRODUCT)
            sums[seeds] = np.sign(rows[:, seeds]).T @ rows
        return sums

    def scores(self, seed: int, query_terms: int | None = None) -> np.ndarray:
        """Return each document's BM25 score for all of the seed's terms, or only its top ``query_terms`` by weight."""
        seed_postings = self._by_document[
            self._document_offsets[seed] : self._document_offsets[seed + 1]
        ]
        is_truncated = query_terms is not None and len(seed_postings) > query_terms
        if is_truncated:
            seed_postings = seed_postings[
                self._weights[seed_postings].argpartition(-query_terms)[-query_terms:]
            ]
        list_ids = self._list_of.take(seed_postings)
        row_ids = self._row_of.take(list_ids)
        list_ids = list_ids[row_ids < 0]
        postings = expand_ranges(
            self._list_starts.take(list_ids), self._list_sizes.take(list_ids)
        )
        sparse_scores = np.bincount(
            self._documents.take(postings),
            self._weights.take(postings),
            self.n_documents,
        )
        if self._row_sums is not None and not is_truncated:
            return sparse_scores + self._row_sums[seed]
        return sparse_scores + self._rows.take(row_ids[row_ids >= 0], axis=0).sum(
            axis=0
        )
