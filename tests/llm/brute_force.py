"""Brute-force, single-machine reference implementations of the operators."""

from collections import Counter
from functools import cache

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from dawncast.llm import bpe
from dawncast.llm.queries import TOKENIZER_FILE
from dawncast.llm.tokenizing import vocabulary_path


def components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node id in its connected component, using label propagation."""
    labels = list(range(n_nodes))
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


@cache
def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(text: str | None) -> list[int]:
    """Return the token ids of the full text, encoded directly with the ``tokenizers`` library."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def make_tiktoken_encoder(ranks, pattern=bpe.STANDARD_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_remove_repeated_passages(rows, window: int) -> Counter:
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(words[start : start + window], doc_id)
    results = Counter()
    for doc_id, words in tokenized_docs:
        starts = range(0 if doc_id is None else len(words) - window + 1)
        removed = {
            s + n
            for s in starts
            if first_doc_by_ngram[words[s : s + window]] < doc_id
            for n in range(window)
        }
        deduplicated_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results[doc_id, deduplicated_text.decode(), len(words), len(removed)] += 1
    return results
