import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dawncast.llm import cross_entropy
from dawncast.llm.cross_entropy import (
    cross_entropy_difference,
    fit_models,
    score_unseen,
)
from tests.llm.corpora import documents, edge_case_rows, words

COLUMNS = ("n_tokens", "target_loss", "background_loss", "score")


class ReferenceModels:
    """Dictionary-based reference implementation of the target and background n-gram models."""

    def __init__(self, target_texts, background_texts, order: int, smoothing: float):
        frequencies = Counter(
            word for text in target_texts for word in self.split(text)
        )
        self.vocabulary = {word for word, n in frequencies.items() if n >= 2}
        self.order, self.smoothing = order, smoothing
        self.target, self.background = self.count(target_texts), self.count(
            background_texts
        )

    @staticmethod
    def split(text):
        return re.findall(r"[\w😀]+|[!-~\n]", (text or "").lower())

    def events(self, text):
        tokens = (
            ["<s>"] * self.order
            + [w if w in self.vocabulary else "<?>" for w in self.split(text)]
            + ["</s>"]
        )
        for end in range(self.order, len(tokens)):
            yield [
                (tuple(tokens[end - n : end]), tokens[end]) for n in range(self.order)
            ]

    def count(self, texts):
        ngrams = [
            ngram for text in texts for event in self.events(text) for ngram in event
        ]
        return Counter(ngrams) + Counter((context, None) for context, _ in ngrams)

    def row(self, text, in_target: bool, in_background: bool):
        doc_counts, losses = self.count([text]), []
        for model, in_training in (
            (self.target, in_target),
            (self.background, in_background),
        ):
            token_losses = []
            prior_weight = self.smoothing * model[(), None] / self.target[(), None]
            for event in self.events(text):
                prob = 1 / (len(self.vocabulary) + 2)
                for context, word in event:
                    ngram_count, context_count = (
                        model[key] - in_training * doc_counts[key]
                        for key in ((context, word), (context, None))
                    )
                    prob = (ngram_count + prior_weight * prob) / (
                        context_count + prior_weight
                    )
                token_losses.append(-math.log2(prob))
            losses.append(np.mean(token_losses))
        return len(token_losses), *losses, losses[0] - losses[1]


def ordered_and_random_docs() -> list[tuple[int, str]]:
    """Return documents of consecutive vocabulary words for even IDs and randomly sampled words for odd IDs."""
    rng = random.Random(0)
    vocabulary = sorted(set(words(0, 60)))
    ordered_spans = [
        (vocabulary * 2)[start : start + 30] for start in range(len(vocabulary))
    ]
    return [
        (
            n,
            " ".join(
                rng.choices(vocabulary, k=30) if n % 2 else rng.choice(ordered_spans)
            ),
        )
        for n in range(200)
    ]


def assert_scores_close(result_df, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: np.round(row, 6).tolist())

    np.testing.assert_allclose(
        sort_rows(result_df.select(*COLUMNS).collect()), sort_rows(expected), atol=1e-9
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_models(spark, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "_NGRAMS_PER_BUCKET", 40)
    rows = ordered_and_random_docs() + edge_case_rows()
    is_target = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows]
    reference = ReferenceModels(
        [text for (_, text), flag in zip(rows, is_target) if flag],
        [t for _, t in rows],
        order,
        5,
    )
    result_df = cross_entropy_difference(
        documents(spark, rows), col("doc_id") % 4 == 0, order, smoothing=5
    )
    assert_scores_close(
        result_df,
        [reference.row(text, flag, True) for (_, text), flag in zip(rows, is_target)],
    )


def test_scores_unseen_documents_with_fitted_models(spark):
    train_rows = ordered_and_random_docs()[:6]
    unseen_rows = ordered_and_random_docs()[6:20] + [(1, None), (2, "never seen")]
    reference = ReferenceModels(
        [text for n, text in train_rows if n < 4],
        [text for _, text in train_rows],
        2,
        1000,
    )
    result_df = score_unseen(
        documents(spark, unseen_rows),
        fit_models(documents(spark, train_rows), col("doc_id") < 4),
    )
    assert_scores_close(
        result_df, [reference.row(text, False, False) for _, text in unseen_rows]
    )


def test_in_domain_documents_outside_target_set_score_lowest(spark):
    result_df = cross_entropy_difference(
        documents(spark, ordered_and_random_docs()), col("doc_id") % 4 == 0, smoothing=5
    )
    scores = dict(result_df.select("doc_id", "score").collect())
    assert (
        max(scores[n] for n in range(2, 200, 4))
        < 0
        < min(scores[n] for n in range(1, 200, 2))
    )


def test_vocabulary_grows_with_target_corpus(spark):
    for n_texts in (12, 120):
        rows = [
            (n, f"once{n} " + " ".join(2 * [f"w{n}x{k}" for k in range(1000)]))
            for n in range(n_texts)
        ]
        assert (
            len(fit_models(documents(spark, rows), lit(True)).vocabulary)
            == 1000 * n_texts
        )


def test_counts_ngrams_too_long_for_single_integer_key(spark):
    rows = ordered_and_random_docs()
    reference = ReferenceModels(
        [text for n, text in rows if n % 4 == 0], [text for _, text in rows], 12, 5
    )
    result_df = cross_entropy_difference(
        documents(spark, rows), col("doc_id") % 4 == 0, 12, smoothing=5
    )
    assert_scores_close(
        result_df, [reference.row(text, n % 4 == 0, True) for n, text in rows]
    )


def test_handles_empty_input_and_empty_target(spark):
    assert cross_entropy_difference(documents(spark, []), lit(True)).collect() == []
    [row] = cross_entropy_difference(
        documents(spark, [(1, "a b")]), lit(None).cast("boolean")
    ).collect()
    assert tuple(row) == (1, 3, 1.0, 1.0, 0.0)
