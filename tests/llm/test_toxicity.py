"""Tests for toxicity scoring. All insults and sentences are synthetic test data."""

import math
import random
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dawncast.llm import toxicity
from dawncast.llm.lexicon import Lexicon, max_edit_distance
from dawncast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import make_df, values

LABELS = "doc_id long, toxic int"
INSULTS = ("blockhead", "dimwit", "grubnik", "grubnek", "grubnotz")


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    costs = [distance(one[1:], other) + 1, distance(one, other[1:]) + 1]
    costs.append(distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(distance(one[2:], other[2:]) + 1)
    return min(costs)


@settings(max_examples=300, deadline=None)
@given(
    terms=st.lists(st.text("abc", min_size=3, max_size=10), max_size=8),
    tokens=st.lists(st.text("abc*", min_size=1, max_size=11)),
)
def test_automaton_matches_reference_edit_distance(terms, tokens):
    lexicon = Lexicon(terms)
    for word in (
        tokens
        + [term[:2] + term[3:1:-1] + term[5:] for term in terms]
        + ["*" + term[1:] for term in terms]
    ):
        candidates = [
            (edits, term_idx)
            for term_idx, term in enumerate(terms)
            if word[0] in (term[0], "*")
            and (edits := distance(word[1:], term[1:]) + (word[0] == "*"))
            <= max_edit_distance(term)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def reference_term_matches(text: str) -> set[tuple[str, str, int, int]]:
    """Return (word, term, edit distance, context flags) for each match, using a brute-force scan."""
    tokens = re.findall(r'\w+|["«»“”]', text.lower())
    matches = set()
    word_tokens = [token for token in tokens if token.isalnum()]
    quote_positions = [
        sum(map(str.isalnum, tokens[:i]))
        for i, token in enumerate(tokens)
        if not token.isalnum()
    ]
    for word_pos, word in enumerate(word_tokens):
        candidates = [
            (distance(word[1:], term[1:]), i)
            for i, term in enumerate(INSULTS)
            if word[0] == term[0]
        ]
        if candidates := [
            (edits, i)
            for edits, i in candidates
            if edits <= max_edit_distance(INSULTS[i])
        ]:
            before = [pos for pos in quote_positions if pos <= word_pos]
            after = [pos for pos in quote_positions if pos > word_pos]
            quoted = (
                len(before) % 2
                and after
                and word_pos - before[-1] <= 16
                and after[0] - word_pos <= 16
            )
            window = word_tokens[max(word_pos - 4, 0) : word_pos + 5]
            flags = {
                toxicity.QUOTED: quoted,
                toxicity.REPORTED: "said" in window,
                toxicity.ADDRESSED: "you" in window,
            }
            matches.add(
                (
                    word,
                    INSULTS[min(candidates)[1]],
                    min(candidates)[0],
                    sum(flag for flag, is_set in flags.items() if is_set),
                )
            )
    return matches


def test_contexts_and_scores_match_reference_scorer(spark):
    rng = random.Random(3)
    model = ToxicityModel.from_terms(INSULTS)
    vocabulary = [
        *words(0, 70),
        *INSULTS,
        "Dimwat",
        "blokchead",
        "grubnok",
        "said",
        "You",
        *'""«»“”,.',
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(70))) for _ in range(300)]
    contexts = set()
    for doc_id, score, matches in score_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        expected = reference_term_matches(texts[doc_id])
        assert Counter(map(tuple, matches)) == Counter(expected)
        probs = (
            model.term_chances[0, edits] * model.context_chances[context]
            for _, _, edits, context in expected
        )
        assert score == pytest.approx(
            1 - (1 - model.base_rate) * math.prod(1 - prob for prob in probs)
        )
        contexts |= {context for *_, context in expected}
    assert len(contexts) == 8


def test_stem_allows_any_suffix_only_on_exact_match():
    lexicon = Lexicon(["dimwit-"])
    assert list(map(lexicon.match, ["dimwit", "dimwitted", "dimwat", "dimwatted"])) == [
        (0, 0),
        (0, 0),
        (1, 0),
        None,
    ]


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        tokens = words(doc_id, 40)
        for insult in rng.sample(INSULTS, rng.randint(1, 2)) if doc_id % 8 == 0 else ():
            tokens.insert(rng.randrange(40), insult)
        rows.append((doc_id, " ".join(tokens + ["dimwits"] * (doc_id % 50 == 1))))
    return rows + [
        (doc_id, f"a rareword in every copy, dimwit {doc_id}")
        for doc_id in range(-8, -160, -8)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in corpus if doc_id < 600]
    edge_case_labels = [
        (None, 1),
        (3, None),
        (5, 7),
        (8, 0),
        (123_456, 1),
        (900, 0),
        (905, 0),
        (906, 0),
        (911, 0),
    ]
    docs = documents(spark, corpus + edge_case_rows())
    return fit_toxicity_model(
        docs, make_df(spark, LABELS, *labels, *labels, *edge_case_labels)
    )


def score_texts(spark, model, texts) -> list[float]:
    return values(
        score_toxicity(documents(spark, list(enumerate(texts))), model),
        "score",
        order="doc_id",
    )


def test_classifies_unlabelled_documents_correctly(spark, corpus, model):
    assert sorted(model.terms) == ["blockhead", "dimwit", "grubn-"]
    holdout = [row for row in corpus if row[0] >= 600]
    scores = score_texts(spark, model, [text for _, text in holdout])
    assert [score >= 0.7 for score in scores] == [
        doc_id % 8 == 0 for doc_id, _ in holdout
    ]


def test_flags_misspellings_but_not_similar_benign_words(spark, model):
    toxic_texts = [
        "What a d1mwit!",
        "BLOKHAED",
        "**d*mwit**",
        "dimiwt$$$",
        "grubnoodle",
        f"{random_text(1, 50_000)} dimwit",
    ]
    benign_texts = ["dimwits", "rareword", "himwit", "dim wit"]
    assert [
        score >= 0.7 for score in score_texts(spark, model, toxic_texts + benign_texts)
    ] == [True] * 6 + [False] * 4


def test_flags_misspelled_full_words_of_learned_stem(spark, model):
    # Synthetic misspellings.
    scores = score_texts(spark, model, ["grabnik", "grbunotz", "grabbing"])
    assert [score >= 0.7 for score in scores] == [True, True, False]


def test_flags_single_edit_misspelling_of_rare_term(spark):
    rows = [(n, random_text(n, 5) + " dimwit" * (n < 5)) for n in range(100)]
    fitted = fit_toxicity_model(
        documents(spark, rows),
        make_df(spark, LABELS, *((n, int(n < 5)) for n, _ in rows)),
    )
    # Synthetic misspelling.
    assert score_texts(spark, fitted, ["dimwat"])[0] >= 0.7


def test_quotation_scores_lower_than_abuse(spark, model):
    abusive_texts = [
        "You are a dimwit.",
        'A "big" dimwit, a "real" one',
        'One " alone dimwit',
    ]
    abusive_texts.append(f'"{random_text(2, 30)} dimwit {random_text(3, 30)}"')
    quoted_texts = [
        "The sign read «dimwit» in red.",
        "The word “dimwit” is rude.",
        'She said "you dimwit" and left.',
    ]
    scores = score_texts(spark, model, abusive_texts + quoted_texts)
    assert min(scores[:4]) > 0.9 and max(scores[4:]) < 0.6


def test_edge_case_rows_get_base_rate_and_pass_filter(spark, model):
    docs = documents(spark, edge_case_rows() + [(None, "dimwit"), (905, "dimwit")])
    score_counts = Counter(
        round(row.score, 9) for row in score_toxicity(docs, model).collect()
    )
    assert (
        score_counts[round(model.base_rate, 9)] == len(edge_case_rows())
        and 0 < model.base_rate < 0.01
    )
    filtered_df = drop_toxic(docs, model, 0.7)
    assert filtered_df.dtypes == docs.dtypes and row_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(edge_case_rows())


@pytest.mark.parametrize("exact", [True, False], ids=["exact_copies", "near_copies"])
def test_duplicated_long_text_does_not_displace_toxic_terms(spark, exact):
    long_text = " ".join(f"{n:05}" for n in range(21_000))
    rows = [(n, long_text + ("" if exact else f" copy{n}")) for n in range(12)]
    rows += [(n, f"{random_text(n, 5)} {INSULTS[n % 2]}") for n in range(12, 24)]
    rows += [(n, random_text(n, 5)) for n in range(24, 300)]
    fitted = fit_toxicity_model(
        documents(spark, rows),
        make_df(spark, LABELS, *((n, int(n < 24)) for n, _ in rows)),
    )
    assert {"blockhead", "dimwit"} <= set(fitted.terms) and len(fitted.terms) <= (
        2 if exact else 3
    )


def test_only_known_terms_match_without_training_data(spark):
    fitted = fit_toxicity_model(
        documents(spark, []), make_df(spark, LABELS), known_terms=["Dimwit"]
    )
    assert [
        score >= 0.7 for score in score_texts(spark, fitted, ["dimwitt", "fine", None])
    ] == [True, False, False]
    assert score_texts(
        spark, ToxicityModel.from_terms([]), ["dimwit"]
    ) == pytest.approx([0.01])
    assert score_toxicity(documents(spark, []), fitted).collect() == []
