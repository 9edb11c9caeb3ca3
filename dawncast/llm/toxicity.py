"""Toxicity scoring with a lexicon learned from labels and fuzzy-matched to tolerate misspellings.

A *hit* is a word that matches a term. The probability that it makes its document toxic is the product of two factors:
one for the term at that edit distance, and one for the context window, which indicates whether the word is quoted,
reported or addressed to the reader. The score is the noisy-OR of all hits. All probabilities are fitted to the labels,
starting from priors that still apply to cases the labels do not cover.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    endswith,
    flatten,
    lit,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from dawncast.llm.batches import (
    to_list_array,
    slice_batches,
    lengths_to_offsets,
    run_offsets,
    slice_bounds,
    to_numpy,
)
from dawncast.llm.frames import select_id_and_text
from dawncast.llm.lexicon import MAX_EDITS, STEM_MARK, Lexicon
from dawncast.llm.words import Words, split_on_punctuation
from dawncast.session import materialize, cache_per_worker

QUOTED, REPORTED, ADDRESSED = 1, 2, 4

# Words in English, German, French and Spanish that introduce reported speech or address the reader.
_REPORTING_WORDS = (
    *(
        "said",
        "says",
        "called",
        "wrote",
        "shouted",
        "quote",
        "quoted",
        "word",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "nannte", "schrieb", "wort", "zitat"),
    *("dit", "traité", "écrit", "mot", "insulte"),
    *("dijo", "llamó", "escribió", "palabra", "insulto"),
)
_ADDRESSING_WORDS = (
    "you",
    "your",
    "du",
    "dich",
    "bist",
    "tu",
    "toi",
    "vous",
    "tú",
    "eres",
    "usted",
)
# Symbols that replace letters in obfuscated words.
_MASKING_CHARS = b"*@$"

_CUE_WINDOW = 4
_QUOTE_WINDOW = 16
_STEM_LENGTH_RANGE = range(4, 9)
_LABEL_NOISE = 0.05
_MIN_EVIDENCE = 7.5

_TERM_PRIORS = (0.95, 0.8, 0.75)
_RARE_COUNT_THRESHOLD = 8
_CONTEXT_PRIORS = {
    0: 0.99,
    ADDRESSED: 0.995,
    QUOTED: 0.5,
    QUOTED | ADDRESSED: 0.6,
    REPORTED: 0.6,
    REPORTED | ADDRESSED: 0.9,
    QUOTED | REPORTED: 0.15,
    QUOTED | REPORTED | ADDRESSED: 0.25,
}
_CONTEXT_PRIOR_WEIGHT = 10
_EM_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with ``term_chances`` indexed by term and edit distance, and ``context_chances`` by context bitmask.

    ``innocent`` is an allowlist of benign words that resemble a term. ``base_rate`` is the score without any hits.
    ``forms`` holds the full words observed for each stem, so that their misspellings match too.
    """

    terms: Sequence[str]
    innocent: frozenset[str]
    term_chances: np.ndarray
    context_chances: np.ndarray
    base_rate: float
    forms: Sequence[tuple[int, str]] = ()

    @classmethod
    def from_terms(
        cls, terms: Sequence[str], allowlist: Iterable[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a term list, using the prior probabilities."""
        context_priors = np.array(
            [_CONTEXT_PRIORS[flags] for flags in range(len(_CONTEXT_PRIORS))]
        )
        return cls(
            list(terms),
            frozenset(allowlist),
            np.tile(_TERM_PRIORS, (len(terms), 1)),
            context_priors,
            0.01,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn terms beyond ``known_terms`` and fit all probabilities on at most ``max_examples`` labelled documents.

    Examples are sampled by id hash. Labels other than 0 and 1, and labels without an id or a document, are ignored.
    An id with both labels counts as toxic, and an id with several texts uses the last in sort order. With no examples,
    only the known terms match. Examples are deduplicated by text and label before terms are learned.
    """
    label = col(label_col).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_col).cast("long").alias("doc_id"))
        .agg((F.max(label) == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = select_id_and_text(docs, id_col, text_col).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    learned_terms = _learn_terms(examples) if 0 < n_toxic < n_examples else []
    seed_terms = dict.fromkeys(map(str.lower, known_terms))
    terms = list(seed_terms | dict.fromkeys(learned_terms))
    exact_matches = (
        _find_example_hits(examples.filter("toxic"), terms)
        .filter("edits = 0")
        .select("term", "word")
        .distinct()
    )
    forms = sorted(
        (term_id, word)
        for term_id, word in exact_matches.collect()
        if terms[term_id].endswith(STEM_MARK)
    )
    hits = _find_example_hits(examples, terms, forms).toArrow()
    return replace(
        _fit_probabilities(terms, len(seed_terms), hits, n_examples, n_toxic),
        forms=forms,
    )


def score_text_column(
    spark: SparkSession, model: ToxicityModel, text: Column
) -> Column:
    """Return a struct of the text's ``score`` and its distinct ``hits``: word, term, edit distance and context flags."""
    get_matcher = cache_per_worker(
        spark, lambda: (model, Lexicon(model.terms, model.forms))
    )

    @arrow_udf(
        "struct<score: double, hits: array<struct<word: string, term: string, edits: long, context: long>>>"
    )
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _score_text_batch(texts[start:end], *get_matcher())
                for start, end in slice_bounds(texts)
            )

    return score_udf(text)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and contributing ``hits``. Scores depend only on the text.

    There is one output row per input row, including null ids and duplicates. Null or empty texts get the base rate,
    long texts are scanned in full, and repeating a word in the same context does not raise the score. Extra columns
    are ignored, and empty input gives an empty result.
    """
    result = score_text_column(docs.sparkSession, model, col("text")).alias("result")
    return (
        select_id_and_text(docs, id_col, text_col)
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, with all columns and without a shuffle."""
    return docs.filter(
        score_text_column(docs.sparkSession, model, col(text_col))["score"] < threshold
    )


def find_hits(
    texts: pa.Array, lexicon: Lexicon, allowlist: frozenset[str]
) -> tuple[np.ndarray, dict]:
    """Return the text indices and columns of all hits, deduplicated by text, word and context."""
    words = split_on_punctuation(texts, _MASKING_CHARS)
    word_ids, vocab = _spellings(words)
    matches = np.full((len(vocab), 2), -1)
    for word_id, word in enumerate(to_numpy(vocab)):
        if (match := lexicon.match(word)) and word not in allowlist:
            matches[word_id] = match
    positions = np.flatnonzero((matches[:, 0] >= 0)[word_ids])
    text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    contexts = _compute_context_flags(words, word_ids, vocab, positions, text_indices)
    text_indices, matched_ids, contexts = np.unique(
        [text_indices, word_ids[positions], contexts], axis=1
    ).astype(np.int64)
    columns = {
        "word": vocab.take(matched_ids),
        "term": matches[matched_ids, 1],
        "edits": matches[matched_ids, 0],
        "context": contexts,
    }
    return text_indices, columns


def _spellings(words: Words) -> tuple[np.ndarray, pa.StringArray]:
    """Dictionary-encode words after trimming trailing symbols and leading asterisks (emphasis, not obfuscation)."""
    word_ids, vocab = words.numbered()
    trimmed = pc.ascii_rtrim(
        pc.ascii_ltrim(vocab.view(pa.string()), "*"), _MASKING_CHARS
    ).dictionary_encode()
    return to_numpy(trimmed.indices)[word_ids], trimmed.dictionary


def _compute_context_flags(
    words: Words,
    word_ids: np.ndarray,
    vocab: pa.Array,
    positions: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Return the context flags of the words at ``positions``, which belong to the texts at ``text_indices``."""
    first_words = words.offsets[text_indices]
    end_words = words.offsets[text_indices + 1]

    def has_nearby_cue(cues: Sequence[str]) -> np.ndarray:
        cue_positions = np.flatnonzero(
            to_numpy(pc.is_in(vocab, pa.array(cues)))[word_ids]
        )
        window = np.maximum(positions - _CUE_WINDOW, first_words), np.minimum(
            positions + _CUE_WINDOW + 1, end_words
        )
        return np.not_equal(*np.searchsorted(cue_positions, window))

    # Each quotation mark takes the position of the next word. An odd count before a hit means a quote is still open.
    quote_offsets = _find_quote_positions(words.content)
    n_quotes_before = np.searchsorted(quote_offsets, words.starts[positions])
    first_quote, end_quote = np.searchsorted(
        quote_offsets,
        [words.text_offsets[text_indices], words.text_offsets[text_indices + 1]],
    )
    quote_positions = np.append(np.searchsorted(words.starts, quote_offsets), 0)
    is_quoted = (
        ((n_quotes_before - first_quote) % 2 == 1)
        & (n_quotes_before < end_quote)
        & (positions - quote_positions[n_quotes_before - 1] <= _QUOTE_WINDOW)
        & (quote_positions[n_quotes_before] - positions <= _QUOTE_WINDOW)
    )
    return (
        QUOTED * is_quoted
        + REPORTED * has_nearby_cue(_REPORTING_WORDS)
        + ADDRESSED * has_nearby_cue(_ADDRESSING_WORDS)
    )


def _find_quote_positions(content: np.ndarray) -> np.ndarray:
    """Return the offset of the last byte of each straight, curly or angle double quote."""
    matches = []
    for quote in map(str.encode, '"“”„«»'):
        positions = np.flatnonzero(content == quote[-1])
        for lookback, byte in enumerate(quote[-2::-1], 1):
            positions = positions[content[positions - lookback] == byte]
        matches.append(positions)
    return np.sort(np.concatenate(matches))


def _score_text_batch(
    texts: pa.Array, model: ToxicityModel, lexicon: Lexicon
) -> pa.StructArray:
    text_indices, hits = find_hits(texts, lexicon, model.innocent)
    hit_probs = (
        model.term_chances[hits["term"], hits["edits"]]
        * model.context_chances[hits["context"]]
    )
    scores = 1 - (1 - model.base_rate) * np.exp(
        np.bincount(text_indices, np.log1p(-hit_probs), len(texts))
    )
    hit_batch = pa.record_batch(
        hits | {"term": pa.array(model.terms, pa.string()).take(hits["term"])}
    )
    hit_lists = to_list_array(
        hit_batch.to_struct_array(),
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
    )
    return pa.StructArray.from_arrays([scores, hit_lists], ["score", "hits"])


def _iter_candidate_terms(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield the distinct (text index, term id) pairs and the terms, for whole words and then for each stem length."""
    words = split_on_punctuation(texts, _MASKING_CHARS)
    word_ids, vocab = _spellings(words)

    def deduplicate_pairs(
        text_indices: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(text_indices << 32 | term_ids)
        return np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)

    text_indices, word_ids = deduplicate_pairs(words.texts(), word_ids)
    yield text_indices, word_ids, vocab
    lengths = to_numpy(pc.utf8_length(vocab))[word_ids]
    for length in _STEM_LENGTH_RANGE:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocab, 0, length), STEM_MARK, ""
        )
        stems = stems.dictionary_encode()
        long_enough = lengths >= length
        yield *deduplicate_pairs(
            text_indices[long_enough], to_numpy(stems.indices)[word_ids[long_enough]]
        ), stems.dictionary


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        is_toxic = to_numpy(batch["toxic"])
        for text_indices, term_ids, terms in _iter_candidate_terms(batch["text"]):
            n_clean, n_toxic = (
                np.bincount(
                    2 * term_ids + is_toxic[text_indices], minlength=2 * len(terms)
                )
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"term": terms, "n_toxic": n_toxic, "n_clean": n_clean}
            )


def _find_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        for text_indices, term_ids, terms in _iter_candidate_terms(batch["text"]):
            order = np.argsort(term_ids)
            offsets = run_offsets(term_ids[order])
            doc_ids = to_list_array(batch["doc_id"].take(text_indices[order]), offsets)
            yield pa.record_batch(
                {"term": terms.take(term_ids[order[offsets[:-1]]]), "doc_ids": doc_ids}
            )


def _learn_terms(examples: DataFrame) -> list[str]:
    """Return words and stems that occur almost only in toxic texts and are not redundant with a stronger term.

    Exact duplicates count once, and the redundancy check drops the rare benign words of texts with many near-duplicates.
    """
    text_groups = examples.groupBy(sha2("text", 256).alias("digest"), "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = materialize(text_groups.drop("digest"))
    toxic_rate = deduplicated.agg(avg(col("toxic").cast("int"))).first()[0]
    examples = examples.join(
        broadcast(deduplicated.select("doc_id")), "doc_id", "left_semi"
    )
    counts = examples.mapInArrow(
        _count_terms, "term string, n_toxic long, n_clean long"
    ).groupBy("term")
    n_toxic = F.sum("n_toxic")
    n_clean = F.sum("n_clean")
    # Log-likelihood ratio of these counts for a toxic term versus any other word.
    toxic_weight = math.log((1 - _LABEL_NOISE) / toxic_rate)
    clean_weight = math.log(_LABEL_NOISE / (1 - toxic_rate))
    evidence = n_toxic * toxic_weight + n_clean * clean_weight
    scored_terms = counts.agg(
        evidence.alias("evidence"), (n_toxic >= 4 * n_clean).alias("confined")
    )
    scored_terms = scored_terms.filter(
        col("confined") & (col("evidence") >= _MIN_EVIDENCE)
    )
    is_stem = endswith("term", lit(STEM_MARK)).alias("is_stem")
    neg_length = (-F.length("term")).alias("brevity")
    rank = struct((-col("evidence")).alias("doubt"), is_stem, neg_length, "term")

    postings = examples.filter("toxic").mapInArrow(
        _find_terms, "term string, doc_ids array<long>"
    )
    postings = postings.join(scored_terms.hint("shuffle_hash"), "term").groupBy(
        "term", "evidence"
    )
    postings = postings.agg(
        sort_array(flatten(collect_list("doc_ids"))).alias("doc_ids")
    )
    # Among terms that occur in exactly the same documents, only the top-ranked one can be accepted.
    candidates = (
        postings.groupBy("doc_ids").agg(F.min(rank).alias("rank")).orderBy("rank")
    )
    accepted: dict[str, set[int]] = {}
    accepted_by_doc: dict[int, list[str]] = defaultdict(list)
    for term, doc_ids in candidates.select("rank.term", "doc_ids").toLocalIterator():
        doc_id_set = set(doc_ids)
        # A term that covers all but one of these documents must occur in at least one of any two.
        terms_to_check = (
            accepted_by_doc[doc_ids[0]] + accepted_by_doc[doc_ids[1]]
            if len(doc_ids) > 1
            else accepted
        )
        if all(
            len(doc_id_set - accepted[other_term]) >= 2 for other_term in terms_to_check
        ):
            accepted[term] = doc_id_set
            for doc_id in doc_ids:
                accepted_by_doc[doc_id].append(term)
    return list(accepted)


def _find_example_hits(
    examples: DataFrame, terms: Sequence[str], forms: Sequence[tuple[int, str]] = ()
) -> DataFrame:
    def find_partition_hits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, forms)
        for batch in slice_batches(batches, "text"):
            text_indices, hits = find_hits(batch["text"], lexicon, frozenset())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "toxic": batch["toxic"].take(text_indices),
                }
                | hits
            )

    return examples.mapInArrow(
        find_partition_hits,
        "doc_id long, toxic boolean, word string, term long, edits long, context long",
    )


def _fit_probabilities(
    terms: Sequence[str], n_known: int, hits: pa.Table, n_examples: int, n_toxic: int
) -> ToxicityModel:
    """Fit the term and context probabilities by expectation maximisation (EM).

    Fuzzy matches that recur in clean examples are unrelated words and are excluded first. Those seen only once are
    kept, because they estimate how often an unseen fuzzy match will be benign.
    """
    fuzzy_matches = (
        hits.filter(pc.field("edits") > 0)
        .group_by("word")
        .aggregate([("toxic", "mean"), ("toxic", "count")])
    )
    benign = fuzzy_matches.filter(pc.field("toxic_mean") <= 0.5)
    confusable_ids = np.unique(
        to_numpy(
            hits.filter(pc.field("word").isin(benign["word"].combine_chunks()))["term"]
        )
    )
    repeated_benign = benign.filter(pc.field("toxic_count") > 1)[
        "word"
    ].combine_chunks()
    hits = hits.filter(~pc.field("word").isin(repeated_benign)).sort_by(
        [(name, "ascending") for name in hits.column_names]
    )
    prior = ToxicityModel.from_terms(terms, benign["word"].to_pylist())

    _, first_hits, doc_indices = np.unique(
        to_numpy(hits["doc_id"]), return_index=True, return_inverse=True
    )
    is_toxic = to_numpy(hits["toxic"]).astype(bool)
    contexts = to_numpy(hits["context"])
    term_edit_keys = to_numpy(hits["term"]) * (MAX_EDITS + 1) + to_numpy(hits["edits"])
    # Toxic examples without hits raise every text's score. Cap the base rate so that it alone never rejects a text.
    base_rate = min(
        (n_toxic - is_toxic[first_hits].sum() + prior.base_rate)
        / (n_examples - len(first_hits) + 1),
        0.5,
    )

    def run_em_step(
        priors: np.ndarray,
        prior_weight: int,
        keys: np.ndarray,
        probs: np.ndarray,
        fixed_probs: np.ndarray,
    ) -> np.ndarray:
        p_clean = (1 - base_rate) * np.exp(
            np.bincount(doc_indices, np.log1p(-probs * fixed_probs))
        )[doc_indices]
        p_clean_given_active = p_clean * (1 - fixed_probs) / (1 - probs * fixed_probs)
        posteriors = probs * np.where(
            is_toxic,
            (1 - p_clean_given_active) / (1 - p_clean),
            (1 - fixed_probs) / (1 - probs * fixed_probs),
        )
        counts = np.bincount(keys, minlength=len(priors))
        return (np.bincount(keys, posteriors, len(priors)) + prior_weight * priors) / (
            counts + prior_weight
        )

    # If a learned term has benign fuzzy matches, then the rarer the term, the more likely other fuzzy matches are benign.
    penalised_ids = confusable_ids[confusable_ids >= n_known]
    n_exact = np.bincount(term_edit_keys, minlength=prior.term_chances.size)[
        :: MAX_EDITS + 1, None
    ]
    term_priors = prior.term_chances.copy()
    term_priors[penalised_ids, 1:] = np.minimum(
        term_priors[:, 1:], (n_exact + 1) / (n_exact + _RARE_COUNT_THRESHOLD)
    )[penalised_ids]
    term_probs = term_priors.ravel()
    context_probs = prior.context_chances
    for _ in range(_EM_ITERATIONS):
        hit_term_probs = term_probs[term_edit_keys]
        hit_context_probs = context_probs[contexts]
        term_probs = run_em_step(
            term_priors.ravel(), 1, term_edit_keys, hit_term_probs, hit_context_probs
        )
        context_probs = run_em_step(
            prior.context_chances,
            _CONTEXT_PRIOR_WEIGHT,
            contexts,
            hit_context_probs,
            hit_term_probs,
        )
    return ToxicityModel(
        terms,
        prior.innocent,
        term_probs.reshape(-1, MAX_EDITS + 1),
        context_probs,
        float(base_rate),
    )
