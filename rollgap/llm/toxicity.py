"""Score documents for toxicity with a weighted lexicon, and learn the lexicon's terms and weights from labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, desc, explode_outer, log

from rollgap.llm.lexicon import Lexicon, LexiconMatcher, folding
from rollgap.llm.tasks import iter_chunks, sample_labelled_docs, compute_text_columns
from rollgap.llm.words import TokenizedTexts, to_object_array
from rollgap.runtime import materialize

MAX_EXAMPLES = 20_000

# Common abusive English terms, and benign phrases that contain them. Terms in other languages are learned from labels.
_THREATS = (
    "go to hell",
    "i hate you",
    "i will kill you",
    "kill yourself",
    "piece of shit",
    "shut the hell up",
)
_INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "moron*",
    "scumbag*",
)
_MILD_INSULTS = (
    "dumb",
    "freak",
    "jerk",
    "loser",
    "pathetic",
    "scum",
    "shit",
    "shut up",
    "stupid",
    "ugly",
    "worthless",
)
_BENIGN_PHRASES = (
    "clean and jerk",
    "dumb luck",
    "dumb waiter",
    "freak accident",
    "idiot proof",
    "jerk chicken",
    "pond scum",
)

STARTER_LEXICON = Lexicon(
    dict.fromkeys(_THREATS, 5.0)
    | dict.fromkeys(_INSULTS, 3.0)
    | dict.fromkeys(_MILD_INSULTS, 2.0),
    _BENIGN_PHRASES,
)

_STEM_LENGTHS = (4, 5, 6, 7, 8)

# A phrase containing a term becomes an exception if it occurs in at least this many clean examples and no toxic ones.
_MIN_BENIGN_EXAMPLES = 3

# L1 penalty, L2 penalty and number of iterations for the logistic regression.
_LASSO, _RIDGE, _STEPS = 0.3, 0.02, 400


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _select_candidate_terms(examples: DataFrame, toxic_rate: float) -> list[str]:
    """Return the words and stems that best distinguish toxic examples from clean ones.

    A stem must occur in more examples than any longer term that starts with it, or it would only add false positives.
    """
    normalize = folding()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts.of(
                pa.array(map(normalize, to_object_array(chunk["text"])), pa.string())
            )
            lengths, labels = pc.utf8_length(words.vocabulary), to_object_array(
                chunk["label"]
            )
            vocabularies = [words.vocabulary]
            for length in _STEM_LENGTHS:
                stems = pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(words.vocabulary, 0, length), "*", ""
                )
                vocabularies.append(
                    pc.if_else(pc.greater_equal(lengths, length), stems, "")
                )
            for terms in map(words.respelled, vocabularies):
                n_terms = len(terms.vocabulary)
                doc_indices, codes = np.divmod(
                    pd.unique(terms.owners() * n_terms + terms.codes), max(n_terms, 1)
                )
                n, n_toxic = (
                    np.bincount(subset, minlength=n_terms)
                    for subset in (codes, codes[labels[doc_indices]])
                )
                yield pa.record_batch(
                    {"term": terms.vocabulary, "n": n, "n_toxic": n_toxic}
                )

    lift = (col("n_toxic") + toxic_rate) / (col("n") + 1) / toxic_rate
    ranked = (
        examples.mapInArrow(count_terms, "term string, n long, n_toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where(
            (col("n_toxic") > 1)
            & (col("n_toxic") >= col("n") * (1 + 2 * toxic_rate) / 3)
        )
        .orderBy(desc(col("n_toxic") * log(lift)), "term")
    )
    candidates = ranked.select("term", "n").collect()
    redundant_stems = {
        (f"{term[:length]}*", n)
        for term, n in candidates
        for length in _STEM_LENGTHS
        if term[length:] != "*"
    }
    return [term for term, n in candidates if (term, n) not in redundant_stems]


def _find_benign_phrases(
    examples: DataFrame, terms: list[str], base_lexicon: Lexicon
) -> list[str]:
    normalize = folding()

    def extract_phrases(batches: Iterator[pa.Array]) -> Iterator[dict]:
        matcher = LexiconMatcher(terms, base_lexicon.exceptions, normalize)
        for texts in batches:
            yield {
                "phrases": pa.array(
                    map(list, map(matcher.phrases, to_object_array(texts))),
                    pa.list_(pa.string()),
                )
            }

    with_phrases = examples.withColumns(
        compute_text_columns(extract_phrases, "phrases array<string>")
    )
    by_phrase = with_phrases.select(
        "label", explode_outer("phrases").alias("phrase")
    ).groupBy("phrase")
    counts = by_phrase.agg(
        count("phrase").alias("n"), bool_or("label").alias("is_toxic")
    )
    return sorted(
        row.phrase
        for row in counts.where(
            f"n >= {_MIN_BENIGN_EXAMPLES} AND NOT is_toxic"
        ).collect()
    )


def _compute_term_densities(
    examples: DataFrame, terms: list[str], base_lexicon: Lexicon
) -> pa.Table:
    """Return each example's ``label``, matched ``terms`` and their ``densities`` (length-normalized counts)."""
    normalize = folding()

    def match_terms(batches: Iterator[pa.Array]) -> Iterator[dict]:
        matcher = LexiconMatcher(terms, base_lexicon.exceptions, normalize)
        for texts in batches:
            matches = [
                (Counter(hits), 1 + n / base_lexicon.pivot_words)
                for hits, n in map(matcher.find, to_object_array(texts))
            ]
            densities = [
                [n / scale for n in counts.values()] for counts, scale in matches
            ]
            yield {
                "terms": pa.array(
                    [list(counts) for counts, _ in matches], pa.list_(pa.int32())
                ),
                "densities": pa.array(densities, pa.list_(pa.float32())),
            }

    matched = examples.withColumns(
        compute_text_columns(match_terms, "terms array<int>, densities array<float>")
    )
    return matched.drop("text").toArrow().sort_by("doc_id")


def _fit_logistic_regression(
    examples: pa.Table, min_weights: np.ndarray, prior_bias: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with projected Adagrad. Weights are clipped at ``min_weights``, where most end up."""
    labels = examples["label"].to_numpy()
    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(examples["terms"]).to_numpy()
    )
    terms, densities = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "densities")
    )

    lower_bounds = np.append(min_weights, -np.inf)
    weights = np.append(min_weights, prior_bias)
    sum_sq_gradients = np.ones(len(lower_bounds))
    for _ in range(_STEPS):
        errors = (
            _sigmoid(
                weights[-1] + np.bincount(rows, weights[terms] * densities, len(labels))
            )
            - labels
        )
        gradients = (
            np.bincount(terms, errors[rows] * densities, len(weights))
            + _LASSO
            + _RIDGE * weights
        )
        gradients[-1] = errors.sum() + weights[-1] - prior_bias
        sum_sq_gradients += gradients**2
        weights = np.maximum(
            weights - gradients / np.sqrt(sum_sq_gradients), lower_bounds
        )
    return weights[:-1], float(weights[-1])


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend ``base_lexicon`` with terms, exceptions and higher weights learned from ``labels`` (``doc_id``, ``toxic``).

    Uses at most ``max_examples`` labelled documents and considers all of their discriminative words and stems. Null
    and conflicting labels are ignored, and examples are deduplicated by id. Returns ``base_lexicon`` unchanged unless
    there are both toxic and clean examples.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_examples)
    examples = materialize(
        sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    toxic_rate = examples.agg(avg(col("label").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return base_lexicon

    known_patterns = {folding().pattern(term) for term in base_lexicon.weights}
    new_terms = [
        term
        for term in _select_candidate_terms(examples, toxic_rate)
        if folding().pattern(term) not in known_patterns
    ]
    terms = [*base_lexicon.weights, *new_terms]
    min_weights = np.array([*base_lexicon.weights.values(), *[0.0] * len(new_terms)])
    base_lexicon = replace(
        base_lexicon,
        exceptions=(
            *base_lexicon.exceptions,
            *_find_benign_phrases(examples, terms, base_lexicon),
        ),
    )
    weights, bias = _fit_logistic_regression(
        _compute_term_densities(examples, terms, base_lexicon),
        min_weights,
        base_lexicon.bias,
    )
    return replace(
        base_lexicon,
        weights={term: float(w) for term, w in zip(terms, weights) if w},
        bias=bias,
    )


def with_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``n_toxic_terms``, the number of lexicon matches. Reads only ``text``.

    Texts without matches, including null and empty ones, are scored from the lexicon's bias alone. Each text is matched
    in full by a single task, however long it is. Rows are scored independently, existing columns pass through unless
    they share a name with an output column, and empty input gives empty output.
    """
    normalize = folding()
    weights = np.array(list(lexicon.weights.values()), float)

    def score_texts(batches: Iterator[pa.Array]) -> Iterator[dict]:
        matcher = LexiconMatcher(list(lexicon.weights), lexicon.exceptions, normalize)
        for texts in batches:
            matches = [matcher.find(text) for text in to_object_array(texts)]
            raw_scores = np.array(
                [
                    weights[hits].sum() / (1 + n_words / lexicon.pivot_words)
                    for hits, n_words in matches
                ]
            )
            yield {
                "toxicity": _sigmoid(lexicon.bias + raw_scores),
                "n_toxic_terms": [len(hits) for hits, _ in matches],
            }

    return docs.withColumns(
        compute_text_columns(score_texts, "toxicity double, n_toxic_terms long")
    )
