import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rollgap.llm.masked_lm import train_masked_model, with_pseudo_likelihood
from rollgap.llm.window_network import (
    BRANCHING_FACTORS,
    N_LEAVES,
    WindowNetwork,
    TokenBatch,
    compute_branch_probabilities,
)
from rollgap.llm.words import TokenizedTexts
from tests.llm.corpus import row_counts, make_df, edge_case_documents, split_words

VOCABULARY = [f"word{i}" for i in range(50)]


def random_walk_words(seed):
    """Generate 80 words by a random walk that advances one or two vocabulary positions per step."""
    rng = random.Random(seed)
    return [
        VOCABULARY[i % 50]
        for i in np.cumsum([rng.randrange(50), *rng.choices([1, 2], k=79)])
    ]


WORD_COUNTS = Counter(word for seed in range(600) for word in random_walk_words(seed))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, " ".join(random_walk_words(i))) for i in range(600)] + [
        (None, None),
        (1, ""),
    ]
    return train_masked_model(make_df(spark, rows), batch_words=128, listed_words=40)


def log_probabilities(model, words, counts=WORD_COUNTS):
    """Yield each word's log probability using a word-by-word reference forward pass and raw training word counts."""

    def encode(tokens):
        return model.tree.value.look_up(
            TokenizedTexts.of(pa.array([" ".join(tokens)]))
        )[:2]

    leaf_counts = np.zeros(BRANCHING_FACTORS)
    leaf_counts[4:, :, 2:] = 1 / leaf_counts[0, 0, 2:].size
    np.add.at(leaf_counts.reshape(-1), encode(counts)[1], list(counts.values()))
    levels = [
        leaf_counts.sum(axis=tuple(range(depth + 1, leaf_counts.ndim)))
        for depth in range(leaf_counts.ndim)
    ]
    (symbols, leaves), (embeddings, position_weights, output_weights) = (
        encode(words),
        model.network.layers(),
    )
    vectors = [
        sum(embeddings[index] for index in indices)
        for indices in [[0] * 3] * 2 + symbols.T.tolist() + [[0] * 3] * 2
    ]
    for i, word in enumerate(words):
        context = vectors[i : i + 2] + vectors[i + 3 : i + 5]
        exp_logits = np.exp(
            output_weights
            @ np.tanh(
                sum(
                    matrix @ vector for matrix, vector in zip(position_weights, context)
                )
            )
        )
        path = np.unravel_index(leaves[i], BRANCHING_FACTORS)
        probability = counts.get(word.lower(), 1) / max(leaf_counts[path], 1)
        for depth, level in enumerate(levels):
            branch_weights = (
                level[path[:depth]]
                * exp_logits.reshape(-1, 8)[[0, 1 + path[0], *range(9, 14)][depth]]
            )
            probability *= branch_weights[path[depth]] / branch_weights.sum()
        yield math.log(probability)


def test_held_out_texts_have_much_lower_perplexity_than_shuffled_texts(spark, model):
    rows = [(1, " ".join(random_walk_words(-seed))) for seed in range(1000, 1020)]
    rows += [
        (0, " ".join(random.Random(0).sample(text.split(), 80))) for _, text in rows
    ]
    scored_rows = with_pseudo_likelihood(make_df(spark, rows), model).collect()
    assert max(row.perplexity for row in scored_rows if row.doc_id) < 5
    assert min(row.perplexity for row in scored_rows if not row.doc_id) > 50


def test_masked_word_distribution_depends_on_left_and_right_context(model):
    def compute_probability(left, word, right):
        return math.exp(list(log_probabilities(model, [*left, word, *right]))[2])

    left, right = VOCABULARY[10:12], VOCABULARY[13:15]
    assert (
        0.95 < sum(compute_probability(left, word, right) for word in VOCABULARY) <= 1
    )
    in_context_probability = compute_probability(left, "word12", right)
    assert in_context_probability > 2 * compute_probability(
        VOCABULARY[30:32], "word12", right
    )
    assert in_context_probability > 2 * compute_probability(
        left, "word12", VOCABULARY[30:32]
    )


def test_log_likelihood_sums_over_all_words_for_edge_cases(spark, model):
    rows = [(1, " ".join(random_walk_words(1))), *edge_case_documents()]
    scored_rows = with_pseudo_likelihood(make_df(spark, rows), model).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in scored_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text in rows
    )
    for row in scored_rows:
        assert math.isfinite(row.log_likelihood) and (row.perplexity is None) == (
            row.n_tokens == 0
        )
        if row.n_tokens < 100:
            assert row.log_likelihood == pytest.approx(
                sum(log_probabilities(model, split_words(row.text))), rel=1e-4
            )


def test_dropping_text_column_does_not_change_scores(spark, model, either_join):
    docs_df = make_df(
        spark,
        [(1, " ".join(random_walk_words(1)))] * 2 + [(None, "word7 unseen"), (2, None)],
    ).select("doc_id", "text")
    full_df, scores_df = (
        with_pseudo_likelihood(docs_df, model, keep_text) for keep_text in (True, False)
    )
    assert scores_df.columns == ["doc_id", "n_tokens", "log_likelihood", "perplexity"]
    assert row_counts(scores_df) == row_counts(full_df, *scores_df.columns)
    assert row_counts(
        with_pseudo_likelihood(docs_df.select("text"), model, keep_text=False)
    ) == row_counts(scores_df.drop("doc_id"))


def test_rare_words_outside_shortlist_keep_individual_counts(spark):
    counts = Counter({f"{n}-times": n for n in range(1, 61)})
    words = random.Random(0).sample(list(counts.elements()), counts.total())
    rows = [
        (start, " ".join(words[start : start + 30]))
        for start in range(0, len(words), 30)
    ]
    small_vocab_model = train_masked_model(
        make_df(spark, rows), steps=1, listed_words=5
    )
    assert sorted(row.n for row in small_vocab_model.rare_words.collect()) == list(
        range(2, 56)
    )

    docs_df = make_df(spark, [*rows, *rows[:3], (None, "unseen 7-TIMES")]).selectExpr(
        "*", "1 AS digest", "2 AS n_tokens"
    )
    scored_rows = with_pseudo_likelihood(docs_df, small_vocab_model).collect()
    assert len(scored_rows) == len(rows) + 4
    for row in scored_rows:
        assert (row.digest, row.n_tokens) == (1, len(row.text.split()))
        assert row.log_likelihood == pytest.approx(
            sum(log_probabilities(small_vocab_model, row.text.split(), counts)), 1e-5
        )


def test_rare_words_with_same_suffix_are_ranked_by_context(spark):
    templates = ["north wind {} south sea", "red fox {} blue hen"]
    rows = [(n, " ".join(random_walk_words(n))) for n in range(200)]
    rows += [
        (-n, templates[n % 2].format(["zorbing", "quilting"][n % 2]))
        for n in range(1, 25)
    ]
    trained_model = train_masked_model(
        make_df(spark, rows), epochs=2, steps=1, batch_words=128, listed_words=50
    )
    assert (
        len(
            trained_model.tree.value.look_up(
                TokenizedTexts.of(pa.array(["zorbing quilting"]))
            ).unlisted[0]
        )
        == 2
    )
    eval_rows = [
        (0, template.format(word))
        for template in templates
        for word in ("zorbing", "quilting")
    ]
    scores = {
        row.text: row.log_likelihood
        for row in with_pseudo_likelihood(
            make_df(spark, eval_rows), trained_model
        ).collect()
    }
    first_correct, first_swapped, second_swapped, second_correct = (
        scores[text] for _, text in eval_rows
    )
    assert first_correct > first_swapped + 1 and second_correct > second_swapped + 1


def test_scores_are_independent_of_partition_count(spark):
    docs_df = make_df(
        spark,
        [(i, " ".join(random_walk_words(i))) for i in range(300)]
        + edge_case_documents(),
    )

    def train_and_score(n_partitions):
        trained_model = train_masked_model(
            docs_df.repartition(n_partitions),
            steps=2,
            batch_words=512,
            shard_words=10_000,
        )
        return {
            row.text: row.log_likelihood
            for row in with_pseudo_likelihood(docs_df, trained_model).collect()
        }

    assert train_and_score(4) == pytest.approx(train_and_score(32), rel=1e-6)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(2, 4)
    weights, direction = rng.normal(0, 0.3, (2, len(network.weights)))
    batch = TokenBatch(
        rng.integers(0, 9, (3, 50)), rng.integers(0, N_LEAVES, 50), rng.random(50) < 0.8
    )
    branch_probabilities = compute_branch_probabilities(rng.random(N_LEAVES))
    loss_plus, loss_minus = (
        -replace(network, weights=weights + step * direction)
        .log_probabilities(batch, branch_probabilities)
        .sum()
        for step in (1e-6, -1e-6)
    )
    gradient = replace(network, weights=weights).slopes(batch, branch_probabilities)
    assert gradient @ direction == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-5
    )


def test_empty_corpus_gives_uniform_model(spark):
    uniform_model = train_masked_model(make_df(spark, []), steps=1)
    assert with_pseudo_likelihood(make_df(spark, []), uniform_model).collect() == []
    scored_df = with_pseudo_likelihood(make_df(spark, [(1, "a b")]), uniform_model)
    assert scored_df.first().perplexity == pytest.approx(786_432, rel=1e-4)
