"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the corpus.

``window_network`` predicts each word's leaf in a tree from its left and right context. Frequent words get a dedicated
leaf. All others are hashed into 786,432 additional leaves, and words that collide split the leaf's probability in
proportion to their counts. The number of distinct words is unbounded: counts for the frequent (in-vocabulary) words are
broadcast, and counts for the out-of-vocabulary (OOV) words are stored in a table that is joined during scoring. Words
are split on ASCII whitespace and lowercased.

Every word of every document is counted and used for training. Documents are sharded and sorted by hash, so the model
does not depend on the input partitioning. Each task runs gradient descent on one shard, and Spark averages the
resulting weights (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    log,
    monotonically_increasing_id,
    try_divide,
    xxhash64,
)

from rollgap.llm.tasks import (
    iter_chunks,
    materialize_and_clean_shuffle,
    compute_text_columns,
    sanitize_text,
)
from rollgap.llm.window_network import (
    N_LEAVES,
    N_LIMBS,
    N_SYMBOLS,
    WindowNetwork,
    TokenBatch,
    compute_branch_probabilities,
    rough_exp,
)
from rollgap.llm.word_hashes import hash_words, numbered_by_hash
from rollgap.llm.words import TokenizedTexts, to_list_array, hash_strings, numbered
from rollgap.runtime import broadcast_if_small

MAX_VOCAB_SIZE = 200_000
WORDS_PER_SHARD = 1_500_000

# Each word uses three embedding rows: one for its suffix, one for its prefix, and a dedicated or hashed word row.
_EDGE, _N_AFFIXES = 0, 512
_DEDICATED_SYMBOLS = N_SYMBOLS // 2
_HASHED_SYMBOLS = N_SYMBOLS - _DEDICATED_SYMBOLS - 2 * _N_AFFIXES - 1

# Half of the tree's top-level branches hold the most frequent words, and the other half partition the remaining words
# by suffix. The first leaves of each suffix branch are assigned to its in-vocabulary words by frequency rank.
_TOP_LEVEL_WORDS = N_LIMBS // 2
_LEAVES_PER_BRANCH = N_LEAVES // N_LIMBS
_DEDICATED_LEAVES = _LEAVES_PER_BRANCH // 4
_HASHED_LEAVES = _LEAVES_PER_BRANCH - _DEDICATED_LEAVES

_LEARNING_RATE = 0.1
_SCORING_BATCH_SIZE = 10_000
_WEIGHT_SLICES = 32
_MAX_SHARDS = 8192
_CHUNK_BYTES = 4 << 20
_BYTES_PER_GAIN = 64

# Logarithms are summed across tasks in fixed point with this resolution, so the result is independent of order.
_LOG_UNIT = 2.0**-24


def _affix_buckets(words: pa.Array, *slice_bounds: int) -> np.ndarray:
    codes, affixes = numbered(pc.utf8_slice_codeunits(words, *slice_bounds))
    return (hash_strings(affixes) % _N_AFFIXES).astype(np.int64)[codes]


def _hashed_leaves(hashes, suffixes):
    """Compute leaf indices for words without a dedicated leaf. Accepts NumPy arrays or Spark columns."""
    return (
        (_TOP_LEVEL_WORDS + suffixes % _TOP_LEVEL_WORDS) * _LEAVES_PER_BRANCH
        + _DEDICATED_LEAVES
        + hashes % _HASHED_LEAVES
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    return (hash_words(words) >> 1).view(np.int64)


class EncodedTokens(NamedTuple):
    """Each token's embedding rows, leaf index and log probability within that leaf.

    OOV words are treated as having a count of one. ``unlisted`` holds their hashes, with one list per text.
    """

    symbols: np.ndarray
    leaves: np.ndarray
    log_shares: np.ndarray
    unlisted: pa.ListArray

    def stretches(
        self, row_ids: np.ndarray, radius: int, batch_size: int
    ) -> Iterator[TokenBatch]:
        """Yield all tokens in order, with padding around each text, in batches of ``batch_size`` target positions."""
        positions = np.arange(len(row_ids)) + (row_ids + 1) * radius
        padded_length = positions.max(initial=0) + 1 + radius
        symbols = np.full((len(self.symbols), padded_length), _EDGE)
        leaves = np.full(padded_length, -1)
        for padded, unpadded in zip([*symbols, leaves], [*self.symbols, self.leaves]):
            padded[positions] = unpadded
        for start in range(0, padded_length - 2 * radius, batch_size):
            batch_slice = slice(start, start + batch_size + 2 * radius)
            yield TokenBatch(
                symbols[:, batch_slice],
                np.maximum(leaves[batch_slice], 0),
                leaves[batch_slice] >= 0,
            )


@dataclass(frozen=True)
class WordTree:
    """The vocabulary's ``hashes``, ``leaves`` and ``counts`` by descending frequency, plus the counts of all leaves.

    The hashed leaves of each suffix branch share one pseudocount, which reserves probability for unseen words.
    """

    hashes: pd.Index
    leaves: np.ndarray
    counts: np.ndarray
    leaf_counts: np.ndarray
    shares: list[np.ndarray]

    def look_up(self, tokens: TokenizedTexts) -> EncodedTokens:
        """Encode tokens as inputs for the network and for scoring."""
        words = pc.utf8_lower(tokens.vocabulary)
        hashes = _word_hashes(words)
        suffixes = _affix_buckets(words, -2)
        prefixes = _affix_buckets(words, 0, 2)
        ranks = self.hashes.get_indexer(hashes)
        in_vocab = ranks >= 0
        word_symbols = np.where(
            in_vocab & (ranks < _DEDICATED_SYMBOLS),
            ranks,
            _DEDICATED_SYMBOLS + hashes % _HASHED_SYMBOLS,
        )
        symbols = (
            _EDGE
            + 1
            + np.stack(
                [suffixes, _N_AFFIXES + prefixes, 2 * _N_AFFIXES + word_symbols]
            ).astype(np.int16)
        )
        leaves = _hashed_leaves(hashes, suffixes)
        counts = np.ones(len(hashes))
        leaves[in_vocab], counts[in_vocab] = (
            self.leaves[ranks[in_vocab]],
            self.counts[ranks[in_vocab]],
        )
        log_shares = np.log(counts / np.maximum(self.leaf_counts[leaves], 1))
        codes = tokens.codes.astype(np.intp, copy=False)
        oov_positions = np.flatnonzero(~in_vocab[codes])
        oov_hashes = to_list_array(
            hashes[codes[oov_positions]], oov_positions.searchsorted(tokens.bounds)
        )
        return EncodedTokens(
            symbols.take(codes, axis=1), leaves[codes], log_shares[codes], oov_hashes
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained model. The broadcast ``tree`` and the ``network`` take about 25 MB regardless of corpus size.

    ``rare_words`` grows with the corpus and stays in shared storage. It holds the ``hash`` and count ``n`` of every
    OOV word that occurs more than once.
    """

    tree: Broadcast[WordTree]
    network: WindowNetwork
    rare_words: DataFrame


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        tokens = TokenizedTexts.of(chunk["text"], numbered_by_hash)
        words = pc.utf8_lower(tokens.vocabulary)
        counts = np.bincount(tokens.codes, minlength=len(words))
        word_counts = pa.record_batch(
            {
                "hash": _word_hashes(words),
                "ending": _affix_buckets(words, -2),
                "n": counts,
            }
        )
        yield word_counts.filter(pa.array(counts > 0))


def _build_word_tree(
    texts_df: DataFrame, listed_words: int
) -> tuple[WordTree, DataFrame]:
    """Count all words, and return the vocabulary's tree and the counts of OOV words that occur more than once."""
    counts_df = materialize_and_clean_shuffle(
        texts_df.mapInArrow(_count_words, "hash long, ending long, n long")
        .groupBy("hash", "ending")
        .agg(F.sum("n").alias("n"))
    )
    # Counts summing to N have at most sqrt(2N) distinct values, so collecting a histogram to find the cutoff is cheap.
    histogram = counts_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    oov_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > listed_words
    ]
    in_vocab = col("n") > int(oov_counts.max(initial=0))
    vocab = (
        counts_df.where(in_vocab)
        .toArrow()
        .sort_by([("n", "descending"), ("hash", "ascending")])
    )
    hashes, suffixes, counts = (column.to_numpy() for column in vocab.columns)
    oov_df = counts_df.where(~in_vocab)
    oov_leaf_counts = (
        oov_df.groupBy(_hashed_leaves(col("hash"), col("ending")).cast("int"))
        .sum("n")
        .toArrow()
    )

    ranks = np.arange(len(counts))
    branches = np.where(
        ranks < _TOP_LEVEL_WORDS, ranks, _TOP_LEVEL_WORDS + suffixes % _TOP_LEVEL_WORDS
    )
    branch_ranks = pd.Series(branches).groupby(branches).cumcount().to_numpy()
    leaves = np.where(
        branch_ranks < _DEDICATED_LEAVES,
        branches * _LEAVES_PER_BRANCH + branch_ranks,
        _hashed_leaves(hashes, suffixes),
    )
    leaf_counts = np.bincount(leaves, counts, N_LEAVES).astype(np.float32)
    leaf_counts[oov_leaf_counts[0].to_numpy()] += oov_leaf_counts[1].to_numpy()
    leaf_counts.reshape(-1, _LEAVES_PER_BRANCH)[
        _TOP_LEVEL_WORDS:, _DEDICATED_LEAVES:
    ] += (1 / _HASHED_LEAVES)
    tree = WordTree(
        pd.Index(hashes),
        leaves,
        counts,
        leaf_counts,
        compute_branch_probabilities(leaf_counts),
    )
    return tree, oov_df.where("n > 1").select("hash", "n")


def _train_on_shards(
    shards_df: DataFrame,
    tree: Broadcast[WordTree],
    initial_network: WindowNetwork,
    batch_words: int,
) -> WindowNetwork:
    """Run Adagrad on each partition from the initial weights, and average the results weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = initial_network.weights.copy()
        scratch = np.empty_like(initial_network.weights)
        network = replace(initial_network, weights=weights)
        squared_grad_sum = np.ones_like(weights)
        n_tokens = 0
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            tokens = TokenizedTexts.of(chunk["text"], numbered_by_hash)
            for token_batch in tree.value.look_up(tokens).stretches(
                tokens.owners(), network.radius, batch_words
            ):
                gradients = network.slopes(token_batch, tree.value.shares, rough_exp)
                squared_grad_sum += np.square(gradients, out=scratch)
                gradients /= np.sqrt(squared_grad_sum, out=scratch)
                weights -= np.multiply(gradients, _LEARNING_RATE, out=gradients)
            n_tokens += len(tokens.codes)
        if n_tokens:
            slices = np.array_split(weights.astype(float), _WEIGHT_SLICES)
            yield pa.record_batch(
                {
                    "slice": range(len(slices)),
                    "weights": slices,
                    "n": [float(n_tokens)] * len(slices),
                }
            )

    weighted_mean = Summarizer.mean(array_to_vector(col("weights")), col("n")).alias(
        "mean"
    )
    shard_weights_df = shards_df.mapInArrow(
        train_partition, "slice long, weights array<double>, n double"
    )
    if not (
        slices := materialize_and_clean_shuffle(
            shard_weights_df.groupBy("slice").agg(weighted_mean)
        ).collect()
    ):
        return initial_network
    weights = np.concatenate(
        [row.mean.toArray() for row in sorted(slices, key=lambda row: row.slice)]
    )
    return replace(initial_network, weights=weights.astype(np.float32))


def train_masked_model(
    docs: DataFrame,
    radius: int = 2,
    width: int = 16,
    epochs: int = 1,
    steps: int = 3,
    batch_words: int = 4096,
    listed_words: int = MAX_VOCAB_SIZE,
    shard_words: int = WORDS_PER_SHARD,
) -> MaskedLanguageModel:
    """Train on all of ``text``, with ``radius`` context words on each side of the mask and ``width`` hidden units.

    Each epoch processes the documents in ``steps`` subsets. Each subset is partitioned into shards of about
    ``shard_words`` words by a hash of the text and, if present, ``doc_id``, and the shards' weights are averaged. Up to
    ``listed_words`` of the most frequent words form the broadcast vocabulary, and the rest are looked up with a join;
    every word keeps its own count.

    Null texts are treated as empty, and duplicate rows are not removed. Each text is processed by a single task,
    however long it is. If the corpus has no words, all hashed leaves are equally likely. The same rows produce the same
    model regardless of partitioning.
    """
    tree, rare_words = _build_word_tree(docs.select(sanitize_text()), listed_words)
    n_shards = min(
        int(tree.leaf_counts.sum(dtype=float) / steps / shard_words) + 1, _MAX_SHARDS
    )
    tree = docs.sparkSession.sparkContext.broadcast(tree)
    network = WindowNetwork.untrained(radius, width)
    # Hash the raw text so that each step only has to validate the encoding of its own subset.
    doc_hash = xxhash64(
        *{"doc_id"} & {*docs.columns}, expr("coalesce(string(text), '')")
    )
    texts_df = docs.select(sanitize_text(), doc_hash.alias("lot"))
    for step in range(epochs * steps):
        shard_id = expr(f"int(pmod(lot div {steps}, {n_shards}))")
        shards_df = texts_df.where(
            f"pmod(lot, {steps}) = {step % steps}"
        ).repartitionById(n_shards, shard_id)
        network = _train_on_shards(
            shards_df.sortWithinPartitions("lot").select("text"),
            tree,
            network,
            batch_words,
        )
    return MaskedLanguageModel(tree, network, rare_words)


def _in_vocab_score_columns(
    tree: Broadcast[WordTree], network: WindowNetwork
) -> dict[str, Column]:
    """Build the ``n_tokens``, ``log_likelihood`` and ``unlisted`` (OOV word hashes) columns for ``text``.

    The log-likelihood assumes a count of one for every OOV word.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in batches:
            tokens = TokenizedTexts.of(texts, numbered_by_hash)
            encoded = tree.value.look_up(tokens)
            row_ids = tokens.owners()
            offset = 0
            for token_batch in encoded.stretches(
                row_ids, network.radius, _SCORING_BATCH_SIZE
            ):
                is_word = token_batch.is_word[network.radius : -network.radius]
                log_probs = network.log_probabilities(token_batch, tree.value.shares)[
                    is_word
                ]
                encoded.log_shares[offset : offset + len(log_probs)] += log_probs
                offset += len(log_probs)
            log_likelihoods = np.bincount(
                row_ids, encoded.log_shares, len(texts)
            ).astype(float)
            yield {
                "n_tokens": tokens.counts(),
                "log_likelihood": log_likelihoods,
                "unlisted": encoded.unlisted,
            }

    return compute_text_columns(
        score_batches,
        "n_tokens long, log_likelihood double, unlisted array<long>",
        _CHUNK_BYTES,
    )


def with_pseudo_likelihood(
    docs: DataFrame, model: MaskedLanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (the sum of ln P(word | context) over all words) and ``perplexity``.

    Unseen words are scored as if they had a count of one. A null or blank text has no tokens, a log-likelihood of 0 and
    a null perplexity. Each text is scored by a single task, however long it is. Rows are scored independently, other
    columns pass through unless their names collide with the new ones, and empty input produces an empty result.

    The documents are read once and materialized with their scores; the text is dropped if ``keep_text`` is false. Only
    OOV words are then joined to their counts. That join has no hot keys, since frequent words are in the vocabulary.
    """
    # Alias input columns by position, since their names may be arbitrary or duplicated.
    original_names = {f"_{index}": name for index, name in enumerate(docs.columns)}
    dropped_cols = {
        "n_tokens",
        "log_likelihood",
        "perplexity",
        *([] if keep_text else ["text"]),
    }
    passthrough_cols = [
        alias
        for alias, name in original_names.items()
        if name.lower() not in dropped_cols
    ]
    score_cols = {
        **_in_vocab_score_columns(model.tree, model.network),
        "number": monotonically_increasing_id(),
    }
    scored_df = materialize_and_clean_shuffle(
        docs.select("text", "*")
        .toDF("text", *original_names)
        .withColumns(score_cols)
        .select(*passthrough_cols, *score_cols)
    )
    oov_corrections_df = (
        scored_df.select("number", explode("unlisted").alias("hash"))
        .join(model.rare_words, "hash")
        .groupBy("number")
        .agg((F.sum((log("n") / _LOG_UNIT).cast("long")) * _LOG_UNIT).alias("gain"))
    )
    if keep_text:
        oov_corrections_df = broadcast_if_small(
            materialize_and_clean_shuffle(oov_corrections_df),
            scored_df.count() * _BYTES_PER_GAIN,
        )

    return scored_df.join(oov_corrections_df, "number", "left").select(
        *(col(alias).alias(original_names[alias]) for alias in passthrough_cols),
        "n_tokens",
        (log_likelihood := expr("log_likelihood + coalesce(gain, 0)")).alias(
            "log_likelihood"
        ),
        exp(-try_divide(log_likelihood, "n_tokens")).alias("perplexity"),
    )
