"""Document scoring by masked pseudo-likelihood, using a model trained on the whole corpus.

Each word is masked in turn and predicted from its left and right context, and the log-probabilities are
summed (Salazar et al., 2020). Tasks hold a bounded vocabulary with one output class per word.
Out-of-vocabulary (OOV) words use hashed embeddings as context. As targets they share one class, whose
probability is divided in proportion to their exact counts, which are joined from a separate DataFrame.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import (
    to_list_array,
    apply_text_udf,
    rebatch_by_bytes,
    to_struct_array,
    sanitise_text,
)
from gaugehouse.llm.corpus import unique_column_name
from gaugehouse.llm.window_network import CONTEXT_RADIUS, EMBEDDING_DIM, WindowNetwork
from gaugehouse.llm.words import Words, sum_by_group, hash_words
from gaugehouse.sources.scratch import materialize

_NUM_INPUT_BUCKETS = 1 << 16
_TRAINING_BATCH, _SCORING_BATCH = 512, 2048
_LEARNING_RATE = 0.2
_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_WEIGHTS_PER_BLOCK = 1 << 14
_PARTIAL_SCORE_SCHEMA = "n_tokens long, total double, unlisted array<long>"


@dataclass(frozen=True)
class Predictor:
    """Masked word predictor. A word's class is its index in the sorted ``hashes``; OOV words share an extra class.

    ``log_share`` is the log-probability, within the OOV class, of a word that occurs once. The ``weights``
    are sent to tasks in half precision.
    """

    hashes: np.ndarray
    log_share: float
    network: WindowNetwork
    weights: np.ndarray

    @cached_property
    def working_weights(self) -> np.ndarray:
        return self.weights.astype(np.float32)

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to class ids."""
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(
            np.append(self.hashes, 0)[indices] == hashes, indices, len(self.hashes)
        )

    def windows(
        self,
        words: Words,
        hashes: np.ndarray,
        masked_indices: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple]:
        """Yield batches of context ids and target classes for masked words, given ``hashes`` of ``words.vocabulary``."""
        class_ids = self.classes(hashes)
        padding_id = self.network.edge
        num_buckets = self.network.spare
        input_ids = (
            np.where(
                class_ids < len(self.hashes),
                class_ids,
                padding_id + 1 + hashes % num_buckets,
            )
            if num_buckets
            else class_ids
        )
        positions = np.arange(len(words.codes)) + CONTEXT_RADIUS * (words.owners + 1)
        padded_ids = np.full(
            len(positions) + CONTEXT_RADIUS * (words.n_texts + 1), padding_id
        )
        padded_ids[positions] = input_ids[words.codes]
        for start in range(0, len(masked_indices), batch_size):
            target_indices = masked_indices[start : start + batch_size]
            yield padded_ids[
                positions[target_indices, None] + _CONTEXT_OFFSETS
            ], class_ids[words.codes[target_indices]]


@dataclass(frozen=True)
class MaskedLanguageModel:
    """The ``predictor`` sent to tasks, plus the ``hash`` and ``count`` of each repeated OOV word (``unlisted``)."""

    predictor: Predictor
    unlisted: DataFrame


def train_language_model(
    docs_df: DataFrame,
    listed_words: int = 200_000,
    mask_rate: float = 0.15,
    epochs: int = 1,
    merges: int = 4,
) -> MaskedLanguageModel:
    """Count word frequencies and train the network on the whole corpus.

    All words are counted, but only the ``listed_words`` most frequent are collected to the driver. Each epoch
    predicts a random ``mask_rate`` fraction of each text's words. Tasks train model replicas on their own
    partitions, and Spark averages the replicas ``merges`` times per epoch (McDonald et al., 2010), so the
    weights are exactly reproducible only with the same partitioning.
    """
    texts_df = docs_df.select(sanitise_text().alias("text"))
    counts_by_hash = texts_df.mapInArrow(_count_words, "hash long, count long").groupBy(
        "hash"
    )
    word_counts_df = materialize(counts_by_hash.agg(F.sum("count").alias("count")))
    model = _init_model(word_counts_df, listed_words)
    predictor = model.predictor
    # Each replica emits a delta for every weight, so run only one replica per core.
    num_replicas = docs_df.sparkSession.sparkContext.defaultParallelism
    for step in range(epochs * merges):
        shard_df = texts_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(merges)) == step % merges
        ).coalesce(num_replicas)
        deltas_df = shard_df.mapInArrow(
            partial(_train_replica, predictor, mask_rate, step),
            "block long, seen long, changes binary",
        )
        predictor = replace(
            predictor, weights=_average_replica_weights(predictor.weights, deltas_df)
        )
    return replace(model, predictor=predictor)


def score_likelihood(
    docs_df: DataFrame, model: MaskedLanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add ``n_tokens``, ``log_pseudo_likelihood`` and per-token ``pseudo_perplexity`` columns to ``docs_df``.

    Every word is scored as a token, and words unseen in training get a count of 1. Null or empty text has
    no tokens, a log-likelihood of 0 and a null perplexity. Document ids may be duplicated or missing.
    If ``keep_text`` is false, ``text`` is dropped from the result and is neither materialized nor shuffled.
    """
    score_col, row_id_col, correction_col = (
        unique_column_name(docs_df, name) for name in ("score", "number", "gain")
    )
    partial_score = apply_text_udf(
        partial(_score_batch, model.predictor), "text", _PARTIAL_SCORE_SCHEMA
    )
    scored_df = docs_df.withColumns(
        {score_col: partial_score, row_id_col: F.monotonically_increasing_id()}
    )
    # Materialize so the generated row id is a stable join key for the OOV count corrections.
    materialized_df = materialize(scored_df if keep_text else scored_df.drop("text"))
    oov_tokens_df = materialized_df.select(
        row_id_col, F.explode(f"{score_col}.unlisted").alias("hash")
    ).join(model.unlisted, "hash")
    corrections_df = oov_tokens_df.groupBy(row_id_col).agg(
        F.sum(F.log("count").cast("decimal(8, 6)")).cast("double").alias(correction_col)
    )

    n_tokens = F.col(f"{score_col}.n_tokens")
    log_likelihood = F.col(f"{score_col}.total") + F.zeroifnull(correction_col)
    perplexity = F.exp(-F.try_divide(log_likelihood, n_tokens))
    output_columns = {
        "n_tokens": n_tokens,
        "log_pseudo_likelihood": log_likelihood,
        "pseudo_perplexity": perplexity,
    }
    return (
        materialized_df.join(corrections_df, row_id_col, "left")
        .withColumns(output_columns)
        .drop(score_col, row_id_col, correction_col)
    )


def _average_replica_weights(weights: np.ndarray, copies: DataFrame) -> np.ndarray:
    """Return ``weights`` plus the mean replica delta, weighted by the number of words each replica trained on."""
    block_means = (
        copies.groupBy("block")
        .applyInArrow(_mean_weight_delta, "block long, mean binary")
        .toArrow()
        .sort_by("block")
    )
    delta = np.frombuffer(b"".join(block_means["mean"].to_pylist()), np.float32)
    return (weights + delta).astype(weights.dtype) if len(delta) else weights


def _mean_weight_delta(copies: pa.Table) -> pa.Table:
    deltas = np.frombuffer(b"".join(copies["changes"].to_pylist()), np.float16).reshape(
        len(copies), -1
    )
    example_counts = copies["seen"].to_numpy()
    # Sort the terms so the floating-point sum does not depend on the order in which replicas arrive.
    mean = (
        np.sort(deltas * example_counts[:, None], axis=0).sum(axis=0)
        / example_counts.sum()
    )
    return pa.table(
        {"block": copies["block"][:1], "mean": [mean.astype(np.float32).tobytes()]}
    )


def _init_model(word_counts_df: DataFrame, listed_words: int) -> MaskedLanguageModel:
    sort_key = ("count", "descending")
    # A corpus of n words has fewer than sqrt(2n) distinct word frequencies, so this is safe to collect.
    histogram = (
        word_counts_df.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([sort_key])
    )
    frequencies = histogram["count"].to_numpy()
    words_per_frequency = histogram["words"].to_numpy()
    # Words with the same frequency are either all included in the vocabulary or all excluded.
    max_oov_count = frequencies[np.cumsum(words_per_frequency) > listed_words].max(
        initial=0
    )
    vocabulary = (
        word_counts_df.filter(F.col("count") > int(max_oov_count))
        .toArrow()
        .sort_by("hash")
    )

    counts = vocabulary["count"].to_numpy()
    # Add a pseudocount of 1 to account for words that are not in the corpus.
    oov_total = frequencies @ words_per_frequency - counts.sum() + 1
    network = WindowNetwork.for_counts(
        np.append(counts, oov_total), _NUM_INPUT_BUCKETS if max_oov_count else 0
    )
    weights = network.initial_weights().astype(np.float16)
    predictor = Predictor(
        vocabulary["hash"].to_numpy(), -np.log(oov_total), network, weights
    )
    return MaskedLanguageModel(
        predictor, word_counts_df.filter(F.col("count").between(2, int(max_oov_count)))
    )


def _hash_vocabulary(words: Words) -> np.ndarray:
    return hash_words(words.vocabulary).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, 4 << 20):
        words = Words.of(batch["text"])
        yield pa.record_batch(
            {"hash": _hash_vocabulary(words), "count": np.bincount(words.codes)}
        )


def _train_replica(
    model: Predictor, mask_rate: float, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad over one partition, yielding weight ``changes`` per ``block`` and the example count (``seen``)."""
    initial_weights = model.working_weights.reshape(-1, EMBEDDING_DIM)
    weights = initial_weights.copy()
    squared_grad_sums = np.ones_like(initial_weights)
    num_examples = 0
    rng = np.random.default_rng(seed)
    for batch in rebatch_by_bytes(batches):
        words = Words.of(batch["text"])
        masked_indices = rng.permutation(
            np.flatnonzero(rng.random(len(words.codes)) < mask_rate)
        )
        num_examples += len(masked_indices)
        for window in model.windows(
            words, _hash_vocabulary(words), masked_indices, _TRAINING_BATCH
        ):
            row_indices, gradient = model.network.sparse_gradient(weights, *window)
            squared_grad_sums[row_indices] = updated_sums = (
                squared_grad_sums.take(row_indices, axis=0) + gradient**2
            )
            weights[row_indices] = weights.take(
                row_indices, axis=0
            ) + _LEARNING_RATE * gradient / np.sqrt(updated_sums)
    if num_examples:
        deltas = (weights - initial_weights).astype(np.float16).ravel()
        for block_id, block_deltas in enumerate(
            np.array_split(deltas, 1 + len(deltas) // _WEIGHTS_PER_BLOCK)
        ):
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "seen": [num_examples],
                    "changes": [block_deltas.tobytes()],
                }
            )


def _score_batch(model: Predictor, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    hashes = _hash_vocabulary(words)
    windows = model.windows(words, hashes, np.arange(len(words.codes)), _SCORING_BATCH)
    predict = partial(model.network.log_probabilities, model.working_weights)
    class_log_probs = np.concatenate([[], *(predict(*window) for window in windows)])
    is_oov = (model.classes(hashes) == len(model.hashes))[words.codes]
    log_likelihoods = sum_by_group(
        words.owners, class_log_probs + is_oov * model.log_share, len(texts)
    )
    oov_hashes = to_list_array(
        hashes[words.codes[is_oov]], words.owners[is_oov], len(texts)
    )
    return to_struct_array(
        n_tokens=words.counts(), total=log_likelihoods, unlisted=oov_hashes
    )
