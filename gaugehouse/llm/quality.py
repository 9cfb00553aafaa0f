"""Quality filtering with count-based heuristics followed by a calibrated classifier with fixed thresholds.

The classifier is a logistic regression on hashed words, word bigrams and character n-grams. Feature
counts are normalised by word count, so length alone does not affect the score. Platt scaling, fitted
on out-of-fold predictions, converts the margin to a probability.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import apply_text_udf, to_struct_array
from gaugehouse.llm.corpus import sample_labelled_documents, with_struct_fields
from gaugehouse.llm.words import WORD_PATTERN, Words, subword_features, sum_by_group

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_THRESHOLD = 0.5
HIGH_THRESHOLD = 0.9
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NUM_BUCKETS = 1 << 18
_NGRAM_LENGTHS = range(1, 5)
_NUM_FOLDS = 4
_RESULT_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"

TrainingExample = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hash bucket and a bias, calibrated to give the log-odds of good quality."""

    weights: np.ndarray
    bias: float


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train a quality classifier on ``docs`` and ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    The training sample is limited to ``max_documents`` labelled texts and ``max_bytes``. Unless both classes
    are present, the model always predicts the smoothed positive rate, which is 0.5 with no examples.
    """
    sample = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    vectors = apply_text_udf(
        _build_feature_vectors, "text", "buckets array<int>, shares array<float>"
    )
    table = with_struct_fields(sample, vectors).drop("text").toArrow()
    examples = [
        (buckets.values.to_numpy(), frequencies.values.to_numpy(), label.as_py())
        for buckets, frequencies, label in zip(
            table["buckets"], table["shares"], table["label"], strict=True
        )
    ]
    return _fit_calibrated_model(
        [examples[index] for index in np.argsort(table["draw"].to_numpy())]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep_threshold: float = KEEP_THRESHOLD,
    high_threshold: float = HIGH_THRESHOLD,
) -> DataFrame:
    """Add the following quality columns to ``docs``. Reads only ``text`` and requires no shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: fewer than 20 words (including null or empty text), or more than 30% repeated words;
    - ``probability`` of good quality, and its ``grade``: 'low' below ``keep_threshold``, 'high' at or
      above ``high_threshold``, and 'medium' otherwise;
    - ``kept``: passes the heuristics and is not graded 'low'.
    """
    scored = with_struct_fields(
        docs, apply_text_udf(partial(_score_batch, model), "text", _RESULT_SCHEMA)
    )
    n_words = F.col("n_words")
    probability = F.col("probability")
    fails_heuristics = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    grade = (
        F.when(probability < keep_threshold, "low")
        .when(probability < high_threshold, "medium")
        .otherwise("high")
    )
    return scored.withColumns(
        {
            "grade": grade,
            "base_failed": fails_heuristics,
            "kept": ~fails_heuristics & (probability >= keep_threshold),
        }
    )


def _score_batch(model: QualityModel, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    return to_struct_array(
        n_words=words.counts(),
        word_chars=words.totals(pc.utf8_length(words.vocabulary).to_numpy()).astype(
            np.int64
        ),
        n_symbols=pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
        probability=_sigmoid(model.bias + _compute_margins(words, model.weights)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.values, WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = _encode_pairs(
        text_indices,
        lines.values.filter(has_word).dictionary_encode().indices.to_numpy(),
    )
    first_indices = np.unique(codes, return_index=True)[1]
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated 8-grams, encoded exactly by pairing words, then bigrams, then 4-grams."""
    codes = words.codes
    for ngram_size in (1, 2, 4):
        codes = _encode_pairs(codes[:-ngram_size], codes[ngram_size:])
    starts = words.window_starts(8)
    starts = starts[np.bincount(codes)[codes[starts]] > 1]
    per_text_codes = _encode_pairs(words.owners[starts], codes[starts])
    starts = starts[np.bincount(per_text_codes)[per_text_codes] > 1]
    newly_covered = np.minimum(np.diff(starts, prepend=-8), 8)
    return sum_by_group(words.owners[starts], newly_covered, words.n_texts).astype(
        np.int64
    )


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode (left, right) pairs, giving each distinct pair its own dense integer code."""
    return pc.dictionary_encode(left.astype(np.int64) << 32 | right).indices.to_numpy()


def _to_bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_BUCKETS - 1)


def _bigram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each word bigram."""
    starts = words.window_starts(2)
    return words.owners[starts], _to_bucket_indices(words.run_hashes(2)[starts])


def _compute_margins(words: Words, weights: np.ndarray) -> np.ndarray:
    """Compute the dot product of ``weights`` and each text's feature vector without building the vector."""
    vocab_size = len(words.vocabulary)
    features = subword_features(words.vocabulary, _NGRAM_LENGTHS)
    word_scores = sum(
        sum_by_group(word_ids, weights[_to_bucket_indices(hashes)], vocab_size)
        for word_ids, hashes in features
    )
    text_indices, bigram_buckets = _bigram_features(words)
    totals = words.totals(word_scores) + sum_by_group(
        text_indices, weights[bigram_buckets], words.n_texts
    )
    return totals / np.maximum(words.counts(), 1)


def _build_feature_vectors(texts: pa.Array) -> pa.Array:
    buckets, frequencies = [], []
    for index in range(len(texts)):
        words = Words.of(texts[index : index + 1])
        word_counts = np.bincount(words.codes)
        word_ids, hashes = map(
            np.concatenate, zip(*subword_features(words.vocabulary, _NGRAM_LENGTHS))
        )
        bigram_buckets = _bigram_features(words)[1]
        unique_buckets, inverse = np.unique(
            np.concatenate([_to_bucket_indices(hashes), bigram_buckets]),
            return_inverse=True,
        )
        counts = sum_by_group(
            inverse,
            np.concatenate([word_counts[word_ids], np.ones(len(bigram_buckets))]),
            len(unique_buckets),
        )
        buckets.append(unique_buckets.astype(np.int32))
        frequencies.append((counts / max(len(words.codes), 1)).astype(np.float32))
    return to_struct_array(
        buckets=pa.array(buckets, pa.list_(pa.int32())),
        shares=pa.array(frequencies, pa.list_(pa.float32())),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _fit_calibrated_model(examples: list[TrainingExample]) -> QualityModel:
    """Fit one logistic regression per fold, average the weights and calibrate on the out-of-fold margins."""
    labels = np.array([label for *_, label in examples])
    if len(set(labels)) < 2:
        return QualityModel(
            np.zeros(_NUM_BUCKETS, np.float32),
            np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
        )
    mean_weights, margins = np.zeros(_NUM_BUCKETS), []
    for start, end in pairwise(
        np.linspace(0, len(examples), _NUM_FOLDS + 1).astype(int)
    ):
        weights = _fit_logistic_regression(examples[:start] + examples[end:])
        margins += [
            weights[buckets] @ frequencies
            for buckets, frequencies, _ in examples[start:end]
        ]
        mean_weights += weights / _NUM_FOLDS
    slope, bias = _fit_platt_scaling(np.array(margins), labels)
    return QualityModel((slope * mean_weights).astype(np.float32), bias)


def _fit_logistic_regression(
    examples: list[TrainingExample], min_updates: int = 6000, learning_rate: float = 0.5
) -> np.ndarray:
    """Fit a logistic regression with AdaGrad. The spaces padding each word act as the intercept feature."""
    weights = np.zeros(_NUM_BUCKETS)
    squared_grad_sums = np.full(_NUM_BUCKETS, 0.1)
    for buckets, frequencies, label in examples * -(
        -min_updates // max(len(examples), 1)
    ):
        buckets = buckets.astype(np.intp)
        active_weights = weights[buckets]
        gradient = (_sigmoid(active_weights @ frequencies) - label) * frequencies
        squared_grad_sums[buckets] = updated_sums = (
            squared_grad_sums[buckets] + gradient**2
        )
        weights[buckets] = active_weights - learning_rate * gradient / np.sqrt(
            updated_sums
        )
    return weights


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log-odds (Platt, 1999) using damped Newton steps."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.zeros(2)
    for _ in range(30):
        fitted = _sigmoid(design @ params)
        hessian = (design.T * fitted * (1 - fitted)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (fitted - targets))
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])
