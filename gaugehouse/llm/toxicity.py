"""Toxicity classification by multiple-instance learning: train on document labels, score sentences.

A document is a bag of sentences, and is toxic if any of them is. A sentence's probability is a logistic
function of the cues in its distinct words (selected whole-word, stem and character n-gram features). The
document's probability is the noisy-OR of its sentences, ``1 - prod(1 - p)``. Fitting this to document
labels lets the model attribute toxicity to individual sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    rebatch_by_bytes,
    to_struct_array,
    texts_to_buffers,
    texts_from_buffers,
)
from gaugehouse.llm.corpus import sample_labelled_documents, with_struct_fields
from gaugehouse.llm.words import Words, subword_features, prefix_features, sum_by_group

THRESHOLD = 0.3
_CUE_LENGTHS = range(4, 10)
_STEM_LENGTHS = range(3, 9)
# Byte lookup table that maps ASCII punctuation and control characters to spaces.
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
# Log-odds of a text with no cues: the initial value, and the final value reached halfway through training.
_FIRST_BIAS, _BIAS = -2.0, -4.0
_USUAL_SENTENCES, _MOST_DILUTION = 16, 256
# Noisy-OR leak used in training: the probability of a toxic label that no sentence explains.
_LEAK = 0.005
_RESULT_SCHEMA = "score double, predicted int, offending array<struct<start: long, sentence: string, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes (``cues``) and the ``weights`` they add to the log-odds of a sentence containing them."""

    cues: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_000,
    max_bytes: int = 64 << 20,
    max_cues: int = 2000,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` and the 0/1 ``labels`` (``doc_id``, ``label``).

    Training uses a labelled sample capped at ``max_documents`` texts and ``max_bytes``. Spark counts its
    features and selects the ``max_cues`` most associated with toxic texts; only their occurrences are
    collected to the driver for fitting. With no toxic examples, the model classifies nothing as toxic.
    """
    sample = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    cues = _select_cues(sample, max_cues)
    if not len(cues):
        return ToxicityModel(cues, np.zeros(0))
    schema = (
        "draw long, label int, n_sentences long, sentences array<array<array<long>>>"
    )
    bags = (
        sample.mapInArrow(partial(_build_cue_bags, cues), schema)
        .toArrow()
        .sort_by("draw")
    )
    weights = _fit_noisy_or(bags, len(cues))
    return ToxicityModel(cues[weights > 0], weights[weights > 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``offending`` to ``docs``.

    ``offending`` lists the sentences that meet the threshold, each with its start offset in code points
    and its score. If only the text as a whole meets it, the highest-scoring sentence is listed. Null texts
    and texts with no words score 0. Reads only ``text`` and requires no shuffle.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(partial(_score_batch, model, threshold), "text", _RESULT_SCHEMA),
    )


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, Words]:
    """Return the sentences, their document indices, and their distinct lowercased words without punctuation.

    A sentence ends at a line break, or at the whitespace following '.', '!' or '?'.
    """
    data, offsets = texts_to_buffers(texts)
    is_end = data == ord("\n")
    is_end[1:] |= (data[1:] <= ord(" ")) & np.isin(data[:-1], list(b".!?"), kind="sort")
    boundaries = np.union1d(np.flatnonzero(is_end) + 1, offsets)
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    normalized = pc.utf8_lower(
        texts_from_buffers(_PUNCTUATION_TO_SPACE.take(data), boundaries)
    )
    return (
        texts_from_buffers(data, boundaries),
        doc_idx,
        Words.of(normalized).distinct(),
    )


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    features = chain(
        subword_features(words.vocabulary, _CUE_LENGTHS),
        prefix_features(words.vocabulary, _STEM_LENGTHS),
    )
    return ((vocab_idx, hashes.view(np.int64)) for vocab_idx, hashes in features)


def _match_cues(words: Words, cues: np.ndarray) -> np.ndarray:
    """Return a two-row array pairing each vocabulary index with the index of every cue in that word."""
    pairs = []
    for vocab_idx, features in _extract_features(words):
        cue_idx = pc.index_in(features, pa.array(cues))
        pairs.append(
            [
                vocab_idx[cue_idx.is_valid().to_numpy(zero_copy_only=False)],
                cue_idx.drop_null().to_numpy(),
            ]
        )
    return np.hstack(pairs)


def _rank_sentences(doc_idx: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Rank each document's sentences by descending evidence (1-based). Sentences with none also get rank 1."""
    nonzero_idx = np.flatnonzero(evidence)
    order = nonzero_idx[np.lexsort((-evidence[nonzero_idx], doc_idx[nonzero_idx]))]
    ranks = np.ones(len(doc_idx))
    ranks[order] += (
        np.arange(len(order))
        - lengths_to_offsets(np.bincount(doc_idx[order]))[doc_idx[order]]
    )
    return ranks


def _compute_hazards(
    bias: float,
    n_sentences: np.ndarray,
    evidence: np.ndarray | float,
    ranks: np.ndarray | float = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's hazard, ``-log(1 - p)``, and its derivative with respect to ``evidence``.

    A text's prior odds are split across its ``n_sentences``, so length alone does not raise the score.
    Evidence is weighted as in a text of typical length, so clean text cannot dilute it. Sentences further
    down the ``ranks`` are discounted to stop weak cues from accumulating over a long text.
    """
    prior_logit = bias - np.log(np.maximum(n_sentences, 1))
    base_logit = bias - np.log(np.clip(ranks, _USUAL_SENTENCES, _MOST_DILUTION))
    raw_hazards = np.logaddexp(0, base_logit + evidence)
    return np.logaddexp(0, prior_logit) + (
        raw_hazards - np.logaddexp(0, base_logit)
    ), -np.expm1(-raw_hazards)


def _score_batch(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.Array:
    sentences, doc_idx, words = _split_sentences(texts)
    vocab_idx, cue_idx = _match_cues(words, model.cues)
    evidence = words.totals(
        sum_by_group(vocab_idx, model.weights[cue_idx], len(words.vocabulary))
    )
    has_words = words.counts() > 0
    n_sentences = np.bincount(doc_idx[has_words], minlength=len(texts))[doc_idx]
    hazards = (
        _compute_hazards(
            _BIAS, n_sentences, evidence, _rank_sentences(doc_idx, evidence)
        )[0]
        * has_words
    )
    sentence_scores = -np.expm1(-hazards)
    scores = -np.expm1(-sum_by_group(doc_idx, hazards, len(texts)))

    max_sentence_scores = np.zeros(len(texts))
    np.maximum.at(max_sentence_scores, doc_idx, sentence_scores)
    cutoffs = np.where(
        scores >= threshold, np.minimum(max_sentence_scores, threshold), np.inf
    )
    flagged = np.flatnonzero(sentence_scores >= cutoffs[doc_idx])
    starts = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
    offending = to_struct_array(
        start=starts[flagged] - starts[np.searchsorted(doc_idx, doc_idx[flagged])],
        sentence=pc.ascii_rtrim_whitespace(sentences.take(flagged)),
        score=sentence_scores[flagged],
    )
    predicted = (scores >= threshold).astype(np.int32)
    return to_struct_array(
        score=scores,
        predicted=predicted,
        offending=to_list_array(offending, doc_idx[flagged], len(texts)),
    )


def _select_cues(sample: DataFrame, max_cues: int) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic texts, using a Poisson test."""
    partial_counts = sample.mapInArrow(
        _count_features, "feature long, toxic double, seen double"
    )
    toxic_bytes, total_bytes = sample.agg(
        F.sum(F.col("label") * F.octet_length("text")), F.sum(F.octet_length("text"))
    ).first()
    if not toxic_bytes:
        return np.zeros(0, np.int64)
    toxic_fraction = toxic_bytes / total_bytes
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    toxic = F.col("toxic")
    clean = F.col("seen") - F.col("toxic")
    expected = F.col("seen") * toxic_fraction
    candidates = counts.filter(
        (toxic >= 2) & (toxic * (1 - toxic_fraction) >= 4 * clean * toxic_fraction)
    )
    log_likelihood_ratio = toxic * F.log(toxic / expected) - toxic + expected
    return (
        candidates.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_cues)
        .toArrow()["feature"]
        .to_numpy()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each feature's occurrences overall and in toxic texts. Each word counts once per text."""
    for batch in rebatch_by_bytes(batches):
        _, doc_idx, words = _split_sentences(batch["text"])
        n_vocab = len(words.vocabulary)
        rows, codes = np.divmod(
            pc.unique(doc_idx[words.owners] * n_vocab + words.codes).to_numpy(),
            max(n_vocab, 1),
        )
        toxic = sum_by_group(codes, batch["label"].to_numpy()[rows], n_vocab)
        total = sum_by_group(codes, None, n_vocab)
        for vocab_idx, features in _extract_features(words):
            table = pa.table(
                {
                    "feature": features,
                    "toxic": toxic[vocab_idx],
                    "seen": total[vocab_idx],
                }
            )
            counts = table.group_by("feature", use_threads=False).aggregate(
                [("toxic", "sum"), ("seen", "sum")]
            )
            yield from counts.rename_columns(table.column_names).to_batches()


def _build_cue_bags(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as its sentence count and cue indices nested by sentence and word, omitting empty lists."""
    for batch in rebatch_by_bytes(batches):
        _, doc_idx, words = _split_sentences(batch["text"])
        vocab_idx, cue_idx = _match_cues(words, cues)
        cues_per_term = np.bincount(vocab_idx, minlength=len(words.vocabulary))
        cues_per_word = cues_per_term[words.codes]
        cue_idx = cue_idx[np.argsort(vocab_idx, kind="stable")][
            concat_ranges(lengths_to_offsets(cues_per_term)[words.codes], cues_per_word)
        ]
        matched_words, word_idx = np.unique(
            np.repeat(np.arange(len(cues_per_word)), cues_per_word), return_inverse=True
        )
        matched_sentences, sentence_idx = np.unique(
            words.owners[matched_words], return_inverse=True
        )
        cues_by_word = to_list_array(cue_idx, word_idx, len(matched_words))
        sentences = to_list_array(
            to_list_array(cues_by_word, sentence_idx, len(matched_sentences)),
            doc_idx[matched_sentences],
            len(batch),
        )
        n_sentences = np.bincount(doc_idx[words.counts() > 0], minlength=len(batch))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "n_sentences": n_sentences,
                "sentences": sentences,
            }
        )


def _fit_noisy_or(
    bags: pa.Table,
    n_cues: int,
    n_steps: int = 300,
    penalty: float = 0.1,
    dropout: float = 0.15,
) -> np.ndarray:
    """Fit non-negative cue weights by maximum likelihood with an L1 and L2 ``penalty``.

    The bias is annealed downward over the first half of the steps. A high bias spreads attribution across
    all sentences; as it falls, attribution shifts to the cues that explain the most documents. Each step
    masks a ``dropout`` fraction of the words in toxic texts, so a cue is learned even if it never occurs alone.
    """
    cues_by_doc = bags["sentences"].combine_chunks()
    doc_idx = pc.list_parent_indices(cues_by_doc).to_numpy()
    sentence_idx = pc.list_parent_indices(cues_by_doc.flatten()).to_numpy()
    cues_by_word = cues_by_doc.flatten().flatten()
    word_idx = pc.list_parent_indices(cues_by_word).to_numpy()
    cue_idx = cues_by_word.flatten().to_numpy()
    is_toxic = bags["label"].to_numpy() == 1
    n_sentences = bags["n_sentences"].to_numpy()
    n_unmatched = n_sentences - pc.list_value_length(cues_by_doc).to_numpy()

    rng = np.random.default_rng(0)
    dropout_rates = dropout * is_toxic[doc_idx][sentence_idx]
    weights, momentum, second_moment = np.zeros((3, n_cues))
    for step in range(1, n_steps + 1):
        bias = np.interp(step, [1, n_steps / 2], [_FIRST_BIAS, _BIAS])
        keep_mask = rng.random(len(sentence_idx)) >= dropout_rates
        evidence = sum_by_group(
            sentence_idx,
            keep_mask * sum_by_group(word_idx, weights[cue_idx], len(sentence_idx)),
            len(doc_idx),
        )
        hazards, hazard_grads = _compute_hazards(
            bias, n_sentences[doc_idx], evidence, _rank_sentences(doc_idx, evidence)
        )
        doc_hazards = (
            sum_by_group(doc_idx, hazards, len(is_toxic))
            + n_unmatched * _compute_hazards(bias, n_sentences, 0)[0]
            + _LEAK
        )
        doc_grads = np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1.0
        )
        word_grads = keep_mask * (doc_grads[doc_idx] * hazard_grads)[sentence_idx]
        gradient = sum_by_group(cue_idx, word_grads[word_idx], n_cues) + penalty * (
            1 + weights
        )
        momentum += 0.2 * (gradient - momentum)
        second_moment += max(0.05, 1 / step) * (gradient**2 - second_moment)
        weights = np.maximum(
            0,
            weights
            - 0.3
            * (1 - step / n_steps)
            * momentum
            / (np.sqrt(second_moment) + penalty),
        )
    return weights
