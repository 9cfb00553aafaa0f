import math
import random

import numpy as np
import pytest

from gaugehouse.llm.language_model import score_likelihood, train_language_model
from gaugehouse.llm.queries import pseudo_likelihoods
from gaugehouse.llm.window_network import WindowNetwork
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    stored,
    words,
)


def generate_phrases(rng, count):
    # Synthetic language in which each opening word is followed by its matching closing word.
    return [
        word
        for k in rng.choices(range(12), k=count)
        for word in (f"open{k}", f"close{k}")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return train_language_model(
        create_corpus_df(
            spark, (" ".join(generate_phrases(rng, 60)) for _ in range(1500))
        ),
        mask_rate=1,
    )


def scores(spark, model, texts):
    return [
        row["log_pseudo_likelihood"]
        for row in collect_sorted_by_id(
            score_likelihood(create_corpus_df(spark, texts), model)
        )
    ]


@pytest.fixture
def network():
    net = WindowNetwork.for_counts(np.array([50, 20, 20, 5, 1, 1]))
    return net, np.random.default_rng(1).normal(0, 0.3, len(net.initial_weights()))


def test_class_probabilities_sum_to_one_and_initialize_to_class_frequencies(network):
    net, weights = network
    contexts = np.tile([0, 3, net.edge, 2], (6, 1))
    classes = np.arange(6)
    assert np.exp(
        net.log_probabilities(weights, contexts, classes)
    ).sum() == pytest.approx(1)
    initial_probs = np.exp(
        net.log_probabilities(net.initial_weights(), contexts, classes)
    )
    assert initial_probs * 97 == pytest.approx([50, 20, 20, 5, 1, 1], rel=1e-5)


def test_gradient_matches_finite_differences(network):
    (net, weights), rng = network, np.random.default_rng(2)
    batch = rng.integers(net.edge + 1, size=(40, 4)), rng.integers(6, size=40)
    for step in rng.normal(0, 1e-6, (5, len(weights))):
        delta = net.log_probabilities(weights + step, *batch) - net.log_probabilities(
            weights - step, *batch
        )
        assert net.gradient(weights, *batch) @ step == pytest.approx(
            delta.sum() / 2, rel=1e-4
        )


def test_predicts_unseen_text_from_bidirectional_context(spark, model):
    rng = random.Random(2)
    tokens = generate_phrases(rng, 500)
    ordered_score, shuffled_score = scores(
        spark, model, [" ".join(tokens), " ".join(rng.sample(tokens, len(tokens)))]
    )
    # With unidirectional context, half of the words would have a probability of only 1/12.
    assert ordered_score > 0.2 * 500 * math.log(1 / 12)
    assert shuffled_score < 1000 * math.log(1 / 24)


def test_scores_include_every_token_and_are_independent_of_other_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "open1 close1 " * 100_000,
        "open1 close1 " * 100_000 + "unheard",
    ]
    rows = collect_sorted_by_id(score_likelihood(create_corpus_df(spark, texts), model))
    assert [row["n_tokens"] for row in rows] == [len(words(text)) for text in texts]
    assert [
        (row["log_pseudo_likelihood"], row["pseudo_perplexity"]) for row in rows[:3]
    ] == [(0, None)] * 3
    assert all(1 < row["pseudo_perplexity"] < math.inf for row in rows[3:])
    assert rows[-1]["log_pseudo_likelihood"] < rows[-2]["log_pseudo_likelihood"] - 5
    assert scores(spark, model, texts[4:5]) == pytest.approx(
        [rows[4]["log_pseudo_likelihood"]]
    )


def test_in_vocabulary_and_oov_probabilities_sum_to_one(spark):
    corpus_words = [f"w{i}" for i in range(3000)]
    docs = create_corpus_df(
        spark, [" ".join(corpus_words[:size]) for size in (3000, 2500, 2200, 10)]
    )
    small_vocab_model = train_language_model(docs, listed_words=2600, merges=1)
    assert len(small_vocab_model.predictor.hashes) == 2500
    assert np.exp(
        scores(spark, small_vocab_model, [*corpus_words, "unheard"])
    ).sum() == pytest.approx(1, rel=1e-4)


def test_oov_probabilities_match_corpus_frequencies(spark):
    counts = {f"w{i}": 1 + i % 9 for i in range(40)}
    docs = create_corpus_df(
        spark, [f"{word} " * count for word, count in counts.items()]
    )
    untrained_model = train_language_model(docs, listed_words=10, epochs=0)
    texts = [*counts, "w3 w3 w8 unheard w0 w5", "w3 w3 w8 unheard w0 w5"]
    total_count = sum(counts.values()) + 1
    expected = [
        sum(math.log(counts.get(word, 1) / total_count) for word in text.split())
        for text in texts
    ]
    assert len(untrained_model.predictor.hashes) == 8
    assert scores(spark, untrained_model, texts) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("listed_words", [200_000, 2102], ids=["listed", "unlisted"])
def test_distinguishes_equally_rare_words_by_context(spark, listed_words):
    # Two rare synthetic words with distinct contexts, ranked below 2,100 more frequent words.
    common_text = " ".join(f"w{i}" for i in range(2100))
    docs = create_corpus_df(
        spark,
        [common_text] * 31 + ["up up rare1 up up", "down down rare2 down down"] * 30,
    )
    trained_model = train_language_model(docs, listed_words, mask_rate=1, merges=1)
    texts = [
        "up up rare1 up up",
        "down down rare2 down down",
        "up up rare2 up up",
        "down down rare1 down down",
    ]
    log_likelihoods = scores(spark, trained_model, texts)
    assert sum(log_likelihoods[:2]) > sum(log_likelihoods[2:]) + 0.1


def test_high_quality_sample_documents_have_lower_perplexity_than_noisy_ones(
    spark, sample
):
    perplexity_by_id = {
        row["doc_id"]: row["pseudo_perplexity"]
        for row in collect_sorted_by_id(pseudo_likelihoods(spark, sample))
    }
    high_quality_perplexities = [
        perplexity_by_id[row["doc_id"]]
        for row in stored(sample, "labels")
        if row["quality"]
    ]
    noisy_perplexities = [
        perplexity_by_id[row["doc_id"]]
        for row in stored(sample, "documents")
        if "$$$" in row["text"]
    ]
    assert np.median(high_quality_perplexities) < np.median(noisy_perplexities) / 2
