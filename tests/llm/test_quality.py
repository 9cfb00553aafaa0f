import random
import re
from collections import Counter

import numpy as np
import pytest

from gaugehouse.llm.corpus import sample_labelled_documents
from gaugehouse.llm.quality import score_quality, train_quality
from gaugehouse.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    create_labels_df,
    generate_words,
    generate_text,
    stored,
    words,
)
from tests.support import values


def compute_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def assert_counts(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        assert row == row | compute_base_counts(text)
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)


def generate_low_quality_text(rng):
    # Deliberately garbled synthetic text.
    return rng.choice([" | ", "!! ", "$$$ "]).join(generate_words(rng, 60))


def test_counts_match_brute_force_without_labels(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "a ", "b\n", "<\r\n", " \n"], k=size))
        for size in range(0, 300, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a b c d",
        "e f g h",
        "a b c d e f g h",
        "a b c d e f g h",
        generate_text(rng, 30_000),
    ]
    docs = create_corpus_df(spark, texts)
    rows = collect_sorted_by_id(
        score_quality(docs, train_quality(docs, create_labels_df(spark, [])))
    )
    assert_counts(rows, texts)
    assert {row["probability"] for row in rows} == {0.5}


def test_held_out_probabilities_reflect_label_noise(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 6) if i % 2 else generate_low_quality_text(rng)
        for i in range(1400)
    ]
    noisy_labels = [i % 2 ^ (rng.random() < 0.15) for i in range(1200)]
    docs = create_corpus_df(spark, texts)
    held_out = collect_sorted_by_id(
        score_quality(docs, train_quality(docs, create_labels_df(spark, noisy_labels)))
    )[1200:]
    assert np.mean([row["kept"] == row["doc_id"] % 2 for row in held_out]) >= 0.98
    assert np.mean([row["probability"] for row in held_out[1::2]]) == pytest.approx(
        0.85, abs=0.05
    )
    assert np.mean([row["probability"] for row in held_out[0::2]]) == pytest.approx(
        0.15, abs=0.05
    )


@pytest.mark.parametrize(
    "labels",
    [[1] * 10, [0, 1], [None, 1, 0, 5, 1, 0, 1, 0, 1, 0]],
    ids=["good", "two", "odd"],
)
def test_edge_case_training_data_yields_valid_probabilities(spark, labels):
    docs = create_corpus_df(spark, EDGE_CASE_TEXTS)
    rows = collect_sorted_by_id(
        score_quality(docs, train_quality(docs, create_labels_df(spark, labels)))
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


@pytest.mark.parametrize(
    ("max_documents", "max_bytes", "expected"),
    [(10, 10_000, 10), (90, 350, 35), (200, 9, 0)],
)
def test_training_sample_respects_document_and_byte_limits(
    spark, max_documents, max_bytes, expected
):
    docs = create_corpus_df(spark, (f"{i:010}" for i in range(100)))
    labels = create_labels_df(spark, [0, 1] * 50)
    sampled_texts = values(
        sample_labelled_documents(docs, labels, max_documents, max_bytes), "text"
    )
    assert len(sampled_texts) == expected
    assert sampled_texts == values(
        sample_labelled_documents(
            docs.union(docs).repartition(7), labels, max_documents, max_bytes
        ),
        "text",
    )


def test_sample_counts_are_exact_and_verdicts_match_labels(spark, sample):
    rows = collect_sorted_by_id(quality_verdicts(spark, sample))
    assert_counts(rows, [row["text"] for row in stored(sample, "documents")])
    quality_labels = {row["doc_id"]: row["quality"] for row in stored(sample, "labels")}
    eval_rows = [
        row
        for row in rows
        if row["doc_id"] in quality_labels and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == quality_labels[row["doc_id"]] for row in eval_rows])
        >= 0.98
    )
