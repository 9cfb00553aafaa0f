import random

import pytest

from gaugehouse import crosscheck
from gaugehouse.llm.queries import repeated_passages
from gaugehouse.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_words,
    words,
)
from tests.support import assert_same_rows, query


def brute_force_substring_dedup(texts, min_words):
    seen, deduped_docs = set(), []
    for tokens in map(words, texts):
        ngrams = [
            tuple(tokens[start : start + min_words])
            for start in range(len(tokens) - min_words + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(min_words)
        }
        deduped_docs.append(
            [
                word
                for index, word in enumerate(tokens)
                if index not in removed_positions
            ]
        )
        seen.update(ngrams)
    return deduped_docs


def run_substring_dedup(spark, texts, **kwargs):
    docs = create_corpus_df(spark, texts)
    return collect_sorted_by_id(remove_repeats(docs, find_repeats(docs, **kwargs)))


def generate_near_duplicates(rng, count):
    """Generate chains of lightly edited copies, so the first document containing an anchor often does not match."""
    variants = [generate_words(rng, 220)]
    while len(variants) < count:
        parent = rng.choice(variants)
        variants.append(
            [
                word if rng.random() > 0.01 else f"{word}x"
                for word in parent[rng.randint(0, 3) :]
            ]
        )
    rng.shuffle(variants)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize("shard_size", [512, 20])
def test_near_duplicates_match_brute_force(spark, shard_size):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(random.Random(1), 120),
        *EDGE_CASE_TEXTS,
        "again " * 49,
        "so again " * 60,
    ]
    rows = run_substring_dedup(spark, texts, shard_size=shard_size)
    assert [words(row["text"]) for row in rows] == brute_force_substring_dedup(
        texts, 50
    )
    assert [row["n_removed"] + len(words(row["text"])) for row in rows] == [
        len(words(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("anchor_words", "shard_size"), [(1, 100_000), (4, 60), (12, 3)]
)
def test_two_word_vocabulary_matches_brute_force(spark, anchor_words, shard_size):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(100)]
    rows = run_substring_dedup(
        spark, texts, min_words=12, anchor_words=anchor_words, shard_size=shard_size
    )
    assert [words(row["text"]) for row in rows] == brute_force_substring_dedup(
        texts, 12
    )


def test_repeat_of_at_least_fifty_words_is_removed_and_reported_as_one_span(spark):
    passage = [f"w{i}" for i in range(30_000)]
    quoting_texts = [
        f"Quoting\t{size}:\n{' '.join(passage[7 : 7 + size])}\n\nyours  truly"
        for size in (49, 50, 29_000)
    ]
    rows = run_substring_dedup(spark, [" ".join(passage * 2), *quoting_texts])
    assert [row["repeats"] for row in rows] == [
        [],
        [],
        [{"start": 2, "end": 52, "source": 0}],
        [{"start": 2, "end": 29_002, "source": 0}],
    ]
    deduped_texts = [f"Quoting\t{size}:\nyours  truly" for size in (50, 29_000)]
    assert [row["text"] for row in rows[1:]] == [quoting_texts[0], *deduped_texts]


def test_sample_matches_reference_sql(spark, sample):
    expected = query(sample, crosscheck.statement("repeated_passages"))
    assert_same_rows(repeated_passages(spark, sample), expected)
    assert any(expected["n_removed"].to_pylist())
