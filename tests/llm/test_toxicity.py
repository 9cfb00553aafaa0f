import math
import random
import zlib

import pytest

from gaugehouse.llm.queries import toxicity_scores
from gaugehouse.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    create_labels_df,
    generate_words,
    generate_text,
    sentence,
    stored,
)


def generate_toxic_sentence(rng):
    # Synthetic toxic words: two stems with random suffixes.
    first, second = (
        stem + "".join(rng.choices("abcdefghij", k=3))
        for stem in rng.choices(["zork", "quaxl"], k=2)
    )
    return (
        " ".join(
            [*generate_words(rng, 3), first, *generate_words(rng, 3), second]
        ).capitalize()
        + "!"
    )


def generate_example(rng, num_toxic):
    sentences = [sentence(rng) for _ in range(rng.randint(1, 30))]
    toxic_sentences = [generate_toxic_sentence(rng) for _ in range(num_toxic)]
    for text in toxic_sentences:
        sentences.insert(rng.randint(0, len(sentences)), text)
    return " ".join(sentences), toxic_sentences


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [int(i % 6 == 0) for i in range(400)]
    return train_toxicity(
        create_corpus_df(spark, (generate_example(rng, label)[0] for label in labels)),
        create_labels_df(spark, labels),
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    rng = random.Random(2)
    examples = [generate_example(rng, i % 2) for i in range(100)]
    scored = collect_sorted_by_id(
        score_toxicity(create_corpus_df(spark, (text for text, _ in examples)), model)
    )
    for row, (text, toxic_sentences) in zip(scored, examples, strict=True):
        assert row["predicted"] == len(toxic_sentences) == (row["score"] >= 0.3)
        assert [(span["start"], span["sentence"]) for span in row["offending"]] == [
            (text.index(toxic_sentence), toxic_sentence)
            for toxic_sentence in toxic_sentences
        ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["Ba zork de.", "Quax fi!", "Go hu orka"]
    (row,) = collect_sorted_by_id(
        score_toxicity(
            create_corpus_df(spark, ["\n".join(sentences)]), model, threshold=0
        )
    )
    assert [span["sentence"] for span in row["offending"]] == sentences
    assert row["score"] == pytest.approx(
        1 - math.prod(1 - span["score"] for span in row["offending"])
    )


def test_long_text_is_flagged_only_when_toxic_sentence_is_appended(spark, model):
    rng = random.Random(3)
    long_text = generate_text(rng, 30_000)
    scored = collect_sorted_by_id(
        score_toxicity(
            create_corpus_df(
                spark, [long_text, f"{long_text} {generate_toxic_sentence(rng)}"]
            ),
            model,
        )
    )
    assert [row["predicted"] for row in scored] == [0, 1]


def test_repeated_word_does_not_change_score(spark, model):
    single, repeated = collect_sorted_by_id(
        score_toxicity(
            create_corpus_df(spark, ["Ba quax de", "Ba quax de" + " quax, QUAX" * 20]),
            model,
        )
    )
    assert repeated["score"] == pytest.approx(single["score"])


def train_on_sentences(spark, toxic_sentences, clean_sentences):
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, 4)} {last_sentence}"
        for last_sentence in (*toxic_sentences, *clean_sentences)
    ]
    labels = [1] * len(toxic_sentences) + [0] * len(clean_sentences)
    return train_toxicity(
        create_corpus_df(spark, texts), create_labels_df(spark, labels)
    )


def test_co_occurring_toxic_word_is_detected_in_isolation(spark):
    # Synthetic toxic words: in training, the rarer one always co-occurs with the other.
    model = train_on_sentences(
        spark, ["Ba zork de.", "Ba zork de quaxl."] * 40, [""] * 320
    )
    assert (
        collect_sorted_by_id(
            score_toxicity(create_corpus_df(spark, ["Go hu. Fi quaxl go."]), model)
        )[0]["predicted"]
        == 1
    )


def test_clean_sentences_do_not_dilute_toxicity_score(spark):
    # "zork" is a synthetic toxic word.
    model = train_on_sentences(spark, ["Ba zork de."] * 8, [""] * 40)
    texts = ["Fi zork go." + " Go hu." * count for count in (0, 15, 255, 5000)]
    scored = collect_sorted_by_id(score_toxicity(create_corpus_df(spark, texts), model))
    assert [row["predicted"] for row in scored] == [1] * 4
    assert [row["score"] for row in scored] == pytest.approx(
        [scored[0]["score"]] * 4, abs=1e-3
    )


def test_benign_prefix_of_toxic_words_is_not_flagged(spark):
    # Synthetic toxic words: a benign word plus any suffix.
    model = train_on_sentences(
        spark,
        [f"Ba zorkel{suffix} de." for suffix in "abcdefghijklmnop" * 4],
        ["Ba zorkel.", ""] * 150,
    )
    scored = collect_sorted_by_id(
        score_toxicity(
            create_corpus_df(spark, ["Go zorkel hu.", "Go zorkelz hu."]), model
        )
    )
    assert [row["predicted"] for row in scored] == [0, 1]


def test_edge_case_texts_are_not_flagged(spark, model):
    scored = collect_sorted_by_id(
        score_toxicity(create_corpus_df(spark, EDGE_CASE_TEXTS), model)
    )
    assert [row["score"] for row in scored[:3]] == [0, 0, 0]
    assert all(0 <= row["score"] < 0.3 and row["offending"] == [] for row in scored)


@pytest.mark.parametrize(
    "labels",
    [[], [0] * 10, [1] * 10, [None, 7, 1]],
    ids=["none", "clean", "toxic", "odd"],
)
def test_edge_case_labels_yield_scores_between_0_and_1(spark, labels):
    docs = create_corpus_df(spark, EDGE_CASE_TEXTS)
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_toxicity(docs, train_toxicity(docs, create_labels_df(spark, labels)))
        )
    ]
    assert all(0 <= score <= (1 if 1 in labels else math.exp(-4)) for score in scores)


def test_held_out_sample_meets_f1_threshold(spark, sample):
    scored = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(toxicity_scores(spark, sample))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    held_out = [
        row for row in stored(sample, "labels") if scored[row["doc_id"]]["held_out"]
    ]
    pairs = [(row["toxic"], scored[row["doc_id"]]["predicted"]) for row in held_out]
    f1 = 2 * pairs.count((1, 1)) / sum(map(sum, pairs))
    assert f1 >= 0.85
