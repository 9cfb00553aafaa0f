import random
import re
from itertools import groupby, pairwise

import pytest

from gaugehouse.llm.license_texts import TEMPLATES
from gaugehouse.llm.licenses import scan_licenses
from gaugehouse.llm.queries import license_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_words,
    generate_text,
    stored,
)
from tests.support import get_physical_plan


def extract_word_pairs(text):
    return list(
        pairwise(
            re.findall(
                r"[^\W_]+", text.replace("İ", "i").lower().replace("licenc", "licens")
            )
        )
    )


def bigrams(text):
    return set(extract_word_pairs(text))


TEMPLATE_BIGRAMS = [(name, bigrams(text)) for name, text in TEMPLATES]
TEMPLATE_LENGTHS = [len(extract_word_pairs(text)) for _, text in TEMPLATES]
ALL_TEMPLATE_BIGRAMS = set().union(
    *(template_bigrams for _, template_bigrams in TEMPLATE_BIGRAMS)
)


def find_candidate_passages(text):
    lines = text.split("\n")
    line_hits = [
        (i, [pair in ALL_TEMPLATE_BIGRAMS for pair in extract_word_pairs(line)])
        for i, line in enumerate(lines)
        if extract_word_pairs(line)
    ]
    for is_candidate, group in groupby(
        line_hits, key=lambda entry: 2 * sum(entry[1]) >= len(entry[1])
    ):
        if is_candidate:
            line_indices = [i for i, _ in group]
            yield "\n".join(lines[line_indices[0] : line_indices[-1] + 1])


def find_best_windows(text, threshold):
    pairs = extract_word_pairs(text)
    spans = [word.span() for word in re.finditer(r"[^\W_]+", text)]
    candidates = []
    text_bigrams = set(pairs)
    for (name, template_bigrams), length in zip(
        TEMPLATE_BIGRAMS, TEMPLATE_LENGTHS, strict=True
    ):
        for start in range(
            len(pairs) - length + 1 if text_bigrams & template_bigrams else 0
        ):
            window_bigrams = set(pairs[start : start + length])
            if (
                dice := 2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            ) >= threshold:
                candidates.append((-dice, -length, name, start, start + length))
    covered_positions = set()
    for neg_dice, _, name, start, end in sorted(candidates):
        if covered_positions.isdisjoint(range(start, end)):
            covered_positions.update(range(start, end))
            yield neg_dice, name, text[spans[start][0] : spans[end][1]]


def brute_force_license_matches(text, threshold=0.8):
    """Find license matches by scoring every passage and sliding window against every template."""
    segmentations = [
        re.split(separator, text or "", flags=re.ASCII)
        for separator in (r"\n\s*\n", r"\n", r"(?<=[.!?])\s+")
    ]
    best_matches = []
    for passage in {text or ""}.union(
        *segmentations, find_candidate_passages(text or "")
    ):
        passage_bigrams = bigrams(passage)
        best_matches.append(
            min(
                (
                    -2
                    * len(passage_bigrams & template_bigrams)
                    / (len(passage_bigrams) + len(template_bigrams)),
                    name,
                    passage,
                )
                for name, template_bigrams in TEMPLATE_BIGRAMS
            )
        )
    windows = set(find_best_windows(text or "", threshold))
    best_matches += [
        window
        for window in windows
        if not any(
            neg_dice <= window[0] and window[2] in passage
            for neg_dice, _, passage in best_matches
        )
    ]
    return [
        {"dice": -neg_dice, "license": name, "passage": passage}
        for neg_dice, name, passage in sorted(best_matches)
        if -neg_dice >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(1)

    def add_noise(text):
        # Randomly replace or drop words in the license text.
        noise_rate = rng.choice([0, 0.03, 0.1, 0.2])
        return " ".join(
            (
                w
                if rng.random() >= noise_rate
                else rng.choice(["", *generate_words(rng, 1)])
            )
            for w in text.split()
        )

    separators = ["\n\n", "\n", " "]
    texts = EDGE_CASE_TEXTS + [
        rng.choice(separators).join([generate_text(rng, 2), add_noise(text) + "."])
        for _, text in TEMPLATES * 2
    ]
    rows = collect_sorted_by_id(
        scan_licenses(create_corpus_df(spark, texts), threshold=threshold)
    )
    assert [row["matches"] for row in rows] == [
        brute_force_license_matches(text, threshold) for text in texts
    ]
    assert (
        20
        < sum(row["license"] is not None for row in rows)
        < len(texts) - len(EDGE_CASE_TEXTS)
    )


def test_ignores_formatting_case_and_spelling_but_distinguishes_license_variants(spark):
    mit_text = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    expected = {
        "# Copyright 2020 A. Made-Up"
        + mit_text.replace("\n", "\n# ")
        + "\n\nimport os\n": "MIT",
        "RELEASED UNDER THE MIT LICENCE": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        generate_text(random.Random(2), 5000)
        + " Licensed under the Apache\nLicense, Version 2.0.": "Apache-2.0",
        "The history of the MIT License is long, and all rights were reserved at first.": None,
    }
    assert [
        row["license"]
        for row in collect_sorted_by_id(
            scan_licenses(create_corpus_df(spark, expected))
        )
    ] == list(expected.values())


def test_detects_embedded_multi_paragraph_licenses_and_spdx_tags(spark):
    rng = random.Random(3)
    names = ["BSD-2-Clause", "BSD-3-Clause", "MIT", "Apache-2.0"]
    full_texts = [
        max((text for name, text in TEMPLATES if name == target_name), key=len).strip()
        for target_name in names
    ]
    passages = [
        *(re.sub(r"([.:])\n", r"\1\n\n", text) for text in full_texts),
        "// SPDX-License-Identifier: MPL-2.0",
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            create_corpus_df(
                spark,
                [
                    f"{generate_text(rng, 40)}\n{text}\n{generate_text(rng, 40)}"
                    for text in passages
                ],
            )
        )
    )
    assert [row["matches"][0] for row in rows] == [
        {"dice": 1, "license": name, "passage": text}
        for name, text in zip([*names, "MPL-2.0"], passages, strict=True)
    ]


def test_detects_inline_licenses(spark):
    bsd_text = " ".join(
        max(
            (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
        ).split()
    )
    filler = " ".join(generate_words(random.Random(4), 400))
    texts = [
        "This project is licensed under the MIT License.",
        f"İba {filler} {bsd_text} {filler}",
    ]
    assert [
        row["matches"]
        for row in collect_sorted_by_id(scan_licenses(create_corpus_df(spark, texts)))
    ] == [
        [{"dice": 1, "license": "MIT", "passage": "licensed under the MIT License"}],
        [{"dice": 1, "license": "BSD-3-Clause", "passage": bsd_text.rstrip(".")}],
    ]


@pytest.mark.parametrize(
    ("templates", "found"),
    [([("own", "Use it freely"), ("blank", "")], "own"), ([], None)],
)
def test_accepts_custom_templates(spark, templates, found):
    assert (
        collect_sorted_by_id(
            scan_licenses(create_corpus_df(spark, ["Use it, freely!"]), templates)
        )[0]["license"]
        == found
    )


def test_sample_matches_brute_force_without_python_udfs_or_shuffle(spark, sample):
    findings = license_findings(spark, sample)
    assert [row["matches"] for row in collect_sorted_by_id(findings)] == [
        brute_force_license_matches(doc["text"]) for doc in stored(sample, "documents")
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(findings))
