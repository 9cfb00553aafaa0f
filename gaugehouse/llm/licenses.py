"""License detection using the Dice coefficient over word bigrams, built as a single column expression.

For sets of ``a`` and ``b`` bigrams, the Dice coefficient is ``2 * shared / (a + b)``. It can reach a
threshold ``t`` only if the intersection is at least ``t / (2 - t)`` of the larger set. This bound enables
two optimisations: a size filter, which compares a passage only with templates of a compatible size, and
a prefilter, which skips texts that contain none of a set of bigrams that every match must intersect.
"""

import json
from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import between, let, with_struct_fields
from gaugehouse.llm.license_texts import TEMPLATES

# Paragraph, line and sentence separators. A sentence may span several lines.
_SEPARATORS = (r"\n\s*\n", r"\n", r"(?<=[.!?])\s+")
_WORD, _GAP = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]*"
_MATCHES_SCHEMA = "array<struct<dice: double, license: string, passage: string>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each text's license ``matches`` to ``docs``, plus the ``license`` and ``dice`` of the best match.

    ``templates`` holds (name, text) pairs. A passage matches its most similar template if their Dice
    coefficient is at least ``threshold``. Candidate passages are the whole text, each distinct paragraph,
    line and sentence, and each run of lines that share the templates' vocabulary, which catches
    multi-paragraph licenses embedded in longer texts. To find licenses within prose, each template is also
    compared with a sliding window of the same word count. Among overlapping windows the highest score wins,
    then the longest. A window is dropped if it is contained in a passage that scores at least as high.

    Matches are sorted by descending score, then by license name. A text with no matches, including a null
    or empty one, gets an empty array and nulls. Reads only ``text`` and requires no shuffle.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # The epsilon stops floating-point error from pruning a passage that scores exactly the threshold.
    min_overlap = threshold / (2 - threshold) - 1e-9
    raw_templates = _struct_array_literal(
        [{"license": name, "text": text} for name, text in templates],
        "license: string, text: string",
    )
    templates_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.inline(raw_templates)
    )
    length = F.size(_bigrams(F.col("text"))).alias("length")
    bigrams_df = templates_df.select(
        "license", length, _bigram_set(F.col("text")).alias("bigrams")
    )
    template_rows = [row.asDict() for row in bigrams_df.collect() if row.bigrams]
    catalogue = _struct_array_literal(
        template_rows, "license: string, length: int, bigrams: array<string>"
    )
    prefilter_bigrams = sorted(
        {
            bigram
            for row in template_rows
            for bigram in _select_prefilter_bigrams(row["bigrams"], min_overlap)
        }
    )
    vocabulary = sorted({bigram for row in template_rows for bigram in row["bigrams"]})

    def passes_prefilter(text: Column) -> Column:
        return F.exists(_bigrams(text), lambda bigram: bigram.isin(prefilter_bigrams))

    def find_best_match(passage: Column) -> Column:
        def compare_templates(bigrams: Column) -> Column:
            def has_compatible_size(template: Column) -> Column:
                sizes = F.size(bigrams), F.size(template["bigrams"])
                return F.least(*sizes) >= min_overlap * F.greatest(*sizes)

            def score_template(template: Column) -> Column:
                return F.struct(
                    -_dice_coefficient(bigrams, template["bigrams"]),
                    template["license"],
                    passage,
                )

            return F.array_min(
                F.transform(F.filter(catalogue, has_compatible_size), score_template)
            )

        return let(_bigram_set(passage), compare_templates)

    def add_window_matches(passage_matches: Column) -> Column:
        def is_uncovered(window: Column) -> Column:
            def covers_window(match: Column) -> Column:
                return (match["dice"] <= window["dice"]) & match["passage"].contains(
                    window["passage"]
                )

            return ~F.exists(passage_matches, covers_window)

        matching_windows = let(
            _bigrams(text),
            lambda bigrams: _find_matching_windows(
                bigrams, catalogue, vocabulary, threshold, min_overlap
            ),
        )
        window_matches = let(
            let(matching_windows, _select_non_overlapping),
            lambda windows: _windows_to_matches(text, windows),
        )
        return F.concat(
            passage_matches, F.filter(F.array_distinct(window_matches), is_uncovered)
        )

    text = F.col("text")
    line_runs = let(
        F.split(text, "\n"), lambda lines: _find_candidate_passages(lines, vocabulary)
    )
    passages = F.array_distinct(
        F.concat(
            F.array(text),
            line_runs,
            *(F.split(text, separator) for separator in _SEPARATORS),
        )
    )
    # Scores are negated so that an ascending sort puts the best match first and breaks ties by name.
    above_threshold = F.filter(
        F.transform(passages, find_best_match).cast(_MATCHES_SCHEMA),
        lambda match: -match["dice"] >= threshold,
    )
    ranked = F.sort_array(let(above_threshold, add_window_matches))
    matches = F.transform(ranked, lambda match: match.withField("dice", -match["dice"]))
    return with_struct_fields(
        docs,
        let(
            F.when(passes_prefilter(text), matches).otherwise(F.array()),
            _summarise_matches,
        ),
    )


def _struct_array_literal(rows: list[dict], fields: str) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def _bigrams(text: Column) -> Column:
    """Return word bigrams, normalising case, punctuation, whitespace and the British spelling 'licence'."""
    # Lowercasing 'İ' adds a combining dot, which would split the word in two.
    normalised = F.replace(
        F.lower(F.replace(text, F.lit("İ"), F.lit("i"))),
        F.lit("licenc"),
        F.lit("licens"),
    )

    def to_bigrams(words: Column) -> Column:
        return F.array_compact(
            F.transform(
                words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
            )
        )

    return let(F.regexp_extract_all(normalised, F.lit(_WORD), 0), to_bigrams)


def _bigram_set(text: Column) -> Column:
    return F.array_distinct(_bigrams(text))


def _find_candidate_passages(lines: Column, vocabulary: list[str]) -> Column:
    """Return the maximal runs of lines that each have at least half of their bigrams in ``vocabulary``.

    Lines with no bigrams, such as blank lines, neither start nor break a run.
    """

    def matches_vocabulary(bigrams: Column) -> Column:
        shared = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        return F.when(F.size(bigrams) > 0, 2 * F.size(shared) >= F.size(bigrams))

    def flag_line(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("index"),
            let(_bigrams(line), matches_vocabulary).alias("familiar"),
        )

    def extract_runs(flagged_lines: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def is_boundary(line: Column, i: Column) -> Column:
                return line["familiar"] & ~F.get(flagged_lines, i + offset)[
                    "familiar"
                ].eqNullSafe(True)

            return F.filter(flagged_lines, is_boundary)["index"]

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: F.array_join(between(lines, first, last + 1), "\n"),
        )

    return let(
        F.filter(
            F.transform(lines, flag_line), lambda line: line["familiar"].isNotNull()
        ),
        extract_runs,
    )


def _find_matching_windows(
    bigrams: Column,
    catalogue: Column,
    vocabulary: list[str],
    threshold: float,
    min_overlap: float,
) -> Column:
    """Return each sliding window of ``bigrams`` that matches a template of equal length, with ``dice`` negated."""

    def match_template(vocab_positions: Column, template: Column) -> Column:
        length = template["length"]
        min_hits = F.ceil(min_overlap * F.size(template["bigrams"])).cast("int")

        def find_window_starts(hits: Column) -> Column:
            def find_starts_for_hit(hit: Column, i: Column) -> Column:
                """Return the starts of windows with at least ``min_hits`` shared bigrams, the first at ``hit``."""
                last_required_hit = F.get(hits, i + min_hits - 1)
                max_start = F.least(hit, F.size(bigrams) - length)
                min_start = F.greatest(
                    F.get(hits, i - 1) + 1, last_required_hit - length + 1, F.lit(0)
                )
                return F.when(
                    last_required_hit.isNotNull() & (min_start <= max_start),
                    F.sequence(min_start, max_start),
                ).otherwise(F.array())

            return F.flatten(F.transform(hits, find_starts_for_hit))

        def score_window(start: Column) -> Column:
            dice = let(
                F.array_distinct(between(bigrams, start, start + length)),
                partial(_dice_coefficient, template["bigrams"]),
            )
            sort_key = (
                (-dice).alias("dice"),
                (-length).alias("shortness"),
                template["license"].alias("license"),
            )
            return F.struct(
                *sort_key, start.alias("start"), (start + length).alias("end")
            )

        hits = F.filter(
            vocab_positions, lambda i: F.array_contains(template["bigrams"], bigrams[i])
        )
        return F.filter(
            F.transform(let(hits, find_window_starts), score_window),
            lambda window: -window["dice"] >= threshold,
        )

    def match_all_templates(vocab_positions: Column) -> Column:
        def filter_templates(text_bigrams: Column) -> Column:
            def has_min_overlap(template: Column) -> Column:
                shared = F.array_intersect(template["bigrams"], text_bigrams)
                return F.size(shared) >= min_overlap * F.size(template["bigrams"])

            return F.filter(catalogue, has_min_overlap)

        candidates = let(
            F.array_distinct(F.transform(vocab_positions, lambda i: bigrams[i])),
            filter_templates,
        )
        return F.flatten(
            F.transform(
                candidates, lambda template: match_template(vocab_positions, template)
            )
        )

    return let(
        F.array_compact(
            F.transform(bigrams, lambda bigram, i: F.when(bigram.isin(vocabulary), i))
        ),
        match_all_templates,
    )


def _select_non_overlapping(windows: Column) -> Column:
    """Greedily select non-overlapping ``windows``, best match first."""

    def append_if_disjoint(selected: Column, window: Column) -> Column:
        overlaps = F.exists(
            selected,
            lambda other: (other["start"] < window["end"])
            & (window["start"] < other["end"]),
        )
        return F.when(overlaps, selected).otherwise(F.array_append(selected, window))

    return F.aggregate(
        F.sort_array(windows), F.slice(windows, 1, 0), append_if_disjoint
    )


def _windows_to_matches(text: Column, windows: Column) -> Column:
    """Convert ``windows`` to matches, quoting ``text`` verbatim from each window's first word to its last."""

    def build_matches(tokens: Column) -> Column:
        def to_match(window: Column) -> Column:
            last_word = F.regexp_extract(tokens[window["end"]], _WORD, 0)
            passage = F.concat_ws(
                "", between(tokens, window["start"], window["end"]), last_word
            )
            return F.struct(window["dice"], window["license"], passage)

        return F.transform(windows, to_match)

    return let(F.regexp_extract_all(text, F.lit(_WORD + _GAP), 0), build_matches).cast(
        _MATCHES_SCHEMA
    )


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def _select_prefilter_bigrams(bigrams: list[str], min_overlap: float) -> list[str]:
    """Select enough bigrams that any match must contain one, preferring the longest as the most selective."""
    max_missing = len(bigrams) - ceil(min_overlap * len(bigrams))
    return sorted(bigrams, key=len, reverse=True)[: max_missing + 1]


def _summarise_matches(matches: Column) -> Column:
    best = F.get(matches, 0)
    return F.struct(
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        matches.alias("matches"),
    )
