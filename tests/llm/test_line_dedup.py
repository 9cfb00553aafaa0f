import random
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from gaugehouse.llm import line_dedup
from gaugehouse.llm.corpus import let
from gaugehouse.llm.line_dedup import remove_repeated_chunks
from gaugehouse.llm.queries import texts_without_repeated_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    sentence,
    stored,
    words,
)


def split_lines(text):
    lines = []
    for line in text.split("\n"):
        lines.append(line if words(line) or not lines else f"{lines.pop()}\n{line}")
    return lines


def compute_chunk_ranges(text, window, radius):
    lines = split_lines(text)
    line_hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for index in range(len(lines)):
        window_hash = 0
        for lag, line_hash in enumerate(line_hashes[index::-1][:window]):
            window_hash ^= (line_hash << lag | line_hash >> 64 - lag) % 2**64
        rolling_hashes.append(window_hash - 2**64 * (window_hash >> 63))
    local_minima = [
        index
        for index in range(radius + 1, len(lines) - radius)
        if all(
            rolling_hashes[index] < rolling_hashes[index + offset]
            for offset in range(-radius, radius + 1)
            if offset
        )
    ]
    in_run = [
        lines[max(0, i - radius) : i + radius + 1].count(line) > 1
        for i, line in enumerate(lines)
    ]
    candidate_boundaries = [0]
    for i in range(1, len(lines)):
        if (
            i in local_minima
            or in_run[i] != in_run[i - 1]
            or (in_run[i] and i - candidate_boundaries[-1] == 2 * radius + 1)
        ):
            candidate_boundaries.append(i)
    boundaries = [
        start
        for start, end in pairwise([*candidate_boundaries, len(lines)])
        if min(start, end - start) > radius
    ]
    return [
        (start, end)
        for start, end in pairwise([0, *boundaries, len(lines)])
        if end - start > 2
    ]


def brute_force_line_dedup(texts):
    """Remove repeated blocks by dropping every line in a previously seen pair of adjacent lines."""
    seen_pairs, deduplicated = set(), []
    for text in texts:
        lines, duplicate_indices = split_lines(text or ""), set()
        for index, (line, next_line) in enumerate(pairwise(lines)):
            pair = line, next_line.partition("\n")[0]
            if pair in seen_pairs and words(line):
                duplicate_indices |= {index, index + 1}
            seen_pairs.add(pair)
        retained_lines = [
            line
            for index, line in enumerate(lines)
            if (index if words(line) else 1) not in duplicate_indices
        ]
        deduplicated.append(None if text is None else "\n".join(retained_lines))
    return deduplicated


def generate_lines(rng, count):
    return [sentence(rng) for _ in range(count)]


@pytest.mark.parametrize(("window", "radius"), [(2, 1), (3, 2)])
def test_deduplication_and_chunking_match_brute_force(spark, window, radius):
    rng = random.Random(1)
    blocks = [generate_lines(rng, size) for size in (1, 2, 9, 25)] + [[""], [" \r"]]
    mixed_docs = [
        [
            line
            for _ in range(5)
            for line in rng.choice([*blocks, generate_lines(rng, 3)])
        ]
        for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map("\n".join, mixed_docs),
        "same\n" * 50,
        "\n".join(generate_lines(rng, 2000) * 2),
    ]
    rows = collect_sorted_by_id(
        remove_repeated_chunks(create_corpus_df(spark, texts), window, radius)
    )
    assert [row["text"] for row in rows] == brute_force_line_dedup(texts)
    for row, text in zip(rows, texts, strict=True):
        assert (row["text"] != text) == (row["n_removed_chunks"] > 0)
        assert row["n_removed_lines"] >= 2 * row["n_removed_chunks"]
    chunks = let(
        line_dedup._split_lines(),
        lambda lines: line_dedup._content_defined_chunks(lines, window, radius),
    )
    for row in collect_sorted_by_id(
        create_corpus_df(spark, texts)
        .withColumn("chunks", chunks)
        .filter("text IS NOT NULL")
    ):
        assert [
            (chunk["start"], chunk["end"]) for chunk in row["chunks"]
        ] == compute_chunk_ranges(row["text"], window, radius)


def test_removes_duplicate_block_at_any_offset_and_keeps_unique_lines(spark):
    rng = random.Random(2)
    shared_block = generate_lines(rng, 30)
    surrounding_lines = [
        (generate_lines(rng, offset), generate_lines(rng, 3)) for offset in range(20)
    ]
    texts = [
        "\n".join(prefix + shared_block + suffix)
        for prefix, suffix in surrounding_lines
    ]
    first_text, *later_texts = (
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_chunks(create_corpus_df(spark, texts))
        )
    )
    assert first_text == texts[0]
    for text, (prefix, suffix) in zip(later_texts, surrounding_lines[1:], strict=True):
        assert [
            line for line in text.split("\n") if line not in shared_block
        ] == prefix + suffix
        assert not set(shared_block) & set(text.split("\n"))


def test_collapses_run_of_identical_lines_and_removes_it_from_later_documents(spark):
    texts = ["a\nb\n" + "same\n" * 180 + "c\nd", "e\nf\ng\n" + "same\n" * 60 + "h\ni"]
    rows = collect_sorted_by_id(
        remove_repeated_chunks(create_corpus_df(spark, [*texts, texts[0]]))
    )
    assert [row["text"] for row in rows] == ["a\nb\nsame\nc\nd", "e\nf\ng\nh\ni", ""]
    assert [row["n_removed_lines"] for row in rows] == [179, 60, 184]


def test_removes_short_duplicate_blocks_but_keeps_single_duplicate_lines(spark):
    expected = {
        "a\nb\nc": "a\nb\nc",
        "d\na\nb": "d",
        "e\nb\nc\n\nf": "e\nf",
        "\n\na\nb\nc\ng\nd\na\nh": "g\nh",
        "i\nb\nj": "i\nb\nj",
    }
    rows = collect_sorted_by_id(
        remove_repeated_chunks(create_corpus_df(spark, expected))
    )
    assert [row["text"] for row in rows] == list(expected.values())
    assert [row["n_removed_chunks"] for row in rows] == [0, 1, 1, 2, 0]


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_key", lambda text: F.lit(0))
    rows = collect_sorted_by_id(
        remove_repeated_chunks(create_corpus_df(spark, ["a\nb", "a\nc", "a\nb"]))
    )
    assert [row["text"] for row in rows] == ["a\nb", "a\nc", ""]


def test_sample_matches_brute_force(spark, sample):
    deduplicated = [
        row["text"]
        for row in collect_sorted_by_id(texts_without_repeated_chunks(spark, sample))
    ]
    assert deduplicated == brute_force_line_dedup(
        row["text"] for row in stored(sample, "documents")
    )
