"""Deduplicate blocks of lines using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk starts at every local minimum.
Boundaries depend only on nearby lines, so a duplicated block is split the same way regardless of what
precedes it. A run of identical lines has no local minimum, so it is split at both ends and at fixed
intervals. Chunks are matched by hash across the corpus, and a later occurrence is removed only after a
byte-for-byte comparison with the first.

Duplicated blocks rarely align with chunk boundaries, so lines not covered by a duplicate chunk are split
into overlapping line pairs and matched the same way. This catches short blocks and the edges of long ones.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import (
    between,
    document_key_columns,
    let,
    total_span_length,
    with_struct_fields,
    join_annotations,
    remove_spans,
)
from gaugehouse.llm.words import WORD_PATTERN
from gaugehouse.sources.scratch import materialize

# Matches a newline only if the next line contains a word, so blank lines stay attached to the previous line.
_LINE_BREAK_PATTERN = rf"\n(?=[\x20\x09\x0B-\x0D]*+{WORD_PATTERN})"


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove duplicate blocks from ``text``, and add ``n_removed_chunks`` and ``n_removed_lines`` to ``docs``.

    Any block of two or more lines that also starts at an earlier position is removed, so a run of three
    or more identical lines collapses to one. Blank lines are not counted and attach to the previous line,
    or to the next one at the start of a text. A single line is never removed on its own. Adjacent removed
    chunks count as one.

    The rolling hash spans ``window`` lines and is compared with ``radius`` lines on each side, producing
    chunks longer than ``radius`` lines and ``2 * radius + 1`` on average. These parameters affect how much
    is matched as whole chunks rather than line pairs, but not which lines are removed.

    The first occurrence of a block is kept, ordered by ``doc_id`` (nulls last) and then by position in the
    text. Rows with the same id and text are treated as one document. A null text stays null, and a later
    duplicate of an entire multi-line text becomes empty.
    """
    if min(window, radius) < 1:
        raise ValueError("window and radius must be positive")
    texts = docs.select("doc_id", "text")
    chunks_and_pairs = let(
        _split_lines(),
        lambda lines: F.struct(
            _content_defined_chunks(lines, window, radius).alias("chunks"),
            _line_pair_chunks(lines),
        ),
    )
    chunked_docs = materialize(
        with_struct_fields(texts, chunks_and_pairs).select(
            *document_key_columns(), "chunks", "pairs"
        )
    )
    chunks = chunked_docs.select("doc_id", "version", F.inline("chunks"))
    duplicate_chunks = chunks.join(_find_first_occurrences(chunks), "key").filter(
        _chunk_position() != F.col("first")
    )
    occurrences = chunks.union(
        _find_uncovered_line_pairs(chunked_docs, duplicate_chunks)
    )

    # Extract each duplicated chunk's text once, then join it to the candidate duplicates for verification.
    firsts_agg = F.collect_list(F.struct("key", "first")).alias("note")
    firsts = (
        _find_first_occurrences(occurrences)
        .groupBy("first.doc_id", "first.version")
        .agg(firsts_agg)
    )
    originals = join_annotations(texts, firsts, _extract_original_chunks).select(
        F.inline("originals")
    )
    candidates = occurrences.join(originals, "key").filter(
        _chunk_position() != F.col("first")
    )
    candidates_agg = F.array_sort(
        F.collect_set(F.struct("start", "end", "original"))
    ).alias("note")
    return join_annotations(
        docs,
        candidates.groupBy("doc_id", "version").agg(candidates_agg),
        _remove_confirmed_duplicates,
    )


def _split_lines() -> Column:
    return F.split("text", _LINE_BREAK_PATTERN)


def _chunk_position() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "start", "end"
    )


def _find_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the ``first`` position of each ``key`` that occurs more than once."""
    key_counts = occurrences.groupBy("key").agg(
        F.min(_chunk_position()).alias("first"), F.count("*").alias("copies")
    )
    return key_counts.filter("copies > 1").drop("copies")


def _find_uncovered_line_pairs(
    chunked_docs: DataFrame, duplicate_chunks: DataFrame
) -> DataFrame:
    """Return the line pairs that are not contained in any of the ``duplicate_chunks``."""
    doc_key = F.struct("doc_id", "version").alias("document")
    inner_spans = F.array_sort(
        F.collect_set(F.struct("start", (F.col("end") - 1).alias("end")))
    ).alias("inner")
    covered_spans = materialize(duplicate_chunks.groupBy(doc_key).agg(inner_spans))
    joined = chunked_docs.select(doc_key, "pairs").join(
        covered_spans, "document", "left"
    )
    pairs = F.when(F.col("inner").isNull(), F.col("pairs")).otherwise(
        remove_spans(F.col("pairs"), F.col("inner"))
    )
    return joined.select("document.*", F.inline(pairs)).filter(F.col("key").isNotNull())


def _chunk_text(lines: Column, span: Column) -> Column:
    """Return the text of ``span``, excluding trailing blank lines."""
    last_line = F.substring_index(lines[span["end"] - 1], "\n", 1)
    return F.concat_ws("\n", between(lines, span["start"], span["end"] - 1), last_line)


def _chunk_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes"))


def _line_pair_chunks(lines: Column) -> Column:
    """Return a two-line chunk starting at each line, with a null ``key`` unless both lines exist and contain words."""

    def build_pair(line: Column, i: Column) -> Column:
        span = F.struct(i.alias("start"), (i + 2).alias("end"))
        is_pair = (i + 1 < F.size(lines)) & ((i > 0) | line.rlike(WORD_PATTERN))
        return span.withField(
            "key", F.when(is_pair, let(_chunk_text(lines, span), _chunk_key))
        )

    return F.transform(lines, build_pair).alias("pairs")


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Return the cyclic polynomial hash (buzhash) of the window of line hashes ending at each line."""

    def rotate_hash(index: Column, lag: int) -> Column:
        value = F.coalesce(F.get(hashes, index - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    return F.transform(
        hashes,
        lambda _, i: reduce(
            Column.bitwiseXOR, [rotate_hash(i, lag) for lag in range(window)]
        ),
    )


def _content_defined_chunks(lines: Column, window: int, radius: int) -> Column:
    """Return the ``start``, ``end`` and ``key`` of each chunk longer than two lines."""
    n_lines = F.size(lines)
    offsets = [offset for offset in range(-radius, radius + 1) if offset]

    def find_boundaries(hashes: Column) -> Column:
        def is_in_run(i: Column) -> Column:
            return reduce(
                or_,
                [hashes[i].eqNullSafe(F.get(hashes, i + offset)) for offset in offsets],
            )

        def find_content_boundaries(rolling_hashes: Column) -> Column:
            def is_boundary(i: Column) -> Column:
                is_local_min = reduce(
                    and_,
                    [
                        rolling_hashes[i] < rolling_hashes[i + offset]
                        for offset in offsets
                    ],
                )
                is_interior_min = F.when(
                    (i > radius) & (i < n_lines - radius), is_local_min
                ).otherwise(False)
                return F.when(i % n_lines == 0, True).otherwise(
                    is_interior_min | (is_in_run(i) != is_in_run(i - 1))
                )

            return F.filter(F.sequence(F.lit(0), n_lines), is_boundary)

        def split_runs(boundaries: Column) -> Column:
            def split_run(boundary: Column, i: Column) -> Column:
                fixed_boundaries = F.sequence(
                    boundary, boundaries[i + 1] - 1, F.lit(2 * radius + 1)
                )
                return F.when(
                    (boundary < n_lines) & is_in_run(boundary), fixed_boundaries
                ).otherwise(F.array(boundary))

            return F.flatten(F.transform(boundaries, split_run))

        def enforce_min_size(boundaries: Column) -> Column:
            def meets_min_size(boundary: Column, i: Column) -> Column:
                return (boundary % n_lines == 0) | (
                    (boundary > radius) & (F.get(boundaries, i + 1) - boundary > radius)
                )

            return F.filter(boundaries, meets_min_size)

        return let(
            let(
                let(_rolling_hashes(hashes, window), find_content_boundaries),
                split_runs,
            ),
            enforce_min_size,
        )

    def to_spans(boundaries: Column) -> Column:
        end_indices = F.sequence(F.lit(1), F.size(boundaries) - 1)
        return F.transform(
            end_indices,
            lambda i: F.struct(
                boundaries[i - 1].alias("start"), boundaries[i].alias("end")
            ),
        )

    def is_longer_than_pair(span: Column) -> Column:
        return span["end"] - span["start"] > 2

    def add_key(span: Column) -> Column:
        return span.withField("key", let(_chunk_text(lines, span), _chunk_key))

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return F.transform(
        F.filter(let(let(hashes, find_boundaries), to_spans), is_longer_than_pair),
        add_key,
    )


def _extract_original_chunks(firsts: Column) -> Column:
    def add_original_text(lines: Column) -> Column:
        return F.transform(
            firsts,
            lambda chunk: chunk.withField(
                "original", _chunk_text(lines, chunk["first"])
            ),
        )

    return F.struct(
        F.when(firsts.isNotNull(), let(_split_lines(), add_original_text)).alias(
            "originals"
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``spans``, which must be sorted by both ``start`` and ``end``."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    ends = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_confirmed_duplicates(suspects: Column) -> Column:
    def build_result(text: Column, n_chunks: Column, n_lines: Column) -> Column:
        counts = n_chunks.cast("long").alias("n_removed_chunks"), n_lines.cast(
            "long"
        ).alias("n_removed_lines")
        return F.struct(text.alias("text"), *counts)

    def deduplicate(lines: Column) -> Column:
        def include_leading_blanks(chunk: Column) -> Column:
            start = F.when(
                (chunk["start"] == 1) & ~lines[0].rlike(WORD_PATTERN), 0
            ).otherwise(chunk["start"])
            return F.struct(start.alias("start"), chunk["end"].alias("end"))

        confirmed = F.filter(
            suspects, lambda chunk: _chunk_text(lines, chunk) == chunk["original"]
        )
        return let(
            let(F.transform(confirmed, include_leading_blanks), _merge_spans),
            lambda spans: build_result(
                F.array_join(remove_spans(lines, spans), "\n"),
                F.size(spans),
                total_span_length(spans),
            ),
        )

    return F.when(suspects.isNotNull(), let(_split_lines(), deduplicate)).otherwise(
        build_result(F.col("text"), F.lit(0), F.lit(0))
    )
