"""Word tokenisation and n-gram hashing, as column expressions and as array operations within a task."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.llm.batches import lengths_to_offsets, texts_to_buffers

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def extract_words(text: Column | str = "text") -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of ``n_texts`` texts, in their original order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. This lets
    context-independent features be computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        text_ids = pc.list_parent_indices(tokens).filter(non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids.to_numpy(),
            len(texts),
        )

    def distinct(self) -> "Words":
        """Deduplicate the words within each text, keeping the first occurrence."""
        pair_codes = pc.dictionary_encode(
            self.owners.astype(np.int64) << 32 | self.codes
        ).indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(pair_codes), prepend=-1) > 0
        return replace(self, codes=self.codes[is_first], owners=self.owners[is_first])

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per vocabulary entry, over the words of each text."""
        return sum_by_group(self.owners, values[self.codes], self.n_texts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the ``length``-word windows that do not cross a text boundary."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross a text boundary."""
        return next(
            islice(
                hash_ngrams(hash_words(self.vocabulary)[self.codes], length),
                length - 1,
                None,
            )
        )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the values in each of ``n_groups`` groups. The result is float64 even for empty input."""
    return np.bincount(group_ids, values, n_groups).astype(np.float64, copy=False)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def hash_ngrams(items: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams of ``items``, one array for each n from 1 to ``max_length``."""
    hashes = np.full(len(items), _GOLDEN_RATIO_64)
    for offset in range(max_length):
        next_items = items[offset:]
        hashes = _combine_hashes(hashes[: len(next_items)], next_items)
        yield hashes


def subword_features(
    vocabulary: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(word_ids, hashes)`` arrays for whole words, then for their character n-grams by length.

    Each word is padded with a space on both sides, so prefixes and suffixes become distinct features.
    """
    yield np.arange(len(vocabulary)), hash_words(vocabulary)
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    word_ids = np.repeat(np.arange(len(padded)), pc.utf8_length(padded).to_numpy())
    for length, hashes in enumerate(
        hash_ngrams(_to_code_points(padded), lengths[-1]), 1
    ):
        if length in lengths:
            end_word_ids = word_ids[length - 1 :]
            within_word = word_ids[: len(end_word_ids)] == end_word_ids
            yield end_word_ids[within_word], hashes[within_word]


def prefix_features(
    vocabulary: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(word_ids, hashes)`` arrays for the proper prefixes of the given lengths.

    Unlike an n-gram, a prefix is not emitted when it spans the entire word.
    """
    code_points = _to_code_points(vocabulary)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets = lengths_to_offsets(word_lengths)
    word_ids = np.arange(len(word_lengths))
    hashes = np.full(len(word_lengths), ~_GOLDEN_RATIO_64)
    for length in range(1, lengths[-1] + 1):
        is_longer = word_lengths[word_ids] > length
        word_ids = word_ids[is_longer]
        hashes = _combine_hashes(
            hashes[is_longer], code_points[offsets[word_ids] + length - 1]
        )
        if length in lengths:
            yield word_ids, hashes


def _combine_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ items) * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        texts_to_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
