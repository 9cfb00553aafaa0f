"""Byte-level BPE encoding and decoding, with long texts encoded by tree concatenation.

A long text is halved into short chunks, ignoring word boundaries. The chunks are encoded in parallel,
then adjacent chunks are merged level by level. Tokens around each boundary are re-encoded in a window
that grows until it matches both sides. The resulting ids are identical to encoding the text in one pass.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    apply_text_udf,
    slices,
    texts_to_buffers,
    texts_from_buffers,
    sanitise_text,
)
from gaugehouse.session import repartition_for_parallelism
from gaugehouse.sources.scratch import materialize

# Byte-level pre-tokenization pattern. Whitespace is consumed in blocks of 256 characters, which gives
# the same matches but prevents a regex stack overflow on runs of millions of whitespace characters.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
# Initial number of tokens on each side of a chunk boundary. Half of them span at least 32 characters,
# which exceeds both the context needed by the split pattern and the length of any special token.
_INITIAL_WINDOW_SIZE = 256
_MAX_SPECIAL_TOKEN_LENGTH = 16


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer holding the bytes of each token id, in merge order, and the special token ids."""

    spellings: pa.Array
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file. Its contents are sent to executors, so they do not need the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_lossless_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer that keeps its input as it is"
            )
        # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        bytes_by_id = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        token_bytes = pa.array(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]
        )
        return cls(
            token_bytes,
            {token["content"]: token["id"] for token in config["added_tokens"]},
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        indexed_tokens = enumerate(self.spellings.to_numpy(zero_copy_only=False))
        ranks = {
            token: id_
            for id_, token in indexed_tokens
            if token and id_ not in self.specials.values()
        }
        return tiktoken.Encoding(
            "leaves",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.specials,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a leaf chunk or boundary window to token ids in one pass."""
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self.encode, texts.to_pylist()), pa.list_(pa.int32()))

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the token ids of their concatenation.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is. Once the re-encoded
        window matches the outer half of the original tokens on both sides, nothing outside it can change.
        """
        window_size = _INITIAL_WINDOW_SIZE
        while True:
            start = self._character_edge(left, len(left) - window_size, -1)
            end = self._character_edge(right, window_size, 1)
            window = self.spellings.take(np.concatenate([left[start:], right[:end]]))
            reencoded = self.encode(texts_to_buffers(window)[0].tobytes().decode())
            overlap = window_size // 2
            left_matches = start == 0 or np.array_equal(
                reencoded[:overlap], left[start : start + overlap]
            )
            right_matches = end == len(right) or np.array_equal(
                reencoded[-overlap:], right[end - overlap : end]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], reencoded, right[end:]])
            window_size *= 2

    def _character_edge(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest index on a UTF-8 character boundary in direction ``step``, or an end of ``ids``."""
        while (
            0 < index < len(ids)
            and self.spellings[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return min(max(index, 0), len(ids))


def encode_texts(
    docs_df: DataFrame, tokenizer: ByteBpe, max_leaf_chars: int = 32_768
) -> DataFrame:
    """Add a ``token_ids`` column to ``docs_df``. Null or empty text produces an empty array.

    Special tokens are recognised in the text but never added. Texts of at most ``max_leaf_chars``
    characters are single leaves and are not shuffled. Document ids may be duplicated or missing.
    """
    text_length = F.char_length(sanitise_text())
    leaf_token_ids = apply_text_udf(tokenizer.encode_all, "text", "array<int>")
    short_docs_df = docs_df.filter(text_length <= max_leaf_chars).withColumn(
        "token_ids", leaf_token_ids
    )

    # Materialize the long texts so the generated id that groups each text's leaves stays stable.
    depth = F.ceil(F.log2(text_length / max_leaf_chars)).alias("depth")
    tree_columns = [
        F.monotonically_increasing_id().alias("tree"),
        depth,
        F.struct("*").alias("row"),
    ]
    trees_df = materialize(
        docs_df.filter(text_length > max_leaf_chars).select(tree_columns)
    )
    max_depth = trees_df.agg(F.max("depth")).first()[0]
    if max_depth is None:
        return short_docs_df

    nodes_df = None
    for level in range(max_depth, 0, -1):
        leaves_df = repartition_for_parallelism(
            _split_into_leaves(trees_df.filter(F.col("depth") == level), level),
            "tree",
            "node",
        )
        encoded_df = leaves_df.select("tree", "node", leaf_token_ids.alias("ids"))
        nodes_df = _merge_siblings(
            encoded_df if nodes_df is None else nodes_df.union(encoded_df), tokenizer
        )
    roots_df = trees_df.join(nodes_df, "tree").select(
        F.col("row").withField("token_ids", F.col("ids")).alias("row")
    )
    return short_docs_df.union(roots_df.select("row.*"))


def decode_token_ids(token_ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode token ids to text, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null array returns null.
    """
    token_bytes = pa.concat_arrays([tokenizer.spellings, pa.array([b""])])
    unknown_id = len(token_bytes) - 1

    @F.arrow_udf("binary")
    def decode_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for row_slice in slices(lengths, SLICE_BYTES // 4):
                ids = batch[row_slice].flatten().fill_null(unknown_id).to_numpy()
                data, offsets = texts_to_buffers(
                    token_bytes.take(
                        np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
                    )
                )
                yield texts_from_buffers(
                    data, offsets[lengths_to_offsets(lengths[row_slice])]
                ).view(pa.binary())

    return F.when(
        F.isnotnull(token_ids),
        F.make_valid_utf8(decode_to_bytes(token_ids).cast("string")),
    )


def _split_into_leaves(trees_df: DataFrame, depth: int) -> DataFrame:
    text = sanitise_text("row.text")
    # A possessive quantifier matches iteratively, while a greedy one recurses wherever characters differ in width.
    chunk_pattern = F.format_string(
        "(?s).{1,%d}+", F.ceil(F.char_length(text) / 2**depth)
    )
    return trees_df.select(
        "tree",
        F.posexplode(F.regexp_extract_all(text, chunk_pattern, 0)).alias(
            "node", "text"
        ),
    )


def _merge_siblings(nodes_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    @F.arrow_udf("array<int>")
    def concatenate(left_ids: pa.Array, right_ids: pa.Array) -> pa.Array:
        pairs = zip(left_ids, right_ids, strict=True)
        merged = [
            tokenizer.concatenate(left.values.to_numpy(), right.values.to_numpy())
            for left, right in pairs
        ]
        return pa.array(merged, pa.list_(pa.int32()))

    def collect_child_tokens(side: int) -> Column:
        return F.flatten(
            F.collect_list(F.when(F.col("node") % 2 == side, F.col("ids")))
        )

    by_parent = nodes_df.groupBy("tree", F.shiftright("node", 1).alias("parent"))
    siblings_df = by_parent.agg(
        collect_child_tokens(0).alias("left"), collect_child_tokens(1).alias("right")
    )
    return siblings_df.select(
        "tree", F.col("parent").alias("node"), concatenate("left", "right").alias("ids")
    )


def _is_lossless_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens_supported = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
        )
        and len(token["content"]) <= _MAX_SPECIAL_TOKEN_LENGTH
        for token in config["added_tokens"]
    )
    has_custom_preprocessing = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    )
    has_unsupported_options = any(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or has_custom_preprocessing
        or has_unsupported_options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        special_tokens_supported
        and merged_ids == sorted(set(merged_ids))
        and len(model["vocab"]) - len(merged_ids) >= 256
    )
