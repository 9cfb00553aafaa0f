import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugehouse.llm.bpe import ByteBpe, decode_token_ids, encode_texts
from gaugehouse.llm.queries import token_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
    stored,
)
from tests.support import create_df

# Fragments most likely to expose bugs in the pre-tokenization regex and BPE merges.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "'",
    "'s",
    "'ll",
    "re",
    "a",
    "0",
    "!",
    "-",
    "é",
    "🙂",
    " ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def ours(folder):
    return ByteBpe.load(folder / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(folder):
    return Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("leaf_chars", [777, 32_768])
def test_encoding_matches_reference_and_round_trips_at_any_tree_depth(
    spark, ours, library, leaf_chars
):
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size))
        for size in (5, 300, 700, 5000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        generate_text(rng, 900),
        "b" + "a" * 9001,
        "7" * 5003,
        "漢字🙂" * 999,
        " " * 3001 + "x",
    ]
    texts.append("a🙂" * 32_000)
    encoded = encode_texts(create_corpus_df(spark, texts), ours, leaf_chars)
    rows = collect_sorted_by_id(
        encoded.withColumn("decoded", decode_token_ids("token_ids", ours))
    )
    assert [row["token_ids"] for row in rows] == [
        encode_with_reference(library, text) for text in texts
    ]
    assert [(row["text"], row["decoded"]) for row in rows] == [
        (text, text or "") for text in texts
    ]


fragment_runs_strategy = st.lists(
    st.tuples(
        st.sampled_from(EDGE_CASE_FRAGMENTS),
        st.sampled_from([1, 1, 1, 2, 3, 130, 1100]),
    ),
    max_size=12,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(fragment_runs_strategy, st.floats(0, 1))
def test_concatenate_matches_reference_at_any_split_point(
    ours, library, fragment_runs, split_fraction
):
    text = "".join(fragment * repeats for fragment, repeats in fragment_runs)
    split_index = int(split_fraction * len(text))
    left, right = (
        np.array(encode_with_reference(library, part), np.int32)
        for part in (text[:split_index], text[split_index:])
    )
    assert ours.concatenate(left, right).tolist() == encode_with_reference(
        library, text
    )


def test_encoding_matches_reference_for_unicode_and_long_whitespace_runs(ours, library):
    unicode_text = "".join(
        f"{chr(code_point)}'s "
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    for text in (
        unicode_text,
        "\n" * 1_100_001 + "x",
        *("\n" * count + "x" for count in range(255, 260)),
    ):
        assert ours.encode(text).tolist() == encode_with_reference(library, text)


def test_decoding_arbitrary_ids_matches_reference(spark, ours, library):
    rng = random.Random(2)
    id_sequences = [
        [],
        [50256, 60000],
        *(rng.choices(range(rng.choice([256, 50257])), k=30) for _ in range(300)),
    ]
    rows = [
        {"doc_id": i, "ids": ids}
        for i, ids in enumerate([*id_sequences, [None, -1, 64], None])
    ]
    decoded = create_df(spark, "doc_id long, ids array<int>", rows).withColumn(
        "text", decode_token_ids("ids", ours)
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert [row["text"] for row in collect_sorted_by_id(decoded)] == [
        *expected,
        "a",
        None,
    ]


def test_load_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(folder / "word_bpe_49k.json")


def test_sample_token_digests_match_reference(spark, sample, library):
    for row, doc in zip(
        collect_sorted_by_id(token_digests(spark, sample)),
        stored(sample, "documents"),
        strict=True,
    ):
        ids = encode_with_reference(library, doc["text"])
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
