import random

import numpy as np
import pytest
import xxhash

from gaugehouse.llm.queries import simhash_components
from gaugehouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    document,
    generate_text,
    stored,
)
from tests.support import create_df, values


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(num_nodes, edges):
    labels = np.arange(num_nodes)
    for left, right in edges:
        low, high = sorted(labels[[left, right]])
        labels[labels == high] = low
    return labels.tolist()


def brute_force_clusters(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return label_connected_components(
        len(fingerprints),
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ),
    )


@pytest.mark.parametrize(
    ("max_distance", "slice_size"), [(3, 1024), (3, 8), (0, 1024), (6, 64)]
)
def test_spanning_edges_preserve_connected_components(spark, max_distance, slice_size):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(3000):
        parent = fingerprints[2] if rng.random() < 0.05 else rng.choice(fingerprints)
        fingerprints.append(
            parent
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    rows = (
        {"node": node, "fingerprint": value - 2**64 * (value >> 63)}
        for node, value in enumerate(fingerprints)
    )
    edges_df = find_spanning_edges(
        create_df(spark, "node long, fingerprint long", rows), max_distance, slice_size
    )
    assert label_connected_components(
        len(fingerprints), values(edges_df, "node", "root")
    ) == brute_force_clusters(fingerprints, max_distance)


def test_edge_case_texts_and_edit_chains_match_brute_force(spark):
    rng = random.Random(2)
    edit_chain = [generate_text(rng, 60)]
    for _ in range(60):
        edit_chain.append(f"{edit_chain[-1]} {rng.random()} {rng.random()}")
    rng.shuffle(edit_chain)
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        "two\n words",
        "é i̇ ß",
        generate_text(rng, 3000),
    ]
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(create_corpus_df(spark, texts))
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == brute_force_clusters(fingerprints)
    assert len({row["component_id"] for row in rows}) < len(set(fingerprints)) - 10


def test_keeps_one_row_per_near_duplicate_group(spark):
    first, second = (generate_text(random.Random(seed), 20) for seed in (3, 4))
    pairs = [
        (5, first),
        (2, first.encode().upper().decode()),
        (9, second),
        (9, second),
        (None, first),
    ]
    deduped_df = drop_near_duplicates(
        create_df(spark, DOCUMENT_SCHEMA, (document(*pair) for pair in pairs))
    )
    assert values(deduped_df, "doc_id") == [None, 2, 9]


def test_sample_matches_brute_force(spark, sample):
    rows = collect_sorted_by_id(simhash_components(spark, sample))
    fingerprints = [
        plain_fingerprint(row["text"]) for row in stored(sample, "documents")
    ]
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == [
        rows[min_index]["doc_id"] for min_index in brute_force_clusters(fingerprints)
    ]
