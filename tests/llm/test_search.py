import math

import numpy as np
import pytest

from gaugehouse import crosscheck
from gaugehouse.llm import search
from gaugehouse.llm.queries import nearest_embeddings
from gaugehouse.llm.search import build_index, quantize_vectors, search_top_k
from tests.support import assert_same_rows, create_df, query, values


def create_quantized_vectors_df(spark, rows):
    records = (
        {"vec_id": vec_id, "embedding": vector, "pivot": "clashes"}
        for vec_id, vector in rows
    )
    return quantize_vectors(
        create_df(spark, "vec_id long, embedding array<double>, pivot string", records),
        64,
    )


def brute_force_top_k(rows, is_query, k):
    valid_vectors = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query_vector in sorted(dict(valid_vectors).items()):
        if is_query(query_id):
            dot_products = (
                (sum(a * b for a, b in zip(query_vector, v, strict=False)), i)
                for i, v in valid_vectors
                if i != query_id
            )
            top_k = sorted(
                (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in dot_products
            )[:k]
            results += [
                (query_id, rank, i, -negated_score)
                for rank, (negated_score, i) in enumerate(top_k, 1)
            ]
    return results


def clusters(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 3, (8, 6))
    return list(
        enumerate(
            (
                centroids[rng.integers(8, size=count)] + rng.normal(0, 0.2, (count, 6))
            ).tolist()
        )
    )


EDGE_CASE_VECTORS = [
    *enumerate([[1.0, 2.0]] * 5),
    (5, None),
    (6, [None, 1.0]),
    (7, [math.nan, 1.0]),
    (8, [-math.inf, 1.0]),
    (10, []),
    (11, [0.0, 0.0]),
    (12, [-1.0, -2.0, 5.0]),
    (15, [3e6 + 1 / 64, -1e7]),
    (16, [1e7, 3e6 + 3 / 64]),
    (20, [1e15, 1.0]),
    (21, [0.5, 0.5]),
    (21, [0.5, 0.5]),
    (None, [9.0, 9.0]),
]
SKEWED_VECTORS = [
    (i, [0.5, -0.25, 1.0, 0, 0, 0] if i % 3 == 0 else vector)
    for i, vector in clusters(2400)
]


@pytest.mark.parametrize(
    ("rows", "k", "layout"),
    [
        (clusters(1500), 7, {"lane_size": 60}),
        (clusters(3000), 20, {"max_pivots": 2}),
        (SKEWED_VECTORS, 5, {"lane_size": 200}),
        (EDGE_CASE_VECTORS, 20, {}),
        (EDGE_CASE_VECTORS, 3, {"lane_size": 2}),
        (EDGE_CASE_VECTORS[:1], 3, {}),
        ([], 3, {}),
    ],
    ids=[
        "many_lanes",
        "many_annuli",
        "crowded",
        "odd",
        "odd_in_lanes",
        "alone",
        "empty",
    ],
)
def test_top_k_matches_brute_force(spark, rows, k, layout):
    vectors = create_quantized_vectors_df(spark, rows)
    result_df = search_top_k(
        build_index(vectors, **layout),
        vectors.filter("vec_id % 5 = 0"),
        k,
        block_size=100,
    )
    assert values(
        result_df, "query_id", "rank", "vec_id", "score"
    ) == brute_force_top_k(rows, lambda i: i % 5 == 0, k)


def test_upper_bounds_prune_most_pivots_for_clustered_vectors(spark):
    rows = [
        (i, (np.array(vector) / np.linalg.norm(vector)).tolist())
        for i, vector in clusters(1500)
    ]
    index = build_index(create_quantized_vectors_df(spark, rows))
    points = np.floor(64 * np.array([vector for _, vector in rows]))
    tenth_best_scores = np.sort(points @ points.T)[:, [-11]]
    upper_bounds = search._score_upper_bounds(
        points, search._pairwise_distances(points, index.pivots), index.extents
    )
    assert index.entries.count() == len(rows)
    assert (upper_bounds >= tenth_best_scores).mean() < 0.4


def test_sample_matches_reference_sql(spark, sample):
    expected = query(sample, crosscheck.statement("nearest_embeddings"))
    assert_same_rows(nearest_embeddings(spark, sample), expected)
    assert expected.num_rows > 0
