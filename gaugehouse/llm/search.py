"""Exact top-k inner-product search on a pivot-distance index (based on Jagadish et al., iDistance, 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, so each pivot's vectors form
sorted annuli. The triangle inequality gives a lower bound on the distance from a query to any vector in
an annulus, and hence an upper bound on the score: ``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2``. The search
starts at the query's own pivot and radius and expands from there, pruning every annulus and pivot whose
upper bound is below the current k-th best score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.batches import to_list_array, slices, to_struct_array
from gaugehouse.llm.corpus import bounded_sample, with_struct_fields
from gaugehouse.sources.scratch import materialize

_INT64_INFO = np.iinfo(np.int64)
_ANNULUS_SIZE = 512
_BATCH_SIZE = 1024


@dataclass(frozen=True)
class PivotIndex:
    """The indexed ``entries``, the ``pivots``, and each pivot's ``lanes`` (shard count) and ``extents``.

    An extent is the minimum radius, maximum radius and maximum squared norm of a set of vectors.
    """

    entries: DataFrame
    pivots: np.ndarray
    lanes: np.ndarray
    extents: np.ndarray


def quantize_vectors(
    df: DataFrame, scale: float, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantized as ``floor(scale * x)`` so that scores are exact.

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    is_finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias(
        "vector"
    )
    return df.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), vector
    )


def build_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    sample_size: int = 16_384,
    lane_size: int = 16_384,
) -> PivotIndex:
    """Build an index over every row of ``vectors``, the output of ``quantize_vectors``.

    The pivots are k-means centroids of at most ``sample_size`` rows; they affect speed, never results.
    To limit skew, each pivot's vectors are hash-partitioned by id into shards of about ``lane_size`` rows.
    """
    n_vectors = vectors.count()
    sample = _to_matrix(
        bounded_sample(vectors, "vec_id", sample_size, n_vectors).toArrow()["vector"]
    )
    pivots = _fit_kmeans(
        sample.astype(float), min(max_pivots, 1 + isqrt(n_vectors) // 4)
    )
    entries = materialize(_assign_pivots(vectors, pivots))
    summary = entries.groupBy("pivot").agg(
        F.count("*"), F.min("radius"), F.max("radius"), F.max("square")
    )
    pivot_stats = np.zeros((len(pivots), 4))
    for pivot, *row in summary.collect():
        pivot_stats[pivot] = row
    return PivotIndex(
        entries, pivots, _parts(pivot_stats[:, 0], lane_size), pivot_stats[:, 1:]
    )


def search_top_k(
    index: PivotIndex, queries: DataFrame, k: int, block_size: int = 16_384
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` is the output of ``quantize_vectors``; it is deduplicated by id, keeping the minimum vector.
    A query never matches its own id, ties go to the lower id, and duplicate index rows match separately.
    Vectors of unequal length are zero-padded, and scores are clipped to the range of a long.

    Each query first probes one shard of its nearest pivot. The resulting score threshold determines which
    other pivots it probes. Each task searches one shard for up to about ``block_size`` queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    unique_queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    assigned = _assign_pivots(unique_queries, index.pivots).withColumn(
        "lane", _share("vec_id", index.lanes)
    )
    assigned = materialize(
        assigned.select(F.col("vec_id").alias("query_id"), "vector", "pivot", "lane")
    )
    initial_hits = materialize(
        _probe_shards(
            index, assigned.withColumn("floor", F.lit(_INT64_INFO.min)), k, block_size
        )
    )

    thresholds = initial_hits.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    bounded = assigned.join(thresholds, "query_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(_INT64_INFO.min))
    )
    routed = materialize(
        bounded.withColumn("pivots", _candidate_pivots(index.pivots, index.extents))
    )
    remaining_probes = (
        routed.withColumnsRenamed({"pivot": "home_pivot", "lane": "home_lane"})
        .withColumn("pivot", F.explode("pivots"))
        .withColumn("lane", _explode_part_ids(index.lanes))
        .filter("pivot != home_pivot OR lane != home_lane")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    hits = initial_hits.union(_probe_shards(index, remaining_probes, k, block_size))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _parts(counts: np.ndarray, part_size: int) -> np.ndarray:
    return np.maximum(np.ceil(counts / part_size), 1).astype(np.int32)


def _lookup_by_pivot(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[pivot]")


def _share(key: str, part_counts: np.ndarray) -> Column:
    return F.pmod(F.hash(F.lit(key), key), _lookup_by_pivot(part_counts))


def _explode_part_ids(part_counts: np.ndarray) -> Column:
    return F.explode(F.sequence(F.lit(0), _lookup_by_pivot(part_counts) - 1))


def _apply_in_batches(func: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``func`` in small batches to bound the size of the rows-by-pivots matrix it builds."""
    batch_slices = slices(np.zeros(len(columns[0]), int), _BATCH_SIZE)
    return pa.concat_arrays(
        [
            func(*(column[batch_slice] for column in columns))
            for batch_slice in batch_slices
        ]
    )


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_keys(column: pa.Array) -> pa.Array:
        points = _to_matrix(column).astype(float)
        distances = _pairwise_distances(points, pivots)
        nearest = distances.argmin(axis=1).astype(np.int32)
        return to_struct_array(
            pivot=nearest, radius=distances.min(axis=1), square=_squared_norms(points)
        )

    key_udf = F.arrow_udf(
        lambda column: _apply_in_batches(compute_keys, column),
        "pivot int, radius double, square double",
    )
    return with_struct_fields(vectors.select("vec_id", "vector"), key_udf("vector"))


def _candidate_pivots(pivots: np.ndarray, extents: np.ndarray) -> Column:
    def find_candidates(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        points = _to_matrix(vectors).astype(float)
        upper_bounds = _score_upper_bounds(
            points, _pairwise_distances(points, pivots), extents
        )
        query_idx, pivot_idx = np.nonzero(
            upper_bounds >= thresholds.to_numpy()[:, None]
        )
        return to_list_array(pivot_idx.astype(np.int32), query_idx, len(points))

    return F.arrow_udf(
        lambda *columns: _apply_in_batches(find_candidates, *columns), "array<int>"
    )("vector", "floor")


def _probe_shards(
    index: PivotIndex, probes: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return the top ``k`` hits of each (query, shard) probe that meet the query's threshold, ``floor``."""
    probe_counts = np.zeros(len(index.pivots))
    for pivot, count in probes.groupBy("pivot").count().collect():
        probe_counts[pivot] = count
    n_blocks = _parts(probe_counts / index.lanes, block_size)
    pivots = index.pivots
    tile_keys = ["pivot", "lane", "block"]
    queries_df = probes.withColumn("block", _share("query_id", n_blocks)).select(
        *tile_keys, "query_id", "vector", "floor"
    )
    probed = index.entries.filter(_lookup_by_pivot(probe_counts > 0))
    entries_df = probed.withColumn("lane", _share("vec_id", index.lanes)).withColumn(
        "block", _explode_part_ids(n_blocks)
    )

    def search_tile(queries: pa.Table, entries: pa.Table) -> pa.Table:
        hits = [np.zeros((3, 0), np.int64)]
        if len(queries) and len(entries):
            hits += _search_shard(
                queries, entries, pivots[[entries["pivot"][0].as_py()]], k
            )
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    tiles = queries_df.groupBy(tile_keys).cogroup(entries_df.groupBy(tile_keys))
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def _search_shard(
    queries: pa.Table, entries: pa.Table, pivot: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield each query batch's top-k hits as an array with three rows: query id, vector id and score."""
    entries = entries.sort_by([("radius", "ascending"), ("vec_id", "ascending")])
    vec_ids, radii, squared_norms = (
        entries[name].to_numpy() for name in ("vec_id", "radius", "square")
    )
    vectors = _to_matrix(entries["vector"])
    annuli = [
        slice(start, start + _ANNULUS_SIZE)
        for start in range(0, len(vec_ids), _ANNULUS_SIZE)
    ]
    extents = np.array(
        [
            (radii[annulus][0], radii[annulus][-1], squared_norms[annulus].max())
            for annulus in annuli
        ]
    )

    for batch in queries.to_batches(_BATCH_SIZE):
        query_ids = batch["query_id"].to_numpy()
        points = _to_matrix(batch["vector"])
        thresholds = batch["floor"].to_numpy().copy()
        top_hits = np.zeros((3, 0), np.int64)
        distances = _pairwise_distances(points.astype(float), pivot)
        upper_bounds = _score_upper_bounds(points.astype(float), distances, extents)
        start_annulus = np.searchsorted(extents[:, 1], distances[:, 0])
        outward_scan = [(i, start_annulus <= i) for i in range(len(annuli))]
        inward_scan = [(i, start_annulus > i) for i in reversed(range(len(annuli)))]
        for i, query_mask in outward_scan + inward_scan:
            active = np.flatnonzero(query_mask & (upper_bounds[:, i] >= thresholds))
            if len(active):
                scores = _exact_inner_products(points[active], vectors[annuli[i]])
                annulus_ids = vec_ids[annuli[i]]
                rows, cols = np.nonzero(
                    (scores >= thresholds[active, None])
                    & (query_ids[active, None] != annulus_ids)
                )
                hits = np.stack([active[rows], annulus_ids[cols], scores[rows, cols]])
                top_hits = _keep_top_k(np.hstack([top_hits, hits]), thresholds, k)
        yield np.stack([query_ids[top_hits[0]], top_hits[1], top_hits[2]])


def _keep_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` hits, raising its threshold in place to the k-th score if it has one."""
    hits = hits[:, np.lexsort([hits[1], ~hits[2], hits[0]])]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    thresholds[hits[0, ranks == k - 1]] = hits[2, ranks == k - 1]
    return hits[:, ranks < k]


def _score_upper_bounds(
    points: np.ndarray, distances: np.ndarray, extents: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each point's score within each extent, with a margin for rounding error."""
    min_radii, max_radii, max_squared_norms = extents.T
    min_distances = np.maximum(
        0, np.maximum(distances - max_radii, min_radii - distances)
    )
    norm_sums = _squared_norms(points)[:, None] + max_squared_norms
    return np.maximum(
        (norm_sums - min_distances**2) / 2 + 1e-6 * (norm_sums + distances**2),
        _INT64_INFO.min,
    )


def _exact_inner_products(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact inner products with BLAS, falling back to Python integers where doubles could round."""
    n_dims = min(points.shape[1], others.shape[1])
    left = points[:, :n_dims].astype(float)
    right = others[:, :n_dims].astype(float)
    large_left = _squared_norms(left) >= 2**52
    large_right = _squared_norms(right) >= 2**52
    left[large_left], right[large_right] = 0, 0
    scores = (left @ right.T).astype(np.int64)
    if large_left.any() or large_right.any():
        left = points[:, :n_dims].astype(object)
        right = others[:, :n_dims].astype(object)
        clip_to_int64 = partial(np.clip, a_min=_INT64_INFO.min, a_max=_INT64_INFO.max)
        scores[large_left] = clip_to_int64(left[large_left].dot(right.T))
        scores[:, large_right] = clip_to_int64(left.dot(right[large_right].T))
    return scores


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    n_dims = min(points.shape[1], others.shape[1])
    products = points[:, :n_dims] @ others[:, :n_dims].T
    return np.sqrt(
        np.maximum(
            _squared_norms(points)[:, None] + _squared_norms(others) - 2 * products, 0
        )
    )


def _fit_kmeans(
    sample: np.ndarray, n_clusters: int, n_iterations: int = 5
) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, 0))
    centroids = sample[:n_clusters]
    for _ in range(n_iterations):
        labels = np.concatenate(
            [
                _pairwise_distances(chunk, centroids).argmin(axis=1)
                for chunk in np.array_split(sample, 8)
            ]
        )
        centroids = np.stack(
            [sample[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centroids
