"""SimHash near-duplicate detection, using a pivot distance table to find close fingerprints.

Each row of the table holds a fingerprint's Hamming distances to 64 reference fingerprints, the pivots.
The difference between two rows in any coordinate is a lower bound on their Hamming distance, so a pair
is pruned as soon as one difference exceeds the limit, and only the remaining pairs are compared exactly.

The table also provides the blocking keys that partition the search. Half of the pivots each differ from
the first in a single two-bit stripe, so the distance to such a pivot minus the distance to the first
depends only on that stripe. Close fingerprints agree on most stripes, and therefore share a blocking
key (a ``cell``) built from a subset of those differences.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import apply_text_udf, slices
from gaugehouse.llm.corpus import (
    document_key_columns,
    unique_column_name,
    join_annotations,
)
from gaugehouse.operators.graphs import connected_components
from gaugehouse.session import repartition_for_parallelism
from gaugehouse.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_NUM_STRIPES = 32
# Probability that two random stripes have the same Hamming distance to a third.
_STRIPE_MATCH_PROBABILITY = 3 / 8
_FAR_PIVOTS = np.array(
    [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64
)
_STRIPE_PIVOTS = _FAR_PIVOTS[0] ^ np.array(
    [0b11 << 2 * stripe for stripe in range(_NUM_STRIPES)], np.uint64
)
_PIVOTS = np.concatenate([_FAR_PIVOTS, _STRIPE_PIVOTS])


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is one shingle; a text with no words gives 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return apply_text_udf(fingerprint_batch, text, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component, where edges join fingerprints at
    most ``max_distance`` bits apart. Null and empty texts all have fingerprint 0 and so form a group. Rows
    with a null id belong to no group and get a null ``component_id``. Fingerprints are deduplicated first,
    so exact duplicates add no search cost.
    """
    fingerprints = materialize(
        docs.select(
            *document_key_columns(),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    rows_with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    nodes = materialize(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(materialize(find_spanning_edges(nodes, max_distance)))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node")).alias(
        "component_id"
    )
    return fingerprints.join(
        nodes.join(roots, "node", "left"), "fingerprint", "left"
    ).select(*fingerprints.columns, component)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, plus documents with a null id.

    Rows with the same id and text are deduplicated.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    row_counts = materialize(
        representatives.groupBy("doc_id", "version").agg(F.count("*").alias("note"))
    )
    count_col = unique_column_name(docs, "rows")
    annotated = join_annotations(
        docs, row_counts, lambda row_count: F.struct(row_count.alias(count_col))
    )
    deduplicated = annotated.filter(F.col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return annotated.filter(F.col(count_col) == 1).union(deduplicated).drop(count_col)


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, slice_size: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``root``) that give the same connected components as all close pairs would.

    ``nodes`` has one ``node`` per distinct ``fingerprint``. To limit skew, a cell with more than
    ``slice_size`` fingerprints is split into slices, and each pair of slices is processed as its own tile.
    """
    if not 0 <= max_distance < _NUM_STRIPES // 2:
        raise ValueError(
            f"max_distance must be from 0 to {_NUM_STRIPES // 2 - 1}, not {max_distance}"
        )
    keyed = nodes.withColumn(
        "cell", F.explode(_blocking_keys(nodes.count(), max_distance, slice_size // 4))
    )
    slice_counts = keyed.groupBy("cell").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    sliced = keyed.join(
        materialize(slice_counts.filter("slices > 1")), "cell", "left"
    ).fillna(1, "slices")
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    tiled = sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).select(
        F.xxhash64(
            "cell", F.least(slice_id, "other"), F.greatest(slice_id, "other")
        ).alias("tile"),
        F.struct("node", "fingerprint").alias("member"),
    )
    tiles = (
        repartition_for_parallelism(tiled, "tile")
        .groupBy("tile")
        .agg(F.collect_list("member").alias("members"))
    )
    candidate_tiles = tiles.filter(F.size("members") > 1).select("members")
    return candidate_tiles.mapInArrow(
        partial(_find_tile_edges, max_distance), "node long, root long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _blocking_keys(n_rows: int, max_distance: int, cell_size: int) -> Column:
    """Return a fingerprint's blocking keys. Any two close fingerprints share at least one.

    Stripes are assigned round-robin to groups, and each key omits ``max_distance`` of the groups. More
    groups mean more keys per fingerprint but smaller cells, so the group count grows slowly with ``n_rows``.
    """
    n_groups = max_distance + 1
    while n_groups < _NUM_STRIPES and n_rows * _STRIPE_MATCH_PROBABILITY ** (
        _NUM_STRIPES * (1 - max_distance / n_groups)
    ) > max(cell_size, 1):
        n_groups += 1

    def hamming_distance(pivot: np.uint64) -> Column:
        return F.bit_count(F.col("fingerprint").bitwiseXOR(pivot.view(np.int64).item()))

    stripe_deltas = [
        hamming_distance(pivot) - hamming_distance(_PIVOTS[0])
        for pivot in _STRIPE_PIVOTS
    ]
    group_keys = [
        F.xxhash64(F.lit(group), *stripe_deltas[group::n_groups])
        for group in range(n_groups)
    ]
    return F.array(
        *(
            F.xxhash64(*subset)
            for subset in combinations(group_keys, n_groups - max_distance)
        )
    )


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per tile member, regardless of the number of close pairs."""
    for batch in batches:
        for batch_slice in slices(
            pc.list_value_length(batch["members"]).to_numpy(), 1 << 15
        ):
            tiles = batch["members"][batch_slice]
            ids, fingerprints = (
                field.to_numpy() for field in tiles.flatten().flatten()
            )
            nodes, node_idx = np.unique(ids, return_inverse=True)
            roots = np.arange(len(nodes))
            for pairs in _find_close_pairs(
                pc.list_parent_indices(tiles).to_numpy(),
                fingerprints.view(np.uint64),
                max_distance,
            ):
                roots = _union_sets(roots, node_idx[pairs])
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )


def _find_close_pairs(
    tile_idx: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of index pairs for members of the same tile within ``max_distance`` bits.

    Members are sorted by distance to the first pivot, and each scans forward until that distance differs
    by more than ``max_distance``.
    """
    table = np.bitwise_count(_PIVOTS[:, None] ^ fingerprints).view(np.int8)
    keys = tile_idx * 256 + table[0]
    order = np.argsort(keys)
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    table = table.take(order, axis=1)
    fingerprints = fingerprints[order]
    active = np.arange(len(fingerprints))
    for offset in range(1, len(fingerprints)):
        left = active = active[keys[active + offset] - keys[active] <= max_distance]
        if not len(active):
            return
        for pivot_distances in table[1:]:
            left = left[
                np.abs(pivot_distances[left] - pivot_distances[offset:][left])
                <= max_distance
            ]
            if not len(left):
                break
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        yield order[np.stack([left, left + offset])]


def _union_sets(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find) and return each member's root, the minimum of its set."""
    while ((pair_roots := roots[pairs])[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
