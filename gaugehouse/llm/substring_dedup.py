"""Substring deduplication: remove long passages that occur in an earlier document, using seed-and-extend.

Winnowing assigns every window of ``min_words`` words an anchor: its n-gram of ``anchor_words`` words with
the minimum hash. Identical windows have identical anchors, so the anchor hash is the join key. A seed is
one occurrence of a shared anchor, together with the words of the windows that selected it.

Seeds are never compared all-pairs. Each is extended word by word in both directions against only the
earliest seed of its anchor, the leader. Windows that span a mismatch may still match another seed with
the same mismatch, so they are re-keyed by the anchor plus that mismatch and processed again. The result
is exact: hashes only determine which words are compared.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugehouse.llm.batches import rebatch_by_bytes, sanitise_text
from gaugehouse.llm.corpus import (
    document_key_columns,
    let,
    total_span_length,
    join_annotations,
    remove_spans,
)
from gaugehouse.llm.words import WORD_PATTERN, Words
from gaugehouse.session import repartition_for_parallelism
from gaugehouse.sources.scratch import materialize

MIN_WORDS = 50
_POSITION_COLUMNS = ("doc_id", "version", "position")
_ANCHOR_SCHEMA = "key long, doc_id long, version long, position int, start int, end int"
_SEED_SCHEMA = (
    "doc_id long, version long, before binary, after binary, position int, key long"
)
_ROUTING_SCHEMA = "route long, shards int, leads boolean"
# Extension outputs two kinds of rows: matches (non-null source) and re-keyed seeds (non-null key).
_EXTENSION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "source": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
    | {
        "key": pa.int64(),
        "position": pa.int32(),
        "before": pa.binary(),
        "after": pa.binary(),
    }
)


class _Seed(NamedTuple):
    """An anchor occurrence: ``before`` holds the words preceding ``position``, ``after`` those from it onward."""

    doc_id: int
    version: int
    position: int
    before: list[bytes]
    after: list[bytes]


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = 16,
    shard_size: int = 512,
) -> DataFrame:
    """Find the maximal spans covered by windows of ``min_words`` words that also occur in a lower ``doc_id``.

    Returns ``doc_id``, ``version``, the span's ``start`` and ``end`` word offsets, and ``source``, the
    lowest id that the span duplicates. Repeats within one id and rows with a null id are ignored.
    An anchor with more than ``shard_size`` seeds is sharded, with its leader replicated to every shard.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be positive and at most min_words")
    docs_with_id = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    texts = docs_with_id.select(*document_key_columns(), sanitise_text().alias("text"))
    anchors = materialize(
        texts.mapInArrow(partial(_winnow, min_words, anchor_words), _ANCHOR_SCHEMA)
    )

    shared_anchors = _route_seeds(anchors, _find_shared_keys(anchors, shard_size))
    anchor_set = F.collect_set(
        F.struct("position", "start", "end", "key", "route", "shards", "leads")
    )
    doc_anchors = shared_anchors.groupBy("doc_id", "version").agg(
        F.sort_array(anchor_set).alias("note")
    )
    annotated = join_annotations(
        docs_with_id, doc_anchors, lambda col: F.struct(col.alias("anchors"))
    ).dropna(subset="anchors")
    seeds = annotated.select(
        *document_key_columns(), sanitise_text().alias("text"), "anchors"
    )
    seeds = seeds.mapInArrow(_extract_seeds, f"{_SEED_SCHEMA}, {_ROUTING_SCHEMA}")

    matches = []
    while True:
        results = materialize(_extend_seeds(seeds, min_words))
        matches.append(results.where(F.col("source").isNotNull()))
        rekeyed_seeds = results.where(F.col("key").isNotNull()).select(
            "key", *_POSITION_COLUMNS, "before", "after"
        )
        shared_keys = _find_shared_keys(rekeyed_seeds, shard_size)
        if not shared_keys.count():
            return _merge_overlapping_matches(reduce(DataFrame.union, matches))
        seeds = _route_seeds(rekeyed_seeds, shared_keys)


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the spans of ``find_repeats`` from ``text``, adding ``repeats`` (the spans) and ``n_removed``
    (their word count). Remaining words keep their trailing whitespace, and a null text stays null.
    """

    def apply_removals(doc_spans: Column) -> Column:
        words = F.regexp_extract_all("text", F.lit(rf"\s*+{WORD_PATTERN}\s*"), 0)
        remaining_text = let(
            words, lambda tokens: F.array_join(remove_spans(tokens, doc_spans), "")
        )
        spans = F.coalesce(doc_spans, F.array())
        text = F.when(doc_spans.isNull(), F.col("text")).otherwise(remaining_text)
        return F.struct(
            text.alias("text"),
            spans.alias("repeats"),
            total_span_length(spans).alias("n_removed"),
        )

    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "source"))
    ).alias("note")
    return join_annotations(
        docs, repeats.groupBy("doc_id", "version").agg(sorted_spans), apply_removals
    )


def _winnow(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's hash and position, with the ``start`` and ``end`` of the windows that selected it."""
    ngrams_per_window = min_words - anchor_words + 1
    for batch in rebatch_by_bytes(batches):
        words = Words.of(batch["text"])
        hashes = words.run_hashes(anchor_words)
        # Pack the position into each hash's low 32 bits so a sliding minimum finds the leftmost minimal n-gram.
        sliding_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width = width + step
        starts = words.window_starts(min_words)
        anchor_idx = (sliding_min[starts] & 0xFFFFFFFF).astype(np.int64)
        is_first = np.diff(anchor_idx, prepend=-1) != 0
        is_last = np.diff(anchor_idx, append=-1) != 0
        doc_idx = words.owners[anchor_idx[is_first]]
        offsets = {
            "position": anchor_idx[is_first],
            "start": starts[is_first],
            "end": starts[is_last] + min_words,
        }
        text_starts = np.searchsorted(words.owners, doc_idx)
        yield pa.record_batch(
            {"key": hashes[anchor_idx[is_first]].view(np.int64)}
            | {name: batch[name].take(doc_idx) for name in ("doc_id", "version")}
            | {
                name: (offset - text_starts).astype(np.int32)
                for name, offset in offsets.items()
            }
        )


def _find_shared_keys(seeds: DataFrame, shard_size: int) -> DataFrame:
    """Return the keys shared by multiple ids, each with its ``first`` occurrence and number of ``shards``."""
    # A shard's seeds are streamed against its leader, so we only need enough shards to keep all tasks busy.
    max_shards = 4 * int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_stats = seeds.groupBy("key").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
        F.max("doc_id").alias("last"),
        F.least(F.ceil(F.count("*") / shard_size), F.lit(max_shards))
        .cast("int")
        .alias("shards"),
    )
    return materialize(key_stats.where("first.doc_id < last").drop("last"))


def _route_seeds(seeds: DataFrame, keys: DataFrame) -> DataFrame:
    """Add routing columns to the seeds in ``keys``. Adjacent seeds share a ``route`` so their overlap compresses."""
    route = F.xxhash64("first.doc_id", F.shiftright("first.position", 9))
    routing_columns = {
        "route": route,
        "leads": F.struct(*_POSITION_COLUMNS) == F.col("first"),
    }
    return seeds.join(keys, "key").withColumns(routing_columns).drop("first")


def _extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        anchors = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
        doc_idx = pc.list_parent_indices(batch["anchors"])
        doc_words = [
            text.split() for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        before, after = [], []
        for i, start, position, end in _rows(
            [doc_idx, *anchors.select(["start", "position", "end"])]
        ):
            before.append(b" ".join(doc_words[i][start:position]))
            after.append(b" ".join(doc_words[i][position:end]))
        yield pa.record_batch(
            {name: batch[name].take(doc_idx) for name in ("doc_id", "version")}
            | {
                "before": pa.array(before, pa.binary()),
                "after": pa.array(after, pa.binary()),
            }
            | {
                name: anchors[name]
                for name in ("position", "key", "route", "shards", "leads")
            }
        )


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    shard_id = F.pmod(F.hash("doc_id", F.shiftright("position", 9)), F.col("shards"))
    target_shards = F.when(
        F.col("leads"), F.sequence(F.lit(0), F.col("shards") - 1)
    ).otherwise(F.array(shard_id))
    partitioned = repartition_for_parallelism(
        seeds.withColumn("shard", F.explode(target_shards)), "route", "shard"
    )
    sort_columns = ["key", "shard", "shards", *_POSITION_COLUMNS]
    sorted_seeds = partitioned.select(
        *sort_columns, "before", "after"
    ).sortWithinPartitions(sort_columns)

    def extend_rows(rows: Iterator[tuple]) -> Iterator[dict]:
        for (key, _, n_shards), shard in groupby(rows, key=lambda row: row[:3]):
            parsed = (
                _Seed(*location, before.split(), after.split())
                for _, _, _, *location, before, after in shard
            )
            yield from _extend_shard(key, parsed, n_shards == 1, min_words)

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = extend_rows(row for batch in batches for row in _rows(batch.columns))
        while chunk := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, _EXTENSION_SCHEMA)

    return sorted_seeds.mapInArrow(extend_batches, from_arrow_schema(_EXTENSION_SCHEMA))


def _extend_shard(
    key: int, seeds: Iterator[_Seed], is_only_shard: bool, min_words: int
) -> Iterator[dict]:
    """Extend all seeds against the first. If this is the anchor's only shard, recurse on the re-keyed seeds."""
    leader = next(seeds)
    rekeyed_seeds = defaultdict(list)
    for seed in seeds:
        left = _common_prefix_length(seed.before[::-1], leader.before[::-1])
        right = _common_prefix_length(seed.after, leader.after)
        if left + right >= min_words and leader.doc_id < seed.doc_id:
            span = {
                "source": leader.doc_id,
                "start": seed.position - left,
                "end": seed.position + right,
            }
            yield {"doc_id": seed.doc_id, "version": seed.version} | span
        for mismatch, trimmed in _split_seed_at_mismatches(
            seed, left, right, min_words
        ):
            new_key = xxhash.xxh3_64_intdigest(b"%d %b" % (key, mismatch)) >> 1
            if is_only_shard:
                rekeyed_seeds[new_key].append(trimmed)
            else:
                serialized = trimmed._replace(
                    before=b" ".join(trimmed.before), after=b" ".join(trimmed.after)
                )
                yield {"key": new_key, **serialized._asdict()}
    for new_key, group in rekeyed_seeds.items():
        if group[0].doc_id < group[-1].doc_id:
            yield from _extend_shard(new_key, iter(group), is_only_shard, min_words)


def _common_prefix_length(words: list[bytes], other_words: list[bytes]) -> int:
    """Return the length of the common prefix of two word lists."""
    length = min(len(words), len(other_words))
    if words[:length] == other_words[:length]:
        return length
    return next(index for index in range(length) if words[index] != other_words[index])


def _split_seed_at_mismatches(
    seed: _Seed, left: int, right: int, min_words: int
) -> Iterator[tuple[bytes, _Seed]]:
    """Split a seed into the windows that contain the left mismatch and those that contain only the right one."""
    if left < len(seed.before):
        yield b"<%d %b" % (left, seed.before[-left - 1]), seed._replace(
            after=seed.after[: min_words - left - 1]
        )
    n_before = min(left, min_words - right - 1)
    if right < len(seed.after) and n_before + len(seed.after) >= min_words:
        yield b">%d %b" % (right, seed.after[right]), seed._replace(
            before=seed.before[len(seed.before) - n_before :]
        )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches. A document has at most a few matches per word."""
    window = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = matches.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    spans = flagged.withColumn("span", F.count_if("opens").over(window)).groupBy(
        "doc_id", "version", "span"
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return spans.agg(*bounds, F.min("source").alias("source")).drop("span")


def _rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in columns),
        strict=True,
    )
