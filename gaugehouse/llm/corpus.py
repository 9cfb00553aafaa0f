"""Shared operator helpers for spans, per-document annotations and training samples."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import sanitise_text
from gaugehouse.sources.scratch import materialize


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def between(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``. Avoids Spark's ``slice``, which copies the whole array inside a lambda."""
    return F.when(
        start < end, F.transform(F.sequence(start, end - 1), lambda i: items[i])
    ).otherwise(F.array())


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the items covered by ``spans``, which must be sorted, disjoint structs of ``start`` and ``end``."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(items))
    return F.flatten(
        F.zip_with(starts, ends, lambda start, end: between(items, start, end))
    )


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` as a top-level column, evaluating the struct once."""
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_column)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def document_key_columns(content_columns: Sequence[str] = ("text",)) -> list[Column]:
    """Return ``doc_id`` and ``version``, a hash that distinguishes rows with the same id but different content."""
    return [F.col("doc_id").cast("long"), F.xxhash64(*content_columns).alias("version")]


def join_annotations(
    docs_df: DataFrame,
    annotations_df: DataFrame,
    build_result: Callable[[Column], Column],
    content_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Left join annotations and add the fields of ``build_result(note)``. Unmatched rows have a null ``note``.

    ``annotations_df`` must have at most one ``note`` per ``document_key_columns(content_columns)``. It is the
    build side of a hash join, so texts are never sorted, and are not shuffled if it is small enough to broadcast.
    """
    aliases = {
        name: unique_column_name(docs_df, f"noted_{name}")
        for name in ("doc_id", "version", "note")
    }
    renamed_df = (
        annotations_df.select(*aliases).toDF(*aliases.values()).hint("shuffle_hash")
    )
    doc_id, version, annotation = map(F.col, aliases.values())
    joined_df = docs_df.join(
        renamed_df,
        doc_id.eqNullSafe(F.col("doc_id")) & (version == F.xxhash64(*content_columns)),
        "left",
    )
    return with_struct_fields(joined_df, build_result(annotation)).drop(
        *aliases.values()
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` out of ``total_rows`` by hashing ``key``."""
    num_buckets = 1 << 40
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    # Without the pre-filter, every task would send ``max_rows`` rows to the task that applies the global limit.
    return (
        df.filter(bucket < num_buckets * min(1.0, 2 * max_rows / max(total_rows, 1)))
        .orderBy(bucket, key)
        .limit(max_rows)
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a materialized sample of ``draw``, untruncated ``text`` and ``label`` within both limits.

    ``labels_df`` has a ``doc_id`` and a ``label`` of 0 or 1. Other labels and null ids are ignored, and
    conflicting labels for an id resolve to the maximum. ``draw`` is a deterministic pseudorandom sort key.
    """
    valid_labels_df = labels_df.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels_df = valid_labels_df.withColumn("doc_id", F.col("doc_id").cast("long"))
    sampled_labels_df = bounded_sample(
        valid_labels_df, "doc_id", max_documents, valid_labels_df.count()
    )
    deduped_labels_df = sampled_labels_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    joined_df = F.broadcast(deduped_labels_df).join(
        docs_df.select("doc_id", "text"), "doc_id"
    )
    labelled_df = joined_df.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        sanitise_text().alias("text"),
        "label",
    )
    num_partitions = docs_df.sparkSession.sparkContext.defaultParallelism
    sample_df = materialize(
        labelled_df.filter(F.octet_length("text") <= max_bytes)
        .distinct()
        .repartition(num_partitions)
    )
    sizes = (
        sample_df.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .limit(max_documents)
        .collect()
    )
    cumulative_bytes = accumulate(size for _, size in sizes)
    num_selected = sum(total <= max_bytes for total in cumulative_bytes)
    return (
        sample_df.filter(F.col("draw") <= sizes[num_selected - 1][0])
        if num_selected
        else sample_df
    )
