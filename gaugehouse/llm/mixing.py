"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only the DataFrame API.

Among all sampling rates that meet each source's target word count, those that minimise the relative
entropy to one copy per document are ``min(max_copies, exp(tilt * size))``, with one Lagrange multiplier
``tilt`` per source. Newton's method solves the convex dual for the multipliers, with one aggregation per
iteration, and the rates are then rounded to integer copy counts. Only scalars are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import (
    document_key_columns,
    let,
    unique_column_name,
    join_annotations,
)
from gaugehouse.llm.words import extract_words
from gaugehouse.sources.scratch import materialize

_CONTENT_COLUMNS = ("text", "source")
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
_ROUNDING_BUCKET_SIZE = 256
# Relative word count error allowed per bucket before a copy count may go beyond the floor or ceiling of its rate.
_SLACK = 0.001


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    order = F.col("source").asc_nulls_last()
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(partitioned.withColumn("part", F.spark_partition_id()))
    # Rank within range partitions, so the single-task global window only sees one count per partition.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        sources.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit([float(value) for value in cycle])[(rank % len(cycle)).cast("int")]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Build a sampling plan with one row per row of ``docs``.

    The columns are ``doc_id``, ``version``, ``source``, ``size``, ``source_size``, ``target``, ``rate``
    and ``copies``. Sizes are word counts.

    A total of ``budget`` times the corpus size is allocated to sources in proportion to their ``weight``.
    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed. Null
    is treated as a regular source. A source without a positive weight is excluded; in all other sources,
    a document with no words gets one copy. Rows with the same id, text and source get the same number of
    copies. The result is deterministic and independent of partitioning.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("budget must not be negative, and max_copies must be positive")
    # Wrap the source in a struct, which is never null, to get a null-safe join key.
    source_key = F.struct("source").alias("group")
    doc_sizes = docs.select(
        *document_key_columns(_CONTENT_COLUMNS),
        source_key,
        F.size(extract_words()).cast("long").alias("size"),
    )
    entries = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    histogram = _materialise_summary(
        entries.groupBy("group", "size").agg(F.sum("rows").alias("rows"))
    )

    source_weights = weights.groupBy(source_key).agg(
        F.max(F.nanvl("weight", F.lit(0.0))).alias("weight")
    )
    sources = _allocate_targets(
        _aggregate_source_totals(histogram).join(source_weights, "group", "left"),
        budget,
        max_copies,
    )
    rates = entries.join(
        _solve_dual(histogram, sources, max_copies), "group"
    ).withColumn("rate", _sampling_rate(max_copies))
    return (
        _round_rates_to_copies(rates, max_copies)
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .select(
            "doc_id",
            "version",
            "group.source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count in a ``plan`` from ``plan_mix``, without adding columns."""
    copy_counts = plan.groupBy("doc_id", "version").agg(F.max("copies").alias("note"))
    temp_column = unique_column_name(docs, "copy")
    annotated = join_annotations(
        docs,
        copy_counts,
        lambda copies: F.struct(F.array_repeat(F.lit(0), copies).alias(temp_column)),
        _CONTENT_COLUMNS,
    )
    return annotated.withColumn(temp_column, F.explode(temp_column)).drop(temp_column)


def _materialise_summary(
    df: DataFrame, superseding: DataFrame | None = None
) -> DataFrame:
    """Materialise a per-source or per-size summary, coalesced since it needs at most one task and file per core."""
    return materialize(
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism), superseding
    )


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is independent of row order."""
    return F.sum(values.cast("decimal(38, 10)")).cast("double")


def _aggregate_source_totals(histogram: DataFrame) -> DataFrame:
    size = F.col("size")
    n_words = F.col("size") * F.col("rows")
    return histogram.groupBy("group").agg(
        F.sum(n_words).alias("source_size"),
        F.ceil(F.sum("rows") / _ROUNDING_BUCKET_SIZE).alias("lots"),
        F.min(F.nullif(size, F.lit(0))).alias("shortest"),
        F.try_divide(_exact_sum(n_words.cast("double") * size), F.sum(n_words)).alias(
            "typical"
        ),
        F.max(size).alias("longest"),
    )


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    sources = _materialise_summary(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, _exact_sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * level)
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    tilted_rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(max_copies))
    # A source that is excluded or sampled at its cap has no finite multiplier.
    uniform_rate = F.col("target") / F.col("source_size")
    empty_doc_rate = (F.col("weight") > 0).cast("double")
    return (
        F.when(F.col("size") == 0, empty_doc_rate)
        .when(F.col("tilt").isNull(), uniform_rate)
        .otherwise(tilted_rate)
    )


def _solve_dual(histogram: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Return ``sources`` with the ``tilt`` at which each source's expected word count meets its target.

    The dual's gradient is the excess word count and its Hessian is diagonal. Capping the rates makes the
    gradient non-smooth, so a Newton step that leaves the bracketing interval falls back to bisection.
    """
    tilt, low, high, excess, target = map(
        F.col, ("tilt", "low", "high", "excess", "target")
    )
    log_ratio = F.when(
        (target > 0) & (target < F.col("source_size") * max_copies),
        F.log(target / F.col("source_size")),
    )
    bounds = log_ratio / F.col("shortest"), log_ratio / F.col("longest")
    state = sources.withColumns(
        {
            "tilt": log_ratio / F.col("typical"),
            "low": F.least(*bounds),
            "high": F.greatest(*bounds),
        }
    )

    expected_words = F.col("rows") * F.col("size") * _sampling_rate(max_copies)
    gradient = (_exact_sum(expected_words) - target).alias("excess")
    curvature = _exact_sum(
        F.when(_sampling_rate(max_copies) < max_copies, expected_words * F.col("size"))
    ).alias("curvature")
    is_unconverged = tilt.isNotNull() & (F.abs(excess) > _TOLERANCE * (target + 1))
    next_bounds = {
        "low": F.when(excess < 0, tilt).otherwise(low),
        "high": F.when(excess > 0, tilt).otherwise(high),
    }
    newton_tilt = tilt - F.try_divide(excess, F.col("curvature"))
    next_tilt = (
        F.when(~is_unconverged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    evaluated = None
    for _ in range(_MAX_ITERATIONS):
        per_source = histogram.join(state, "group").groupBy(state.columns)
        evaluated = _materialise_summary(
            per_source.agg(gradient, curvature), superseding=evaluated
        )
        if evaluated.filter(is_unconverged).isEmpty():
            return evaluated
        state = (
            evaluated.withColumns(next_bounds)
            .withColumn("tilt", next_tilt)
            .select(state.columns)
        )
    raise ArithmeticError(
        f"the multipliers have not settled in {_MAX_ITERATIONS} steps"
    )


def _round_rates_to_copies(rates: DataFrame, max_copies: int) -> DataFrame:
    """Round rates to integer ``copies`` in bounded-size buckets, preserving each bucket's expected word count.

    This may be impossible for a bucket with a very long document. A trial pass therefore measures each
    source's residual, which is then redistributed mostly to the buckets with the smallest error.
    """
    entry = F.struct(
        (F.col("size") * F.col("rows")).cast("double").alias("words"),
        (F.pmod(F.xxhash64("version", "doc_id"), F.lit(1 << 30)) / (1 << 30)).alias(
            "draw"
        ),
        *("doc_id", "version", "size", "rows", "rate"),
    )
    bucket_id = F.pmod(F.xxhash64("doc_id", "version"), F.col("lots")).alias("lot")
    source_columns = ["group", "source_size", "target"]
    buckets = rates.groupBy(*source_columns, bucket_id).agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entry")
    )

    trial = materialize(
        buckets.withColumn(
            "missed", _round_bucket(F.col("entry"), F.lit(0.0), max_copies)["owed"]
        )
    )
    bucket_weight = 1 / (1 + F.abs("missed"))
    residual_per_weight = F.zeroifnull(
        F.try_divide(_exact_sum(F.col("missed")), _exact_sum(bucket_weight))
    ).alias("owed")
    with_residuals = trial.join(
        _materialise_summary(trial.groupBy("group").agg(residual_per_weight)), "group"
    )
    copies = _round_bucket(F.col("entry"), F.col("owed") * bucket_weight, max_copies)[
        "copies"
    ].alias("copies")
    return with_residuals.select(
        *source_columns, F.inline(F.arrays_zip("entry", copies))
    ).select(*source_columns, "entry.*", "copies")


def _round_bucket(entries: Column, extra_words: Column, max_copies: int) -> Column:
    """Return each entry's ``copies`` and the residual word count (``owed``), with ``extra_words`` added to the target.

    Entries are processed longest first, using stochastic rounding with the accumulated error carried
    forward. A different copy count is chosen only if it helps the remaining, shorter entries meet the target.
    """

    def compute_word_counts(entry: Column) -> Column:
        """Return the entry's word count at its rate, the rate's floor and ceiling, and ``max_copies``."""
        rate = entry["rate"]
        return F.array(
            *(
                entry["words"] * copies
                for copies in (rate, F.floor(rate), F.ceil(rate), max_copies)
            )
        )

    def build_state(
        residual: Column, remaining: Column, slack: Column, copies: Column
    ) -> Column:
        return F.struct(
            residual.alias("owed"),
            remaining.alias("rest"),
            slack.alias("slack"),
            copies.alias("copies"),
        )

    def choose_copies(
        entry: Column, residual: Column, remaining: Column, slack: Column
    ) -> Column:
        n_words, rate = entry["words"], entry["rate"]
        sampled_copies = F.floor(
            F.try_divide(residual - remaining[0], n_words) + entry["draw"]
        )
        preferred_copies = F.least(
            F.greatest(sampled_copies, F.floor(rate)), F.ceil(rate)
        )

        def compute_cost(copies: Column) -> Column:
            next_residual = residual - copies * n_words
            capacity_violation = F.greatest(
                -next_residual, next_residual - remaining[3], slack
            )
            rounding_violation = F.greatest(
                remaining[1] - next_residual, next_residual - remaining[2], slack
            )
            return F.struct(
                capacity_violation,
                rounding_violation,
                F.abs(copies - preferred_copies),
                copies.alias("copies"),
            )

        return F.array_min(
            F.transform(F.sequence(F.lit(0), F.lit(max_copies)), compute_cost)
        )["copies"]

    def round_entry(state: Column, entry: Column) -> Column:
        residual = state["owed"]
        slack = state["slack"]
        assigned_copies = state["copies"]
        return let(
            F.zip_with(
                state["rest"],
                compute_word_counts(entry),
                lambda total, count: total - count,
            ),
            lambda remaining: let(
                choose_copies(entry, residual, remaining, slack),
                lambda copies: build_state(
                    residual - copies * entry["words"],
                    remaining,
                    slack,
                    F.concat(assigned_copies, F.array(copies)),
                ),
            ),
        )

    def accumulate_totals(totals: Column, entry: Column) -> Column:
        return F.zip_with(
            totals, compute_word_counts(entry), lambda total, count: total + count
        )

    def init_state(totals: Column) -> Column:
        return build_state(
            totals[0] + extra_words,
            totals,
            _SLACK * totals[0],
            F.array().cast("array<int>"),
        )

    return F.aggregate(
        entries,
        F.aggregate(
            entries, F.array_repeat(F.lit(0.0), 4), accumulate_totals, init_state
        ),
        round_entry,
    )
