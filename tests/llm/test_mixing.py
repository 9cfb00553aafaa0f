import math
import random
import re
from collections import Counter, defaultdict

import pytest

from gaugehouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from gaugehouse.llm.queries import source_mix, plan_default_mix
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    document,
    stored,
    words,
)
from tests.support import create_df, get_physical_plan, values


def compute_expected_targets(docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups.items()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "a", "", "￿", "🙂", None], [9, 5, 4, 3, 1, 4, 5], k=2500
    )
    docs = [
        document(i, "w " * int(rng.lognormvariate(3.5, 1.2)), source)
        for i, source in enumerate(sources)
    ]
    return [
        *docs,
        document(2500, None, "wordless"),
        document(2501, "w " * 20_000, "hot"),
        document(2502, "w", "b"),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return collect_sorted_by_id(
        plan_default_mix(create_df(spark, DOCUMENT_SCHEMA, rows))
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark, rows):
    weights = dict(
        values(
            assign_cyclic_weights(create_df(spark, DOCUMENT_SCHEMA, rows), range(9)),
            "source",
            "weight",
        )
    )
    assert sorted(weights, key=weights.get) == [
        "",
        "Z",
        "a",
        "b",
        "hot",
        "wordless",
        "￿",
        "🙂",
        None,
    ]


def test_targets_are_capped_and_excess_is_redistributed(rows, plan):
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(
        compute_expected_targets(rows)
    )


def test_sampling_rates_are_exponential_in_size_and_meet_targets(plan):
    tilt_signs = set()
    for _, group in group_by_source(plan):
        assert sum(row["rate"] * row["size"] for row in group) == pytest.approx(
            group[0]["target"], rel=1e-5
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in group
            if row["size"] and row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        tilt_signs.update(tilt > 0 for tilt in tilts)
    assert tilt_signs == {False, True}


def test_copy_counts_are_rounded_rates_and_approximate_targets(plan):
    assert all(0 <= row["copies"] <= 2 and row["rate"] <= 2 for row in plan)
    # Rounding alone cannot offset the hot source's very large document, so a few other counts need larger adjustments.
    adjusted_rows = [
        row
        for row in plan
        if not math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
    ]
    assert {row["source"] for row in adjusted_rows} == {"hot"} and len(
        adjusted_rows
    ) <= 20
    for _, group in group_by_source(plan):
        assert sum(row["copies"] * row["size"] for row in group) == pytest.approx(
            group[0]["target"], rel=0.002
        )


def test_plan_is_independent_of_partitioning_and_copy_counts_are_applied(
    spark, rows, plan
):
    docs = create_df(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(13)
    plan_df = plan_default_mix(docs)
    assert collect_sorted_by_id(plan_df) == plan
    assert values(apply_mix(docs, plan_df), "doc_id") == [
        row["doc_id"] for row in plan for _ in range(row["copies"])
    ]


def test_unweighted_source_is_excluded_and_unreachable_budget_uses_max_copies(spark):
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            document(0, "a b", "kept"),
            document(0, "a b", "kept"),
            document(1, "c", "other"),
        ],
    )
    weights = create_df(
        spark, "source string, weight double", [{"source": "kept", "weight": 1.0}]
    )
    assert (
        values(
            apply_mix(docs, plan_mix(docs, weights, budget=10, max_copies=3)), "doc_id"
        )
        == [0] * 6
    )


def test_sample_mix_meets_targets_without_python_udfs(spark, sample):
    mix_df = source_mix(spark, sample)
    docs = stored(sample, "documents")
    actual = collect_sorted_by_id(mix_df)
    targets = compute_expected_targets(docs)
    assert [row["size"] for row in actual] == [len(words(doc["text"])) for doc in docs]
    for source, group in group_by_source(actual):
        assert {row["source_size"] for row in group} == {
            sum(row["size"] for row in group)
        }
        assert group[0]["target"] == pytest.approx(targets[source])
        assert sum(row["taken"] for row in group) == pytest.approx(
            targets[source], rel=0.01
        )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mix_df))
