"""Test the pipeline end to end, and each operator and stage on edge-case inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugehouse.llm.language_model import score_likelihood, train_language_model
from gaugehouse.llm.licenses import scan_licenses
from gaugehouse.llm.line_dedup import remove_repeated_chunks
from gaugehouse.llm.quality import score_quality, train_quality
from gaugehouse.llm.queries import plan_default_mix
from gaugehouse.llm.simhash import find_near_duplicate_groups
from gaugehouse.llm.substring_dedup import find_repeats, remove_repeats
from gaugehouse.llm.toxicity import score_toxicity, train_toxicity
from gaugehouse.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    document,
    create_labels_df,
    sentence,
    stored,
)
from tests.support import create_df, collect_records, values

CONFLICTING_COLUMNS = """score predicted result row rows note noted_note noted_doc_id version key start end fingerprint node
    root component_id size weight group copy copies rate target token_ids tree depth ids n_words kept license
    n_tokens n_removed_lines anchors number gain hash count""".split()
MULTILINE_TEXT = "\n".join(sentence(random.Random(seed)) for seed in range(12))
EDGE_CASE_DOCS = [
    *(
        document(i, text, [None, "", "web"][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[document(-20, MULTILINE_TEXT)] * 2,
    *[document(21, MULTILINE_TEXT)] * 2,
    document(21, "another text under the same id"),
    document(None, MULTILINE_TEXT),
    dict.fromkeys(["doc_id", "text", "lang", "source", "n_chars"]),
]


def labels(spark):
    return create_labels_df(spark, [1, 0, None, 1, 0, 1, 0, 1, 0, 1])


OPERATORS = {
    "toxicity_scores": lambda spark, docs, _: score_toxicity(
        docs, train_toxicity(docs, labels(spark))
    ),
    "quality": lambda spark, docs, _: score_quality(
        docs, train_quality(docs, labels(spark))
    ),
    "chunks": lambda spark, docs, _: remove_repeated_chunks(docs),
    "passages": lambda spark, docs, _: remove_repeats(docs, find_repeats(docs)),
    "licenses": lambda spark, docs, _: scan_licenses(docs),
    "groups": lambda spark, docs, _: find_near_duplicate_groups(docs),
    "mix_plan": lambda spark, docs, _: plan_default_mix(docs),
    "likelihood": lambda spark, docs, _: score_likelihood(
        docs, train_language_model(docs)
    ),
}
OPERATORS_AND_STAGES = OPERATORS | dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(side_by_side, sample):
    def run_case(session, case):
        docs = create_df(session, DOCUMENT_SCHEMA, EDGE_CASE_DOCS)
        extra_columns_df = docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
            | {"doc_id": F.col("doc_id").cast("int")}
        )
        return [
            OPERATORS_AND_STAGES[case](session, df, sample).toArrow()
            for df in (docs, extra_columns_df, docs.limit(0))
        ]

    return side_by_side(run_case)


@pytest.mark.parametrize("case", OPERATORS_AND_STAGES)
def test_extra_columns_do_not_affect_results_and_empty_input_returns_no_rows(
    case, results
):
    baseline, with_extra_columns, empty = results[case].result()
    assert Counter(
        map(repr, collect_records(with_extra_columns.select(baseline.column_names)))
    ) == Counter(map(repr, collect_records(baseline)))
    assert (empty.num_rows, empty.column_names) == (0, baseline.column_names)


@pytest.mark.parametrize("case", [*OPERATORS, "line_dedup", "bpe_encoding"])
def test_returns_one_row_per_input_row(case, results):
    assert Counter(results[case].result()[0]["doc_id"].to_pylist()) == Counter(
        row["doc_id"] for row in EDGE_CASE_DOCS
    )


@pytest.mark.parametrize("case", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(case, results):
    with_extra_columns = results[case].result()[1]
    assert with_extra_columns.column_names == [*EDGE_CASE_DOCS[0], *CONFLICTING_COLUMNS]
    assert {
        value
        for name in CONFLICTING_COLUMNS
        for value in with_extra_columns[name].to_pylist()
    } == {"mine"}


@pytest.mark.parametrize(
    ("case", "holders"),
    [
        ("chunks", [-20, -20]),
        ("passages", [-20, -20, None]),
        ("simhash_near_dedup", [-20, None]),
    ],
)
def test_deduplication_retains_text_in_expected_rows(case, holders, results):
    rows = collect_records(results[case].result()[0])
    assert Counter(
        row["doc_id"] for row in rows if row["text"] == MULTILINE_TEXT
    ) == Counter(holders)
    assert [
        row["doc_id"] for row in rows if row["text"] == "another text under the same id"
    ] == [21]


def test_each_stage_transforms_sample_data(spark, sample):
    stage_dfs = [spark.read.parquet(f"{sample}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, line_deduped, near_deduped = (
        {row["doc_id"]: row for row in collect_records(df)} for df in stage_dfs[:4]
    )

    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic) for row in stored(sample, "labels")
    )
    assert (
        retention_counts[0, False] <= 0.02 * retention_counts[0, True]
        and retention_counts[1, True] <= 0.25 * retention_counts[1, False]
    )

    assert line_deduped.keys() == non_toxic.keys() and line_deduped != non_toxic
    assert all(
        row["n_chars"] == len(row["text"]) <= raw[doc_id]["n_chars"]
        for doc_id, row in line_deduped.items()
    )

    assert (
        len({row["text"] for row in near_deduped.values()})
        == len(near_deduped)
        < len(line_deduped)
    )

    mixed_ids = values(stage_dfs[4], "doc_id")
    assert set(mixed_ids) <= set(near_deduped) and set(Counter(mixed_ids).values()) == {
        1,
        2,
    }
    assert values(stage_dfs[5], "doc_id") == mixed_ids
    assert values(corpus_pipeline.run(spark, sample), "ids_sha256") == values(
        stage_dfs[5], "ids_sha256"
    )
