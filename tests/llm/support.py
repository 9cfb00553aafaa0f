"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, collect_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\n\nleading and trailing blank lines\n\n",
    "no break and wide spaces\x1c are no separators\u0085",
    "É İ ß 漢字 🙂🙂 é \x00 �",
    "x" * 70_000,
    "again " * 400,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def sentence(rng: random.Random, word_count: int = 10) -> str:
    return " ".join(generate_words(rng, word_count)).capitalize() + "."


def generate_text(rng: random.Random, sentence_count: int) -> str:
    return "".join(
        sentence(rng) + rng.choice(" \n") for _ in range(sentence_count)
    ).rstrip()


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "xx",
        "source": source,
        "n_chars": len(text or ""),
    }


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_df(
        spark, DOCUMENT_SCHEMA, (document(*pair) for pair in enumerate(texts))
    ).repartition(3)


def create_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return create_df(
        spark,
        "doc_id long, label int",
        ({"doc_id": i, "label": label} for i, label in enumerate(labels)),
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(collect_records(df), key=lambda row: row["doc_id"])


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id").to_pylist()
