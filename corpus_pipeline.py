"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. All stages but the last preserve the input columns, regardless of their names. Empty
input produces empty output. See each stage's docstring for how it handles null ids, texts and sources.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.batches import configure_arrow_batch_size
from gaugehouse.llm.line_dedup import remove_repeated_chunks
from gaugehouse.llm.mixing import apply_mix
from gaugehouse.llm.queries import toxicity_model, plan_default_mix, with_token_digests
from gaugehouse.llm.simhash import drop_near_duplicates
from gaugehouse.llm.toxicity import score_toxicity
from gaugehouse.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by the model trained on the labels in ``sf_dir``. Keep null and empty texts."""
    scored_df = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), toxicity_model(spark, sf_dir)
    )
    return scored_df.filter("predicted = 0").select("row.*")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen blocks of lines, keeping all rows. Update ``n_chars`` where the text changed."""
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed_lines") > 0, F.char_length("text")).otherwise(
            row["n_chars"]
        )
        row = row.withField("n_chars", length)
    return deduped_df.select(*(row[name].alias(name) for name in docs.columns))


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group, plus rows with a null id. Texts with no words form one group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to meet its target. Each row appears at most twice."""
    return apply_mix(docs, plan_default_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids, and add digests of the ids and the decoded text."""
    configure_arrow_batch_size(spark)
    return with_token_digests(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), superseding=docs)
    return STAGES[-1][1](spark, docs, sf_dir)
