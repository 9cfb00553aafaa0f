"""Queries that run each operator with its standard parameters over the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
for a subset of the documents, and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.batches import configure_arrow_batch_size
from gaugehouse.llm.bpe import ByteBpe, decode_token_ids, encode_texts
from gaugehouse.llm.language_model import score_likelihood, train_language_model
from gaugehouse.llm.licenses import scan_licenses
from gaugehouse.llm.line_dedup import remove_repeated_chunks
from gaugehouse.llm.mixing import assign_cyclic_weights, plan_mix
from gaugehouse.llm.quality import score_quality, train_quality
from gaugehouse.llm.search import build_index, quantize_vectors, search_top_k
from gaugehouse.llm.simhash import find_near_duplicate_groups
from gaugehouse.llm.substring_dedup import find_repeats, remove_repeats
from gaugehouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from gaugehouse.llm.words import extract_words

# Selects the 25% of documents whose labels are held out of toxicity training for evaluation.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 4 = 2"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantised to steps of 1/64."""
    vectors = quantize_vectors(_table(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        "predicted",
        "offending",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = with_token_digests(_read_documents(spark, data_dir), tokenizer_dir)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the heuristics and the classifier."""
    docs = _read_documents(spark, data_dir)
    model = train_quality(
        docs, _table(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(docs, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "probability", "grade"
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line blocks removed, plus the removed chunk and line counts."""
    return remove_repeated_chunks(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages of 50 or more words, and hash the remaining words."""
    docs = _read_documents(spark, data_dir)
    deduplicated = remove_repeats(docs, find_repeats(docs)).withColumn(
        "kept", extract_words()
    )
    n_words = (F.size("kept") + F.col("n_removed")).alias("n_words")
    digest = F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", n_words, "n_removed", digest)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected license, if any, and the matching passages."""
    return scan_licenses(_read_documents(spark, data_dir)).drop("text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, along with its source's target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_default_mix(_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on all documents."""
    docs = _read_documents(spark, data_dir)
    return score_likelihood(docs, train_language_model(docs), keep_text=False)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = _table(spark, data_dir, "labels").filter(~F.expr(HOLDOUT_PREDICATE))
    return train_toxicity(
        _read_documents(spark, data_dir), labels.selectExpr("doc_id", "toxic AS label")
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two copies per document."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_copies=2
    )


def with_token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and SHA-256 digests of the ids and the decoded text to ``docs``.

    Loads ``byte_bpe_50k.json`` from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer = ByteBpe.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2(decode_token_ids("token_ids", tokenizer), 256),
    }
    return encode_texts(docs, tokenizer).withColumns(digests)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return _table(spark, data_dir, "documents").select("doc_id", "text")
