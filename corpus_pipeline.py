"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory.
Its result is written as Parquet to the shared checkpoint directory and read back by the next stage.

In every stage, null text is treated as empty, long texts are never truncated, ties are broken by the
smaller id, and empty input produces empty output. All stages except the last preserve the input
columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tauline.llm.block_naming import drop_exact_duplicates
from tauline.llm.corpus import read_documents, read_labels, store
from tauline.llm.jaccard_join import drop_near_duplicates
from tauline.llm.jobs import train_quality_model, load_tokenizer, build_standard_mix
from tauline.llm.tokenizer import encode_documents


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled rows and drop low-quality documents. Without labels, keep all rows."""
    return train_quality_model(docs, read_labels(spark, sf_dir)).select(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id, then by text, keeping the smallest id. Rows with a null id are kept."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id or no words are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix: each document appears up to twice, as an excerpt if a block ends inside it.

    A null source is treated as a separate source. Rows with a null id or no words are dropped.
    """
    return (
        build_standard_mix(docs)
        .excerpts()
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the token ``ids`` for every row, including duplicates."""
    return encode_documents(docs, load_tokenizer()).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
