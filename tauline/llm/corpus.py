"""Corpus table schemas, word patterns and shared helpers for reading and deduplicating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
)

from tauline.operators.skew import lookup
from tauline.sources.parquet import read_table
from tauline.sources.schemas import TableSchema
from tauline.storage.scratch import materialize

DOCUMENTS = TableSchema(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    required=("doc_id",),
)
LABELS = TableSchema(
    "labels",
    {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    required=("doc_id",),
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return read_table(spark, data_dir, DOCUMENTS)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary quality and toxicity labels, which cover a subset of the documents."""
    return read_table(spark, data_dir, LABELS)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and non-null ``text``, the only columns most operators need."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def get_columns(df: DataFrame) -> list[Column]:
    """Return all columns of ``df``, quoting their names to handle special characters."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def repartition_if_underutilized(docs: DataFrame) -> DataFrame:
    """Repartition a file-backed corpus across all cores if fewer than half of them would receive rows.

    Spark splits files by byte range, but each Parquet row group is read entirely by one split.
    So when there are few files, the non-empty partitions are counted, without reading any column.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(docs.inputFiles()) >= n_cores
        or 2 * docs.select(spark_partition_id()).distinct().count() >= n_cores
    ):
        return docs
    return docs.repartition(n_cores)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and let Spark clean up its shuffle files.

    A multi-step job then only needs enough disk for its largest step, and after an executor
    is lost it recomputes at most the step that was running.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``.

    Rows that share an id are versions of the same document, and the one whose text sorts last is kept.
    Rows with a null id cannot be referenced: they are dropped here, but filters pass them through.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    row = struct(*get_columns(docs))
    selected_row = max_by(row, struct("text", to_json(row)))
    return store(
        docs_with_id.groupBy("doc_id")
        .agg(selected_row.alias("standing"))
        .select("standing.*")
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and anti-join against ``excluded_ids``. Rows with a null id are kept."""
    remaining_docs = lookup(
        deduplicate_by_id(docs),
        store(excluded_ids.select("doc_id")),
        ["doc_id"],
        "left_anti",
    )
    return remaining_docs.select(*get_columns(docs)).union(
        docs.filter("doc_id IS NULL")
    )
