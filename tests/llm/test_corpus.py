"""Tests for repartitioning a stored corpus across the available cores."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tauline.llm.corpus import repartition_if_underutilized


def make_parquet_corpus(spark, data_dir, n_files):
    df = spark.range(4_000, numPartitions=n_files).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    df.write.parquet(str(data_dir / "documents"))
    return spark.read.parquet(str(data_dir / "documents"))


def test_single_row_group_is_repartitioned_despite_many_splits(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        docs = make_parquet_corpus(spark, tmp_path, n_files=1)
        assert docs.rdd.getNumPartitions() > 16
        doc_ids, partition_ids = zip(
            *repartition_if_underutilized(docs)
            .select("doc_id", spark_partition_id())
            .collect(),
            strict=True,
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(doc_ids) == list(range(4_000))
    assert 2 * len(set(partition_ids)) >= n_cores


def test_corpus_with_many_files_is_not_repartitioned(spark, tmp_path):
    docs = make_parquet_corpus(
        spark, tmp_path, n_files=spark.sparkContext.defaultParallelism
    )
    assert repartition_if_underutilized(docs) is docs
