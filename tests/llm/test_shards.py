"""Test the arrays and serialized payloads exchanged between shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tauline.llm.shards import (
    SHARDS_PER_TASK,
    DistinctRows,
    ShardExchange,
    ShardedDataset,
    serialize_columns,
    unpack,
)
from tauline.llm.words import WordSpans
from tests.llm.corpora import make_documents, words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é \t\x1c", max_size=40), max_size=6))
def test_word_spans_split_hash_and_join_like_python_strings(texts):
    words = WordSpans.split(pa.array(texts, pa.string()))
    expected = list(map(words_of, texts))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.joined(np.ones(len(flat_words), dtype=bool)).to_pylist() == list(
        map(" ".join, expected)
    )
    assert list(map(hashes.index, hashes)) == list(map(flat_words.index, flat_words))


def test_column_serialization_round_trips():
    columns = np.array([-1, 2**62, 0, 7, -(2**63)]), np.array([0, 1, 255, 256, 65_535])
    ids, counts = unpack(
        pa.chunked_array([serialize_columns(columns, (8, 2), np.array([0, 0, 2, 5]))]),
        (8, 2),
    )
    assert (ids.view(np.int64) == columns[0]).all() and (counts == columns[1]).all()


def test_hash_collisions_do_not_merge_distinct_rows():
    rows = DistinctRows.of_hashes(
        np.zeros(5, dtype=np.uint64), np.array([7, 3, 7, 3, 9])
    )
    assert rows.inverse.tolist() == [1, 0, 1, 0, 2]


def test_hot_key_is_requested_once_per_shard(spark):
    def build_request(rows):
        words = DistinctRows.of_hashes(WordSpans.split(rows["text"]).hashes())
        return words.hashes, [words.sums()]

    def build_response(_, counts):
        return np.full(len(counts), len(counts)), np.full(len(counts), counts.sum())

    shards = ShardedDataset.of(
        make_documents(spark, [(doc_id, "same") for doc_id in range(2_000)]),
        shard_bytes=400,
    )
    shards_with_responses = shards.consult(
        ShardExchange(build_request, (4,), build_response, (4, 4))
    )
    responses_df = shards_with_responses.apply(
        lambda _, response: pa.table(list(np.int64(response)), ["a", "b"]),
        "a long, b long",
    )
    assert responses_df.collect() == [(100, 2_000)] * 100


def test_task_count_scales_with_shard_count(spark):
    n_shards = 5 * SHARDS_PER_TASK
    result_df = ShardedDataset(
        spark.range(n_shards).selectExpr("int(id) AS shard"), n_shards
    ).apply(lambda rows: rows, "shard int")
    shard_counts_df = (
        result_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert dict(shard_counts_df.collect()) == dict.fromkeys(range(5), SHARDS_PER_TASK)
