"""Tests that a hot key holding a third of all rows gives exact results and is spread across partitions."""

from __future__ import annotations

import pytest

from tauline.functions.sql import to_aliased_columns
from tauline.operators import skew
from tauline.operators.ordering import (
    PrecedingAggregate,
    number_rows,
    scan_in_ranges,
    scan_in_windows,
)
from tauline.operators.skew import HotKeys, can_broadcast, lookup
from tauline.storage.scratch import materialize
from tests.comparing import assert_same_rows

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    return spark.range(N_ROWS, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 2) AS key"
    )


def get_max_partition_share(df) -> float:
    sizes = df.groupBy(*to_aliased_columns(task="spark_partition_id()")).agg(
        *to_aliased_columns(size="count(*)", used="max(struct(*))")
    )
    return max(row.size for row in sizes.collect()) / N_ROWS


def test_only_keys_above_threshold_are_hot(spark):
    df = spark.range(400_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert [row.key for row in HotKeys.find(df, ["key"]).keys.collect()] == [-1]
    assert HotKeys.find(df.filter("key >= 0"), ["key"]) is None


def test_broadcast_limit_is_based_on_bytes_not_rows(spark):
    small_df = spark.range(40)
    assert can_broadcast(small_df.selectExpr("id", "string(id) AS text"))
    assert not can_broadcast(small_df.selectExpr("id", "repeat('x', 1000000) AS text"))
    assert not can_broadcast(
        small_df.selectExpr("array(struct(repeat('x', 1000000) AS text)) AS nested")
    )


def test_large_highly_compressible_table_is_not_broadcast(spark, skewed, capsys):
    lookup_df = materialize(
        spark.range(400).selectExpr("id AS key", "repeat('x', 100000) AS text")
    )
    lookup(skewed, lookup_df, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_matches_plain_join_without_partition_skew(spark, skewed, how):
    lookup_df = spark.range(-1, 2000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_share(joined_df) < 0.15


@pytest.mark.usefixtures("large_data_plans")
def test_oversized_hot_key_matches_are_not_broadcast(
    spark, skewed, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "HOT_MATCH_BYTES", 100)
    joined_df = lookup(
        skewed,
        spark.range(20).selectExpr("-1L AS key", "id AS value"),
        ["key"],
        "inner",
    )
    joined_df.explain()
    assert (
        "Broadcast" not in capsys.readouterr().out
        and joined_df.count() == 20 * N_ROWS // 3
    )


@pytest.mark.usefixtures("large_data_plans")
def test_hot_keys_beyond_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(200).selectExpr("id", "id % 5 AS key")
    lookup_df = spark.range(5).toDF("key")
    assert lookup(df, lookup_df, ["key"], "inner").count() == 200


@pytest.mark.usefixtures("large_data_plans")
def test_row_numbers_are_consecutive_and_ties_span_partitions(skewed):
    numbered_df, row_count = number_rows(skewed, ["key"], "place")
    rows = numbered_df.collect()
    assert row_count == N_ROWS
    assert [row.place for row in rows] == list(range(N_ROWS))
    assert [row.key for row in rows] == sorted(row.key for row in rows)
    assert get_max_partition_share(numbered_df) < 0.25


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("order", ["id", "id DESC"])
def test_range_partitioned_running_aggregates_match_window_functions(skewed, order):
    sparse_expr = "if(id % 997 = 0, id % 13, NULL)"
    aggregates = {
        function: PrecedingAggregate(function, sparse_expr)
        for function in ("sum", "min", "max")
    }
    result_df = scan_in_ranges(skewed, ["key"], [order], aggregates)
    assert_same_rows(result_df, scan_in_windows(skewed, ["key"], [order], aggregates))
    assert get_max_partition_share(result_df) < 0.25
