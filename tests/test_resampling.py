"""Tests for bootstrap resamples that are read more than once. All test data is synthetic."""

from __future__ import annotations

import pytest

from tauline.functions.sql import create_local_df
from tauline.operators import resampling
from tauline.operators.panel.features import PeriodScales
from tauline.operators.resampling import ClusterResampler
from tauline.plans import bootstrap, bootstrap_sql
from tests.comparing import assert_same_rows, run_sql
from tests.interrupting import spy_on_calls


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(df) -> int:
    return (
        df.select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("tables", "shuffled_sides"), [("awkward_dir", 2), ("empty_dir", 0)]
)
def test_moments_and_features_share_one_shuffle_join(
    spark, monkeypatch, request, tables, shuffled_sides
):
    data_dir = request.getfixturevalue(tables)
    fit_calls = spy_on_calls(monkeypatch, PeriodScales, "fit_per_replicate")
    checkpoint_calls = spy_on_calls(monkeypatch, resampling, "checkpoint")
    features = bootstrap.bootstrap_features(spark, data_dir)
    assert_same_rows(features, run_sql(data_dir, bootstrap_sql.BOOTSTRAP_FEATURES))
    assert [count_shuffles(resampled_df) for (resampled_df,) in fit_calls] == [0]
    assert count_shuffles(features) == 0
    assert [count_shuffles(joined_df) for (joined_df,) in checkpoint_calls] == [
        shuffled_sides
    ]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "rows",
    [[], [(1, "only")], [(None, "a"), (1, None), (2, "b"), (2, "b"), (-(2**62), "")]],
)
def test_reuse_preserves_samples_with_null_keys_duplicate_keys_or_empty_input(
    spark, rows
):
    resampler = ClusterResampler(
        create_local_df(spark, "id bigint, name string", rows), "id"
    )
    for replicates in (None, range(3, 4)):
        assert_same_rows(
            resampler.resample(replicates, reused=True), resampler.resample(replicates)
        )


@pytest.mark.usefixtures("no_broadcast")
def test_reused_resample_checkpoints_one_row_per_unit_and_bounds_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(resampling, "GROUPED_DRAWS_PER_TASK", 5_000)
    checkpoint_calls = spy_on_calls(monkeypatch, resampling, "checkpoint")
    resampled_df = ClusterResampler(spark.range(4_000), "id").resample(reused=True)
    sizes = [
        size
        for _, size in resampled_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 50 * 4_000 and max(sizes) < 7_500
    assert [joined_df.count() for (joined_df,) in checkpoint_calls] == [4_000]


def test_broadcastable_units_skip_shuffle_and_checkpoint(spark, monkeypatch):
    checkpoint_calls = spy_on_calls(monkeypatch, resampling, "checkpoint")
    assert (
        count_shuffles(ClusterResampler(spark.range(10), "id").resample(reused=True))
        == 0
    )
    assert not checkpoint_calls
