"""Tests for high-cardinality categorical columns and networks with a million weights."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx
from tauline.plans import bootstrap, features, transactions, transactions_sql
from tests import builders
from tests.comparing import assert_same_rows, run_sql, to_pandas

N_LEVELS = 5_000


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write tables with a distinct region per unit and a similar number of merchant types."""
    cells = [
        {**cell, "region": f"r{cell['unit_id']:06d}"}
        for cell in builders.make_panel(N_LEVELS)
    ]
    txn_rows = [
        {**row, "merchant_type": f"m{row['transaction_id']}"}
        for row in builders.make_transactions(6_400)
    ]
    new_units = [
        {**cells[-1], "unit_id": 1},
        {**cells[0], "unit_id": 2, "region": "unseen"},
    ]
    data_dir = tmp_path_factory.mktemp("wide")
    return builders.write_tables(
        data_dir, panel_cells=cells, new_units=new_units, card_transactions=txn_rows
    )


def test_one_hot_encoding_has_indicator_for_every_level(spark, wide_dir):
    last_unit_df = features.unit_one_hot(spark, wide_dir).where(
        f"unit_id = {1000 + 7 * (N_LEVELS - 1)}"
    )
    regions = to_pandas(
        last_unit_df.where("startswith(feature, 'region_')"), "position"
    )
    assert regions.value.tolist() == [0] * (N_LEVELS - 1) + [1]
    assert regions.feature.is_monotonic_increasing and regions.feature.is_unique


def test_saved_encoder_preserves_all_levels(spark, wide_dir):
    entries = to_pandas(
        features.encode_new_units(spark, wide_dir).where(
            "startswith(feature, 'region_')"
        )
    )
    assert len(entries) == 2 * N_LEVELS
    assert entries[entries.value != 0].to_numpy().tolist() == [
        [1, "region_r035993", 1.0]
    ]


def test_bootstrap_samples_preserve_level_indexes(spark, wide_dir):
    resampled_df = bootstrap.bootstrap_features(spark, wide_dir)
    assert (
        resampled_df.where("region_index = (unit_id - 1000) / 7").count()
        == 50 * N_LEVELS
    )


def test_prepared_transactions_preserve_all_levels(spark, wide_dir):
    prepared_df = transactions.transaction_prepare(spark, wide_dir)
    assert prepared_df.selectExpr("max(merchant_type_index)").first()[0] >= N_LEVELS
    assert_same_rows(
        prepared_df, run_sql(wide_dir, transactions_sql.TRANSACTION_PREPARE)
    )


def sum_by_feature(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    level_sums = np.bincount(rows[:, 3:].astype(int).ravel() - 1, values.repeat(3))[3:]
    return np.concatenate([values @ rows[:, :3], level_sums, [values.sum()]])
