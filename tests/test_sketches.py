"""Tests that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tauline.plans import (
    bootstrap,
    bootstrap_sql,
    effects,
    effects_sql,
    profiling,
    risk_score,
    transactions_sql,
)
from tests import builders
from tests.comparing import pairwise_auc, run_sql_to_pandas, to_pandas


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_clean_rows(data_dir: str) -> pd.DataFrame:
    week_expr = "date_trunc('week', ts)::DATE AS week_start"
    return run_sql_to_pandas(
        data_dir, f"SELECT *, {week_expr} FROM ({transactions_sql.TRANSACTION_CLEAN})"
    )


def test_approx_amount_quantiles_are_within_rank_error(spark, data_dir):
    groups = dict(list(load_clean_rows(data_dir).groupby("merchant_type").amount))
    quantiles = profiling.approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(groups)
    for merchant_type, pct, n_rows, amount in quantiles:
        amounts = groups[merchant_type]
        assert n_rows == len(amounts)
        assert (amounts == amount).any()
        assert (amounts < amount).sum() <= (pct / 100 + 0.001) * n_rows + 1
        assert (amounts <= amount).sum() >= (pct / 100 - 0.001) * n_rows - 1


def test_approx_distinct_customer_counts_are_within_five_percent(spark, data_dir):
    rows = load_clean_rows(data_dir)
    weeks = profiling.approx_customers_affected(spark, data_dir).collect()
    assert {
        week.week_start: week.n_rows for week in weeks
    } == rows.week_start.value_counts().to_dict()
    for week in weeks:
        period_masks = {
            "": rows.week_start == week.week_start,
            "_to_date": rows.week_start <= week.week_start,
        }
        for suffix, period_mask in period_masks.items():
            for prefix, mask in {
                "": period_mask,
                "fraud_": period_mask & (rows.fraud == 1),
            }.items():
                exact = rows.customer_id[mask].nunique()
                assert week[f"{prefix}customers{suffix}"] == approx(exact, rel=0.05)


def assert_weekly_auc_close(spark, data_dir: str) -> None:
    groups = dict(
        list(
            load_clean_rows(data_dir)
            .dropna(subset="risk_score")
            .groupby(["week_start", "channel"])
        )
    )
    auc_rows = risk_score.approx_weekly_auc(spark, data_dir).collect()
    assert len(auc_rows) == len(groups)
    for week_start, channel, n_fraud, n_legitimate, auc in auc_rows:
        group = groups[week_start, channel]
        assert (n_fraud, n_legitimate) == (
            group.fraud.sum(),
            len(group) - group.fraud.sum(),
        )
        exact = (
            pairwise_auc(group.risk_score, group.fraud)
            if n_fraud and n_legitimate
            else None
        )
        assert auc == approx(exact, abs=0.01)


def test_approx_weekly_auc_is_within_tolerance(spark, data_dir):
    assert_weekly_auc_close(spark, data_dir)


def test_approx_weekly_auc_is_independent_of_score_scale(spark, tmp_path):
    rows = [
        {**row, "risk_score": float(np.exp(row["risk_score"] - 95))}
        for row in builders.make_transactions(9000)
    ]
    assert_weekly_auc_close(
        spark, builders.write_tables(tmp_path, card_transactions=rows)
    )


def test_approx_median_splits_units_evenly(spark, data_dir):
    labels = to_pandas(effects.approx_effect_labels(spark, data_dir), "unit_id")
    exact = run_sql_to_pandas(data_dir, effects_sql.UNIT_EFFECT_LABELS).set_index(
        "unit_id"
    )
    assert labels.tau_i.to_dict() == approx(exact.tau_i.to_dict())
    assert (labels.h_i == (labels.tau_i > labels.cutoff)).all()
    assert (
        max(labels.h_i.sum(), (labels.tau_i < labels.cutoff).sum())
        <= 0.501 * len(labels) + 1
    )


def test_poisson_standard_errors_agree_with_exact_bootstrap(spark, data_dir):
    errors = to_pandas(
        bootstrap.approx_att_standard_errors(spark, data_dir), "dimension", "level"
    )
    exact_att = (
        run_sql_to_pandas(data_dir, bootstrap_sql.BOOTSTRAP_INTERVALS)
        .set_index(["dimension", "level"])
        .att.dropna()
    )
    exact_std = (
        run_sql_to_pandas(data_dir, bootstrap_sql.BOOTSTRAP_ESTIMATES)
        .groupby(["dimension", "level"])
        .att.std()
    )
    unit_counts = (
        run_sql_to_pandas(data_dir, effects_sql.TREATED_CELL_EFFECTS)
        .groupby("region")
        .unit_id.nunique()
    )
    assert errors.att.to_dict() == approx(exact_att.to_dict())
    assert all(
        errors.n_units["region", region] == count
        for region, count in unit_counts.items()
    )
    assert errors.std_error.isna().equals(errors.n_units < 30)
    assert (errors.std_error / exact_std).dropna().between(0.5, 2).all()
