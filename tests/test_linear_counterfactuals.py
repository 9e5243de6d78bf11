"""Test fixed effects and low-rank completion against dense least-squares references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tauline.models.panel import low_rank
from tauline.models.panel.fixed_effects import FixedEffects
from tauline.models.panel.low_rank import LowRankModel
from tauline.plans import features_sql
from tauline.plans.counterfactuals import fixed_effects_att, low_rank_completion
from tauline.plans.inputs import materialize_units
from tauline.plans.inputs_sql import VALID_PANEL_CTE
from tauline.storage.persistence import load_model, save_model
from tests import builders
from tests.comparing import assert_same_rows, run_sql_to_pandas, to_pandas


@pytest.fixture(scope="module")
def no_controls_dir(tmp_path_factory) -> str:
    """Write a panel in which every unit is eventually treated, so the last periods have no untreated cells."""
    cells = [cell for cell in builders.make_panel(60) if cell["treat_time"]]
    return builders.write_tables(
        tmp_path_factory.mktemp("no_controls"), panel_cells=cells
    )


@pytest.fixture(params=["tiny_dir", "awkward_dir", "no_controls_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    cells = run_sql_to_pandas(data_dir, f"WITH {VALID_PANEL_CTE} SELECT * FROM cells")
    design = pd.get_dummies(cells[["unit_id", "time"]].astype(str)).to_numpy(float)
    untreated = cells[~cells.treated_post]
    cells["tau"] = (
        cells.outcome
        - design @ np.linalg.lstsq(design[untreated.index], untreated.outcome)[0]
    )
    is_estimable = (
        cells.treated_post
        & cells.unit_id.isin(untreated.unit_id)
        & cells.time.isin(untreated.time)
    )
    expected = cells[is_estimable & (cells.event_time >= 0)].groupby("event_time").tau

    effects = to_pandas(fixed_effects_att(spark, data_dir), "event_time")
    assert effects.n_cells.to_dict() == expected.size().to_dict()
    assert effects.att.to_dict() == pytest.approx(expected.mean().to_dict())


def compute_masked_least_squares_error(
    basis: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> float:
    """Return the MSE over observed entries after regressing each row of ``values`` on the rows of ``basis``."""
    squared_error = 0.0
    for row, observed in zip(values, mask, strict=True):
        if observed.any():
            squared_error += np.sum(
                (
                    row[observed]
                    - basis.T[observed]
                    @ np.linalg.lstsq(basis.T[observed], row[observed])[0]
                )
                ** 2
            )
    return squared_error / mask.sum()


def test_low_rank_completion_converges(spark, data_dir):
    cells = to_pandas(low_rank_completion(spark, data_dir), "unit_id", "time")
    inputs = (
        run_sql_to_pandas(data_dir, features_sql.STANDARDIZE_OUTCOMES)
        .set_index(["unit_id", "time"])
        .sort_index()
    )
    predicted, x, mask = (
        series.unstack().to_numpy()
        for series in (cells.pred_z, inputs.x, inputs["mask"] == 1)
    )
    mse = np.mean((predicted - x)[mask] ** 2)

    u, singular_values, vt = np.linalg.svd(predicted, full_matrices=False)
    assert singular_values[3] < 1e-9 * singular_values[0]
    assert mse < compute_masked_least_squares_error(vt[:3], x, mask) + 0.001
    assert mse < compute_masked_least_squares_error(u.T[:3], x.T, mask.T) + 0.001
    assert not predicted[~mask.any(axis=1)].any()
    assert not predicted[:, ~mask.any(axis=0)].any()

    u, singular_values, vt = np.linalg.svd(x, full_matrices=False)
    assert (
        mse < np.mean((u[:, :3] * singular_values[:3] @ vt[:3] - x)[mask] ** 2) + 0.001
    )


def test_low_rank_completion_recovers_effect_without_leakage(spark, tmp_path):
    def run_completion(effect: float) -> pd.DataFrame:
        data_dir = builders.write_tables(
            tmp_path / str(effect), panel_cells=builders.make_panel(300, effect=effect)
        )
        return to_pandas(low_rank_completion(spark, data_dir), "unit_id", "time")

    small_effect = run_completion(3)
    large_effect = run_completion(50)
    np.testing.assert_allclose(large_effect.pred0, small_effect.pred0, rtol=1e-7)

    # Each period is centred on its untreated units, so their sampling error carries into the estimate.
    true_outcomes = (
        pd.DataFrame(builders.make_panel(300, effect=0))
        .set_index(["unit_id", "time"])
        .outcome
    )
    sampling_error = true_outcomes.groupby("time").transform(
        "mean"
    ) - true_outcomes.where(small_effect.tau.isna()).groupby("time").transform("mean")
    assert (small_effect.tau - sampling_error).mean() == pytest.approx(3, abs=0.2)
    assert small_effect.tau.std() < 1


def test_low_rank_completion_raises_on_non_convergence(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(low_rank, "_MAX_ITERATIONS", 0)
    with pytest.raises(ArithmeticError, match="did not converge"):
        low_rank_completion(spark, tiny_dir)


@pytest.mark.parametrize("kind", [FixedEffects, LowRankModel])
def test_save_and_load_preserves_predictions(spark, awkward_dir, output, kind):
    units = materialize_units(spark, awkward_dir)
    model = kind.fit(units)
    columns = ["unit_id", "time", "pred0"]
    save_model(model, output)
    assert_same_rows(
        load_model(kind, output).predict(units)[columns], model.predict(units)[columns]
    )


@pytest.mark.parametrize("job", [fixed_effects_att, low_rank_completion])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
