"""Placebo tests that mask known outcomes to measure a model's imputation error.

A treated unit's counterfactual is never observed, so its prediction cannot be validated. A never-treated
unit with a placebo treatment does have ground truth, and any effect estimated for it is model bias.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tauline.functions.hashing import in_holdout
from tauline.functions.sql import with_sql_columns, double_array, to_aliased_columns
from tauline.models.panel.fixed_effects import FixedEffects
from tauline.models.panel.low_rank import LowRankModel
from tauline.operators.metrics import root_mean_square
from tauline.operators.panel.baseline import baseline_cells
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec
from tauline.storage.tables import publish
from tauline.studies.causal import CausalStudy

PLACEBO_TIME = 13
PLACEBO_SHARE = 0.2
PLACEBO_SEED = 42


def assign_placebo_treatment(
    units: DataFrame,
    spec: PanelSpec = DEFAULT_PANEL,
    treat_time: int = PLACEBO_TIME,
    share: float = PLACEBO_SHARE,
    seed: int = PLACEBO_SEED,
) -> DataFrame:
    """Return the never-treated units, assigning a placebo ``treat_time`` to a fraction ``share`` of them."""
    is_placebo = in_holdout("unit_id", share, seed)
    return with_sql_columns(
        units.filter("treat_time IS NULL"),
        treat_time=f"if({is_placebo}, {treat_time}, NULL)",
        n_untreated=f"if({is_placebo}, {spec.periods.index(treat_time)}, n_untreated)",
    )


def _build_error_aggregates(prediction_col: str, prefix: str = "") -> dict[str, str]:
    error_expr = f"outcome - {prediction_col}"
    return {
        f"{prefix}bias": f"avg({error_expr})",
        f"{prefix}rmse": root_mean_square(error_expr),
    }


def evaluate_autoencoder(study: CausalStudy) -> DataFrame:
    """Publish the masked cells and return error metrics per period.

    ``study`` must be built on the output of :func:`assign_placebo_treatment`.
    """
    baseline_expr = f"{double_array(study.features.periods.mu)}[time - {study.spec.first_period}] AS baseline"
    masked_df = study.cells.filter("treated_post").selectExpr(
        "unit_id", "time", "outcome", "pred0", baseline_expr
    )
    error_aggregates = to_aliased_columns(
        n_cells="count(*)",
        **_build_error_aggregates("pred0"),
        **_build_error_aggregates("baseline", "baseline_"),
    )
    return (
        publish(masked_df, study.output / "hidden_cells")
        .groupBy("time")
        .agg(*error_aggregates)
    )


def compare_imputations(study: CausalStudy) -> DataFrame:
    """Return ``model, n_cells, bias, rmse`` for each of the four counterfactual models.

    ``study`` must be built on the output of :func:`assign_placebo_treatment`.
    """
    units, spec = study.units, study.spec
    placebo_df = units.filter("treat_time IS NOT NULL")
    predictions = {
        "period_mean": baseline_cells(units, spec),
        "fixed_effects": FixedEffects.fit(units, spec).predict(placebo_df),
        "low_rank": LowRankModel.fit(units, spec).predict(placebo_df),
        "autoencoder": study.model.predict(placebo_df),
    }
    masked_dfs = (
        cells.filter("tau IS NOT NULL").selectExpr(
            f"'{name}' AS model", "outcome", "pred0"
        )
        for name, cells in predictions.items()
    )
    return (
        reduce(DataFrame.unionByName, masked_dfs)
        .groupBy("model")
        .agg(
            *to_aliased_columns(n_cells="count(*)", **_build_error_aggregates("pred0"))
        )
    )
