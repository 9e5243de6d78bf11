"""Two-way (unit and period) fixed effects model for counterfactuals, fitted on untreated cells only."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tauline.functions.sql import with_sql_columns, double_array
from tauline.operators.panel.baseline import pool_units
from tauline.operators.panel.cells import explode_to_cells
from tauline.operators.panel.effects import with_effects
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec


@dataclass(frozen=True)
class FixedEffects:
    """Least-squares effects for the periods that have an untreated cell, which are always the earliest periods."""

    spec: PanelSpec
    period_effects: list[float]

    @classmethod
    def fit(cls, units: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> FixedEffects:
        """Solve for the period effects exactly, in a single pass.

        Demeaning each unit removes its effect from the normal equations. The remaining system
        depends only on the mean outcomes of each cohort (units that share a mask), and there
        is at most one cohort per period.
        """
        cohorts = pool_units(units.filter("n_untreated > 0"), [], spec).collect()
        n_periods = max((cohort.n_untreated for cohort in cohorts), default=0)
        normal_matrix = np.zeros((n_periods, n_periods))
        rhs = np.zeros(n_periods)
        for cohort in cohorts:
            n_untreated = cohort.n_untreated
            centering_matrix = cohort.weight * (np.eye(n_untreated) - 1 / n_untreated)
            normal_matrix[:n_untreated, :n_untreated] += centering_matrix
            rhs[:n_untreated] += centering_matrix @ cohort.outcomes[:n_untreated]
        effects = np.zeros(n_periods)
        # The effects are only identified up to a constant, so fix the first period's effect at 0.
        effects[1:] = np.linalg.solve(normal_matrix[1:, 1:], rhs[1:])
        return cls(spec, effects.tolist())

    def predict(self, units: DataFrame) -> DataFrame:
        """Return cells with ``pred0`` and ``tau``; both are null if the unit or period has no untreated cell."""
        effects = double_array(self.period_effects)
        residuals = f"slice(zip_with(outcomes, {effects}, (y, effect) -> y - effect), 1, n_untreated)"
        units = with_sql_columns(
            units,
            unit_effect=f"try_divide(aggregate({residuals}, 0D, (a, b) -> a + b), n_untreated)",
        )
        return with_effects(
            with_sql_columns(
                explode_to_cells(units, self.spec),
                pred0=f"unit_effect + get({effects}, period)",
            )
        )
