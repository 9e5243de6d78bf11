"""Low-rank completion of the masked outcome matrix, the linear counterpart of the autoencoder.

Alternating least squares (ALS) would normally scan all units in every iteration. However, both ALS
steps depend on the units that share a mask only through their Gram matrix (the sum of their outer
products), so Spark scans the panel once to aggregate those matrices and once more to project each unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tauline.functions.sql import array_of, to_aliased_columns
from tauline.learning.inference import predict_network_outputs
from tauline.learning.layout import CompactLayout
from tauline.learning.network import Network
from tauline.operators.panel.effects import with_effects
from tauline.operators.panel.features import PeriodScales, destandardize, standardize
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec

RANK = 3
# A ridge penalty prevents unstable extrapolation of weak factors into the treated periods. The
# solver uses the largest penalty that increases the mean squared error by at most ERROR_TOLERANCE.
_PENALTIES = tuple(3.0**-step for step in range(20))
ERROR_TOLERANCE = 5e-4
_SETTLED = 1e-10
_MAX_ITERATIONS = 500


class _MaskedLeastSquares:
    """Least-squares problem over untreated cells, represented by one Gram matrix per mask.

    Index ``k`` along the first axis corresponds to the units whose first ``k`` periods are untreated.
    A *projection* maps such a unit's inputs to its factor scores; *loadings* map scores to periods.
    """

    def __init__(self, products: np.ndarray, n_units: np.ndarray):
        self.products = products
        self.masks = np.tri(len(products), len(products) - 1, -1)
        self.n_units = max(1.0, float(n_units.sum()))
        self.n_cells = max(1.0, float(n_units @ self.masks.sum(axis=1)))

    def initial(self, rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the loadings and projections of the best low-rank approximation of the zero-filled matrix."""
        _, eigenvectors = np.linalg.eigh(self.products.sum(axis=0))
        loadings = eigenvectors[:, -rank:]
        return loadings, loadings.T * self.masks[:, None, :]

    def best_projections(self, loadings: np.ndarray, penalty: float) -> np.ndarray:
        masked_loadings = loadings.T * self.masks[:, None, :]
        return (
            np.linalg.pinv(
                masked_loadings @ loadings + penalty * np.eye(loadings.shape[1]),
                1e-12,
                hermitian=True,
            )
            @ masked_loadings
        )

    def _moments(self, projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the score Gram matrix and score-outcome cross products per period, over its untreated units."""
        score_outcome_products = projections @ self.products
        score_products = score_outcome_products @ projections.mT
        return (
            np.einsum("kt,kab->tab", self.masks, score_products),
            score_outcome_products.sum(axis=0).T,
        )

    def best_loadings(self, projections: np.ndarray) -> np.ndarray:
        gram, cross_products = self._moments(projections)
        return np.einsum(
            "tab,tb->ta", np.linalg.pinv(gram, 1e-12, hermitian=True), cross_products
        )

    def error(self, loadings: np.ndarray, projections: np.ndarray) -> float:
        gram, cross_products = self._moments(projections)
        fitted_sum_squares = np.einsum("ta,tab,tb->", loadings, gram, loadings)
        return (
            np.einsum("ktt->", self.products)
            - 2 * np.vdot(loadings, cross_products)
            + fitted_sum_squares
        ) / self.n_cells

    def _with_unit_scores(
        self, loadings: np.ndarray, projections: np.ndarray
    ) -> np.ndarray:
        """Return loadings for whitened scores (uncorrelated, mean square 1), so a penalty shrinks weak factors most."""
        variances, eigenvectors = np.linalg.eigh(
            (projections @ self.products @ projections.mT).sum(axis=0) / self.n_units
        )
        return loadings @ eigenvectors * np.sqrt(np.maximum(variances, 0))

    def _alternate(
        self, loadings: np.ndarray, projections: np.ndarray, penalty: float
    ) -> tuple[np.ndarray, ...]:
        error = np.inf
        for _ in range(_MAX_ITERATIONS):
            projections = self.best_projections(
                self._with_unit_scores(loadings, projections), penalty
            )
            loadings = self.best_loadings(projections)
            previous_error = error
            error = self.error(loadings, projections)
            if abs(previous_error - error) < _SETTLED:
                break
        return loadings, projections

    def solve(self, rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return loadings and projections such that refitting either alone reduces the error only within tolerance."""
        initial_solution = self.initial(rank)
        initial_error = self.error(*initial_solution)
        for penalty in _PENALTIES:
            loadings, projections = self._alternate(*initial_solution, penalty)
            unpenalized_error = self.error(
                loadings, self.best_projections(loadings, 0.0)
            )
            if (
                self.error(loadings, projections)
                <= min(unpenalized_error, initial_error) + ERROR_TOLERANCE
            ):
                return loadings, projections
        raise ArithmeticError(
            f"Low-rank completion did not converge in {_MAX_ITERATIONS} iterations at any penalty"
        )


def _aggregate_gram_matrices(
    standardized_df: DataFrame, n_periods: int
) -> _MaskedLeastSquares:
    exploded_df = standardized_df.selectExpr(
        "n_untreated",
        "inputs",
        "posexplode(slice(inputs, 1, n_untreated)) AS (period, x)",
    )
    aggregations = to_aliased_columns(
        n_units="count(*)",
        products=array_of(f"sum(x * inputs[{i}])" for i in range(n_periods)),
    )
    products = np.zeros((n_periods + 1, n_periods, n_periods))
    n_units = np.zeros(n_periods + 1)
    for row in (
        exploded_df.groupBy("n_untreated", "period").agg(*aggregations).collect()
    ):
        products[row.n_untreated, row.period], n_units[row.n_untreated] = (
            row.products,
            row.n_units,
        )
    return _MaskedLeastSquares(products, n_units)


@dataclass(frozen=True, eq=False)
class LowRankModel:
    """Factor model with period ``loadings`` and per-mask ``projections`` from a unit's inputs to its factor scores."""

    spec: PanelSpec
    periods: PeriodScales
    loadings: np.ndarray
    projections: np.ndarray

    @classmethod
    def fit(
        cls, units: DataFrame, spec: PanelSpec = DEFAULT_PANEL, rank: int = RANK
    ) -> LowRankModel:
        """Fit on materialized ``units`` by minimizing the squared error over their standardized untreated outcomes."""
        period_scales = PeriodScales.fit(units, spec)
        problem = _aggregate_gram_matrices(
            standardize(period_scales.attach(units), spec), spec.n_periods
        )
        return cls(spec, period_scales, *problem.solve(rank))

    def predict(self, units: DataFrame) -> DataFrame:
        """Return every cell of ``units`` with ``z``, ``pred_z``, ``pred0`` and ``tau``."""
        n_periods = self.spec.n_periods
        linear_maps = {
            n_untreated: Network(
                (n_periods, n_periods),
                np.append((self.loadings @ projection).T, np.zeros(n_periods)),
            )
            for n_untreated, projection in enumerate(self.projections)
        }
        standardized_df = standardize(self.periods.attach(units), self.spec)
        predictions = predict_network_outputs(
            linear_maps, "n_untreated", CompactLayout(self.spec.n_periods, {}), "inputs"
        )
        predicted_df = standardized_df.withColumn("predictions", predictions)
        return with_effects(destandardize(predicted_df, self.spec))
