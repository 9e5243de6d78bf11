"""Model features for a panel: standardized outcomes, the treatment mask and encoded attributes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tauline.concurrency import run_concurrently
from tauline.functions.sql import (
    with_sql_columns,
    double_array,
    create_local_df,
    to_aliased_columns,
)
from tauline.operators.encoding import Encoder, Scale
from tauline.operators.panel.cells import explode_to_cells
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec

# If the standard deviation of a period's untreated outcomes is at most this, 1 is used instead.
MIN_STDDEV = 1e-6

_UNTREATED_OUTCOME = "if(treated_post, NULL, outcome)"

# SQL aggregates over cells. Treated outcomes are set to null, not filtered, so a fully treated period keeps its row.
UNTREATED_MOMENTS = {
    "n_obs": f"count({_UNTREATED_OUTCOME})",
    "mu": f"coalesce(avg({_UNTREATED_OUTCOME}), 0D)",
    "sigma": f"if(stddev_pop({_UNTREATED_OUTCOME}) > {MIN_STDDEV}, stddev_pop({_UNTREATED_OUTCOME}), 1D)",
}


def untreated_moments(
    units: DataFrame, spec: PanelSpec = DEFAULT_PANEL, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``time, n_obs, mu, sigma``: the count, mean and population standard deviation of untreated outcomes."""
    return (
        explode_to_cells(units, spec)
        .groupBy(*within, "time")
        .agg(*to_aliased_columns(**UNTREATED_MOMENTS))
    )


@dataclass(frozen=True)
class PeriodScales:
    """One :class:`Scale` per period, fitted on untreated outcomes only."""

    scales: list[Scale]

    @classmethod
    def fit(cls, units: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> PeriodScales:
        scales_by_time = {
            row.time: Scale(row.mu, row.sigma)
            for row in untreated_moments(units, spec).collect()
        }
        return cls([scales_by_time.get(time, Scale(0.0, 1.0)) for time in spec.periods])

    @classmethod
    def fit_per_replicate(
        cls, resampled: DataFrame, spec: PanelSpec = DEFAULT_PANEL
    ) -> dict[int, PeriodScales]:
        """Fit separate scales for each ``replicate``, counting a unit once per time it was sampled."""
        scales_by_replicate = defaultdict(list)
        for row in sorted(
            untreated_moments(resampled, spec, within=["replicate"]).collect()
        ):
            scales_by_replicate[row.replicate].append(Scale(row.mu, row.sigma))
        return {
            replicate: cls(scales) for replicate, scales in scales_by_replicate.items()
        }

    @property
    def mu(self) -> list[float]:
        return [scale.mean for scale in self.scales]

    @property
    def sigma(self) -> list[float]:
        return [scale.deviation for scale in self.scales]

    def stabilized(self) -> PeriodScales:
        """Return a copy rounded for reproducible training; see :meth:`Scale.stabilized`."""
        return PeriodScales([scale.stabilized() for scale in self.scales])

    def attach(self, units: DataFrame) -> DataFrame:
        """Add ``mu`` and ``sigma`` as literal array columns."""
        return with_sql_columns(
            units, mu=double_array(self.mu), sigma=double_array(self.sigma)
        )


def join_replicate_scales(
    resampled: DataFrame, scales: Mapping[int, PeriodScales]
) -> DataFrame:
    """Join the ``mu`` and ``sigma`` arrays onto each row by ``replicate``."""
    rows = (
        (replicate, period_scales.mu, period_scales.sigma)
        for replicate, period_scales in scales.items()
    )
    schema = "replicate int, mu array<double>, sigma array<double>"
    scales_df = create_local_df(resampled.sparkSession, schema, rows)
    return resampled.join(broadcast(scales_df), "replicate")


def standardize(units: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> DataFrame:
    """Add the arrays ``targets``, ``mask`` and ``inputs`` to units that have ``mu`` and ``sigma``.

    Treated periods are zeroed in ``inputs`` after scaling, which imputes the mean and prevents leakage.
    """
    zero_padding = f"array_repeat(0D, {spec.n_periods} - n_untreated)"
    units = with_sql_columns(
        units, targets="transform(outcomes, (y, t) -> (y - mu[t]) / sigma[t])"
    )
    return with_sql_columns(
        units,
        mask=f"concat(array_repeat(1D, n_untreated), {zero_padding})",
        inputs=f"concat(slice(targets, 1, n_untreated), {zero_padding})",
    )


def destandardize(units: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> DataFrame:
    """Explode standardized units with ``predictions`` into cells with ``z``, ``pred_z`` and unscaled ``pred0``."""
    cells = explode_to_cells(
        units.drop("mask", "inputs"), spec, z="targets", pred_z="predictions"
    )
    return with_sql_columns(cells, pred0="pred_z * sigma[period] + mu[period]").drop(
        "mu", "sigma"
    )


def assemble_features(
    units: DataFrame, encoder: Encoder, spec: PanelSpec = DEFAULT_PANEL
) -> DataFrame:
    """Apply :func:`standardize` and ``encoder``, then concatenate the results into the ``features`` array."""
    encoded = encoder.transform(standardize(units, spec))
    return with_sql_columns(
        encoded,
        features=f"concat(inputs, mask, {encoder.indicators}, {encoder.scaled_numbers})",
    )


@dataclass(frozen=True)
class PanelFeatures:
    """The fitted encoder and period scales that transform a unit into a network input."""

    spec: PanelSpec
    encoder: Encoder
    periods: PeriodScales

    @classmethod
    def fit(cls, units: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> PanelFeatures:
        """Fit on materialized ``units``, weighting each unit equally."""
        fit_tasks = (
            lambda: Encoder.fit(units, spec.segments, spec.covariates),
            lambda: PeriodScales.fit(units, spec),
        )
        return cls(spec, *run_concurrently(units.sparkSession, *fit_tasks))

    @property
    def size(self) -> int:
        """The length of the ``features`` array."""
        return (
            2 * self.spec.n_periods
            + sum(self.encoder.levels.counts.values())
            + len(self.encoder.scales)
        )

    def names(self, spark: SparkSession) -> DataFrame:
        """Return ``position, feature`` with the name of each element of ``features``."""
        series_names = [
            f"{name}_{time}" for name in ("x", "mask") for time in self.spec.periods
        ]
        return self.encoder.levels.feature_names(
            spark, "_", series_names, list(self.encoder.scales)
        )

    def stabilized(self) -> PanelFeatures:
        """Return a copy rounded for reproducible training; see :meth:`Scale.stabilized`."""
        return PanelFeatures(
            self.spec, self.encoder.stabilized(), self.periods.stabilized()
        )

    def transform(self, units: DataFrame) -> DataFrame:
        """Add ``features``, along with the ``targets`` and ``mask`` required by the loss function."""
        return assemble_features(self.periods.attach(units), self.encoder, self.spec)
