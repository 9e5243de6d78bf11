"""Unit-level bootstrap jobs: resampled panels and uncertainty estimates for the baseline effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.functions.sql import to_aliased_columns
from tauline.operators.encoding import Encoder
from tauline.operators.panel import effects
from tauline.operators.panel.baseline import baseline_cells, pooled_baseline_cells
from tauline.operators.panel.cells import explode_to_cells
from tauline.operators.panel.features import (
    PeriodScales,
    assemble_features,
    join_replicate_scales,
)
from tauline.operators.panel.spec import DEFAULT_PANEL
from tauline.operators.resampling import (
    DEFAULT_BOOTSTRAP,
    BootstrapConfig,
    ClusterResampler,
    add_percentile_intervals,
    add_poisson_weights,
)
from tauline.plans.inputs import scan_units, materialize_units

POISSON_BOOTSTRAP = BootstrapConfig(replicates=100)
# With fewer treated units than this, the bootstrap standard error is too noisy to report.
MIN_UNITS_FOR_STANDARD_ERROR = 30

_REPLICATE_KEY = ["replicate"]


def _resample_units(units: DataFrame, reused: bool = False) -> DataFrame:
    return ClusterResampler(units, "unit_id").resample(reused=reused)


def _load_units_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unit columns needed to bootstrap effects by group. The median split is fixed before resampling."""
    units = effects.with_median_split(
        materialize_units(spark, data_dir, without=["event_times"])
    )
    return units.select(
        "unit_id", "n_untreated", "outcomes", "half", *DEFAULT_PANEL.bootstrap_segments
    )


def _estimate_replicate_effects(resampled_units: DataFrame) -> DataFrame:
    cells = pooled_baseline_cells(
        resampled_units,
        by=["half", *DEFAULT_PANEL.bootstrap_segments],
        within=_REPLICATE_KEY,
    )
    return effects.effects_by_dimension(
        cells, effects.bootstrap_dimensions(), within=_REPLICATE_KEY
    )


def bootstrap_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 50 reproducible resamples, each the same size as the panel's set of valid units."""
    return _resample_units(scan_units(spark, data_dir).select("unit_id"))


def bootstrap_resampled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the draws into full panels, treating each draw of the same unit as a separate unit."""
    cells = explode_to_cells(
        _resample_units(
            scan_units(spark, data_dir).select("unit_id", "n_untreated", "outcomes")
        )
    )
    return cells.select(
        "replicate", "boot_unit", "time", "unit_id", "outcome", "treated_post"
    )


def bootstrap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the network input features for every draw, using per-replicate scaling and the original encoder.

    Category indexes refer to the original levels, so a level missing from a replicate keeps its position,
    filled with zeros, in the full feature vectors used for refitting.
    """
    spec = DEFAULT_PANEL
    units = materialize_units(spark, data_dir, without=["event_times"])
    resampled_units = _resample_units(units, reused=True)
    units_with_scales = join_replicate_scales(
        resampled_units, PeriodScales.fit_per_replicate(resampled_units)
    )
    return assemble_features(
        units_with_scales, Encoder.fit(units, spec.segments, spec.covariates)
    ).selectExpr(
        "replicate",
        "boot_unit",
        "unit_id",
        "n_untreated",
        *(f"inputs[{i}] AS x_{period}" for i, period in enumerate(spec.periods)),
        *(f"{name}_index" for name in spec.segments),
        *(f"{name}_z" for name in spec.covariates),
    )


def bootstrap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall, regional and digital median-split effects per replicate, each against its own baseline."""
    return _estimate_replicate_effects(
        _resample_units(_load_units_with_groups(spark, data_dir))
    ).drop("mean_outcome")


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% percentile intervals for the overall, regional and digital median-split effects."""
    units = _load_units_with_groups(spark, data_dir)
    report = effects.effect_report(
        baseline_cells(units), effects.bootstrap_dimensions()
    )
    return effects.effect_intervals(
        report,
        _estimate_replicate_effects(_resample_units(units)),
        DEFAULT_BOOTSTRAP.confidence,
    )


def bootstrap_event_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% percentile bands for the effect at each event time (time since treatment)."""
    units = materialize_units(spark, data_dir, without=DEFAULT_PANEL.static_columns)
    point_estimates = effects.effects_by_event_time(baseline_cells(units)).select(
        "event_time", "att"
    )
    resampled_cells = pooled_baseline_cells(
        _resample_units(units), by=["event_times"], within=_REPLICATE_KEY
    )
    replicates = effects.effects_by_event_time(resampled_cells, within=_REPLICATE_KEY)
    return add_percentile_intervals(
        point_estimates, replicates, ["event_time"], "att", DEFAULT_BOOTSTRAP.confidence
    )


def approx_att_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact effects with Poisson bootstrap standard errors, which avoid sorting or joining the units."""
    units = _load_units_with_groups(spark, data_dir)
    cells = baseline_cells(units)
    n_units = effects.count_treated_units(cells)
    point_estimates = effects.effects_by_dimension(
        cells, effects.bootstrap_dimensions(), n_units=n_units
    )
    replicates = _estimate_replicate_effects(
        add_poisson_weights(units, "unit_id", POISSON_BOOTSTRAP)
    )
    std_errors = replicates.groupBy(*effects.GROUP_COLUMNS).agg(
        *to_aliased_columns(spread="stddev_samp(att)")
    )
    return point_estimates.join(std_errors, effects.GROUP_COLUMNS, "left").selectExpr(
        *effects.GROUP_COLUMNS,
        "n_units",
        "att",
        f"if(n_units >= {MIN_UNITS_FOR_STANDARD_ERROR}, spread, NULL) AS std_error",
    )
