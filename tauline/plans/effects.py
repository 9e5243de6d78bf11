"""Jobs that estimate treatment effects against the period-mean baseline, which needs no training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.functions.sql import double
from tauline.operators.panel import effects
from tauline.operators.panel.baseline import (
    baseline_cells,
    compute_pretreatment_gaps,
    pooled_baseline_cells,
)
from tauline.operators.panel.charts import example_trajectories
from tauline.operators.panel.spec import DEFAULT_PANEL
from tauline.operators.quantiles import approximate_median, exact_median
from tauline.plans.inputs import scan_units, materialize_units


def treated_cell_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treated cell with its effect and the attributes used to group effects."""
    cells = baseline_cells(materialize_units(spark, data_dir)).filter("treated_post")
    return cells.select(
        "unit_id",
        "time",
        "event_time",
        "region",
        "sector",
        "digital_index",
        "pred0",
        "tau",
    )


def att_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT) over all treated cells."""
    cells = pooled_baseline_cells(scan_units(spark, data_dir), by=[])
    overall = effects.average_effects(
        cells, [], n_units=effects.count_treated_units(cells)
    )
    return overall.select("n_units", "n_cells", "att")


def att_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ATT by event time, the number of periods since treatment began."""
    cells = pooled_baseline_cells(scan_units(spark, data_dir), by=["event_times"])
    return effects.effects_by_event_time(cells).drop("mean_outcome")


def att_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ATT by region and by sector, against a shared baseline."""
    cells = pooled_baseline_cells(
        scan_units(spark, data_dir), by=DEFAULT_PANEL.segments
    )
    return effects.effects_by_dimension(
        cells, effects.segment_dimensions(DEFAULT_PANEL.segments)
    ).drop("mean_outcome")


def att_by_digital_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ATT separately for units above the median digital index and units at or below it."""
    units = materialize_units(spark, data_dir, without=["event_times"])
    cutoff = exact_median(units, DEFAULT_PANEL.split_covariate)
    cells = baseline_cells(effects.with_cutoff_split(units, cutoff))
    effects_by_half = effects.effect_report(cells, {DEFAULT_PANEL.split_name: "half"})
    return effects_by_half.selectExpr(
        "level", f"{double(cutoff)} AS cutoff", "n_cells", "att"
    )


def att_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ATT by adoption cohort and calendar period, to compare early and late adopters."""
    cells = pooled_baseline_cells(scan_units(spark, data_dir), by=["treat_time"])
    return effects.effects_by_cohort(cells).drop("mean_outcome")


def pre_treatment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pre-treatment outcome gaps between adopters and never-treated units."""
    return compute_pretreatment_gaps(
        materialize_units(spark, data_dir, without=["event_times"])
    )


def unit_effect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each treated unit's effect, and label those above the exact median as high responders."""
    return effects.effect_labels(
        baseline_cells(materialize_units(spark, data_dir, without=["event_times"]))
    )


def approx_effect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label high responders using an approximate median, which takes one pass instead of several."""
    cells = baseline_cells(materialize_units(spark, data_dir, without=["event_times"]))
    return effects.effect_labels(cells, median=approximate_median).drop("n_cells")


def effect_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the high-responder labels by region and by sector."""
    cells = baseline_cells(materialize_units(spark, data_dir, without=["event_times"]))
    return effects.summarize_labels_by_segment(
        effects.effect_labels(cells, carry=DEFAULT_PANEL.segments),
        DEFAULT_PANEL.segments,
    )


def first_treated_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of the first four ever-treated units alongside the full-panel baseline."""
    units = materialize_units(spark, data_dir, without=["event_times"])
    cells = example_trajectories(baseline_cells(units), units)
    return cells.select("unit_id", "time", "outcome", "pred0", "treat_time")
