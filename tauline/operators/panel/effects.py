"""Treatment effects computed from cells with ``pred0``, the predicted untreated outcome.

These functions are model-agnostic. A cell's effect is ``tau``, and the mean of ``tau`` over
treated cells is the average treatment effect on the treated, ``att``. An optional ``weight``
column gives the number of units that a row represents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tauline.functions.sql import (
    with_sql_columns,
    double,
    create_local_df,
    to_aliased_columns,
)
from tauline.functions.values import finite_or_null
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec
from tauline.operators.quantiles import exact_median
from tauline.operators.resampling import add_percentile_intervals
from tauline.operators.reshape import by_dimension
from tauline.operators.skew import lookup
from tauline.storage.scratch import checkpoint

GROUP_COLUMNS = ["dimension", "level"]
OVERALL_DIMENSION = {"overall": "'all'"}
EVENT_TIME_DIMENSION = {"event_time": "if(event_time >= 0, event_time, NULL)"}


def weight_expr(df: DataFrame) -> str:
    """Return a SQL expression for the number of units that each row of ``df`` represents."""
    return "weight" if "weight" in df.columns else "1L"


def with_effects(cells: DataFrame) -> DataFrame:
    """Add ``tau``: the outcome minus ``pred0`` for treated cells, otherwise null."""
    return with_sql_columns(
        cells, tau=f"if(treated_post, {finite_or_null('outcome')} - pred0, NULL)"
    )


def join_predictions(panel: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left-join ``pred0`` and ``treated_post`` onto ``panel`` by unit and time, and recompute ``tau``.

    All three columns are overwritten, and are null for rows without a prediction.
    """
    predictions = predictions.select("unit_id", "time", "pred0", "treated_post")
    return with_effects(
        lookup(
            panel.drop("pred0", "treated_post", "tau"), predictions, ["unit_id", "time"]
        )
    )


def _effect_aggregates(cells: DataFrame) -> dict[str, str]:
    weight = f"if(tau IS NULL, NULL, {weight_expr(cells)})"
    return {
        "n_cells": f"coalesce(sum({weight}), 0)",
        "mean_outcome": f"sum({weight} * outcome) / sum({weight})",
        "att": f"sum({weight} * tau) / sum({weight})",
    }


def count_treated_units(cells: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> str:
    """Return a SQL aggregate that counts units when applied to treated cells.

    Treatment is never reversed, so each treated unit has one treated cell in the last period.
    """
    return f"coalesce(sum({weight_expr(cells)}) FILTER (WHERE time = {spec.periods[-1]}), 0)"


def average_effects(
    cells: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return ``n_cells, mean_outcome, att`` and any ``extra_aggs`` for each group with a treated cell.

    The mean is over cells, not units, so early adopters have more weight.
    """
    return (
        cells.filter("tau IS NOT NULL")
        .groupBy(*keys)
        .agg(*to_aliased_columns(**_effect_aggregates(cells), **extra_aggs))
    )


def effects_by_dimension(
    cells: DataFrame,
    dimensions: Mapping[str, str],
    within: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Compute :func:`average_effects` for every ``dimension`` and non-null ``level`` in one pass."""
    return average_effects(
        by_dimension(cells.filter("tau IS NOT NULL"), dimensions),
        [*within, *GROUP_COLUMNS],
        **extra_aggs,
    )


def effects_by_event_time(cells: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`average_effects` for each non-negative ``event_time``, as given in the input."""
    return average_effects(cells.filter("event_time >= 0"), [*within, "event_time"])


def effects_by_cohort(cells: DataFrame) -> DataFrame:
    """Compute :func:`average_effects` per ``treat_time`` and ``time``, with each cohort's ``cumulative_att``."""
    effects = average_effects(cells, ["treat_time", "time"])
    return with_sql_columns(
        effects, cumulative_att="sum(att) OVER (PARTITION BY treat_time ORDER BY time)"
    )


def with_median_split(units: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> DataFrame:
    """Add ``half``: ``high`` where the split covariate is above its median over all units, else ``low``."""
    return with_cutoff_split(units, exact_median(units, spec.split_covariate), spec)


def with_cutoff_split(
    units: DataFrame, cutoff: float | None, spec: PanelSpec = DEFAULT_PANEL
) -> DataFrame:
    """Add ``half``: ``high`` where the split covariate is above ``cutoff``, else ``low``."""
    return with_sql_columns(
        units, half=f"if({spec.split_covariate} > {double(cutoff)}, 'high', 'low')"
    )


def segment_dimensions(segments: Sequence[str]) -> dict[str, str]:
    """Return one dimension per segment column."""
    return {name: name for name in segments}


def bootstrap_dimensions(spec: PanelSpec = DEFAULT_PANEL) -> dict[str, str]:
    """Return the dimensions with confidence intervals: overall, the bootstrap segments and the median split."""
    return {
        **OVERALL_DIMENSION,
        **segment_dimensions(spec.bootstrap_segments),
        spec.split_name: "half",
    }


def report_dimensions(spec: PanelSpec = DEFAULT_PANEL) -> dict[str, str]:
    """Return the dimensions of the full report: overall, event time, every segment and the median split."""
    return {
        **OVERALL_DIMENSION,
        **EVENT_TIME_DIMENSION,
        **segment_dimensions(spec.segments),
        spec.split_name: "half",
    }


def effect_report(
    cells: DataFrame, dimensions: Mapping[str, str], spec: PanelSpec = DEFAULT_PANEL
) -> DataFrame:
    """Like :func:`effects_by_dimension`, but include the requested overall and median-split groups even if empty."""
    required_groups = [
        ("overall", "all"),
        (spec.split_name, "high"),
        (spec.split_name, "low"),
    ]
    required_groups = [
        (dimension, level)
        for dimension, level in required_groups
        if dimension in dimensions
    ]
    placeholders = create_local_df(
        cells.sparkSession, "dimension string, level string", required_groups
    )
    rows = by_dimension(cells.filter("tau IS NOT NULL"), dimensions).unionByName(
        placeholders, allowMissingColumns=True
    )
    return rows.groupBy(*GROUP_COLUMNS).agg(
        *to_aliased_columns(**_effect_aggregates(cells))
    )


def effect_intervals(
    report: DataFrame,
    replicates: DataFrame,
    confidence: float,
    spec: PanelSpec = DEFAULT_PANEL,
) -> DataFrame:
    """Return ``dimension, level, att, n_replicates, lo, hi`` for the bootstrapped groups of a report.

    Segment levels with no treated cell in any replicate are omitted.
    """
    intervals = add_percentile_intervals(
        report, replicates, GROUP_COLUMNS, "att", confidence
    )
    is_required = f"dimension IN ('overall', '{spec.split_name}')"
    return intervals.filter(f"n_replicates > 0 OR {is_required}").select(
        *GROUP_COLUMNS, "att", "n_replicates", "lo", "hi"
    )


def effect_labels(
    cells: DataFrame,
    carry: Sequence[str] = (),
    median: Callable[[DataFrame, str], float | None] = exact_median,
) -> DataFrame:
    """Return ``unit_id, n_cells, tau_i, cutoff, h_i`` and the static ``carry`` columns for each treated unit.

    ``tau_i`` is the unit's mean effect, and ``h_i`` is 1 if that is strictly above the ``median``.
    """
    effects = average_effects(cells, ["unit_id", *carry])
    effects = checkpoint(
        effects.selectExpr("unit_id", *carry, "n_cells", "att AS tau_i")
    )
    cutoff = double(median(effects, "tau_i"))
    return with_sql_columns(effects, cutoff=cutoff, h_i=f"int(tau_i > {cutoff})")


def summarize_labels_by_segment(
    labels: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Return the labelled unit count, high-responder count and share, and mean effect per segment level."""
    return (
        by_dimension(labels, segment_dimensions(segments))
        .groupBy(*GROUP_COLUMNS)
        .agg(
            *to_aliased_columns(
                n_units="count(*)",
                n_high="sum(h_i)",
                high_share="avg(h_i)",
                mean_tau_i="avg(tau_i)",
            )
        )
    )
