"""The period-mean baseline, which predicts the counterfactual as the period's mean untreated outcome.

It needs no training, so it serves as a benchmark for the fitted models and as a quick first estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tauline.functions.sql import array_of, to_aliased_columns
from tauline.operators.panel.cells import explode_to_cells
from tauline.operators.panel.effects import weight_expr, with_effects
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec
from tauline.storage.scratch import checkpoint


def baseline_cells(
    units: DataFrame, spec: PanelSpec = DEFAULT_PANEL, within: Sequence[str] = ()
) -> DataFrame:
    """Return cells with ``pred0``, the mean untreated outcome of their period (0 if none), and ``tau``.

    Pass ``within=["replicate"]`` for a separate baseline per resample. ``units`` is read twice.
    """
    cells = explode_to_cells(units, spec)
    weight = f"if(treated_post, NULL, {weight_expr(units)})"
    period_means = cells.groupBy(*within, "time").agg(
        *to_aliased_columns(
            pred0=f"coalesce(sum({weight} * outcome) / sum({weight}), 0D)"
        )
    )
    return with_effects(cells.join(broadcast(period_means), [*within, "time"]))


def pool_units(
    units: DataFrame, by: Sequence[str], spec: PanelSpec = DEFAULT_PANEL
) -> DataFrame:
    """Aggregate units with the same mask and ``by`` columns into one row with a ``weight``.

    ``outcomes`` holds the group's per-period means, which are sufficient for a linear estimator.
    """
    weight = weight_expr(units)
    means = array_of(
        f"sum({weight} * outcomes[{period}]) / sum({weight})"
        for period in range(spec.n_periods)
    )
    return units.groupBy(*by, "n_untreated").agg(
        *to_aliased_columns(outcomes=means, weight=f"sum({weight})")
    )


def pooled_baseline_cells(
    units: DataFrame,
    by: Sequence[str],
    spec: PanelSpec = DEFAULT_PANEL,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`baseline_cells` in one pass over ``units``, for averages grouped no finer than ``by``."""
    return baseline_cells(
        checkpoint(pool_units(units, [*within, *by], spec)), spec, within
    )


def compute_pretreatment_gaps(
    units: DataFrame, spec: PanelSpec = DEFAULT_PANEL
) -> DataFrame:
    """Return ``periods_before, n_cells, mean_gap, sd_gap``, comparing not-yet-treated with never-treated units."""
    controls = explode_to_cells(units.filter("treat_time IS NULL"), spec)
    control_means = controls.groupBy("time").agg(
        *to_aliased_columns(control_mean="avg(outcome)")
    )
    pretreatment_cells = explode_to_cells(
        units.filter("treat_time IS NOT NULL"), spec
    ).filter("NOT treated_post")
    gap = "outcome - control_mean"
    return (
        pretreatment_cells.join(broadcast(control_means), "time")
        .groupBy(*to_aliased_columns(periods_before="treat_time - time"))
        .agg(
            *to_aliased_columns(
                n_cells="count(*)", mean_gap=f"avg({gap})", sd_gap=f"stddev_samp({gap})"
            )
        )
    )
