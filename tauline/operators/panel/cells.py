"""Reshaping between the unit and cell formats of a panel, and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tauline.functions.sql import with_sql_columns, to_aliased_columns
from tauline.functions.values import finite_or_null
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec
from tauline.operators.skew import lookup

# A cell is treated at or after its unit's treat_time; a null treat_time means never treated.
IS_TREATED = "coalesce(time >= treat_time, false)"

_SERIES_COLUMNS = {"outcome": "outcomes", "event_time": "event_times"}


def explode_to_cells(
    units: DataFrame, spec: PanelSpec = DEFAULT_PANEL, **series: str
) -> DataFrame:
    """Explode to one row per unit and period, with ``time``, ``treated_post`` and the value of each series.

    ``outcomes`` and ``event_times`` are unpacked if present. Each keyword argument maps an output
    column to an additional array column. The result keeps ``period``, the index into those arrays.
    """
    series = {
        **{
            name: array
            for name, array in _SERIES_COLUMNS.items()
            if array in units.columns
        },
        **series,
    }
    cells = with_sql_columns(
        units, period=f"explode(sequence(0, {spec.n_periods - 1}))"
    )
    cells = with_sql_columns(
        cells,
        time=f"period + {spec.first_period}",
        treated_post="period >= n_untreated",
        **{name: f"{array}[period]" for name, array in series.items()},
    )
    return cells.drop(*(set(series.values()) - set(series)))


def pivot_outcomes(units: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> DataFrame:
    """Return outcomes in wide format: ``unit_id`` and one ``y_<time>`` column per period."""
    return units.select(
        "unit_id",
        *to_aliased_columns(
            **{f"y_{time}": f"outcomes[{i}]" for i, time in enumerate(spec.periods)}
        ),
    )


def mask_treated(cells: DataFrame) -> DataFrame:
    """Add the row-level columns ``treated_post``, ``mask`` and ``outcome_filled``; the last two are 0 if treated."""
    return with_sql_columns(
        cells,
        mask=f"if({IS_TREATED}, 0, 1)",
        treated_post=IS_TREATED,
        outcome_filled=f"if({IS_TREATED}, 0D, {finite_or_null('outcome')})",
    )


def join_unit_attributes(
    df: DataFrame, units: DataFrame, spec: PanelSpec = DEFAULT_PANEL
) -> DataFrame:
    """Left-join each unit's static columns and add ``matched``, which is true if the unit was found."""
    attributes = units.selectExpr("unit_id", *spec.static_columns, "true AS matched")
    return with_sql_columns(
        lookup(df, attributes, ["unit_id"]), matched="matched IS NOT NULL"
    )


def summarize_panel(
    cells: DataFrame, units: DataFrame, spec: PanelSpec = DEFAULT_PANEL
) -> DataFrame:
    """Return one row with counts of input units, valid units, periods and masked cells, and the treated share."""
    input_units = (
        cells.select("unit_id").distinct().select(*to_aliased_columns(was_read="true"))
    )
    return input_units.unionByName(
        units.select("ever_treated", "n_untreated"), allowMissingColumns=True
    ).agg(
        *to_aliased_columns(
            n_units_read="count(was_read)",
            n_units="count(n_untreated)",
            n_periods=f"if(count(n_untreated) > 0, {spec.n_periods}L, 0L)",
            ever_treated_share="avg(ever_treated)",
            n_masked_cells=f"coalesce(sum({spec.n_periods} - n_untreated), 0)",
        )
    )


def mean_outcome_by_arm(cells: DataFrame) -> DataFrame:
    """Return ``time, ever_treated, n_cells, mean_outcome`` over all cells, including treated ones."""
    return cells.groupBy("time", "ever_treated").agg(
        *to_aliased_columns(n_cells="count(*)", mean_outcome="avg(outcome)")
    )
