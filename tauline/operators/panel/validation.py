"""Data quality checks for panel units.

A unit is valid if it has exactly one row for each period, finite outcomes and covariates, and
one value in each static column. Every check is an aggregate with a fixed-size buffer, so a unit
with any number of extra rows is partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tauline.functions.bitsets import bitset_agg, bitset_count
from tauline.functions.sql import array_of, with_sql_columns, to_aliased_columns
from tauline.functions.values import is_finite
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec
from tauline.operators.skew import lookup

_VIOLATION_CONDITIONS = {
    "unbalanced": "NOT balanced",
    "repeated periods": "has_repeats",
    "missing values": "has_missing",
    "varying static columns": "has_varying",
}


class InvalidPanelError(ValueError):
    """Raised when strict validation finds an invalid unit."""


def _is_complete(spec: PanelSpec) -> str:
    return " AND ".join(map(is_finite, ("outcome", *spec.covariates)))


def _series_aggregates(spec: PanelSpec) -> dict[str, str]:
    return {
        f"{column}s": array_of(
            f"max({column}) FILTER (WHERE time = {period})" for period in spec.periods
        )
        for column in ("outcome", "event_time")
    }


def _select_unit_columns(units: DataFrame, spec: PanelSpec) -> DataFrame:
    n_untreated = f"""CASE
        WHEN treat_time < {spec.periods[0]} THEN 0
        WHEN treat_time <= {spec.periods[-1]} THEN treat_time - {spec.periods[0]}
        ELSE {spec.n_periods}
    END"""
    return units.selectExpr(
        "unit_id",
        *spec.static_columns,
        f"{n_untreated} AS n_untreated",
        *_series_aggregates(spec),
    )


def build_valid_units(cells: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> DataFrame:
    """Return one row per valid unit with its static columns, ``n_untreated``, ``outcomes`` and ``event_times``.

    The time series and the static columns are read and aggregated separately. This keeps all buffers
    fixed-width, so Spark uses hash rather than sort aggregation, and the series are shuffled only once.
    """
    n_periods = spec.n_periods
    period_bitset = bitset_agg(
        f"(bigint(time) - {spec.first_period})", n_periods, where=_is_complete(spec)
    )
    series = cells.groupBy("unit_id").agg(
        *to_aliased_columns(
            n_rows="count(*)", received=period_bitset, **_series_aggregates(spec)
        )
    )
    complete_series = series.filter(
        f"n_rows = {n_periods} AND {bitset_count('received', n_periods)} = {n_periods}"
    )
    static_values = (
        cells.groupBy("unit_id", *spec.static_columns)
        .count()
        .filter(f"count = {n_periods}")
    )
    return _select_unit_columns(complete_series.join(static_values, "unit_id"), spec)


def aggregate_units(
    valid_cells: DataFrame, spec: PanelSpec = DEFAULT_PANEL
) -> DataFrame:
    """Compute the result of :func:`build_valid_units` in a single aggregation, for already validated rows."""
    return _select_unit_columns(
        valid_cells.groupBy("unit_id", *spec.static_columns).agg(
            *to_aliased_columns(**_series_aggregates(spec))
        ),
        spec,
    )


def check_units(cells: DataFrame, spec: PanelSpec = DEFAULT_PANEL) -> DataFrame:
    """Run the validation checks and return one row per unit.

    Output columns: ``unit_id, n_rows, n_periods, balanced, has_repeats, has_missing, has_varying, valid``.
    """
    value_stats = (
        cells.groupBy("unit_id", *spec.static_columns)
        .agg(
            *to_aliased_columns(
                n_rows="count(*)", complete=f"bool_and({_is_complete(spec)})"
            )
        )
        .groupBy("unit_id")
        .agg(
            *to_aliased_columns(
                n_rows="sum(n_rows)",
                has_missing="NOT bool_and(complete)",
                has_varying="count(*) > 1",
            )
        )
    )
    # Count distinct periods with a bitset of 64-bit words to avoid shuffling every row.
    period_stats = (
        cells.groupBy("unit_id", *to_aliased_columns(word="shiftright(time, 6)"))
        .agg(
            *to_aliased_columns(
                bits="bit_or(shiftleft(1L, time & 63))",
                earliest="min(time)",
                latest="max(time)",
            )
        )
        .groupBy("unit_id")
        .agg(
            *to_aliased_columns(
                n_periods="coalesce(sum(bit_count(bits)), 0)",
                earliest="min(earliest)",
                latest="max(latest)",
            )
        )
    )
    checks = value_stats.join(period_stats, "unit_id").selectExpr(
        "unit_id",
        "n_rows",
        "n_periods",
        f"n_periods = {spec.n_periods} AND earliest = {spec.periods[0]} AND latest = {spec.periods[-1]} AS balanced",
        "n_rows > n_periods AS has_repeats",
        "has_missing",
        "has_varying",
    )
    return with_sql_columns(
        checks, valid=f"NOT ({' OR '.join(_VIOLATION_CONDITIONS.values())})"
    )


def get_rejected_units(checks: DataFrame) -> DataFrame:
    """Return ``unit_id, faults`` for the units that failed :func:`check_units`, with readable rejection reasons."""
    violation_exprs = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in _VIOLATION_CONDITIONS.items()
    )
    return checks.filter("NOT valid").selectExpr(
        "unit_id", f"concat_ws('; ', {violation_exprs}) AS faults"
    )


def require_valid(checks: DataFrame) -> None:
    """Raise :class:`InvalidPanelError` if :func:`check_units` found any invalid unit."""
    n_invalid, example = (
        get_rejected_units(checks)
        .selectExpr("count(*)", "min(struct(unit_id, faults))")
        .first()
    )
    if n_invalid:
        raise InvalidPanelError(
            f"{n_invalid} invalid units, among them {example.unit_id} ({example.faults})"
        )


def split_valid_invalid_rows(
    cells: DataFrame, checks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of valid units and the rows of invalid units, the latter with their unit's ``faults``."""
    rejected_units = get_rejected_units(checks)
    valid_cells = lookup(
        cells, rejected_units.select("unit_id"), ["unit_id"], "left_anti"
    )
    return valid_cells, lookup(cells, rejected_units, ["unit_id"], "inner")
