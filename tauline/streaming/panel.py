"""Streaming aggregations that monitor panel data as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tauline.functions.bitsets import bitset_agg, bitset_count, first_unset_bit
from tauline.functions.sql import with_sql_columns, to_aliased_columns
from tauline.functions.values import is_finite
from tauline.operators.panel.cells import IS_TREATED
from tauline.operators.panel.features import UNTREATED_MOMENTS
from tauline.operators.panel.spec import DEFAULT_PANEL, PanelSpec
from tauline.storage.location import Location
from tauline.streaming.runner import StreamJob, start_upsert_stream


def track_completeness(
    cells_df: DataFrame,
    output: Location,
    interval: str | None = None,
    spec: PanelSpec = DEFAULT_PANEL,
) -> StreamJob:
    """Maintain ``unit_id, n_rows, n_received, first_missing, complete``, using one bit of state per period."""
    n_periods = spec.n_periods
    received_bitset = bitset_agg(
        f"(bigint(time) - {spec.first_period})", n_periods, where=is_finite("outcome")
    )
    completeness_df = (
        cells_df.groupBy("unit_id")
        .agg(*to_aliased_columns(n_rows="count(*)", received=received_bitset))
        .select(
            "unit_id",
            "n_rows",
            *to_aliased_columns(
                n_received=bitset_count("received", n_periods),
                first_missing=f"{first_unset_bit('received', n_periods)} + {spec.first_period}",
                complete=f"{bitset_count('received', n_periods)} = {n_periods}",
            ),
        )
    )
    return start_upsert_stream(completeness_df, ["unit_id"], output, interval)


def track_period_effects(
    cells_df: DataFrame, output: Location, interval: str | None = None
) -> StreamJob:
    """Maintain ``time, n_untreated, n_treated, mu, sigma, att`` over all rows with a finite outcome.

    The results are provisional because a unit cannot be validated until all its rows have arrived.
    """
    moments = UNTREATED_MOMENTS
    period_stats_df = (
        with_sql_columns(cells_df.filter(is_finite("outcome")), treated_post=IS_TREATED)
        .groupBy("time")
        .agg(
            *to_aliased_columns(
                n_untreated=moments["n_obs"],
                n_treated="count_if(treated_post)",
                mu=moments["mu"],
                sigma=moments["sigma"],
                att=f"avg(if(treated_post, outcome, NULL)) - {moments['mu']}",
            )
        )
    )
    return start_upsert_stream(period_stats_df, ["time"], output, interval)
