"""Specification of a panel's expected periods and columns."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """The periods of a panel and the roles of its attribute columns.

    The column names ``unit_id``, ``time``, ``outcome``, ``ever_treated``, ``treat_time`` and
    ``event_time`` are fixed. Effects are reported for every segment, and for a median split on
    ``split_covariate`` under the dimension name ``split_name``.
    """

    n_periods: int = 24
    first_period: int = 1
    segments: tuple[str, ...] = ("region", "sector")
    bootstrap_segments: tuple[str, ...] = ("region",)
    covariates: tuple[str, ...] = (
        "size",
        "digital_index",
        "productivity_index",
        "credit_score",
    )
    split_covariate: str = "digital_index"
    split_name: str = "digital"

    def __post_init__(self) -> None:
        if self.n_periods < 1:
            raise ValueError("A panel needs at least one period")
        if self.split_covariate not in self.covariates:
            raise ValueError(f"{self.split_covariate} is not one of the covariates")
        if not set(self.bootstrap_segments) <= set(self.segments):
            raise ValueError("Every bootstrap segment must be one of the segments")
        for name in (*self.segments, *self.covariates, self.split_name):
            if not (name.isascii() and name.isidentifier()):
                raise ValueError(f"Rename {name!r} to letters, digits and underscores")

    @property
    def periods(self) -> range:
        return range(self.first_period, self.first_period + self.n_periods)

    @property
    def static_columns(self) -> tuple[str, ...]:
        """The columns that must be constant within a unit."""
        return ("ever_treated", "treat_time", *self.segments, *self.covariates)


DEFAULT_PANEL = PanelSpec()
