"""Jobs that load, validate, summarize and update the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.operators.encoding import level_counts
from tauline.operators.ordering import number_rows
from tauline.operators.panel.cells import (
    IS_TREATED,
    join_unit_attributes,
    mean_outcome_by_arm,
    summarize_panel,
    explode_to_cells,
)
from tauline.operators.panel.revisions import OutcomeTable
from tauline.operators.panel.spec import DEFAULT_PANEL
from tauline.operators.panel.validation import build_valid_units
from tauline.plans.inputs import scan_units, materialize_units
from tauline.sources.csv_lines import load_lines
from tauline.sources.deliveries import read_delivery
from tauline.sources.parquet import read_table
from tauline.sources.schemas import PANEL_CELLS, PANEL_CSV_LINES, PANEL_REVISIONS
from tauline.storage.scratch import resolve_output_folder
from tauline.storage.tables import publish
from tauline.studies.causal import screen_panel


def panel_csv_load(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load panel CSV files into a typed table, quarantining malformed lines with a rejection reason.

    ``source`` is a CSV file, a directory of CSV files, or a data directory with a table of raw CSV lines.
    """
    return load_lines(
        read_delivery(spark, source, PANEL_CSV_LINES),
        PANEL_CELLS,
        resolve_output_folder(spark, output_dir),
    )


def panel_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate each unit, write valid and invalid rows separately, and return the check results.

    The checks cover panel balance, duplicate periods, missing values and inconsistent static attributes.
    With ``strict``, a single invalid unit fails the job before it writes any output.
    """
    checks, _ = screen_panel(
        read_table(spark, data_dir, PANEL_CELLS),
        resolve_output_folder(spark, output_dir),
        strict=strict,
    )
    return checks


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input and valid unit counts, the ever-treated share, and the number of cells to impute."""
    cells = read_table(spark, data_dir, PANEL_CELLS)
    return summarize_panel(cells, build_valid_units(cells))


def panel_sorted_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows sorted by unit and period, within and across files, with a consecutive ``row_index``."""
    sorted_cells = number_rows(
        read_table(spark, data_dir, PANEL_CELLS), ["unit_id", "time"], "row_index"
    ).rows
    return publish(
        sorted_cells, resolve_output_folder(spark, output_dir) / "panel"
    ).select("row_index", "unit_id", "time")


def unit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid unit, with its treatment schedule, segments and covariates."""
    return scan_units(spark, data_dir).select("unit_id", *DEFAULT_PANEL.static_columns)


def segment_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region and sector level with its encoding position and number of valid units."""
    return level_counts(
        scan_units(spark, data_dir), DEFAULT_PANEL.segments
    ).withColumnRenamed("n_rows", "n_units")


def outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean outcome per period for ever-treated units and for controls."""
    return mean_outcome_by_arm(explode_to_cells(scan_units(spark, data_dir)))


def revision_unit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each outcome revision to its unit's attributes, and flag whether the cell is treated."""
    units = materialize_units(spark, data_dir, without=["outcomes", "event_times"])
    return join_unit_attributes(
        read_table(spark, data_dir, PANEL_REVISIONS), units
    ).selectExpr(
        "revision_id",
        "unit_id",
        "time",
        "matched",
        "treat_time",
        f"{IS_TREATED} AS treated_post",
        *DEFAULT_PANEL.segments,
        *DEFAULT_PANEL.covariates,
    )


def panel_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving revisions into the outcome table, keeping the latest revision of each cell.

    Applied revisions persist in the table, so subsequent runs need only the new ones.
    """
    table = OutcomeTable(resolve_output_folder(spark, output_dir) / "outcomes")
    table.load(read_table(spark, data_dir, PANEL_CELLS))
    table.revise(read_table(spark, data_dir, PANEL_REVISIONS))
    return table.read()
