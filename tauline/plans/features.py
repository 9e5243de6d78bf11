"""Feature engineering jobs, one for each step from the long-format panel to the network's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.functions.sql import with_sql_columns, create_local_df
from tauline.functions.values import finite_or_null
from tauline.operators.encoding import Encoder, explode_features
from tauline.operators.panel.cells import mask_treated, pivot_outcomes, explode_to_cells
from tauline.operators.panel.features import (
    PanelFeatures,
    PeriodScales,
    standardize,
    untreated_moments,
)
from tauline.operators.panel.spec import DEFAULT_PANEL
from tauline.plans.inputs import scan_units, materialize_units
from tauline.sources.parquet import read_table
from tauline.sources.schemas import NEW_UNITS, PANEL_CELLS
from tauline.storage.persistence import load_model, save_model
from tauline.storage.scratch import resolve_output_folder
from tauline.storage.tables import publish

_SERIES_COLUMNS = ("outcomes", "event_times")


def treatment_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows whose untreated outcome is unobserved, and set their filled outcome to zero."""
    masked = mask_treated(read_table(spark, data_dir, PANEL_CELLS))
    return masked.select("unit_id", "time", "mask", "treated_post", "outcome_filled")


def outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the outcomes of the valid units to one column per period."""
    return pivot_outcomes(scan_units(spark, data_dir))


def period_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of untreated outcomes per period, used for scaling."""
    return untreated_moments(scan_units(spark, data_dir))


def standardize_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's standardized training target ``z`` and input ``x``, which is 0 for treated cells."""
    units = materialize_units(spark, data_dir, without=["event_times"])
    cells = explode_to_cells(
        standardize(PeriodScales.fit(units).attach(units)),
        mask="mask",
        z="targets",
        x="inputs",
    )
    return cells.selectExpr("unit_id", "time", "int(mask) AS mask", "z", "x")


def unit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each unit's region and sector."""
    units = materialize_units(spark, data_dir, without=_SERIES_COLUMNS)
    encoder = Encoder.fit(units, DEFAULT_PANEL.segments, numbers=[])
    feature_names = encoder.levels.feature_names(spark, "_")
    feature_values = explode_features(
        encoder.transform(units), "unit_id", encoder.indicators, feature_names
    )
    return feature_values.selectExpr(
        "unit_id", "feature", "position", "int(value) AS value"
    )


def covariate_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each covariate across the valid units."""
    units = materialize_units(spark, data_dir, without=_SERIES_COLUMNS)
    scaled = Encoder.fit(
        units, categories=[], numbers=DEFAULT_PANEL.covariates
    ).transform(units)
    return scaled.select("unit_id", *(f"{name}_z" for name in DEFAULT_PANEL.covariates))


def encode_new_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an encoder on the panel, then reload it and apply it to new units."""
    units = materialize_units(spark, data_dir, without=_SERIES_COLUMNS)
    encoder_path = resolve_output_folder(spark, output_dir) / "encoder"
    save_model(
        Encoder.fit(units, DEFAULT_PANEL.segments, DEFAULT_PANEL.covariates),
        encoder_path,
    )

    encoder = load_model(Encoder, encoder_path)
    if not encoder.n_rows:
        return create_local_df(spark, "unit_id bigint, feature string, value double")
    new_units = read_table(spark, data_dir, NEW_UNITS).distinct()
    vector_expr = f"concat({encoder.indicators}, {encoder.scaled_numbers})"
    feature_names = encoder.levels.feature_names(spark, "_", after=list(encoder.scales))
    feature_values = explode_features(
        encoder.transform(new_units), "unit_id", vector_expr, feature_names
    )
    return with_sql_columns(feature_values, value=finite_or_null("value")).drop(
        "position"
    )


def unit_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each unit's feature vector, targets and mask, and return one row per unit and named feature."""
    units = materialize_units(spark, data_dir, without=["event_times"])
    features = PanelFeatures.fit(units)
    examples = features.transform(units).select(
        "unit_id", "features", "targets", "mask"
    )
    examples = publish(examples, resolve_output_folder(spark, output_dir) / "examples")
    return explode_features(examples, "unit_id", "features", features.names(spark))
