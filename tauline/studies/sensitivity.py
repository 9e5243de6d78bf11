"""Sensitivity of the estimated treatment effect to the network's training hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from tauline.concurrency import run_concurrently
from tauline.functions.sql import with_sql_columns, double, create_local_df
from tauline.learning.training import TrainingSettings
from tauline.models.panel.autoencoder import epoch_history, train_autoencoder
from tauline.storage.tables import publish
from tauline.studies.causal import CausalStudy

_MAX_CONCURRENT_FITS = 6
_SETTING_NAMES = ("batch_size", "max_epochs", "patience", "seed")
_FITS_SCHEMA = (
    "batch_size int, max_epochs int, patience int, seed int, epochs int, best_epoch int, best_loss double,"
    " n_cells bigint, att double"
)


def _refit(study: CausalStudy, settings: TrainingSettings) -> tuple[tuple, DataFrame]:
    model, fit = train_autoencoder(
        study.units, study.features, settings, study.output / "progress"
    )
    treated_df = model.predict(
        study.units.filter(f"n_untreated < {study.spec.n_periods}")
    )
    setting_values = (
        settings.batch_size,
        settings.epochs,
        settings.patience,
        settings.seed,
    )
    history_df = with_sql_columns(
        epoch_history(study.output.spark, fit),
        **dict(zip(_SETTING_NAMES, map(str, setting_values), strict=True)),
    )
    effect_stats = treated_df.selectExpr("count(tau)", "avg(tau)").first()
    return (
        *setting_values,
        fit.epochs,
        fit.best_epoch,
        fit.best_loss,
        *effect_stats,
    ), history_df


def refit_over_settings(
    study: CausalStudy, grid: Sequence[TrainingSettings]
) -> DataFrame:
    """Train a new network for each distinct entry in ``grid`` and publish the loss histories as ``epoch_losses``.

    Return one row per fit, with the overall effect ``att`` and its difference from the first fit, ``att_shift``.
    """
    spark, rows = study.output.spark, ()
    if study.features.encoder.n_rows:
        refit_tasks = (
            partial(_refit, study, settings) for settings in dict.fromkeys(grid)
        )
        rows, history_dfs = zip(
            *run_concurrently(spark, *refit_tasks, at_once=_MAX_CONCURRENT_FITS),
            strict=True,
        )
        publish(
            reduce(DataFrame.union, history_dfs).coalesce(1),
            study.output / "epoch_losses",
        )
    return with_sql_columns(
        create_local_df(spark, _FITS_SCHEMA, rows),
        att_shift=f"att - {double(rows[0][-1] if rows else None)}",
    )
