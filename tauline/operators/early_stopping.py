"""Build epoch histories from batch logs, truncated where early stopping would have ended each fit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tauline.functions.sql import with_sql_columns, to_aliased_columns
from tauline.functions.values import is_finite
from tauline.operators.ordering import PrecedingAggregate, Scan, scan_with_skew_handling
from tauline.operators.skew import HotKeys

_FIT_KEY = ["fit_id"]


def epoch_losses(batch_losses: DataFrame) -> DataFrame:
    """Return ``fit_id, epoch, loss``: the unweighted mean of the deduplicated batch losses, null if any is not finite.

    Early stopping checks for a *strictly* lower loss, so two epochs with the same batches must get
    the same mean regardless of Spark's summation order. Each loss is therefore split into a float32
    high part and a remainder; both have few enough significant bits for their sums to be exact.
    """
    high_part = "if(abs(loss) < 1e38, double(float(loss)), 0D)"
    loss_expr = f"if(bool_and({is_finite('loss')}), avg({high_part}) + avg(loss - {high_part}), NULL)"
    deduplicated_df = batch_losses.select(
        "fit_id", "epoch", "batch_no", "loss"
    ).distinct()
    return deduplicated_df.groupBy("fit_id", "epoch").agg(
        *to_aliased_columns(loss=loss_expr)
    )


def _replay_early_stopping(epochs: DataFrame, scan: Scan, patience: int) -> DataFrame:
    epochs = scan(
        epochs,
        _FIT_KEY,
        ["epoch"],
        {
            "place": PrecedingAggregate("sum", "1"),
            "to_beat": PrecedingAggregate("min", "loss"),
        },
    )
    epochs = with_sql_columns(
        epochs,
        improves="coalesce(loss < to_beat, loss IS NOT NULL)",
        best_loss="least(loss, to_beat)",
    )

    epochs = scan(
        epochs,
        _FIT_KEY,
        ["epoch"],
        {"last_gain": PrecedingAggregate("max", "if(improves, place, NULL)")},
    )
    epochs = with_sql_columns(
        epochs, stopped=f"NOT improves AND place - coalesce(last_gain, -1) = {patience}"
    )

    epochs = scan(
        epochs,
        _FIT_KEY,
        ["epoch"],
        {"stops": PrecedingAggregate("sum", "int(stopped)")},
    ).filter("stops = 0")
    epochs = scan(
        epochs,
        _FIT_KEY,
        ["epoch DESC"],
        {"later_gains": PrecedingAggregate("sum", "int(improves)")},
    )
    return epochs.selectExpr(
        "fit_id",
        "epoch",
        "loss",
        "best_loss",
        "improves AND later_gains = 0 AS is_best",
        "stopped",
    )


def early_stopping_history(batch_losses: DataFrame, patience: int) -> DataFrame:
    """Return ``fit_id, epoch, loss, best_loss, is_best, stopped`` for each logged epoch through the stopping epoch.

    A fit stops the first time ``patience`` consecutive logged epochs fail to improve on its best loss.
    ``is_best`` marks the epoch whose weights would be restored.
    """
    hot_keys = HotKeys.find(batch_losses, _FIT_KEY)
    return scan_with_skew_handling(
        epoch_losses(batch_losses),
        hot_keys,
        partial(_replay_early_stopping, patience=patience),
    )
