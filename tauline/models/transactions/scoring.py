"""Base class and scoring helpers for transaction models: preprocessing, a score and an optional alert flag."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tauline.functions.sql import with_sql_columns, double
from tauline.operators.transactions.preparation import Preprocessor

# Classifiers flag transactions whose fraud probability is at or above this threshold.
FLAG_THRESHOLD = 0.5


@dataclass(frozen=True)
class TransactionModel(ABC):
    """A fitted model bundled with the preprocessor for its inputs."""

    preparation: Preprocessor

    @abstractmethod
    def score(self) -> Column:
        """Return the model's output for a preprocessed row."""

    def flag(self, score: str) -> str:
        """Return a SQL predicate for whether ``score`` raises an alert. By default the score is a fraud probability."""
        return f"{score} >= {double(FLAG_THRESHOLD)}"

    def transform(self, df: DataFrame) -> DataFrame:
        """Preprocess normalized rows and add ``score`` and ``flagged``. Also supports streaming DataFrames."""
        return with_sql_columns(
            self.preparation.transform(df).withColumn("score", self.score()),
            flagged=self.flag("score"),
        )


def score_models_wide(
    df: DataFrame, models: Mapping[str, TransactionModel]
) -> DataFrame:
    """Add ``<name>_score`` and ``<name>_flag`` in a single pass, for models that share a preprocessor."""
    first_model, *other_models = models.values()
    if any(model.preparation != first_model.preparation for model in other_models):
        raise ValueError(
            "Models can only be scored together if they share one preparation"
        )
    score_cols = {f"{name}_score": model.score() for name, model in models.items()}
    flag_exprs = {
        f"{name}_flag": model.flag(f"{name}_score") for name, model in models.items()
    }
    return with_sql_columns(
        first_model.preparation.transform(df).withColumns(score_cols), **flag_exprs
    )


def score_models_long(
    df: DataFrame, models: Mapping[str, TransactionModel], *passthrough_cols: str
) -> DataFrame:
    """Return ``model, score, flagged`` and ``passthrough_cols``, with one row per model and input row."""
    entries = ", ".join(f"'{name}', {name}_score, {name}_flag" for name in models)
    stack_expr = f"stack({len(models)}, {entries}) AS (model, score, flagged)"
    return score_models_wide(df, models).selectExpr(stack_expr, *passthrough_cols)
