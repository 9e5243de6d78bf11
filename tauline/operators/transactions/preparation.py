"""Feature preprocessing for clean transactions, fitted only on the training set to avoid data leakage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tauline.functions.sql import with_sql_columns, double
from tauline.functions.values import finite_values
from tauline.operators.encoding import Encoder
from tauline.operators.quantiles import column_quantiles
from tauline.operators.transactions.cleaning import CATEGORIES, NUMERIC_FEATURES


@dataclass(frozen=True)
class Imputer:
    """Replaces null and non-finite values with the exact training set median, or 0 if there is none."""

    medians: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Imputer:
        medians = column_quantiles(train_df, NUMERIC_FEATURES, 0.5)
        return cls({name: medians.get(name, 0.0) for name in NUMERIC_FEATURES})

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the numeric features as doubles and add ``n_imputed``, the number of values filled in each row."""
        finite_exprs = dict(
            zip(self.medians, finite_values(df, list(self.medians)), strict=True)
        )
        return with_sql_columns(
            df,
            n_imputed=" + ".join(
                f"int({expr} IS NULL)" for expr in finite_exprs.values()
            ),
            **{
                name: f"coalesce({expr}, {double(self.medians[name])})"
                for name, expr in finite_exprs.items()
            },
        )


@dataclass(frozen=True)
class Preprocessor:
    """Holds the fitted medians, means, standard deviations and category levels used to transform new data."""

    imputer: Imputer
    encoder: Encoder

    @classmethod
    def fit(
        cls, train_df: DataFrame, categories: Sequence[str] = CATEGORIES
    ) -> Preprocessor:
        """Fit the imputer and encoder on cleaned, materialized training data."""
        imputer = Imputer.fit(train_df)
        return cls(
            imputer,
            Encoder.fit(imputer.transform(train_df), categories, NUMERIC_FEATURES),
        )

    @property
    def n_train(self) -> int:
        return self.encoder.n_rows

    def stabilized(self) -> Preprocessor:
        """Return a copy with a stabilized encoder, for use in training; see :meth:`Scale.stabilized`."""
        return Preprocessor(self.imputer, self.encoder.stabilized())

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute cleaned rows and add ``<number>_z`` and ``<category>_index``. Supports streaming DataFrames."""
        return self.encoder.transform(self.imputer.transform(df))

    @property
    def features(self) -> str:
        """SQL expression for the full feature vector of a transformed row."""
        return f"concat({self.encoder.scaled_numbers}, {self.encoder.indicators})"
