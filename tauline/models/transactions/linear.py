"""Linear and logistic regression on preprocessed transactions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tauline.functions.sql import (
    array_of,
    with_sql_columns,
    create_local_df,
    to_aliased_columns,
)
from tauline.learning.arrays import Finish, Sums, sum_by_group, to_matrix
from tauline.learning.group_effects import fit_group_effects
from tauline.learning.layout import CompactLayout
from tauline.learning.regression import (
    fit_least_squares,
    fit_logistic,
    linear_prediction,
)
from tauline.models.transactions.labelled import (
    ClassCounts,
    LabelledShards,
    build_layout,
)
from tauline.models.transactions.scoring import TransactionModel
from tauline.operators.ordering import number_rows
from tauline.operators.transactions.preparation import Preprocessor

COEFFICIENT_SCHEMA = "feature string, coefficient double, driver_rank int"


@dataclass(frozen=True)
class _LinearModel(TransactionModel):
    """Base class for linear models.

    ``parameters`` holds the coefficients of the scaled numeric columns in ``numbers``, then those
    of all one-hot indicators, then the intercept.
    """

    numbers: list[str]
    parameters: np.ndarray

    @property
    def _margin(self) -> str:
        layout = CompactLayout(
            len(self.numbers), self.preparation.encoder.levels.counts
        )
        return linear_prediction(
            layout, [f"{name}_z" for name in self.numbers], self.parameters
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``feature, coefficient``, excluding the intercept. Indicators are named ``<category>=<level>``."""
        levels = self.preparation.encoder.levels
        slopes = self.parameters[:-1]
        coefficients_df = spark.createDataFrame(
            pa.table({"position": np.arange(len(slopes)), "coefficient": slopes})
        )
        return coefficients_df.join(
            levels.feature_names(spark, "=", before=self.numbers), "position"
        ).drop("position")

    def ranked_coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``feature, coefficient, driver_rank``, ranked by magnitude and then name. The intercept's rank is null."""
        ranked = number_rows(
            with_sql_columns(self.coefficients(spark), lead="-abs(coefficient)"),
            ["lead", "feature"],
            "place",
        )
        intercept_df = create_local_df(
            spark, COEFFICIENT_SCHEMA, [("intercept", self.parameters[-1], None)]
        )
        return intercept_df.union(
            ranked.rows.selectExpr("feature", "coefficient", "int(place + 1)")
        )


@dataclass(frozen=True)
class AmountRegression(_LinearModel):
    """Ordinary least squares regression of the unscaled amount on all other features."""

    @classmethod
    def fit(cls, train_df: DataFrame, preprocessor: Preprocessor) -> AmountRegression:
        """Fit on the materialized rows that ``preprocessor`` was fitted on."""
        numeric_cols = [
            name for name in preprocessor.encoder.scales if name != "amount"
        ]
        layout = replace(build_layout(preprocessor), leading=len(numeric_cols))
        vector_expr = layout.vector(
            array_of(f"{name}_z" for name in numeric_cols), "amount_z"
        )
        vectors_df = preprocessor.transform(train_df).selectExpr(
            f"{vector_expr} AS vector"
        )

        def sum_terms(
            terms: Callable[[np.ndarray], Sums], finish: Finish | None
        ) -> Sums:
            return sum_by_group(
                vectors_df,
                lambda batches: ((0, terms(to_matrix(batch[0]))) for batch in batches),
                finish,
            )[0]

        amount_scale = preprocessor.encoder.scales["amount"]
        parameters = amount_scale.deviation * fit_least_squares(layout, sum_terms)
        parameters[-1] += amount_scale.mean
        return cls(preprocessor, numeric_cols, parameters)

    def score(self) -> Column:
        """Return the predicted amount."""
        return expr(self._margin)

    def flag(self, score: str) -> str:
        """Return a null flag, since amount predictions do not raise alerts."""
        return "boolean(NULL)"


@dataclass(frozen=True)
class LogisticClassifier(_LinearModel):
    """Class-balanced logistic regression for fraud detection."""

    @classmethod
    def fit(cls, train: LabelledShards, penalty: float = 1.0) -> LogisticClassifier:
        """Minimize the total weighted log loss plus ``penalty`` times half the squared L2 norm of the coefficients."""
        parameters = fit_logistic(
            train.layout, train.shards.total, train.classes.balanced_weights, penalty
        )
        return cls(
            train.preparation, list(train.preparation.encoder.scales), parameters
        )

    def score(self) -> Column:
        """Return the predicted fraud probability."""
        return expr(f"1 / (1 + exp(-({self._margin})))")


@dataclass(frozen=True)
class CustomerEffectsModel:
    """Logistic fraud model that adds a per-customer effect (``customer_id, coefficient``) to the margin of ``shared``."""

    shared: LogisticClassifier
    customers: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        preprocessor: Preprocessor,
        class_counts: ClassCounts,
        penalty: float = 1.0,
    ) -> CustomerEffectsModel:
        """Fit all coefficients jointly, using the same objective as :meth:`LogisticClassifier.fit`."""
        layout = build_layout(preprocessor)
        encoder = preprocessor.encoder
        columns = to_aliased_columns(
            key="customer_id", vector=layout.vector(encoder.scaled_numbers, "fraud")
        )
        vectors_df = preprocessor.transform(train_df).select(*columns)
        parameters, effects_df = fit_group_effects(
            vectors_df, layout, class_counts.balanced_weights, penalty
        )
        shared_model = LogisticClassifier(
            preprocessor, list(encoder.scales), parameters
        )
        return cls(shared_model, effects_df.toDF("customer_id", "coefficient"))
