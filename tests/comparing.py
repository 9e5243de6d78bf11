"""Helpers for computing reference results and comparing rows regardless of order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def run_sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert ``df`` to pandas, optionally indexed and sorted by ``index_cols``, which must form a unique key."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_cols), verify_integrity=True).sort_index()
        if index_cols
        else pdf
    )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are distinct values."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next(
                    f"{left} != {right}"
                    for left, right in row_pairs
                    if left[name] != right[name]
                )
            )


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC by brute force, comparing every fraud row with every legitimate row."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def fit_reference_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression on a dense matrix by damped Newton steps. The last column is unpenalized."""
    coefficients = np.zeros(design_matrix.shape[1])
    penalty = np.diag(np.arange(design_matrix.shape[1]) < design_matrix.shape[1] - 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = (design_matrix.T * weights * p * (1 - p)) @ design_matrix + penalty
        coefficients -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (weights * (p - labels)) + penalty @ coefficients
        )
    return coefficients
