"""Score document quality using ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features gives each document a latent quality score, and ordered
thresholds map that score to grades: ``P(grade >= k) = sigmoid(latent - threshold[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from tauline.llm.hashed_features import (
    SampleLimits,
    SparseRows,
    linear_score,
    sample_features,
    sigmoid,
)
from tauline.llm.lbfgs import minimize
from tauline.llm.words import WordSpans, run_start_mask

_TOLERANCE_PER_ROW = 1e-4
_LONG_WORD_BYTES = 24


def _build_byte_shape_table() -> np.ndarray:
    """Build a lookup table from byte to shape class (A, a, 0 or non-ASCII). Other bytes map to themselves."""
    shapes = np.arange(256)
    for first, last in (b"AZ", b"az", b"09", b"\x80\xff"):
        shapes[first : last + 1] = first
    return shapes


def quality_features(texts: pa.Array) -> SparseRows:
    """Extract per-word features: hash, prefix and suffix shape, length, and whether it repeats the previous word."""
    words = WordSpans.split(texts)
    shapes = _build_byte_shape_table()
    doc_indices, hashes = words.owners, words.hashes()
    second = np.minimum(words.starts + 1, words.ends - 1)
    penultimate = np.maximum(words.ends - 2, words.starts)
    prefix_shape = shapes[words.data[words.starts]] << 8 | shapes[words.data[second]]
    suffix_shape = (
        shapes[words.data[penultimate]] << 8 | shapes[words.data[words.ends - 1]]
    )
    length = np.minimum(words.ends - words.starts, _LONG_WORD_BYTES)
    features = (
        hashes,
        prefix_shape,
        suffix_shape,
        length,
        run_start_mask(hashes, doc_indices),
    )
    return SparseRows.count(words, ((doc_indices, feature) for feature in features))


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with ``weights`` for hashed ``features`` and increasing ``thresholds`` for grades 1 and up."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def _latent(self, docs: DataFrame) -> Column:
        return linear_score(
            docs.sparkSession, quality_features, self.features, self.weights
        )

    def _at_least(self, latent: Column, grade: int) -> Column:
        if not 1 <= grade <= len(self.thresholds):
            raise ValueError(
                f"The grade must be 1 to {len(self.thresholds)}, not {grade}"
            )
        return 1 / (1 + exp(float(self.thresholds[grade - 1]) - latent))

    def score(
        self, docs: DataFrame, min_grade: int = 1, confidence: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` for every row, without a shuffle.

        ``tail_probability`` is ``P(grade >= min_grade)``, and ``keep`` is true when it is at least
        ``confidence``. Null, empty and blank texts have a latent score of 0, and long texts are not
        truncated. Duplicate rows and null ids are processed normally, other columns are ignored,
        and empty input yields empty output.
        """
        latent = col("latent")
        tail_prob = self._at_least(latent, min_grade)
        expected = sum(
            self._at_least(latent, grade + 1) for grade in range(len(self.thresholds))
        )
        predictions = {
            "expected_grade": expected,
            "tail_probability": tail_prob,
            "keep": tail_prob >= confidence,
        }
        return (
            docs.select("doc_id", self._latent(docs).alias("latent"))
            .withColumns(predictions)
            .drop("latent")
        )

    def select(
        self, docs: DataFrame, min_grade: int = 1, confidence: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that :meth:`score` would flag as ``keep``, preserving all columns."""
        return docs.filter(self._at_least(self._latent(docs), min_grade) >= confidence)


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log increments) to increasing thresholds."""
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def ordinal_loss(
    parameters: np.ndarray,
    rows: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-penalized negative log-likelihood and its gradient. Threshold parameters precede the weights."""
    threshold_params, weights = np.split(parameters, [n_grades - 1])
    cutpoints = np.concatenate(
        ([-np.inf], _decode_thresholds(threshold_params), [np.inf])
    )
    latent = rows.dot(weights)
    lower_gap = latent - cutpoints[grades]
    upper_gap = cutpoints[grades + 1] - latent
    width = np.diff(cutpoints)[grades]
    loss = (
        np.logaddexp(0, -lower_gap)
        + np.logaddexp(0, -upper_gap)
        - np.log(-np.expm1(-width))
    )

    lower_term = sigmoid(-lower_gap)
    upper_term = sigmoid(-upper_gap)
    width_term = np.exp(-width) / -np.expm1(-width)
    grad_cutpoints = np.bincount(grades, lower_term + width_term, n_grades)[1:]
    grad_cutpoints -= np.bincount(grades, upper_term + width_term, n_grades)[:-1]
    grad_threshold_params = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    grad_weights = (
        rows.transposed_dot(upper_term - lower_term, len(weights)) + penalty * weights
    )
    return loss.sum() + penalty * weights @ weights / 2, np.concatenate(
        (grad_threshold_params, grad_weights)
    )


def fit_ordinal(
    rows: SparseRows, grades: np.ndarray, n_grades: int, penalty: float
) -> QualityModel:
    """Fit on features that occur in at least two rows. One empty example per grade keeps the thresholds finite."""
    features = np.flatnonzero(rows.rows_per_feature() > 1)
    rows = rows.restricted(features)
    rows = rows._replace(bounds=np.pad(rows.bounds, (0, n_grades), "edge"))
    grades = np.append(grades, np.arange(n_grades))
    initial_params = np.zeros(n_grades - 1 + len(features))
    tolerance = _TOLERANCE_PER_ROW * len(grades)
    solution = minimize(
        lambda params: ordinal_loss(params, rows, grades, n_grades, penalty),
        initial_params,
        tolerance,
    )
    return QualityModel(
        features, solution[n_grades - 1 :], _decode_thresholds(solution[: n_grades - 1])
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    penalty: float = 0.5,
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on a sample of ``ratings`` (``doc_id`` and a ``grade`` in ``[0, n_grades)``), capped by ``limits``.

    Ratings that are null, out of range or for unknown documents are ignored. If none remain, the
    model predicts a uniform grade distribution for every text.
    """
    if n_grades < 2:
        raise ValueError(f"There must be at least two grades, not {n_grades}")
    examples = ratings.filter(col("grade").isin(*range(n_grades))).selectExpr(
        "doc_id", "int(grade) AS label"
    )
    return fit_ordinal(
        *sample_features(docs, examples, quality_features, limits), n_grades, penalty
    )
