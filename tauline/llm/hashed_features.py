"""Shared utilities for text classifiers: feature hashing, bounded training samples and corpus scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8, xxhash64

from tauline.functions.sql import with_sql_columns
from tauline.llm.corpus import select_id_and_text, store, text_or_empty
from tauline.llm.memory import release_memory
from tauline.llm.words import (
    WordSpans,
    sizes_to_offsets,
    mix,
    run_start_mask,
    split_batch_by_bytes,
)

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS


class SparseRows(NamedTuple):
    """A sparse (CSR) matrix with one row per text. Row ``i`` spans entries ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, words: WordSpans, feature_groups: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> SparseRows:
        """Hash groups of ``(row indices, features)`` into a matrix of ``sqrt(feature count / word count)`` values.

        Normalizing makes long and short texts comparable, and the square root keeps rare features from vanishing.
        """
        hashed = (
            row_indices << FEATURE_BITS
            | (mix(mix(features) + group_index) >> (64 - FEATURE_BITS)).view(np.int64)
            for group_index, (row_indices, features) in enumerate(feature_groups)
        )
        keys = np.sort(np.concatenate(list(hashed)))
        run_starts = np.flatnonzero(run_start_mask(keys))
        rows = keys[run_starts] >> FEATURE_BITS
        columns = keys[run_starts] & (N_FEATURES - 1)
        values = np.sqrt(np.diff(run_starts, append=len(keys)) / words.counts[rows])
        return cls(
            np.searchsorted(rows, np.arange(len(words.bounds))),
            columns.astype(np.int32),
            values.astype("f4"),
        )

    @classmethod
    def stack(cls, matrices: Iterable[SparseRows]) -> SparseRows:
        matrices = [
            cls(np.zeros(1, np.int64), np.empty(0, np.int32), np.empty(0, np.float32)),
            *matrices,
        ]
        bounds, columns, values = zip(*matrices, strict=True)
        sizes = np.concatenate([np.diff(offsets) for offsets in bounds])
        return cls(
            sizes_to_offsets(sizes), np.concatenate(columns), np.concatenate(values)
        )

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    def rows_per_feature(self) -> np.ndarray:
        counts = np.zeros(N_FEATURES, dtype=np.int64)
        np.add.at(counts, self.columns, 1)
        return counts

    def restricted(self, features: np.ndarray) -> SparseRows:
        """Return a matrix with only the given feature columns, reindexed from 0."""
        column_map = np.full(N_FEATURES, -1, dtype=np.int32)
        column_map[features] = np.arange(len(features))
        selected = np.flatnonzero((column_map >= 0)[self.columns])
        return SparseRows(
            np.searchsorted(selected, self.bounds),
            column_map[self.columns[selected]],
            self.values[selected],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        terms = weights[self.columns]
        sums = np.zeros(self.n_rows)
        non_empty = np.diff(self.bounds) > 0
        terms *= self.values
        sums[non_empty] = np.add.reduceat(terms, self.bounds[:-1][non_empty])
        return sums

    def transposed_dot(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        terms = np.repeat(row_weights, np.diff(self.bounds))
        terms *= self.values
        return np.bincount(self.columns, terms, n_columns)


Featurizer = Callable[[pa.Array], SparseRows]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the rows and text bytes collected to fit a classifier. Texts are never truncated."""

    max_rows: int = 6_000
    max_bytes: int = 16 << 20
    seed: int = 42


def sample_features(
    docs: DataFrame, examples: DataFrame, featurize: Featurizer, limits: SampleLimits
) -> tuple[SparseRows, np.ndarray]:
    """Return features and labels for a uniform sample of the documents with an integer ``label`` in ``examples``.

    Sampling is deterministic given the ids and the seed. Texts are deduplicated within each label.
    """
    examples = examples.select("doc_id", "label").dropna().distinct()
    examples = with_sql_columns(
        examples.join(docs.hint("merge"), "doc_id", "left_semi"),
        turn=f"xxhash64({limits.seed}, doc_id)",
    )
    # Downsample first to keep the final sort small, regardless of the number of partitions.
    fraction = (2 * limits.max_rows + 100) / max(examples.count(), 1)
    sampled_examples = (
        examples.filter(f"turn / pow(2, 64) + 0.5 <= {fraction}")
        .orderBy("turn", "label")
        .limit(limits.max_rows)
    )

    texts = select_id_and_text(docs).join(broadcast(sampled_examples), "doc_id")
    texts = store(
        texts.groupBy("label", "text").agg(
            F.min(xxhash64("turn", "label", "text")).alias("turn")
        )
    )
    running_totals = texts.selectExpr("turn", "octet_length(text) AS size").selectExpr(
        "turn",
        "sum(size) OVER (ORDER BY turn) AS n_bytes",
        "count(*) OVER (ORDER BY turn) AS n_rows",
    )
    cutoff = running_totals.filter(
        f"n_bytes <= {limits.max_bytes} AND n_rows <= {limits.max_rows}"
    ).agg(F.max("turn"))
    sample = texts.filter(col("turn") <= cutoff.scalar()).toArrow().sort_by("turn")
    chunks = (
        chunk["text"]
        for batch in sample.to_batches()
        for chunk in split_batch_by_bytes(batch)
    )
    return SparseRows.stack(map(featurize, chunks)), sample["label"].to_numpy()


def linear_score(
    spark: SparkSession,
    featurize: Featurizer,
    features: np.ndarray,
    weights: np.ndarray,
) -> Column:
    """Return a column with the weighted sum of ``features``, computed over each row's full ``text``."""
    broadcast_weights = spark.sparkContext.broadcast(
        (features.astype(np.int32), weights)
    )
    release_memory()

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense_weights = np.bincount(*broadcast_weights.value, N_FEATURES).astype(
            np.float64, copy=False
        )
        for texts in batches:
            chunks = split_batch_by_bytes(pa.record_batch({"text": texts}))
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            featurize(chunk["text"]).dot(dense_weights)
                            for chunk in chunks
                        ),
                    ]
                )
            )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it when filtering on the result.
    return score.asNondeterministic()(make_valid_utf8(text_or_empty()))
