"""Tests for MinHash fingerprints, validated against exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tauline.llm.fingerprints import (
    MinHasher,
    fingerprint_to_hex,
    fingerprint_documents,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_texts,
    has_no_python_udfs,
    with_conflicting_columns,
)


def estimate_similarities(spark, pairs, hasher: MinHasher) -> np.ndarray:
    similarity = hasher.likeness(
        hasher.fingerprint(col("one")), hasher.fingerprint(col("other"))
    )
    return np.array(
        make_documents(spark, pairs, "one string, other string")
        .select(similarity)
        .collect()
    )[:, 0]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize(
    "size",
    [2, 30, 1_000],
    ids=["nearly all bins empty", "most bins empty", "bins full"],
)
def test_similarity_estimate_is_unbiased_with_low_variance(spark, size, bits):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"{pair_id}.{i}" for i in range(start, start + size + 4))

    similarities = estimate_similarities(
        spark,
        [
            (make_text(pair_id, 0), make_text(pair_id, size // 2))
            for pair_id in range(60)
        ],
        MinHasher(bits=bits),
    )
    assert similarities.mean() == pytest.approx(1 / 3, abs=0.025)
    assert similarities.std() < (0.075 if bits == 1 else 0.045)


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark,
            [(f"a{pair_id}", f"b{pair_id}") for pair_id in range(100)],
            MinHasher(),
        ).max()
        < 0.1
    )


def test_long_texts_are_not_truncated(spark):
    prefix, suffix = (
        " ".join(f"{letter}{i}" for i in range(20_000)) for letter in "ab"
    )
    assert estimate_similarities(
        spark, [(prefix, f"{prefix} {suffix}")], MinHasher()
    ) == pytest.approx(0.5, abs=0.1)


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    rows = [*enumerate(make_edge_case_texts()), (None, " ONE\n"), (None, " ONE\n")]
    result = fingerprint_documents(
        with_conflicting_columns(make_documents(spark, rows)).coalesce(1)
    )
    fingerprints = [
        row[0]
        for row in result.select(fingerprint_to_hex(col("fingerprint"))).collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        4,
        4,
    ]
    assert set(map(len, fingerprints)) == {256} and has_no_python_udfs(result)
    assert fingerprint_documents(make_documents(spark, [])).collect() == []


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        MinHasher(bins=100)
