from __future__ import annotations

import hashlib
import math
from datetime import date, datetime

import pytest

from tauline.functions import bitsets, hashing, timestamps, values
from tauline.functions.sql import (
    with_sql_columns,
    double,
    double_array,
    create_local_df,
    to_aliased_columns,
    string_array,
)


def evaluate(spark, *expressions: str) -> tuple:
    return tuple(spark.range(1).selectExpr(*expressions).first())


def test_double_literals_preserve_full_precision(spark):
    numbers = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, 1e-7]
    assert evaluate(
        spark, *map(double, numbers), double_array(numbers), double(None)
    ) == (*numbers, numbers, None)


def test_string_literals_are_not_interpreted_as_sql(spark):
    # Synthetic SQL injection and escaping test cases.
    texts = [
        "'); DROP TABLE x; --",
        "${spark.master}",
        "back\\slash",
        "line\nbreak",
        "😀",
    ]
    assert spark.range(1).select(string_array(texts)).first()[0] == texts


@pytest.mark.parametrize(
    "number", ["double('NaN')", "double('inf')", "double('-inf')", "double(NULL)"]
)
def test_non_finite_values_are_detected_and_nulled(spark, number):
    assert evaluate(spark, values.is_finite(number), values.finite_or_null(number)) == (
        False,
        None,
    )


def test_only_spaces_are_trimmed_from_categories(spark):
    texts = ["'  CAFÉ '", "'\tPOS'", "'   '", "string(NULL)"]
    assert evaluate(spark, *map(values.tidy_category, texts)) == (
        "café",
        "\tpos",
        "unknown",
        "unknown",
    )


def test_hash_sampling_matches_hashlib_md5(spark):
    sample_columns = to_aliased_columns(
        held=hashing.in_holdout("id", 0.2, 42),
        index=hashing.uniform_index(97, 42, "3", "id"),
    )
    for row in spark.range(-20, 20).select("id", *sample_columns).collect():
        assert row.held == (hashlib.md5(f"42:{row.id}".encode()).hexdigest() < "3333")
        assert (
            row["index"]
            == int(hashlib.md5(f"42:3:{row.id}".encode()).hexdigest()[:15], 16) % 97
        )


def test_poisson_counts_match_expected_distribution(spark):
    samples_df = with_sql_columns(
        spark.range(200_000), bits=hashing.uniform_bits(1, "id")
    )
    counts = dict(
        samples_df.groupBy(*to_aliased_columns(drawn=hashing.poisson_count("bits")))
        .count()
        .collect()
    )
    for k in range(5):
        assert counts[k] / 200_000 == pytest.approx(
            math.exp(-1) / math.factorial(k), abs=0.004
        )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    ts_literal = "TIMESTAMP_NTZ'2025-03-09 02:30:00.000007'"
    expressions = (
        timestamps.epoch_micros(ts_literal),
        timestamps.truncate_to_hour(ts_literal),
        timestamps.week_start(ts_literal),
    )
    assert evaluate(spark, *expressions) == (
        1_741_487_400_000_007,
        datetime(2025, 3, 9, 2),
        date(2025, 3, 3),
    )


@pytest.mark.parametrize("gap", [0, 63, 64, 129, None])
def test_bitsets_span_multiple_words(spark, gap):
    predicate = "true" if gap is None else f"id <> {gap}"
    bitset_df = spark.range(-3, 200).agg(
        *to_aliased_columns(seen=bitsets.bitset_agg("id", 130, where=predicate))
    )
    result = bitset_df.selectExpr(
        bitsets.bitset_count("seen", 130), bitsets.first_unset_bit("seen", 130)
    ).first()
    assert tuple(result) == (130 if gap is None else 129, gap)


def test_empty_local_df_preserves_schema(spark):
    assert create_local_df(spark, "a int, b array<double>").dtypes == [
        ("a", "int"),
        ("b", "array<double>"),
    ]
