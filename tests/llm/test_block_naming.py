"""Tests for block-based exact deduplication, validated against grouping by the full text."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tauline.llm.block_naming import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    with_conflicting_columns,
)


def compute_reference_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def test_matches_reference_with_small_blocks_and_skewed_group(spark, large_data_plans):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab \né", k=rng.randrange(8))) for _ in range(600)] + [
        "abababa"
    ] * 300
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True))
    assert collect_by_doc_id(
        find_exact_duplicates(make_documents(spark, rows), block_bytes=2)
    ) == compute_reference_groups(rows)


def test_handles_edge_case_texts_and_last_byte_difference(spark):
    rows = list(
        enumerate(
            [
                *make_edge_case_texts(),
                *make_edge_case_texts(),
                "x" * 199_999 + "y",
                "one ",
                " one",
                "ONE",
                "\n",
            ]
        )
    )
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert collect_by_doc_id(
        find_exact_duplicates(docs, block_bytes=1 << 16)
    ) == compute_reference_groups(rows)


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (2, "a  b"),
        (1, "a\tb"),
        (1, "a\tb"),
        (3, "old"),
        (3, "revised"),
        (None, "a b"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = sorted(deduplicated_df.select("doc_id", "text").collect(), key=str)
    assert actual == [(1, "a\tb"), (3, "revised"), (4, None), (None, "a b")]


def test_empty_input_returns_empty_result(spark):
    result = find_exact_duplicates(make_documents(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "keep_id", "group_size", "kept"],
        0,
    )
