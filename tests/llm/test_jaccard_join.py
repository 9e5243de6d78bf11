"""Test the size-aware Jaccard join and connected components against a brute-force pairwise reference."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import pytest

from tauline.functions.sql import create_local_df
from tauline.llm import components
from tauline.llm.jaccard_join import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    ascii_lower,
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    make_random_text,
    with_conflicting_columns,
    words_of,
)


def make_shingles(text, shingle_size=5):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def compute_reference_edges(rows, shingle_size=5):
    shingle_sets = sorted(
        (doc_id, make_shingles(text, shingle_size)) for doc_id, text in rows
    )
    return {
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    }


def compute_reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def assert_components_match_reference(result_df, rows, shingle_size=5):
    roots = compute_reference_components(
        dict(rows), compute_reference_edges(rows, shingle_size)
    )
    expected = {
        doc_id: (len(make_shingles(text, shingle_size)), roots[doc_id])
        for doc_id, text in rows
    }
    assert {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_doc_id(result_df).items()
    } == expected


@pytest.fixture(scope="module")
def drifting_rows():
    """Repeatedly mutate texts of varying length so that many pairs are near the threshold and edges form chains."""
    rng = random.Random(5)
    texts = [
        make_random_text(seed, length, 60).split()
        for seed, length in enumerate([1, 2, 3, 5, 8, 12, 16, 20, 25, 40, 80])
    ]
    for _ in range(400):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(2 + len(words) // 12)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = (
                make_random_text(rng.random(), rng.randrange(2), 60).upper().split()
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.fixture(scope="module")
def prepared(spark, drifting_rows):
    return JaccardJoin.prepare(
        make_documents(spark, drifting_rows), shingle_words=2, shard_bytes=4_000
    )


@pytest.mark.parametrize(
    "boundary", [0, 16, 1_000], ids=["all heavy", "both", "all light"]
)
def test_edges_match_reference_for_any_size_boundary(prepared, drifting_rows, boundary):
    class_edges = {
        (row.id, row.other_id)
        for row in replace(prepared, boundary=boundary).links().collect()
    }
    doc_classes = sorted(
        (doc_id, row.class_id)
        for doc_id, row in collect_by_doc_id(prepared.members).items()
    )
    actual = {
        (i, j)
        for (i, a), (j, b) in combinations(doc_classes, 2)
        if a == b or (min(a, b), max(a, b)) in class_edges
    }
    assert actual == compute_reference_edges(drifting_rows, 2)


def test_components_include_transitive_matches(
    prepared, drifting_rows, large_data_plans
):
    assert_components_match_reference(
        replace(prepared, boundary=16).components(), drifting_rows, 2
    )


def test_size_boundary_is_chosen_where_scanning_becomes_cheaper():
    assert (
        choose_size_boundary(
            [(4, 10, 500), (8, 60, 70), (16, 900, 80), (64, 9_000, 200)]
        )
        == 16
    )
    assert choose_size_boundary([(64, 9_000, 200)]) == choose_size_boundary([]) == 0


def test_size_boundary_separates_small_common_sets_from_near_duplicates(spark):
    unrelated = [make_random_text(seed, 14, 30) for seed in range(2_000)]
    near_duplicates = [
        f"{make_random_text(1, 300)} {make_random_text(seed, 3, 30)}"
        for seed in range(500)
    ]
    assert (
        JaccardJoin.prepare(
            make_documents(spark, enumerate(unrelated + near_duplicates)),
            shingle_words=1,
        ).boundary
        == 16
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_dfs = []
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, pairs: candidate_dfs.append(pairs) or original_verify(join, pairs),
    )
    rng = random.Random(2)
    base_words = make_random_text(1, 300).split()
    edits = (
        {rng.randrange(300): f"edit{rng.randrange(3)}" for _ in range(3)}
        for _ in range(1_000)
    )
    texts = (
        " ".join(edit.get(pos, word) for pos, word in enumerate(base_words))
        for edit in edits
    )
    assert (
        find_near_duplicates(make_documents(spark, enumerate(texts)))
        .filter("component_id = 0")
        .count()
        == 1_000
    )
    assert sum(pairs.count() for pairs in candidate_dfs) < 10_000


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    rows = list(
        enumerate(
            [
                *make_edge_case_texts(),
                *make_edge_case_texts(),
                "ONE",
                "é\xa0é 中文 😀",
                *(make_random_text(1, n) for n in (6, 7, 8)),
            ]
        )
    )
    assert (19, 20) in compute_reference_edges(rows) and (
        18,
        19,
    ) not in compute_reference_edges(rows)
    assert_components_match_reference(
        find_near_duplicates(with_conflicting_columns(make_documents(spark, rows))),
        rows,
    )


def test_drop_near_duplicates_keeps_one_doc_per_component_and_preserves_columns(spark):
    rows = [
        (2, make_random_text(1, 50)),
        (1, make_random_text(1, 52)),
        (1, make_random_text(1, 52)),
        (3, make_random_text(2, 50)),
        (4, None),
        (None, "x"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, set(collect_by_doc_id(deduplicated_df))) == (
        docs.columns,
        {1, 3, 4, None},
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_split_across_batches(spark, monkeypatch):
    monkeypatch.setattr(components, "_CHUNK_EDGES", 1)
    nodes = random.Random(3).sample(range(-200, 200), 120)
    edges = [
        *zip(nodes[:59], nodes[1:60], strict=True),
        *((nodes[60], leaf) for leaf in nodes[60:]),
    ]
    random.Random(4).shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        actual = dict(
            components.connected_components(
                create_local_df(spark, "a bigint, b bigint", edges)
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == {
        node: root
        for node, root in compute_reference_components(nodes, edges).items()
        if root != node
    }
