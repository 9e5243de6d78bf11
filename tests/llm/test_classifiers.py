"""Tests for the quality and toxicity classifiers on held-out data. All low-quality and toxic texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tauline.llm import toxicity
from tauline.llm.hashed_features import SampleLimits, sample_features
from tauline.llm.quality import (
    QualityModel,
    fit_quality_model,
    ordinal_loss,
    quality_features,
)
from tauline.llm.toxicity import PuSettings, fit_toxicity_model, compute_risk_gradients
from tauline.storage.persistence import load_model, save_model
from tests.comparing import to_pandas
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    make_random_text,
    with_conflicting_columns,
)

N_TRAIN, N_DOCS = 800, 1_200
EDGE_CASE_ROWS = [*enumerate(make_edge_case_texts()), (None, "one"), (None, "one")]
RATINGS_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(doc_id: int) -> str:
    """Generate a text of grade ``doc_id % 4``. Lower grades have more uppercase words with exclamation marks."""
    rng = random.Random(doc_id)
    uppercase_rate = (0.9, 0.5, 0.15, 0)[doc_id % 4]
    words = make_random_text(doc_id, rng.randrange(80, 200), 2_000).split()
    return " ".join(
        f"{word.upper()}!!" if rng.random() < uppercase_rate else word for word in words
    )


def comment(doc_id: int) -> str:
    """Generate a comment. Every fifth ``doc_id`` is toxic and contains variants of two made-up insults."""
    rng = random.Random(doc_id)
    insults = (
        rng.choice(["Grumbl", "snarf"]) + f"{rng.randrange(999)},"
        for _ in range(3 * (doc_id % 5 == 0))
    )
    return " ".join([make_random_text(doc_id, rng.randrange(20, 200), 2_000), *insults])


def compute_numerical_gradient(func, point: np.ndarray) -> list[float]:
    return [
        (func(point + step) - func(point - step)) / 2e-6
        for step in 1e-6 * np.eye(len(point))
    ]


@pytest.fixture(scope="module")
def graded(spark):
    docs = make_documents(
        spark,
        [
            *((doc_id, make_graded_text(doc_id)) for doc_id in range(N_DOCS)),
            (None, None),
        ],
    )
    ratings = [
        *((doc_id, doc_id % 4) for doc_id in range(N_TRAIN)),
        (0, 0),
        (1, None),
        (2, 9),
        (None, 1),
        (-5, 1),
    ]
    return docs, fit_quality_model(
        with_conflicting_columns(docs),
        make_documents(spark, ratings, RATINGS_SCHEMA),
        n_grades=4,
    )


def test_ordinal_gradient_matches_finite_differences():
    features = quality_features(
        pa.array([make_graded_text(doc_id) for doc_id in range(12)] + [""])
    )
    features = features.restricted(np.flatnonzero(features.rows_per_feature() > 5))
    point = np.random.default_rng(0).normal(size=3 + features.columns.max() + 1)

    def objective(parameters):
        return ordinal_loss(parameters, features, np.arange(13) % 4, 4, 0.5)

    assert objective(point)[1] == approx(
        compute_numerical_gradient(lambda x: objective(x)[0], point), abs=1e-5
    )


def test_quality_model_predicts_and_filters_held_out_grades(graded, output):
    docs, model = graded
    save_model(model, output)
    model = load_model(QualityModel, output)
    held_out_df = docs.where(f"doc_id >= {N_TRAIN}")
    scores = to_pandas(model.score(held_out_df, min_grade=2), "doc_id")
    assert (np.diff(model.thresholds) > 0).all()
    assert (scores.expected_grade.round() == scores.index % 4).mean() > 0.97
    assert (scores.keep == (scores.index % 4 >= 2)).mean() > 0.99
    assert set(collect_by_doc_id(model.select(held_out_df, min_grade=2))) == set(
        scores.index[scores.keep]
    )


def test_quality_model_handles_edge_case_rows(spark, graded):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    model = graded[1]
    scores = [row[1:] for row in model.score(docs).collect()]
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[8] == scores[9]
    assert scores[0][1] == approx(1 / (1 + np.exp(model.thresholds[0])))
    clean_text = make_random_text(1, 20_000, 2_000)
    long_text_scores = model.score(
        make_documents(
            spark,
            [
                (1, clean_text),
                (2, f"{clean_text} {clean_text.upper().replace(' ', '!! ')}"),
            ],
        )
    ).collect()
    assert [round(row.expected_grade) for row in long_text_scores] == [3, 1]
    assert (model.select(docs).columns, model.select(docs).count()) == (
        docs.columns,
        sum(row[2] for row in scores),
    )
    assert model.score(make_documents(spark, [])).collect() == []


def test_models_fall_back_to_priors_without_training_data(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    empty_labels_df = make_documents(spark, [], RATINGS_SCHEMA)
    grades = fit_quality_model(docs, empty_labels_df, n_grades=3).score(docs).collect()
    assert [row.tail_probability for row in grades] == approx(
        [2 / 3] * len(EDGE_CASE_ROWS), abs=0.01
    )
    scores = (
        fit_toxicity_model(make_documents(spark, []), empty_labels_df, prior=0.1)
        .score(docs)
        .collect()
    )
    assert [row.score for row in scores] == approx([0.1] * len(EDGE_CASE_ROWS))


def test_sampling_respects_limits_and_ignores_row_order(spark):
    docs = make_documents(
        spark, [(doc_id, f"text {doc_id:05d}") for doc_id in range(2_000)]
    )

    def sample_labels(df, limits):
        return sample_features(
            df, df.selectExpr("doc_id", "doc_id AS label"), quality_features, limits
        )[1]

    assert len(sample_labels(docs, SampleLimits(max_rows=50))) == 50
    tight_limits = SampleLimits(max_rows=50, max_bytes=205)
    assert (
        len(labels := sample_labels(docs, tight_limits)) == 20
        and (sample_labels(docs.repartition(5), tight_limits) == labels).all()
    )


def test_risk_gradients_apply_non_negative_correction():
    def compute_risks(margins):
        positive, unlabelled = np.split(margins, [2])
        harmless_risk = (
            np.logaddexp(0, unlabelled).mean() - 0.3 * np.logaddexp(0, positive).mean()
        )
        return 0.3 * np.logaddexp(0, -positive).mean(), harmless_risk

    typical_margins = np.array([1.0, 2.0, 1.5, -1.0, -2.0])
    overfitted_margins = np.array([8.0, 9.0, -3.0, -4.0, -5.0])
    assert compute_risks(overfitted_margins)[1] < 0 < compute_risks(typical_margins)[1]
    for margins, objective in (
        (typical_margins, lambda x: sum(compute_risks(x))),
        (overfitted_margins, lambda x: -compute_risks(x)[1]),
    ):
        gradients = np.concatenate(
            compute_risk_gradients(*np.split(margins, [2]), prior=0.3)
        )
        assert gradients == approx(
            compute_numerical_gradient(objective, margins), abs=1e-6
        )


def test_toxicity_model_learns_with_a_quarter_of_positives_labelled(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(doc_id, comment(doc_id)) for doc_id in range(N_DOCS)])
    )
    train_df = docs.where(f"doc_id < {N_TRAIN}")
    model = fit_toxicity_model(train_df, train_df.where("doc_id % 20 = 0"), prior=0.2)
    scores = to_pandas(model.score(docs.where(f"doc_id >= {N_TRAIN}")), "doc_id")
    assert (scores.predicted == (scores.index % 5 == 0)).mean() > 0.98

    toxic_suffix_row = (
        99,
        make_random_text(1, 30_000, 2_000) + " snarfing grumbler" * 600,
    )
    edge_case_scores = model.score(
        with_conflicting_columns(
            make_documents(spark, [*EDGE_CASE_ROWS, toxic_suffix_row])
        )
    ).collect()
    assert [row.predicted for row in edge_case_scores] == [0] * len(EDGE_CASE_ROWS) + [
        1
    ]
    assert (
        edge_case_scores[0].score
        == edge_case_scores[1].score
        == approx(1 / (1 + np.exp(-model.bias)))
    )
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "copied", [[1], [5], [1, 5]], ids=["harmless", "toxic", "both"]
)
def test_toxicity_scores_are_robust_to_large_duplicate_groups(spark, copied):
    source_ids = [
        *range(N_TRAIN),
        *(doc_id for doc_id in copied for _ in range(N_TRAIN // (3 - len(copied)))),
    ]
    toxic_ids = [
        doc_id for doc_id, source_id in enumerate(source_ids) if source_id % 5 == 0
    ]
    train_df = make_documents(spark, enumerate(map(comment, source_ids)))
    positives_df = make_documents(spark, zip(toxic_ids[::2]), "doc_id bigint")
    model = fit_toxicity_model(
        train_df, positives_df, prior=len(toxic_ids) / len(source_ids)
    )

    held_out_df = make_documents(
        spark,
        [(doc_id, comment(doc_id)) for doc_id in (*copied, *range(N_TRAIN, N_DOCS))],
    )
    scores = to_pandas(model.score(held_out_df), "doc_id")
    is_toxic = scores.index % 5 == 0
    recall = scores.predicted[is_toxic].mean()
    false_positive_rate = scores.predicted[~is_toxic].mean()
    median_toxic_score = scores.score[is_toxic].median()
    assert recall > 0.95 and false_positive_rate < 0.01 and median_toxic_score > 0.9, (
        recall,
        false_positive_rate,
        median_toxic_score,
    )
    assert scores.predicted[copied].tolist() == [doc_id % 5 == 0 for doc_id in copied]


def test_distributed_toxicity_training_matches_local_training(spark, monkeypatch):
    docs = make_documents(
        spark,
        [*((doc_id, comment(doc_id % 300)) for doc_id in range(400)), (None, None)],
    )
    # A prior above the true positive-class fraction drives the harmless-class risk negative within these few steps.
    fit_args = docs.where("doc_id % 10 = 0"), 0.4, PuSettings(steps=20)
    local_model = fit_toxicity_model(docs, *fit_args)
    monkeypatch.setattr(toxicity, "COLLECTED_VALUES", 0)
    totals = []
    original_sum_by_group = toxicity.sum_by_group
    monkeypatch.setattr(
        toxicity,
        "sum_by_group",
        lambda *args: totals.append(original_sum_by_group(*args)) or totals[-1],
    )
    distributed_model = fit_toxicity_model(docs.repartition(5), *fit_args)
    assert {bool(total[0]["harmless_risk"] < 0) for total in totals} == {False, True}
    assert (distributed_model.features == local_model.features).all()
    assert [*distributed_model.weights, distributed_model.bias] == approx(
        [*local_model.weights, local_model.bias], abs=1e-6
    )
