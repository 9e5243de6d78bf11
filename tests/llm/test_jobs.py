"""Test the corpus jobs and pipeline on the tables in a data directory."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import pandas as pd
import pytest
import tokenizers

import corpus_pipeline
from tauline.llm import jobs, jobs_sql
from tauline.llm.corpus import DOCUMENTS, read_documents, store
from tests.comparing import assert_same_rows, pairwise_auc, to_pandas
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_block_naming import compute_reference_groups
from tests.llm.test_jaccard_join import (
    compute_reference_edges,
    compute_reference_components,
)
from tests.llm.test_personal_data import REFERENCE_PII_RULES, found_directly


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet").set_index("doc_id")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def encode_with_reference_tokenizer(texts) -> list[list[int]]:
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    return [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            list(texts), add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("job", [jobs.exact_copies, jobs.repeated_passages])
def test_job_matches_reference_sql(spark, small_dir, job):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        expected = connection.sql(
            getattr(jobs_sql, job.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(job(spark, small_dir), expected)


def test_pii_report_includes_base_spans(spark, small_dir):
    report = collect_by_doc_id(jobs.personal_data_report(spark, small_dir))
    for doc_id, text in table(small_dir, "documents").text.items():
        spans = [":".join(map(str, span)) for span in found_directly(text)]
        counts = (
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_PII_RULES
        )
        assert report[doc_id][1:6] == (*counts, digest(",".join(spans)))
        assert set(spans) <= set(report[doc_id].spans.split(","))


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    texts = table(small_dir, "documents").text
    assert collect_by_doc_id(jobs.token_digests(spark, small_dir)) == {
        doc_id: (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in zip(
            texts.items(), encode_with_reference_tokenizer(texts), strict=True
        )
    }


def test_fingerprints_match_for_identical_texts_and_rarely_collide(spark, tiny_dir):
    docs = table(tiny_dir, "documents").join(
        to_pandas(jobs.document_fingerprints(spark, tiny_dir), "doc_id")
    )
    assert docs.groupby("text").fingerprint.nunique().max() == 1
    assert docs.fingerprint.nunique() > 0.9 * docs.text.nunique()


@pytest.fixture(scope="module")
def hidden(small_dir, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    """Return a data directory with 20% of the labels held out, along with the held-out labels."""
    data_dir = tmp_path_factory.mktemp("hidden")
    labels = table(small_dir, "labels")
    is_held_out = (
        labels.index.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5) == 0
    )
    labels[~is_held_out].reset_index().to_parquet(data_dir / "labels.parquet")
    (data_dir / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    return str(data_dir), labels[is_held_out]


def test_quality_and_language_model_scores_detect_held_out_low_quality_docs(
    spark, hidden
):
    data_dir, labels = hidden
    grades = labels.join(to_pandas(jobs.quality_grades(spark, data_dir), "doc_id"))
    assert (
        grades.keep[grades.quality == 1].all()
        and (grades.keep == grades.quality).mean() > 0.97
    )
    scores = labels.join(
        to_pandas(jobs.language_model_scores(spark, data_dir), "doc_id")
    )
    assert pairwise_auc(-scores.score, scores.quality) > 0.9


def test_toxicity_model_does_not_train_on_held_out_labels(spark, small_dir, hidden):
    data_dir, labels = hidden
    scores = jobs.toxicity_scores(spark, small_dir)
    assert_same_rows(scores, jobs.toxicity_scores(spark, data_dir))
    held_out = labels.join(to_pandas(scores, "doc_id"))
    assert (
        held_out.held_out.all() and (held_out.predicted == held_out.toxic).mean() > 0.95
    )


def run_stages(spark, docs, data_dir: str) -> list[pd.DataFrame]:
    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, data_dir))
        results.append(to_pandas(docs))
    return results


def test_each_stage_consumes_previous_stage_output(spark, small_dir):
    filtered, exact_deduped, near_deduped, mixed, encoded = run_stages(
        spark, read_documents(spark, small_dir), small_dir
    )
    labels = table(small_dir, "labels")
    assert (labels.index.isin(filtered.doc_id) == labels.quality).mean() > 0.99
    assert set(exact_deduped.doc_id) == {
        row[1]
        for row in compute_reference_groups(
            filtered[["doc_id", "text"]].values
        ).values()
    }
    edges = compute_reference_edges(exact_deduped[["doc_id", "text"]].values)
    assert edges and set(near_deduped.doc_id) == set(
        compute_reference_components(exact_deduped.doc_id, edges).values()
    )

    words_before, words_after = (
        sum(len(words_of(text)) for text in pdf.text) for pdf in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=10) and set(
        mixed.doc_id
    ) < set(near_deduped.doc_id)
    assert (mixed.n_chars == mixed.text.str.len()).all()
    expected = sorted(
        zip(mixed.doc_id, encode_with_reference_tokenizer(mixed.text), strict=True)
    )
    assert sorted(zip(encoded.doc_id, map(list, encoded.ids), strict=True)) == expected


def test_pipeline_handles_edge_case_rows(spark, tiny_dir, tmp_path):
    table(tiny_dir, "labels")[:0].reset_index().to_parquet(tmp_path / "labels.parquet")
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(make_edge_case_texts()), (None, "one")]
    ] * 2
    results = run_stages(
        spark,
        with_conflicting_columns(make_documents(spark, rows, DOCUMENTS.ddl)),
        str(tmp_path),
    )
    n_distinct_texts_plus_null_id_rows = len(make_edge_case_texts()) - 1 + 2
    assert [len(result) for result in results[:3]] == [
        len(rows),
        *[n_distinct_texts_plus_null_id_rows] * 2,
    ]
    assert set(results[-1].doc_id) == {3, 4, 5, 6, 7}


def test_empty_corpus_produces_no_tokens(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded.columns, encoded.count()) == (["doc_id", "n_tokens", "ids"], 0)
