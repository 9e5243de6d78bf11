"""Jobs that run each corpus operator on the ``documents`` and ``labels`` tables of a data directory.

The jobs return digests instead of texts and token lists; the underlying operators return the full values.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
)

from tauline.llm.block_naming import find_exact_duplicates, normalize_whitespace
from tauline.llm.corpus import (
    deduplicate_by_id,
    read_documents,
    read_labels,
    repartition_if_underutilized,
    text_or_empty,
)
from tauline.llm.fingerprints import fingerprint_to_hex, fingerprint_documents
from tauline.llm.jaccard_join import find_near_duplicates
from tauline.llm.language_model import cross_entropy_difference
from tauline.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from tauline.llm.personal_data import detect_pii
from tauline.llm.quality import QualityModel, fit_quality_model
from tauline.llm.recompression import remove_duplicate_passages
from tauline.llm.tokenizer import Tokenizer, encode_documents
from tauline.llm.toxicity import fit_toxicity_model

# Weights assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "byte_bpe_50k.json"

_GRADE_CONDITIONS = ("quality = 0", "quality = 1 AND toxic = 1", "quality = 1")
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the byte-level tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on three grades derived from the labels: 0 low quality, 1 high quality but toxic, 2 high quality and non-toxic."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {grade}"
        for grade, condition in enumerate(_GRADE_CONDITIONS)
    )
    return fit_quality_model(
        docs,
        labels.selectExpr("doc_id", f"CASE {when_clauses} END AS grade"),
        len(_GRADE_CONDITIONS),
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with source weights cycling through 3, 1, 2 and at most two epochs per source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the whole corpus."""
    target_ids = read_labels(spark, sf_dir).filter("quality = 1")
    return cross_entropy_difference(read_documents(spark, sf_dir), target_ids)


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected grade and its probability of exceeding the lowest grade."""
    docs = read_documents(spark, sf_dir)
    return train_quality_model(docs, read_labels(spark, sf_dir)).score(
        repartition_if_underutilized(docs)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. 20% are excluded from training for evaluation and flagged ``held_out``.

    Non-toxic labels are used only to estimate the class prior.
    """
    docs = read_documents(spark, sf_dir)
    labels = read_labels(spark, sf_dir).filter(f"NOT {_HOLDOUT_CONDITION}")
    prior = labels.selectExpr(
        "(count_if(toxic = 1) + 0.5D) / (count_if(toxic IN (0, 1)) + 2)"
    ).first()[0]
    model = fit_toxicity_model(
        docs.filter(f"NOT {_HOLDOUT_CONDITION}"), labels.filter("toxic = 1"), prior
    )
    return model.score(repartition_if_underutilized(docs)).selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate the PII in each document.

    The counts and ``base_sha256`` cover the four base PII types. ``spans`` lists all detections as
    ``kind:start:end``, and ``top_score`` is their maximum score.
    """

    def format_spans(spans: str) -> Column:
        return expr(
            f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    detections = detect_pii(repartition_if_underutilized(read_documents(spark, sf_dir)))
    counts = (
        expr(
            f"bigint(size(filter(spans, span -> span.base AND span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )
    return detections.select(
        "doc_id",
        *counts,
        _sha256(format_spans("filter(spans, span -> span.base)")).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        coalesce(array_max(detections["spans"]["score"]), lit(0.0)).alias("top_score"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and flag the one to keep per group."""
    docs = read_documents(spark, sf_dir)
    digests = deduplicate_by_id(docs).select(
        "doc_id", _sha256(normalize_whitespace(text_or_empty())).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests.hint("merge"), "doc_id")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document when only the first occurrence of each 20-word passage is kept."""
    deduplicated = remove_duplicate_passages(read_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a hex-encoded 1,024-bit MinHash fingerprint for each document."""
    fingerprints = fingerprint_documents(
        repartition_if_underutilized(read_documents(spark, sf_dir))
    )
    return fingerprints.withColumn(
        "fingerprint", fingerprint_to_hex(col("fingerprint"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the standard mix uses from each document."""
    return build_standard_mix(read_documents(spark, sf_dir)).usage()


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = repartition_if_underutilized(read_documents(spark, sf_dir))
    encoded = encode_documents(docs, load_tokenizer(tokenizer_dir), with_decoded=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(concat_ws(",", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )
