"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tauline.functions.sql import create_local_df

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "shard bucket name key size count score label turn ids spans pieces piece document standing latent weight "
    "fingerprint id epoch root a.b c`d"
).split()


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_local_df(spark, schema, rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_random_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, non-ASCII, repetitive and very long texts."""
    return [
        None,
        "",
        " \t\n",
        "É\xa0é 中文 😀",
        "one",
        "la " * 3_000,
        "x" * 200_000,
        make_random_text(99, 40_000),
    ]


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
