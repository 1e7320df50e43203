"""Pipeline that turns raw documents into a shuffled stream of training tokens.

Each stage takes the session, the previous stage's output, and the data directory. Intermediate results
are written to shared storage, so losing an executor recomputes at most one stage.
Extra input columns are passed through.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import line_dedup, mixing, near_dedup, quality
from fraudlens.llm.queries import (
    load_multilingual_ranks,
    read_corpus_table,
    with_token_digests,
)
from fraudlens.session import stage_as_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and return only the input columns, protecting extra columns from name collisions."""
    safe_names = [
        name if name in DOCUMENT_COLUMNS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*safe_names)).select(*safe_names).toDF(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines and drop documents left empty as a result. Null texts pass through unchanged."""
    has_text_left = (F.col("removed_lines") == 0) | F.col("text").rlike(
        quality.WORD_PATTERN
    )
    return _apply_preserving_columns(
        docs, lambda df: line_dedup.remove_repeated_runs(df).filter(has_text_left)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster at a 0.8 similarity threshold. Documents with no words or no id are kept."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source (including null) by the square root of its size."""
    return _apply_preserving_columns(docs, mixing.mix_sources)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids (empty for null), adding digests of the ids and the decoded text."""
    return with_token_digests(docs, load_multilingual_ranks())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
