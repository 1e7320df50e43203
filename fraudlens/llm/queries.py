"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (
    bpe,
    chat,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    pii,
    quality,
    search,
    sharding,
)
from fraudlens.llm.pii_candidates import BASE_KINDS
from fraudlens.llm.rows import text_or_empty
from fraudlens.sources.tables import table_path

NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
QUERY_EVERY, NEIGHBOURS = 50, 5
NEAR_DEDUP_CONFIG = near_dedup.SimilarityConfig(threshold=0.85)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages`` or ``conversations`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mix that weights each source by the square root of its size."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot for 40 equally weighted shards; ``grown_shard`` uses 41."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(F.col("doc_id"), NUM_SHARDS + 1)
    return sharding.assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five others by inner product after quantising to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding")).alias("vector")
    )
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0),
        vectors,
        NEIGHBOURS,
        skip_own_id=True,
    )


def with_token_digests(docs: DataFrame, ranks: bpe.Ranks) -> DataFrame:
    """Encode and decode each text, adding its token ids, token count, and digests of the ids and decoded bytes."""
    digests = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": _sha256(
            F.array_join(F.col("token_ids").cast("array<string>"), ",")
        ),
        "decoded_sha256": _sha256(F.col("decoded")),
    }
    return bpe.encode_and_decode(docs, ranks).withColumns(digests).drop("decoded")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_digests(docs, load_multilingual_ranks()).drop("token_ids")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as 2,048-token training windows with their loss spans."""
    return chat.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 85% of their five-word shingles."""
    return near_dedup.find_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DEDUP_CONFIG
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or fifty words from the documents, and count the removed lines."""
    return line_dedup.remove_repeated_runs(
        read_corpus_table(spark, data_dir, "documents")
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict-format PII match counts by kind, a digest of those matches, and all spans to redact."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("pii", lambda span: span.is_base)
    return pii.find_pii(
        docs, pii.fit_detector(pii.generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_matches, BASE_KINDS),
        _sha256(serialize_spans(base_spans)).alias("base_sha256"),
        serialize_spans(F.col("pii")).alias("spans"),
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, ``base_failed`` and ``kept`` flags, and the rules it fails."""
    evaluated_df = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in quality.BASE_RULES])
    )
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return evaluated_df.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        "kept",
        broken_rules,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in code points."""
    texts = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
