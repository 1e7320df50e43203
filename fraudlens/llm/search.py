"""Exact top-k search by inner product, with MaxScore pruning.

Each dimension is a term whose posting list holds the weights of a shard's vectors. The list's minimum
and maximum give an upper bound on the term's score contribution. The terms with the lowest bounds, whose
sum does not exceed the current k-th best score, are non-essential: only essential lists are traversed,
and the rest are probed only while a candidate can still reach the top k. Pruning does not affect results.

The corpus is partitioned into shards and the queries into blocks, so neither has to fit on one machine.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numbers import is_finite
from fraudlens.session import get_shuffle_partitions, stage_as_parquet

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096

# A small first segment sets a pruning threshold early; segment end offsets then grow by ``SEGMENT_GROWTH`` times.
FIRST_SEGMENT, SEGMENT_GROWTH = 512, 8

_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null if any component is null or not finite."""
    is_valid = F.forall(vector, lambda x: x.isNotNull() & is_finite(x))
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class Segment:
    """An inverted index segment in vector id order: one row of weights per term, with its minimum and maximum."""

    ids: np.ndarray
    postings: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def build_segments(ids: np.ndarray, vectors: np.ndarray) -> list[Segment]:
    """Build the inverted index segments for a shard's vectors."""
    order = np.argsort(ids)
    segments, start, end = [], 0, FIRST_SEGMENT
    while start < len(ids):
        indices = order[start:end]
        postings = np.ascontiguousarray(vectors[indices].T)
        segments.append(
            Segment(ids[indices], postings, postings.min(axis=1), postings.max(axis=1))
        )
        start, end = end, end * SEGMENT_GROWTH
    return segments


def scores_above(
    threshold: float, query: np.ndarray, segment: Segment
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the segment's vectors that score above the threshold."""
    terms = np.flatnonzero(query)
    upper_bounds = np.maximum(
        np.maximum(query * segment.lowest, query * segment.highest), 0
    )[terms]
    order = np.argsort(upper_bounds)
    terms = terms[order]
    cumulative_bounds = np.concatenate([[0], np.cumsum(upper_bounds[order])])
    num_non_essential = int(np.count_nonzero(cumulative_bounds[1:] <= threshold))

    essential_terms = terms[num_non_essential:]
    scores = query[essential_terms] @ segment.postings[essential_terms]
    candidates = np.flatnonzero(
        scores > threshold - cumulative_bounds[num_non_essential]
    )
    scores = scores[candidates]
    for i in reversed(range(num_non_essential)):
        if not len(candidates):
            break
        scores += query[terms[i]] * segment.postings[terms[i]][candidates]
        competitive = np.flatnonzero(scores > threshold - cumulative_bounds[i])
        candidates = candidates[competitive]
        scores = scores[competitive]
    return segment.ids[candidates], scores


def top_k_in_shard(
    query: np.ndarray, segments: list[Segment], k: int, barred: int | None
) -> tuple[np.ndarray, ...]:
    """Return the top k ids and scores, excluding id ``barred``. Segments are in id order, so ties go to the smaller id."""
    ids = np.empty(0, np.int64)
    scores = np.empty(0, query.dtype)
    for segment in segments:
        new_ids, new_scores = scores_above(
            scores[-1] if len(scores) == k else -math.inf, query, segment
        )
        is_allowed = new_ids != barred
        ids = np.concatenate([ids, new_ids[is_allowed]])
        scores = np.concatenate([scores, new_scores[is_allowed]])
        top_indices = np.argsort(-scores, kind="stable")[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return ids, scores


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert the tables' vectors to zero-padded matrices of equal width, with a dtype that keeps all scores exact."""
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths_per_table = [
        vectors.value_lengths().to_numpy() for vectors in vector_arrays
    ]
    width = max(1, *(int(lengths.max()) for lengths in lengths_per_table))
    matrices = [
        np.zeros((len(lengths), width), np.int64) for lengths in lengths_per_table
    ]
    for matrix, vectors, lengths in zip(matrices, vector_arrays, lengths_per_table):
        matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    score_bound = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    return [
        matrix.astype(np.float64 if score_bound < 2**52 else object)
        for matrix in matrices
    ]


def _stage_vectors(df: DataFrame, label: str) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return stage_as_parquet(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")), label
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top k matches by inner product as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and a query gets all candidates if there are fewer than k. Rows with a null id, vector or
    component are dropped. Ids are deduplicated, keeping the lexicographically greatest vector. Short vectors
    are zero-padded, and scores are clamped to the 64-bit integer range. If either input is
    empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _stage_vectors(queries, "queries")
    corpus = _stage_vectors(corpus, "vectors")
    num_shards = math.ceil(corpus.count() / shard_rows) or 1
    num_blocks = math.ceil(queries.count() / block_queries) or 1

    def search_shard(query_block: pa.Table, corpus_shard: pa.Table) -> pa.Table:
        results = {"query_id": [], "vec_id": [], "score": []}
        if query_block.num_rows and corpus_shard.num_rows:
            query_matrix, corpus_matrix = _to_padded_matrices(query_block, corpus_shard)
            segments = build_segments(corpus_shard["vec_id"].to_numpy(), corpus_matrix)
            for query_id, query in zip(query_block["vec_id"].to_pylist(), query_matrix):
                ids, scores = top_k_in_shard(
                    query, segments, k, query_id if skip_own_id else None
                )
                results["query_id"] += [query_id] * len(ids)
                results["vec_id"] += ids.tolist()
                results["score"] += [
                    min(max(int(score), _LONG.min), _LONG.max) for score in scores
                ]
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in results.items()}
        )

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucket = F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        replicated_df = df.withColumn(bucket_col, bucket).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return replicated_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    query_groups = replicate_and_group(
        queries, "block", num_blocks, "shard", num_shards
    )
    corpus_groups = replicate_and_group(
        corpus, "shard", num_shards, "block", num_blocks
    )
    candidates = query_groups.cogroup(corpus_groups).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
