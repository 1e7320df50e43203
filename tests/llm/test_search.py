import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudlens.llm.search import (
    Segment,
    top_k_in_shard,
    build_segments,
    quantize,
    scores_above,
    top_k,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, corpus, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 100]),
    st.sampled_from([0.05, 0.5, 1.0]),
    st.integers(1, 9),
)
def test_pruning_preserves_exact_top_k(seed, max_abs, density, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_abs, max_abs + 1, (5000, 12)) * (
        rng.random((5000, 12)) < density
    )
    ids = rng.permutation(5000)
    top_ids, scores = top_k_in_shard(
        vectors[0] * 1.0, build_segments(ids, vectors * 1.0), k, barred=ids[0]
    )
    assert (
        list(zip(-scores, top_ids))
        == sorted(zip(-(vectors[1:] @ vectors[0]), ids[1:]))[:k]
    )


def test_non_essential_terms_are_read_only_for_competitive_vectors():
    # The infinite weight exceeds its posting list's declared bounds, so its vector would rank first if it were read.
    postings = np.array([[9.0, 0.0], [1.0, math.inf]])
    segment = Segment(
        np.array([10, 11]), postings, lowest=np.zeros(2), highest=np.array([9.0, 1.0])
    )
    ids, scores = scores_above(5, np.ones(2), segment)
    assert (ids.tolist(), scores.tolist()) == ([10], [10])


def test_top_k_across_shards_and_blocks_matches_brute_force(table):
    corpus = list(
        enumerate(
            np.random.default_rng(1).integers(-3, 4, (400, 6)).tolist()
            + [[3] * 6] * 200
        )
    )
    queries = corpus[::20]
    top_k_df = top_k(
        table(VECTOR_SCHEMA, queries),
        table(VECTOR_SCHEMA, corpus),
        5,
        True,
        shard_rows=100,
        block_queries=8,
    )
    assert_same_rows(top_k_df, list(brute_force_top_k(queries, corpus, 5)))


def test_handles_edge_cases_and_conflicting_columns(table):
    valid_rows = [
        (1, [2, 1]),
        (2, []),
        (3, [1, 1, 7]),
        (4, [2**30 + 1, 1]),
        (5, [2**30 + 1, 2]),
        (6, [0, 0]),
    ]
    ignored_rows = [(None, [9, 9]), (7, None), (8, [9, None]), (1, [2, 1]), (1, [1, 9])]
    df = with_conflicting_columns(
        table(VECTOR_SCHEMA, valid_rows + ignored_rows), "shard", "score"
    )
    assert_same_rows(
        top_k(df, df, 10, skip_own_id=True),
        list(brute_force_top_k(valid_rows, valid_rows, 10)),
    )
    assert top_k(df, df.limit(0), 3).count() == top_k(df.limit(0), df, 3).count() == 0
    with pytest.raises(ValueError):
        top_k(df, df, 0)


def test_scores_are_clamped_to_int64_range(table):
    df = table(VECTOR_SCHEMA, [(1, [2**62]), (2, [1]), (3, [-(2**62)])])
    assert_same_rows(
        top_k(df.limit(1), df, 3),
        [(1, 1, 1, 2**63 - 1), (1, 2, 2, 2**62), (1, 3, 3, -(2**63))],
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(table):
    df = table(
        "x array<float>",
        [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([None],), (None,)],
    )
    assert_same_rows(df.select(quantize(F.col("x"))), [([128, -1],), *[(None,)] * 4])
