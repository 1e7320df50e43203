import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fraudlens.llm import rows as row_helpers
from fraudlens.llm.components import connected_components
from fraudlens.llm.min_max_hash import Banding, shingle_sets
from fraudlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    assert_columns_preserved,
    make_text,
    with_conflicting_columns,
    make_words,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts, threshold_pct):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in doc_shingles.items()
            if shingle_set
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * (overlap := len(x & y)) >= threshold_pct * (len(x) + len(y) - overlap)
    ]
    return [
        (doc_id, len(doc_shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in reference_connected_components(
            doc_shingles, edges
        ).items()
    ]


def test_shingle_set_sizes_match_reference():
    texts = [
        "",
        " \n",
        "One",
        "a b c d",
        "A\tb\x0bC\rd  e",
        "É é\xa0x \x1f y z w",
        "x " * 50,
        make_text(1, 5000),
    ]
    assert list(map(len, shingle_sets(pa.array(texts), 5))) == [
        len(shingles(text)) for text in texts
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hashes = np.random.default_rng(3).integers(0, 2**64, (300, 100), np.uint64)
    banding = Banding(bands=32, rows=4)
    matches = banding.signatures(list(hashes[:, :80])) == banding.signatures(
        list(hashes[:, 20:])
    )
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.012
    )
    assert matches.mean(axis=1).var() < 1.2 * 0.6 * 0.4 / 128


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_banding_meets_false_negative_bound(threshold):
    banding = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-6


def test_multi_pass_contraction_finds_chain_and_star_components(table):
    ids = Random(4).sample(range(-(10**12), 10**12), 600)
    edges = [
        *zip(ids[:150], ids[1:151]),
        *((ids[200], leaf) for leaf in ids[201:500]),
        *zip(ids[500::2], ids[501::2]),
    ]
    actual = dict(
        connected_components(
            table("left bigint, right bigint", edges), links_per_task=80
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    label_pairs = {(actual[node], expected[node]) for node in actual}
    assert len(set(actual.values())) == len(set(expected.values())) == len(label_pairs)


def test_multi_block_buckets_match_brute_force(documents):
    rng = Random(6)
    original = make_words("original", 160)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return words

    borderline = [apply_random_edits(original, rng.randint(1, 5)) for _ in range(120)]
    borderline_variants = [apply_random_edits(words, 1) for words in borderline[::4]]
    shared_passage_docs = [
        make_words("passage", 150) + make_words(seed, 25) for seed in range(60)
    ]
    chain = [
        make_words("chain", 400)[start : start + 200] for start in range(0, 200, 10)
    ]
    texts = [
        " ".join(words)
        for words in (
            *borderline,
            *borderline_variants,
            *shared_passage_docs,
            *chain,
            *[original] * 40,
        )
    ]
    rng.shuffle(texts)
    groups_df = find_duplicate_groups(
        documents(texts), SimilarityConfig(0.85, block_sets=8)
    )
    assert_same_rows(groups_df, brute_force_near_dedup(dict(enumerate(texts)), 85))


def test_applies_exact_threshold_and_handles_edge_cases(documents, monkeypatch):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", 0)
    at_threshold = (make_text(1, 104), make_text(1, 89))
    below_threshold = (make_text(2, 104), make_text(2, 88))
    long_texts = (make_text(3, 300_000), make_text(3, 290_000))
    texts = [
        *at_threshold,
        *below_threshold,
        *long_texts,
        None,
        None,
        "",
        " ",
        "Two words",
        "two  WORDS",
        "É",
        "é",
    ]
    rows = find_duplicate_groups(documents(texts), SimilarityConfig(0.85)).collect()
    assert_same_rows(rows, brute_force_near_dedup(dict(enumerate(texts)), 85))
    assert sorted(row.doc_id for row in rows if not row.kept) == [1, 5, 11]


def test_keeps_one_row_per_duplicate_group(documents):
    text_a = make_text(1)
    text_b = make_text(2)
    text_c = make_text(3)
    docs_df = documents(
        [(None, text_a), (1, text_a)] * 2
        + [(2, text_a + " more"), (2, text_b), (3, text_b), (4, text_c)]
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(docs_df, "kept", "node"))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(None, text_a), (None, text_a), (1, text_a), (4, text_c)],
    )
    assert_columns_preserved(deduped_df, "kept", "node")
    assert drop_near_duplicates(documents([])).count() == 0
