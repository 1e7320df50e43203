"""Tests for the helpers that prevent partition skew caused by heavily duplicated rows."""

from collections import Counter

import pytest

from fraudlens.llm import rows as row_helpers
from fraudlens.llm.rows import deduplicate_with_counts, replicate_rows, make_keys_unique
from tests.comparison import assert_same_rows

SKEWED_ROWS = [
    (1, "alone"),
    (2, "one"),
    (2, "other"),
    (2, None),
    (2, None),
    *[(3, "flood")] * 500,
]


@pytest.mark.parametrize("spread_by", [[], ["count"]])
def test_replicate_rows_emits_each_copy_once(table, spread_by):
    counts = (0, 1, 64, 65, 5000)
    replicated_df = replicate_rows(
        table("count bigint", zip(counts)), "count", "copy", spread_by
    )
    assert_same_rows(
        replicated_df,
        [(count, copy_index) for count in counts for copy_index in range(count)],
    )


def test_deduplicates_only_identical_rows(table):
    deduped_df = deduplicate_with_counts(
        table("key bigint, text string", SKEWED_ROWS), "key"
    )
    assert_same_rows(
        deduped_df, [(*row, count) for row, count in Counter(SKEWED_ROWS).items()]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_duplicate_keys_are_made_unique(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_keys_unique(
        table("key bigint, text string", SKEWED_ROWS), "key"
    ).collect()
    assert Counter(row.text for row in rows) == Counter(text for _, text in SKEWED_ROWS)
    assert len({row.key for row in rows}) == len(SKEWED_ROWS) and (1, "alone") in rows
