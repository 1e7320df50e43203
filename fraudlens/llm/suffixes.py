"""Find substrings shared across pages using a suffix array over their concatenated token streams."""

from functools import reduce

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_suffixes(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of positions whose next ``length`` tokens occur on multiple pages, and their page counts.

    Suffixes are sorted by prefix doubling. Those with a common prefix form an interval of the array; intervals
    confined to one page cannot become shared and are pruned. ``page_ids`` must be in ascending order.
    """
    num_tokens = len(tokens)
    suffixes = np.arange(num_tokens)
    rank = tokens.astype(np.int64)
    depth = 1
    page_counts = np.zeros(0, np.int64)
    while len(suffixes):
        step = min(depth, length - depth)
        suffixes = suffixes[suffixes + step < num_tokens]
        suffixes = suffixes[
            (rank[suffixes + step] >= 0)
            & (page_ids[suffixes + step] == page_ids[suffixes])
        ]
        keys = rank[suffixes] * (rank.max() + 1) + rank[suffixes + step]
        # A stable sort keeps positions, and therefore page ids, ordered within each interval.
        sort_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[sort_order]
        is_interval_start = np.diff(keys[sort_order], prepend=-1) != 0
        interval_ids = np.cumsum(is_interval_start) - 1
        page_counts = np.bincount(
            interval_ids[
                is_interval_start | (np.diff(page_ids[suffixes], prepend=-1) != 0)
            ]
        )[interval_ids]
        rank = np.full(num_tokens, -1)
        rank[suffixes] = np.where(page_counts > 1, interval_ids, -1)
        suffixes = suffixes[page_counts > 1]
        page_counts = page_counts[page_counts > 1]
        depth = depth + step
        if depth == length:
            break
    return suffixes, page_counts


def max_covering_frequency(
    num_tokens: int, starts: np.ndarray, page_counts: np.ndarray, length: int
) -> np.ndarray:
    """For each token, return the highest page count among the ``length``-token prefixes that cover it."""
    max_counts = np.ones(num_tokens, np.int64)
    for offset in range(length):
        max_counts[starts + offset] = np.maximum(
            max_counts[starts + offset], page_counts
        )
    return max_counts


def token_page_frequencies(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each token, return the highest page count of any substring of at least ``length`` tokens that covers it."""
    return max_covering_frequency(
        len(tokens), *find_shared_suffixes(tokens, page_ids, length), length
    )


def prefix_hashes(token_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the first ``length`` tokens of each suffix, skipping shorter suffixes."""
    hashes = np.zeros(max(len(token_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        hashes += token_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def prefix_minimizers(token_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return each prefix's minimizer (its smallest n-gram hash). Equal prefixes share one, and adjacent ones often do."""
    ngram_length = length // 2 + 1
    hashes = prefix_hashes(token_hashes, ngram_length)
    num_prefixes = max(len(token_hashes) - length + 1, 0)
    return reduce(
        np.minimum,
        (
            hashes[offset : offset + num_prefixes]
            for offset in range(length - ngram_length + 1)
        ),
    )
