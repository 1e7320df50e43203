"""Word shingling and min-max hash signatures with locality-sensitive hashing (LSH) bands.

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard
similarity, and likewise for the maximum. Keeping both gives two unbiased signature values per hash function.
The two are negatively correlated, so the variance is slightly lower than MinHash with twice as many hashes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Number of shingles permuted per batch, chosen so that the matrix of permuted values fits in the CPU cache.
_PERMUTATION_BATCH_SIZE = 2048


def _odd_constants(salt: str, count: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh64_intdigest(salt.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``shingle_size`` words is one shingle."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )

    factors = _odd_constants("shingle", shingle_size)
    num_windows = max(len(word_hashes) - shingle_size + 1, 0)
    shingles = sum(
        word_hashes[offset : offset + num_windows] * factor
        for offset, factor in enumerate(factors)
    )
    sets = []
    for end, count in zip(np.cumsum(word_counts).tolist(), word_counts.tolist()):
        if count >= shingle_size:
            sorted_hashes = np.sort(shingles[end - count : end - shingle_size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(
                (word_hashes[end - count : end] * factors[:count]).sum(keepdims=True)[
                    :count
                ]
            )
    return sets


@dataclass(frozen=True)
class Banding:
    """LSH banding for a signature of ``bands * rows`` values. Half of the bands hold minima and half maxima."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> "Banding":
        """Choose enough bands that a pair at the threshold is missed with probability at most ``false_negative_rate``.

        Uses the most rows per band for which such a pair still matches in about a third of the bands.
        """
        similarity = min(threshold, 0.95)
        rows = max(1, int(math.log(0.325) / math.log(similarity)))
        return cls(
            2
            * math.ceil(
                math.log(false_negative_rate) / math.log1p(-(similarity**rows)) / 2
            ),
            rows,
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: its minima under all permutations, followed by its maxima."""
        num_perm = self.bands * self.rows // 2
        factors, offsets = (
            _odd_constants(salt, num_perm).astype(np.uint32)[:, None]
            for salt in ("factor", "offset")
        )
        minima = np.full((len(sets), num_perm), 2**32 - 1, np.uint32)
        maxima = np.zeros((len(sets), num_perm), np.uint32)
        for shingles, min_hashes, max_hashes in zip(sets, minima, maxima):
            for start in range(0, len(shingles), _PERMUTATION_BATCH_SIZE):
                permuted = factors * (
                    shingles[start : start + _PERMUTATION_BATCH_SIZE] >> 32
                ).astype(np.uint32)
                permuted += offsets
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
                np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.hstack([minima, maxima])

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, with a 64-bit bucket key for each band."""
        weighted = self.signatures(sets) * _odd_constants(
            "band", self.bands * self.rows
        )
        return (
            weighted.reshape(len(sets), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )
