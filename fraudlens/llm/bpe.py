"""Byte-level BPE encoding and decoding with a given vocabulary.

The symbols of a pre-token form a linked list. Mergeable adjacent pairs are stored in a bucket queue keyed
by rank, and a hierarchical bitmap finds the lowest non-empty bucket in three steps. Entries invalidated by
a merge are skipped when popped (lazy deletion). Encoding a pre-token of n bytes therefore takes roughly
O(n) time, compared with O(n^2) for repeatedly scanning for the best pair.
"""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.rows import valid_utf8_text, with_computed_columns

Ranks = Mapping[bytes, int]

# Pre-tokenization pattern of the 50k vocabularies: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The reference tokenizer treats them as other symbols.
RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_RECENT_CHAR_CLASS = (
    "["
    + regex.sub(r"\s*(\w+)", lambda match: chr(int(match[1], 16)), RECENT_CODE_POINTS)
    + "]"
)
_NONCHARACTER = "\uffff"

# The vocabulary is broadcast, so its size is capped.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Limits for each Python worker's token id cache: number of entries, and pre-token length in characters.
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_PIECE_LENGTH = 48

UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary in which each line contains a Base64-encoded token and its rank, which is also its id."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    entries = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some byte.")
    return ranks


class RankQueue:
    """A bucket queue of positions keyed by merge rank and indexed by a hierarchical bitmap.

    A bottom-level bit marks an allocated bucket; a higher-level bit marks a non-zero 64-bit word in the level below.
    """

    def __init__(self, max_rank: int):
        self._buckets: list[list[int] | None] = [None] * (max_rank + 1)
        self._levels = [[0] * (max_rank // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))
        self._sorted: set[int] = set()

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for the given rank."""
        if (bucket := self._buckets[rank]) is not None:
            bucket.append(position)
            self._sorted.discard(rank)
            return
        self._buckets[rank] = [position]
        for level in self._levels:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def _remove(self, rank: int) -> None:
        self._buckets[rank] = None
        self._sorted.discard(rank)
        for level in self._levels:
            level[rank >> 6] ^= 1 << (rank & 63)
            rank >>= 6
            if level[rank]:
                return

    def lowest(self) -> tuple[int, list[int]] | None:
        """Return the lowest non-empty rank and its bucket, sorted so that ``pop`` returns the leftmost position."""
        while self._levels[-1][0]:
            rank = 0
            for level in reversed(self._levels):
                word = level[rank]
                rank = (rank << 6) + (word & -word).bit_length() - 1
            if bucket := self._buckets[rank]:
                if rank not in self._sorted:
                    bucket.sort(reverse=True)
                    self._sorted.add(rank)
                return rank, bucket
            self._remove(rank)
        return None


def _apply_merges(
    data: bytes, is_boundary: bytearray, ranks: Ranks, queue: RankQueue
) -> array:
    """Apply all merges within pre-token boundaries and return each token's end offset, indexed by its start."""
    next_pos = array("i", range(1, len(data) + 2))
    prev_pos = array("i", range(-1, len(data)))
    get_rank, push = ranks.get, queue.push
    pair_rank = [
        None if is_boundary[i + 1] else get_rank(data[i : i + 2])
        for i in range(len(data))
    ]
    for position, rank in enumerate(pair_rank):
        if rank is not None:
            push(rank, position)

    while entry := queue.lowest():
        rank, bucket = entry
        is_lowest = True
        while bucket and is_lowest:
            start = bucket.pop()
            if pair_rank[start] != rank:
                continue
            right_start = next_pos[start]
            end = next_pos[start] = next_pos[right_start]
            prev_pos[end] = start
            pair_rank[start] = pair_rank[right_start] = None
            if (
                not is_boundary[end]
                and (next_rank := get_rank(data[start : next_pos[end]])) is not None
            ):
                pair_rank[start], is_lowest = next_rank, next_rank > rank
                push(next_rank, start)
            if not is_boundary[start]:
                prev_start = prev_pos[start]
                prev_rank = pair_rank[prev_start] = get_rank(data[prev_start:end])
                if prev_rank is not None:
                    is_lowest = is_lowest and prev_rank > rank
                    push(prev_rank, prev_start)
    return next_pos


def encode_pieces(
    pieces: Sequence[bytes], ranks: Ranks, queue: RankQueue
) -> Iterator[list[int]]:
    """Yield each pre-token's ids. The batch shares one linked list and queue, so each rank is looked up once."""
    data = b"".join(pieces)
    boundaries = [0, *accumulate(map(len, pieces))]
    is_boundary = bytearray(len(data) + 1)
    for boundary in boundaries:
        is_boundary[boundary] = True
    next_pos = _apply_merges(data, is_boundary, ranks, queue)
    for piece, (start, end) in zip(pieces, pairwise(boundaries)):
        ids = []
        while start < end:
            ids.append(ranks[data[start : next_pos[start]]])
            start = next_pos[start]
        # A pre-token found in the vocabulary is a single token, even if no merge sequence produces it.
        yield [ranks[piece]] if piece in ranks else ids


def pre_tokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> list[list[str]]:
    """Split each text into matches of the pattern, using Unicode 16 character classes."""
    splitter = regex.compile(pattern)

    def split(text: str, has_recent_chars: bool) -> list[str]:
        if not has_recent_chars:
            return splitter.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in splitter.finditer(
                regex.sub(_RECENT_CHAR_CLASS, _NONCHARACTER, text)
            )
        ]

    return list(
        map(
            split,
            texts.to_pylist(),
            pc.match_substring_regex(texts, _RECENT_CHAR_CLASS).to_pylist(),
        )
    )


def _update_cache(cache: dict[str, bytes], new_entries: Mapping[str, bytes]) -> None:
    """Add entries. On overflow, evict the newest down to 75% of capacity, since frequent pre-tokens are seen early."""
    cache.update(new_entries)
    if len(cache) > MAX_CACHE_ENTRIES:
        for _ in range(len(cache) - MAX_CACHE_ENTRIES * 3 // 4):
            cache.popitem()


def _make_encoder(
    spark: SparkSession, ranks: Ranks, pattern: str
) -> Callable[[pa.Array], pa.Array]:
    # Workers reuse a broadcast value across tasks, so the pre-token cache stored in it persists too.
    broadcast_state = spark.sparkContext.broadcast((dict(ranks), {}))
    max_rank = max(ranks.values())

    def encode_batch(texts: pa.Array) -> pa.Array:
        vocabulary, cache = broadcast_state.value
        pieces = pre_tokenize(texts, pattern)
        ids_by_piece = {piece: cache.get(piece) for piece in set().union(*pieces)}
        misses = [
            piece for piece, cached_ids in ids_by_piece.items() if cached_ids is None
        ]
        for piece, ids in zip(
            misses,
            encode_pieces(
                list(map(str.encode, misses)), vocabulary, RankQueue(max_rank)
            ),
        ):
            ids_by_piece[piece] = array("i", ids).tobytes()
        _update_cache(
            cache,
            {
                piece: ids_by_piece[piece]
                for piece in misses
                if len(piece) <= MAX_CACHED_PIECE_LENGTH
            },
        )

        encoded = [
            b"".join(map(ids_by_piece.get, text_pieces)) for text_pieces in pieces
        ]
        offsets = np.cumsum([0, *map(len, encoded)]) // np.dtype(np.int32).itemsize
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
        )

    return encode_batch


def _make_decoder(spark: SparkSession, ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    token_lookup = pa.array(
        [tokens_by_id.get(rank, UNKNOWN_TOKEN) for rank in range(unknown_id + 1)],
        pa.binary(),
    )
    broadcast_lookup = spark.sparkContext.broadcast(token_lookup)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = broadcast_lookup.value.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.concatenate(
            [[0], np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), b""
        )

    return decode_batch


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace ``text`` with its ``token_ids``. Each match of the pattern is encoded independently.

    Special tokens are treated as ordinary text. Null or empty text produces no ids, and long text is
    never truncated. Each input row produces one output row, so duplicate rows are preserved.
    """
    encoder = _make_encoder(docs.sparkSession, ranks, pattern)
    return with_computed_columns(
        docs,
        valid_utf8_text(),
        "token_ids array<int>",
        lambda texts: [encoder(texts)],
        ["text"],
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. The ids of a complete text decode to its UTF-8 bytes.

    A null list decodes to empty bytes. A null or unknown id decodes to the replacement character.
    """
    decoder = _make_decoder(df.sparkSession, ranks)
    return with_computed_columns(
        df, F.col("token_ids"), "decoded binary", lambda id_lists: [decoder(id_lists)]
    )


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encoder = _make_encoder(docs.sparkSession, ranks, pattern)
    decoder = _make_decoder(docs.sparkSession, ranks)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, decoder(ids)]

    return with_computed_columns(
        docs,
        valid_utf8_text(),
        "token_ids array<int>, decoded binary",
        round_trip,
        ["text"],
    )
