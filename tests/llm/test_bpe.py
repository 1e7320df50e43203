import heapq
from itertools import product
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm.bpe import (
    SPLIT_PATTERN,
    RankQueue,
    decode,
    encode,
    encode_pieces,
    load_ranks,
    pre_tokenize,
)
from fraudlens.llm.queries import load_multilingual_ranks
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    assert_columns_preserved,
    make_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return load_multilingual_ranks()


def build_reference_encoder(ranks):
    return tiktoken.Encoding(
        "standard", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none()
        | st.tuples(
            st.sampled_from([0, 63, 64, 4095, 4096, 262_144]), st.integers(0, 9)
        )
    )
)
def test_rank_queue_matches_heapq(operations):
    queue, heap = RankQueue(262_144), []
    for entry in [*operations, *[None] * len(operations)]:
        if entry:
            queue.push(*entry)
            heapq.heappush(heap, entry)
        elif heap:
            rank, bucket = queue.lowest()
            assert (rank, bucket.pop()) == heapq.heappop(heap)
    assert queue.lowest() is None


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6), st.lists(st.text("ab", min_size=1, max_size=60), max_size=5)
)
def test_encode_pieces_matches_tiktoken_when_merge_creates_lower_rank_pair(seed, texts):
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + Random(seed).sample(
        multibyte_tokens, 35
    )
    shuffled_ranks = {token: rank for rank, token in enumerate(tokens)}
    encoded = encode_pieces(
        [text.encode() for text in texts], shuffled_ranks, RankQueue(len(tokens))
    )
    assert list(encoded) == list(
        map(build_reference_encoder(shuffled_ranks).encode_ordinary, texts)
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([value]): value for value in range(256)}
    reference_encoder = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    (matched_chars,) = pre_tokenize(pa.array([all_chars]), pattern)
    assert not set(matched_chars) ^ set(
        bytes(reference_encoder.encode_ordinary(all_chars)).decode()
    )


def test_encode_matches_tiktoken_and_round_trips(documents, ranks):
    long_word = "".join(Random(1).choices("etaoinshr", k=50_000))
    mixed_chars = "".join(
        chr(code_point) + "a1 "[code_point % 3] for code_point in range(0x800)
    )
    texts = [
        None,
        "",
        " ",
        "it's  <|endoftext|>\r\n\n 12345 日本語 🙂\x00 ",
        mixed_chars,
    ]
    texts += [
        "a" * 50_001,
        long_word,
        make_text(1, 300_000),
        "x\u088f's \U000323b0'll \U00011de0't",
    ]
    rows = (
        decode(encode(documents([*texts, *texts[:4]]), ranks), ranks)
        .orderBy("doc_id")
        .collect()
    )
    reference_encoder = build_reference_encoder(ranks)
    for row, text in zip(rows, [*texts, *texts[:4]], strict=True):
        assert row.token_ids == reference_encoder.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_invalid_token_ids_decode_to_replacement_characters(table, ranks):
    token_ids_df = table(
        "token_ids array<int>", [(None,), ([],), ([ranks[b"a"], None, -1, 10**7],)]
    )
    assert_same_rows(
        decode(token_ids_df, ranks).select("decoded"),
        [(b"",), (b"",), ("a���".encode(),)],
    )


def test_handles_null_ids_conflicting_columns_and_empty_input(documents, ranks):
    encoded_df = encode(
        with_conflicting_columns(documents([(None, "a"), (None, "a")]), "Token_Ids"),
        ranks,
    )
    assert [
        (row.doc_id, row.source, row.token_ids) for row in encoded_df.collect()
    ] == [(None, "web", [ranks[b"a"]])] * 2
    assert_columns_preserved(encoded_df)
    assert decode(encode(documents([]), ranks), ranks).count() == 0


def test_load_ranks_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "short").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks"):
        load_ranks(str(tmp_path / "short"))
