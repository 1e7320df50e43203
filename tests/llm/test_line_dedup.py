from random import Random

import pytest

from fraudlens.llm import rows as row_helpers
from fraudlens.llm.line_dedup import remove_repeated_runs
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    assert_columns_preserved,
    make_text,
    with_conflicting_columns,
)


def brute_force_line_dedup(texts, min_lines, min_words):
    """Deduplicate by checking every run of lines, of any length, against all runs that start earlier."""
    seen_runs = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        nonblank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(nonblank_lines)):
            for stop in range(start + 1, len(nonblank_lines) + 1):
                run = tuple(line for _, line in nonblank_lines[start:stop])
                if run in seen_runs and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    end = (
                        nonblank_lines[stop][0]
                        if stop < len(nonblank_lines)
                        else nonblank_lines[-1][0] + 1
                    )
                    removed_indices |= set(range(nonblank_lines[start][0], end))
                seen_runs.add(run)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize(
    ("min_lines", "min_words", "broadcast_bytes"),
    [(3, 8, 10**7), (5, 100, 0), (1, 50, 10**7)],
)
def test_winnowing_finds_every_repeated_run(
    documents, monkeypatch, min_lines, min_words, broadcast_bytes
):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(min_lines)
    line_pool = [
        "hot",
        "hot",
        "hot",
        " hot\r",
        "",
        "  ",
        *(make_text(seed, 1 + seed) for seed in range(9)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(0, 25))) for _ in range(150)
    ]
    result_df = remove_repeated_runs(documents(texts), min_lines, min_words).select(
        "doc_id", "text", "removed_lines"
    )
    assert_same_rows(
        result_df, list(brute_force_line_dedup(texts, min_lines, min_words))
    )


def test_removes_long_duplicate_passage_and_keeps_short_phrase(documents):
    passage = make_text("passage", 50)
    result_df = remove_repeated_runs(
        documents([f"Thanks.\none\n{passage}", f"{passage}\ntwo\nThanks."])
    )
    assert_same_rows(
        result_df.filter("doc_id = 1"), [(1, "two\nThanks.", "en", "web", 11, 1)]
    )


def test_handles_edge_case_rows_and_conflicting_columns(documents):
    run = "a\nb\nc"
    repetitive_text = "same\n" * 30_000 + "end"
    docs_df = documents(
        [(None, run), (5, run), (5, run), (6, None), (7, ""), (8, repetitive_text)]
    )
    result_df = remove_repeated_runs(
        with_conflicting_columns(docs_df, "deleted", "text_hash", "removed_lines")
    )
    expected = [
        (None, "", 3),
        (5, run, 0),
        (5, run, 0),
        (6, None, 0),
        (7, "", 0),
        (8, "same\nend", 29_999),
    ]
    assert_same_rows(result_df.select("doc_id", "text", "removed_lines"), expected)
    assert_columns_preserved(result_df, "deleted", "text_hash")
    assert remove_repeated_runs(documents([])).count() == 0
