import re
from collections import Counter
from random import Random

import pytest

from fraudlens.llm.quality import (
    COUNT_COLUMNS,
    Rule,
    evaluate_quality,
    filter_by_quality,
)
from fraudlens.llm.queries import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    assert_columns_preserved,
    make_text,
    with_conflicting_columns,
    make_words,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(documents):
    rng = Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " ", "\r", "\x0b", "\xa0", "🙂", "#&", "A "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [
        None,
        make_text(1, 100_000) + " " + make_text(1, 100_000),
        "x\n" * 100_000,
    ]
    counts_df = evaluate_quality(documents(texts)).select("doc_id", *COUNT_COLUMNS)
    assert_same_rows(
        counts_df,
        [(doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_flags_only_its_own_violation(documents):
    violations = {
        "too_short": make_text(1, 49),
        "repeated_phrases": make_text(1, 30) + " " + make_text(1, 30),
        "odd_word_length": make_text(1) + " " + "x" * 2000,
        "many_symbols": "# ".join(make_words(1, 80)) + " the",
        "few_letters": " ".join(
            f"{word}{10**6 + i}" for i, word in enumerate(make_words(1, 80))
        )
        + " the",
        "shouting": make_text(1).upper() + " the",
        "few_stop_words": " ".join(make_words(1, 400)[::4]),
        "repeated_lines": "\nmore\nmore\n".join(
            make_text(seed, 30) for seed in range(6)
        ),
        "bullet_list": "\n".join(f"- {make_text(seed, 9)}" for seed in range(9)),
        "cut_off_lines": "\n".join(f"{make_text(seed, 9)}..." for seed in range(9)),
    }
    rows = (
        evaluate_quality(documents([*violations.values(), make_text(1, 50)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.broken_rules, row.kept) for row in rows] == [
        *(([name], False) for name in violations),
        ([], True),
    ]


def test_results_agree_with_quality_labels(spark, medium_data):
    quality_df = evaluate_quality(
        read_corpus_table(spark, medium_data, "documents")
    ).filter("n_words >= 50")
    rows = (
        quality_df.join(read_corpus_table(spark, medium_data, "labels"), "doc_id")
        .select("kept", "quality")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in rows) > 0.98 * len(rows)


def test_handles_custom_rules_edge_cases_and_conflicting_columns(documents):
    foreign_text = " ".join(make_words(1, 400)[::4])
    docs_df = documents(
        [
            (None, foreign_text),
            (1, None),
            (2, ""),
            (3, foreign_text),
            (3, foreign_text),
        ],
        lang=None,
        source=None,
    )
    filtered_df = filter_by_quality(
        with_conflicting_columns(docs_df, "kept", "counts", "broken")
    )
    assert_same_rows(filtered_df.select("doc_id"), [(None,), (3,), (3,)])
    assert_columns_preserved(filtered_df, "kept", "counts", "broken")
    assert (
        filter_by_quality(docs_df, [Rule("too_long", "n_words", at_most=99)]).count()
        == 2
    )
    assert filter_by_quality(docs_df, []).count() == 5
    assert evaluate_quality(documents([])).count() == 0
    with pytest.raises(ValueError, match="measures"):
        evaluate_quality(docs_df, [Rule("typo", "n_wrods", at_least=1)])
