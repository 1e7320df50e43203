"""All addresses, numbers and credentials in these tests are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm.boosting import fit_trees
from fraudlens.llm.pii import (
    find_pii,
    fit_detector,
    generate_synthetic_examples,
    redact_pii,
)
from fraudlens.llm.pii_candidates import (
    find_base_spans,
    find_candidates,
    find_candidate_lines,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    assert_columns_preserved,
    make_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_base_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "card":
            luhn_sum = sum(
                digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
                for i, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


TEXT_FRAGMENTS = [
    *"a_é@.- \n+(",
    "a@b.c",
    "+1",
    "0000",
    "00255",
    "256",
    "1.2.",
    "4111 1111 ",
]


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    actual = [
        span
        for line in find_candidate_lines(text)
        for span in find_base_spans(text, *line)
    ]
    assert sorted(actual) == sorted(reference_base_spans(text))


def test_candidates_can_overlap():
    text = "2024 415 555 0132"
    candidates = {
        text[start:end] for _, start, end in find_candidates(text, 0, len(text))
    }
    assert {"2024 415 555", "415 555 0132", "555 0132", text} <= candidates


@pytest.mark.parametrize(
    ("kind", "number"),
    [("phone", "0033 1 23 45 67 89"), ("card", " ".join("4" + "1" * 18))],
)
def test_candidates_include_full_span_of_multi_group_numbers(kind, number):
    assert (kind, 0, len(number)) in set(find_candidates(number, 0, len(number)))


def test_long_digit_sequence_yields_all_spans_of_valid_length():
    text = " ".join("7" * 5000)
    lengths = [*range(7, 16), 9, *range(13, 20)]
    assert len(set(find_candidates(text, 0, len(text)))) == sum(
        5001 - length for length in lengths
    )


def test_fully_redacts_six_group_phone_number(documents, detector):
    texts = [
        "Please call 0033 1 23 45 67 89 today.",
        "Telefon: 0049 30 12 34 56 78, danke.",
    ]
    rows = redact_pii(documents(texts), detector).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "Please call [PHONE] today.",
        "Telefon: [PHONE], danke.",
    ]


def test_boosted_probabilities_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (9000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 1) ^ (features[:, 1] > 0), 0.8, 0.1)
    labels = rng.random(9000) < true_probs
    model = fit_trees(features[:6000], labels[:6000], count=10, depth=2).calibrated(
        features[6000:], labels[6000:]
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.02


def test_recall_and_precision_on_held_out_texts(spark, detector):
    rows = find_pii(
        generate_synthetic_examples(spark, 1500, seed=99), detector
    ).collect()
    is_covered = [
        any(p.start <= s.start and s.end <= p.end for p in row.pii)
        for row in rows
        for s in row.spans
    ]
    predictions = [
        (pred, row.spans) for row in rows for pred in row.pii if not pred.is_base
    ]
    is_true_positive = [
        any(s.start < pred.end and pred.start < s.end for s in spans)
        for pred, spans in predictions
    ]
    assert np.mean(is_covered) > 0.95 and np.mean(is_true_positive) > 0.95


def test_context_disambiguates_identical_formats(documents, detector):
    digest = "5f367f08b1a810c7777ad785b0be42018bfcbf49"
    expected_redactions = {
        "Please call 4155550132 today.": "Please call [PHONE] today.",
        f'use token = "{digest}" here': 'use token = "[SECRET]" here',
        "🙂 josé.ruiz@example.org and ann [at] example [dot] com.": "🙂 [EMAIL] and [EMAIL].",
        "From 192.0.2.7 or 2001:db8::7a1f:22b, +1 (415) 555-0132.": "From [IP] or [IP], [PHONE].",
    }
    clean_texts = [
        "Your order 4155550132 left.",
        f"See commit {digest} of 2024-03-15, version 2.0.",
        make_text(1, 500),
    ]
    rows = (
        redact_pii(documents([*expected_redactions, *clean_texts]), detector)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [*expected_redactions.values(), *clean_texts]


def test_redaction_preserves_columns_and_updates_n_chars(documents, detector):
    docs_df = with_conflicting_columns(
        documents(["Write to someone@example.com", "Nothing here", None]), "redacted"
    )
    redacted_df = redact_pii(docs_df, detector)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.select("text", "n_chars"),
        [("Write to [EMAIL]", 16), ("Nothing here", 12), (None, None)],
    )
    assert_columns_preserved(redacted_df, "redacted")


def test_handles_edge_cases_and_conflicting_columns(documents, detector):
    pathological_text = (
        "a" * 300_000
        + "@ "
        + "1" * 300_000
        + ".1.1.1 "
        + "a-" * 100_000
        + " x@example.com"
    )
    docs_df = documents(
        [
            (None, None),
            (1, ""),
            (2, pathological_text),
            (3, "192.0.2.7"),
            (3, "192.0.2.7"),
        ]
    )
    pii_df = find_pii(with_conflicting_columns(docs_df, "pii"), detector)
    kinds = [
        (row.doc_id, [span.kind for span in row.pii if span.is_base])
        for row in pii_df.collect()
    ]
    assert_same_rows(
        kinds, [(None, []), (1, []), (2, ["email"]), (3, ["ip"]), (3, ["ip"])]
    )
    assert_columns_preserved(pii_df)
    assert_same_rows(
        redact_pii(docs_df.limit(2), detector).select("text"), [(None,), ("",)]
    )
    assert find_pii(documents([]), detector).count() == 0


def test_fit_detector_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_detector(generate_synthetic_examples(spark, 0))
