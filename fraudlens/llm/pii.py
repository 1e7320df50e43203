"""PII detection and redaction using gradient boosting over candidate spans.

Strictly formatted emails, IP addresses, card and phone numbers (base spans) are always selected. In addition,
high-recall patterns generate overlapping candidates, which boosted trees score on format and context. Candidates
that meet their kind's calibrated threshold are selected in descending order of probability. The corpus is
read once, with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import named
from fraudlens.functions.numbers import deterministic_uniform
from fraudlens.llm.boosting import BoostedTrees, fit_trees
from fraudlens.llm.pii_candidates import (
    KINDS,
    find_base_spans,
    find_candidates,
    features,
    find_candidate_lines,
)
from fraudlens.llm.pii_examples import invented_example
from fraudlens.llm.rows import valid_utf8_text, with_computed_columns

HOLDOUT_FRACTION = 0.25
_SCORING_BATCH_SIZE = 10_000

_SPAN_SCHEMA = "kind: string, start: int, end: int"
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]

# (kind, start, end, probability, is_base)
Finding = tuple[str, int, int, float, bool]


@dataclass(frozen=True)
class Detector:
    """A fitted boosted-tree model and the redaction probability threshold for each PII kind."""

    model: BoostedTrees
    thresholds: Mapping[str, float]

    def findings(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the base spans and selected candidates for each text, sorted by start offset and then kind."""
        lines_by_text = [list(find_candidate_lines(text)) for text in texts]
        candidates = (
            (idx, span)
            for idx, lines in enumerate(lines_by_text)
            for line in lines
            for span in find_candidates(texts[idx], *line)
        )
        predictions_by_text: list[list[Finding]] = [[] for _ in texts]
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            probabilities = self.model.probabilities(
                np.array([features(texts[idx], span) for idx, span in batch])
            )
            for (idx, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    predictions_by_text[idx].append((*span, probability, False))
        return [
            _select_spans(
                len(text),
                [
                    (*span, 1.0, True)
                    for line in lines
                    for span in find_base_spans(text, *line)
                ],
                predictions,
            )
            for text, lines, predictions in zip(
                texts, lines_by_text, predictions_by_text
            )
        ]


def _select_spans(
    text_length: int, base_spans: list[Finding], predictions: list[Finding]
) -> list[Finding]:
    """Select all base spans, plus each prediction that adds coverage and overlaps no higher-scoring selected one."""
    uncovered, base, predicted = b"\0", b"\1", b"\2"
    coverage = bytearray(text_length if predictions or base_spans else 0)
    selected = list(base_spans)
    for _, start, end, _, _ in base_spans:
        coverage[start:end] = base * (end - start)
    for finding in sorted(predictions, key=lambda span: (-span[3], span[1], -span[2])):
        _, start, end, _, _ = finding
        if uncovered in coverage[start:end] and predicted not in coverage[start:end]:
            coverage[start:end] = predicted * (end - start)
            selected.append(finding)
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate synthetic texts with ground-truth ``spans``, in the schema that ``fit_detector`` expects."""

    def generate_batch(seeds: pa.Array) -> list[pa.Array]:
        texts, spans = zip(*map(invented_example, seeds.to_pylist()))
        return [
            pa.array(texts, pa.string()),
            pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
        ]

    seeds = F.concat_ws("/", F.lit(seed), "id")
    return with_computed_columns(
        spark.range(num_rows),
        seeds,
        f"text string, spans array<struct<{_SPAN_SCHEMA}>>",
        generate_batch,
        ["id"],
    )


def _lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold in [0.5, 0.99] that meets ``precision`` on held-out data, or 0.99 if none does."""
    thresholds = np.linspace(0.5, 0.99, 50)
    passing = (
        t
        for t in thresholds
        if labels[probabilities >= t].sum() >= precision * (probabilities >= t).sum()
    )
    return float(next(passing, thresholds[-1]))


def fit_detector(
    labelled: DataFrame, max_candidates: int = 30_000, precision: float = 0.95
) -> Detector:
    """Fit a detector on ``text`` and ground-truth ``spans`` (kind, start, end). Only exact matches are positives.

    The trees are fitted on a hash-based sample of at most ``max_candidates`` candidates. Candidates from a quarter
    of the texts are held out to calibrate the probabilities and tune each kind's threshold for ``precision``.
    """

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        candidates = [
            [
                (span, features(text, span))
                for line in find_candidate_lines(text)
                for span in find_candidates(text, *line)
            ]
            for text in texts.to_pylist()
        ]
        fields = [
            ("span", pa.struct(_SPAN_FIELDS)),
            ("features", pa.list_(pa.float64())),
        ]
        return [pa.array(candidates, pa.list_(pa.struct(fields)))]

    true_spans = F.col("spans").cast(f"array<struct<{_SPAN_SCHEMA}>>")
    texts = labelled.select(
        "text",
        true_spans,
        deterministic_uniform("held out", F.col("text")).alias("draw"),
    )
    schema = (
        f"found array<struct<span: struct<{_SPAN_SCHEMA}>, features: array<double>>>"
    )
    featurized = with_computed_columns(
        texts, valid_utf8_text(), schema, featurize_batch, ["text"]
    ).select("*", F.inline("found"))
    label = F.coalesce(F.array_contains("spans", F.col("span")), F.lit(False)).alias(
        "label"
    )
    keyed = featurized.select(
        "features", "draw", label, F.xxhash64("draw", "span").alias("key")
    )
    sample = keyed.orderBy("key").limit(max_candidates).toArrow()

    labels = sample["label"].to_numpy()
    is_holdout = sample["draw"].to_numpy() < HOLDOUT_FRACTION
    if len(set(labels[is_holdout])) < 2 or len(set(labels[~is_holdout])) < 2:
        raise ValueError(
            "There are too few labelled texts: both right and wrong candidates are needed."
        )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    model = fit_trees(feature_matrix[~is_holdout], labels[~is_holdout]).calibrated(
        feature_matrix[is_holdout], labels[is_holdout]
    )
    probabilities = model.probabilities(feature_matrix)
    kind_masks = feature_matrix[:, : len(KINDS)].T.astype(bool) & is_holdout
    thresholds = [
        _lowest_threshold(probabilities[mask], labels[mask], precision)
        for mask in kind_masks
    ]
    return Detector(model, dict(zip(KINDS, thresholds)))


def find_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``pii`` column with the spans found in the full ``text``: kind, start, end, probability and ``is_base``.

    Offsets are in code points, end-exclusive. Base spans of different kinds may overlap. Null or empty text has
    no spans. Each input row yields one output row, so duplicates are preserved and empty input stays empty.
    """
    spans_type = pa.list_(
        pa.struct(
            [*_SPAN_FIELDS, ("probability", pa.float64()), ("is_base", pa.bool_())]
        )
    )
    schema = f"pii array<struct<{_SPAN_SCHEMA}, probability: double, is_base: boolean>>"

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(detector.findings(texts.to_pylist()), spans_type)]

    return with_computed_columns(docs, valid_utf8_text(), schema, detect_batch)


def _mask_spans(text: str, findings: list[Finding]) -> str:
    parts, offset = [], 0
    for kind, start, end, _, _ in findings:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def redact_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace the spans found by ``find_pii`` with placeholders such as ``[EMAIL]``, merging overlapping spans.

    The columns are preserved, and ``n_chars`` is recomputed if present. Null text stays null.
    """

    def redact_batch(batch: pa.Array) -> list[pa.Array]:
        texts = batch.to_pylist()
        findings = detector.findings([text or "" for text in texts])
        return [
            pa.array(
                [
                    text and _mask_spans(text, spans)
                    for text, spans in zip(texts, findings)
                ],
                pa.string(),
            )
        ]

    redacted = with_computed_columns(
        docs, F.make_valid_utf8("text"), "text string", redact_batch
    )
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return redacted.select(*map(named, docs.columns))
