"""Threshold-based document quality rules, compiled into a single projection of built-in functions.

Evaluation needs no shuffle and no Python UDFs. Words are delimited by ASCII whitespace.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import evaluate_once, let
from fraudlens.llm.rows import pack_columns, text_or_empty, unpack_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 3

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "als auf das dem den der die ein eine für in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les pour que qui un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """Bounds on a quality metric. A document fails if its metric is out of bounds; a null metric always passes."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, measures: Mapping[str, Column]) -> Column:
        """Return a non-null boolean column that is true where the rule fails."""
        if self.measure not in measures:
            raise ValueError(
                f"Rule {self.name} needs one of the measures {', '.join(measures)}."
            )
        value = measures[self.measure]
        return F.coalesce(
            (value < F.lit(self.at_least)) | (value > F.lit(self.at_most)), F.lit(False)
        )


# Minimum requirements for a usable document of any type.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "repeat_word_ratio", at_most=0.5),
)

PROSE_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", at_least=2, at_most=15),
    Rule("many_symbols", "symbol_ratio", at_most=0.25),
    Rule("few_letters", "letter_ratio", at_least=0.5),
    Rule("shouting", "upper_case_ratio", at_most=0.5),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.01),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.5),
    Rule("bullet_list", "bullet_line_ratio", at_most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", at_most=0.5),
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count(items: Column, predicate) -> Column:
    return F.size(F.filter(items, predicate))


def _count_chars_in_class(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting keeps this fast on very long texts."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram["content"] == prev_ngram["content"]) | (
                ngram["content"] == next_ngram["content"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram)
    )
    return F.when(
        F.size(words) >= REPEAT_WINDOW,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality metrics, splitting the text only once."""
    stop_words = sorted(
        {word for words in STOP_WORDS.values() for word in words.split()}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_chars_in_class(text, "#*$%&|<>"),
            "n_non_letters": _count_chars_in_class(text, r"\p{N}\p{P}\p{S}"),
            "n_upper_case": _count_chars_in_class(text, r"\p{Lu}"),
            "n_stop_words": _count(
                words,
                lambda word: word.isin(*stop_words, *map(str.capitalize, stop_words)),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count(
                lines,
                lambda line: F.left(F.ltrim(line), F.lit(2)).isin("- ", "* ", "• "),
            ),
            "n_ellipsis_lines": _count(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _quality_metrics(counts: Column, lang: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(counts[numerator], counts[denominator])

    return {
        **{name: counts[name] for name in COUNT_COLUMNS},
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "letter_ratio": 1 - ratio("n_non_letters", "word_chars"),
        "upper_case_ratio": ratio("n_upper_case", "word_chars"),
        "stop_word_ratio": F.when(
            lang.isin(*STOP_WORDS), ratio("n_stop_words", "n_words")
        ),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }


def _evaluate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    counts_df = pack_columns(
        docs,
        lang=lang.cast("string"),
        counts=evaluate_once(text_counts(text_or_empty())),
    )
    metrics = _quality_metrics(F.col("counts"), F.col("lang"))
    broken_rules = F.array(
        *[F.when(rule.is_broken(metrics), rule.name) for rule in rules]
    ).cast("array<string>")
    return counts_df.withColumn("broken", F.array_compact(broken_rules))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for the full ``text``, ``broken_rules``, and ``kept`` (true if all rules pass).

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    in trigrams that occur more than once. Null text is treated as empty: its counts are 0 and its ratios
    are null. The stop word rule applies only where ``lang`` is in ``STOP_WORDS``, and matches stop words from
    all of those languages. Rows are evaluated independently, so duplicates are preserved and empty input
    gives empty output.
    """
    counts = {name: F.col("counts")[name] for name in COUNT_COLUMNS}
    return unpack_columns(
        _evaluate_rules(docs, rules),
        **counts,
        broken_rules=F.col("broken"),
        kept=F.size("broken") == 0,
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES
) -> DataFrame:
    """Return the rows that pass all rules, unchanged. See ``evaluate_quality``."""
    return unpack_columns(_evaluate_rules(docs, rules).filter(F.size("broken") == 0))
