"""Test helpers for generating synthetic text and checking column name conflicts."""

from random import Random

from pyspark.sql import functions as F

_FUNCTION_WORDS = "the of and to in is".split()


def make_words(seed, count):
    rng = Random(seed)

    def make_word(position):
        return (
            rng.choice(_FUNCTION_WORDS)
            if position % 4 == 1
            else "".join(rng.choices("aeioulmnrst", k=6))
        )

    return [make_word(position) for position in range(count)]


def make_text(seed, count=80):
    return " ".join(make_words(seed, count))


def with_conflicting_columns(df, *names):
    """Add a map column, plus string columns with the given names, common internal names and a dotted name."""
    extra_cols = [
        F.lit("mine").alias(name)
        for name in ("row", "count", "a.b", "carried_0", *names)
    ]
    return df.select("*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags"))


def assert_columns_preserved(df, *names):
    for row in df.collect():
        assert [row[name] for name in ("row", "count", "a.b", "carried_0", *names)] == [
            "mine"
        ] * (4 + len(names))
        assert row["tags"] == {"k": 1}
