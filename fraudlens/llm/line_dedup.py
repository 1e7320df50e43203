"""Removing repeated runs of lines by winnowing, with built-in functions only.

A *window* is a stretch of lines just long enough to count as a run. The line with the smallest hash in
each window is a fingerprint. That choice depends only on the window's content, so two copies of a run
are guaranteed to share one. Positions are joined on their fingerprints, which discards nearly all text
that is unique. The rest is extended to the left and right, and a stretch that matches an earlier one is
deleted; overlapping stretches add up to the whole run.

Extensions are matched by grouping them, not in pairs. So a line in a third of all documents costs one
row per occurrence, and cannot hide the earlier copy of a run that it belongs to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import evaluate_once, let
from fraudlens.llm.rows import (
    join_lookup,
    join_lookup_to_docs,
    passthrough_column,
    pack_columns,
    stage_side_table,
    unpack_columns,
)
from fraudlens.session import persisted

_DOCUMENT_KEY_COLUMNS = ("doc_order", "text_hash")
_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def _document_key() -> dict[str, Column]:
    return {
        "doc_order": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)),
        "text_hash": F.xxhash64("text"),
    }


def _hashed_lines(text: Column, min_words: int) -> Column:
    """The lines that are not blank, each with its number, two independent hashes and its words up to ``min_words``."""

    def described(line: Column, number: Column) -> Column:
        fields = F.struct(
            number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit("check"), line).alias("check"),
            F.size(F.split(line, r"\s+", min_words)).alias("words"),
        )
        return F.when(line != "", fields)

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )
    return F.array_compact(F.transform(trimmed, described))


def _line_windows(lines: Column, min_lines: int, min_words: int) -> Column:
    """Every stretch of up to ``min_lines`` lines that is a run: its ``minimum``, its content, and where it lies."""

    def window(start: Column, length: int) -> Column:
        members = [lines[start + step] for step in range(length)]
        ranked = [
            F.struct(line["hash"].alias("fingerprint"), line["number"].alias("number"))
            for line in members
        ]
        fields = F.struct(
            F.array_min(F.array(*ranked)).alias("minimum"),
            F.xxhash64(*[line["check"] for line in members]).alias("content"),
            members[0]["number"].alias("first"),
            F.coalesce(
                F.get(lines, start + length)["number"] - 1, members[-1]["number"]
            ).alias("last"),
        )
        is_run = F.lit(length == min_lines) | (
            sum(line["words"] for line in members) >= min_words
        )
        return F.when(start + length <= F.size(lines), F.when(is_run, fields))

    def from_line(_: Column, start: Column) -> Column:
        return F.array_compact(
            F.array(*[window(start, length) for length in range(1, min_lines + 1)])
        )

    return F.flatten(F.transform(lines, from_line))


def _winnow(windows: Column) -> Column:
    """One ``fingerprint`` per line that is a minimum, with its ``extensions``: the sorted windows that chose it."""

    def opens_group(own: Column, place: Column) -> Column:
        return F.when(
            ~own["minimum"].eqNullSafe(F.get(windows, place - 1)["minimum"]), place
        )

    def groups(starts: Column) -> Column:
        def group(start: Column, number: Column) -> Column:
            members = F.slice(
                windows,
                start + 1,
                F.coalesce(F.get(starts, number + 1), F.size(windows)) - start,
            )
            extensions = F.transform(
                members, lambda member: member.dropFields("minimum")
            ).alias("extensions")
            return F.struct(
                windows[start]["minimum"]["fingerprint"].alias("fingerprint"),
                extensions,
            )

        return F.transform(starts, group)

    return let(F.array_compact(F.transform(windows, opens_group)), groups)


def _fingerprint_documents(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Every document's fingerprints."""
    hashed = docs.select(
        *[value.alias(name) for name, value in _document_key().items()],
        evaluate_once(_hashed_lines(F.col("text"), min_words)).alias("lines"),
    )
    fingerprints = let(
        F.sort_array(_line_windows(F.col("lines"), min_lines, min_words)), _winnow
    )
    return hashed.select(*_DOCUMENT_KEY_COLUMNS, F.inline(fingerprints))


def _find_duplicate_lines(positions: DataFrame) -> DataFrame:
    """For each document that repeats a run, the ascending numbers of the lines to delete."""
    shared = stage_side_table(
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count"),
        "shared",
    )
    joined = join_lookup(positions, shared, "fingerprint", how="left_semi")
    extended = joined.select(
        *_DOCUMENT_KEY_COLUMNS, "fingerprint", F.inline("extensions")
    )

    place = F.struct(*_DOCUMENT_KEY_COLUMNS, "first")
    matches = extended.groupBy("fingerprint", "content").agg(
        F.min(place).alias("origin"), F.count("*").alias("count")
    )
    origins = stage_side_table(
        matches.filter(F.col("count") > 1).drop("count"), "origins"
    )
    later = join_lookup(
        extended, origins, "fingerprint", "content", how="inner"
    ).filter(place > F.col("origin"))
    lines = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    return stage_side_table(
        later.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(F.sort_array(lines).alias("deleted")),
        "deletions",
    )


def _remove_lines(text: Column, deleted: Column) -> Column:
    def between_deletions(lines: Column) -> Column:
        befores = F.array_prepend(deleted, -1)
        afters = F.array_append(deleted, F.size(lines))
        return F.flatten(
            F.zip_with(
                befores,
                afters,
                lambda left, right: F.slice(lines, left + 2, right - left - 1),
            )
        )

    return F.array_join(let(F.split(text, "\n"), between_deletions), "\n")


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Delete from each ``text`` every run of whole lines that came before; add ``removed_lines``.

    A run has at least ``min_lines`` lines or ``min_words`` words, so a short stock phrase alone stays.
    Earlier means in a document with a smaller ``doc_id``, or further up in the same one; the first copy
    of every line always stays. Lines are compared without the white space around them. Blank lines are
    passed over, and go with the line before them. ``n_chars``, if present, follows a changed text.

    Every row comes back, with an empty text if all of it was repeated. Null texts stay null and null ids
    come last. Texts that share an id are ordered by hash, and repeated rows are one document with one
    result. No rows give no rows.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    # Fingerprints follow from one scan, so those of a lost executor are simply made again.
    with persisted(_fingerprint_documents(docs, min_lines, min_words)) as positions:
        deletions = _find_duplicate_lines(positions)
    marked = join_lookup_to_docs(
        pack_columns(docs, **_document_key()), deletions, *_DOCUMENT_KEY_COLUMNS
    )
    deleted = F.col("deleted")
    text = passthrough_column("text")
    shortened = F.when(deleted.isNull(), text).otherwise(_remove_lines(text, deleted))
    results = {
        "text": F.col("text"),
        "removed_lines": F.zeroifnull(F.array_size(deleted)).cast("bigint"),
    }
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        results["n_chars"] = F.when(
            deleted.isNull(), passthrough_column("n_chars")
        ).otherwise(length)
    return unpack_columns(marked.withColumn("text", shortened), **results)
