"""Chat formatting in windows that fit a token budget, with built-in functions only.

Prefix sums of the turns' tokens decide where windows end, always between turns. Every later window of a
conversation starts with its system turn, or is marked, and repeats a little history. Those repeats are
context only: each assistant text lies under the loss mask exactly once.

No task gets a whole conversation, unless it is short. The sums are taken in slices, and windows are
packed in sections of ``SECTION_BUDGETS`` budgets, each of which is sent the history that it may need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import evaluate_once, let
from fraudlens.llm.rows import text_or_empty, make_keys_unique
from fraudlens.operators.ordered import (
    running_first,
    compute_running_aggregates,
    running_sum,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# What the template adds to a turn: two markers, the role and two line breaks.
TEMPLATE_TOKENS = 5

BUDGETS_PER_SECTION = 32


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left. Nothing else changes."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The reverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def estimate_token_count(text: Column) -> Column:
    """About as many pieces as a subword vocabulary makes: up to six letters, three digits or one other sign."""
    return F.regexp_count(text, F.lit(r" ?\p{L}{1,6}| ?\p{N}{1,3}| ?\S|\s{1,4}"))


def _render_turns_with_offsets(
    turns: DataFrame, tokens: Column, budget: int
) -> DataFrame:
    """Each turn, rendered, with its place, its token and character offsets, and its conversation's system turn."""
    role = text_or_empty("role")
    text = text_or_empty()
    header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    rendered = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        F.xxhash64("conv_id", "turn").alias("identity"),
        F.length(header).alias("header_chars"),
        F.concat(header, escape(text), F.lit(TURN_END)).alias("rendered"),
        (F.greatest(tokens, F.lit(0)) + TEMPLATE_TOKENS).cast("bigint").alias("tokens"),
    )
    # A system turn beyond the budget fits beside no other, so only its size is handed on.
    system = F.struct(
        F.when(F.col("tokens") <= budget, F.col("rendered"))
        .otherwise("")
        .alias("rendered"),
        "tokens",
    )
    nothing = F.struct(
        F.lit("").alias("rendered"), F.lit(0).cast("bigint").alias("tokens")
    )
    return compute_running_aggregates(
        make_keys_unique(rendered, "identity"),
        ["conv_id"],
        ["unnumbered", "turn", "role", "identity"],
        stored=True,
        place=running_sum(F.lit(1)).before_row(),
        start=running_sum(F.col("tokens")).before_row(),
        offset=running_sum(F.length("rendered")).before_row(),
        system=running_first(
            F.when(F.col("role") == "system", system).otherwise(nothing)
        ),
    )


def _group_into_sections(
    placed: DataFrame, budget: int, history_tokens: int
) -> DataFrame:
    """The ordered ``turns`` that start in each section, after the ``borrowed`` ones that can be its history."""
    size = BUDGETS_PER_SECTION * budget
    home = F.floor(F.col("start") / size)
    reached = F.floor((F.col("start") + history_tokens) / size)
    fields = ("place", "start", "tokens", "offset", "header_chars", "role", "rendered")
    return (
        placed.withColumn("section", F.explode(F.sequence(home, reached)))
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("turns"),
            F.count_if(F.col("section") != home).cast("int").alias("borrowed"),
            F.first("system").alias("system"),
        )
    )


def _includes_system_turn(turn: Column, budget: int) -> Column:
    """Whether a window that opens with this turn has the system turn. A short one is worth going over budget."""
    system_tokens = F.col("system.tokens")
    return (
        (turn["place"] == 0)
        | (system_tokens + turn["tokens"] <= budget)
        | (system_tokens <= budget // 2)
    )


def _compute_window_spans(
    budget: int, history_tokens: int, history_turns: int
) -> Column:
    """Fill a section's windows greedily. Each has the index of its ``history``, ``first`` own turn and ``stop``."""
    turns = F.col("turns")
    system_tokens = F.col("system.tokens")

    def end(index: Column) -> Column:
        return turns[index]["start"] + turns[index]["tokens"]

    def opened_at(first: Column) -> Column:
        has_system = _includes_system_turn(turns[first], budget)
        lead_tokens = F.when(has_system, system_tokens).otherwise(0)
        # History begins after the system turn, and must leave room for that and for the first own turn.
        earliest_start = F.greatest(
            system_tokens,
            turns[first]["start"] - history_tokens,
            end(first) + lead_tokens - budget,
        )
        recent = F.sequence(F.greatest(first - history_turns, F.lit(0)), first)
        history = F.array_min(
            F.filter(
                recent,
                lambda at: (at == first) | (turns[at]["start"] >= earliest_start),
            )
        )
        limit = F.greatest(turns[history]["start"] - lead_tokens, F.lit(0)) + budget
        return F.struct(
            history.alias("history"),
            first.alias("first"),
            limit.alias("limit"),
            has_system.alias("has_system"),
        )

    def take(windows: Column, index: Column) -> Column:
        last = F.element_at(windows, -1)
        # A turn that can have the system turn never joins a window without it.
        fits = (end(index) <= last["limit"]) & (
            last["has_system"] | ~_includes_system_turn(turns[index], budget)
        )
        return F.when(fits, windows).otherwise(
            F.array_append(windows, opened_at(index))
        )

    def closed(windows: Column) -> Column:
        def stop(number: Column) -> Column:
            return F.coalesce(F.get(windows, number + 1)["first"], F.size(turns))

        return F.transform(
            windows, lambda window, number: window.withField("stop", stop(number))
        )

    fields = "history: int, first: int, limit: bigint, has_system: boolean"
    opening = F.array(opened_at(F.col("borrowed"))).cast(f"array<struct<{fields}>>")
    later = F.slice(F.sequence("borrowed", F.size(turns) - 1), 2, F.size(turns))
    return let(F.aggregate(later, opening, take), closed)


def _build_window(span: Column) -> Column:
    turns = F.col("turns")
    history = span["history"]
    first = span["first"]
    stop = span["stop"]
    shown = F.slice(turns, history + 1, stop - history)
    own = F.slice(turns, first + 1, stop - first)
    repeats_system = (
        span["has_system"]
        & (turns[history]["place"] > 0)
        & (F.col("system.tokens") > 0)
    )
    lead = F.when(repeats_system, F.col("system.rendered")).otherwise("")
    lead_tokens = F.when(repeats_system, F.col("system.tokens")).otherwise(0)

    def text_span(turn: Column) -> Column:
        at = F.length(lead) + turn["offset"] - turns[history]["offset"]
        end = at + F.length(turn["rendered"]) - len(TURN_END)
        return F.struct(
            (at + turn["header_chars"]).cast("int").alias("start"),
            end.cast("int").alias("end"),
        )

    return F.struct(
        turns[first]["place"].alias("first_turn"),
        (stop - first).alias("n_turns"),
        (first - history + repeats_system.cast("int")).alias("repeated_turns"),
        F.aggregate(
            shown, lead_tokens, lambda so_far, turn: so_far + turn["tokens"]
        ).alias("n_tokens"),
        F.concat(lead, F.array_join(shown["rendered"], "")).alias("text"),
        F.transform(
            F.filter(own, lambda turn: turn["role"] == "assistant"), text_span
        ).alias("loss_spans"),
        (~span["has_system"]).alias("lacks_system"),
    )


def format_chats(
    turns: DataFrame,
    budget: int = 2048,
    history_tokens: int = 512,
    history_turns: int = 4,
    tokens: Column | None = None,
) -> DataFrame:
    """Turn a table of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows.

    A window has its ``conv_id``, the place of its ``first_turn`` (from 0), ``n_turns`` of its own after
    ``repeated_turns`` of context, ``n_tokens``, the ``text``, and ``loss_spans`` in code points, the end
    excluded. ``tokens`` gives the length of a row's text, and is estimated by default. The turns are
    read several times, so they should come from a stored table.

    A turn is never cut: one that does not fit gets a window of its own, marked ``over_budget``. The system
    turn is the conversation's first turn, if it has that role. It is repeated wherever it fits beside the
    window's first own turn, and always if it takes at most half the budget. Other windows are marked
    ``lacks_system``, and their own turns are only such as do not fit beside it.

    Null roles and texts are empty, null turn numbers come last, and a null id is a conversation like any
    other. Rows with one turn number, repeated ones too, all count, ordered by role and then by a hash.
    Other columns are ignored, and no rows give no rows.
    """
    if not 0 <= history_tokens < budget or history_turns < 0:
        raise ValueError(
            "History must not be negative, and must be shorter than the budget."
        )
    placed = _render_turns_with_offsets(
        turns,
        estimate_token_count(text_or_empty()) if tokens is None else tokens,
        budget,
    )
    windows = F.transform(
        _compute_window_spans(budget, history_tokens, history_turns), _build_window
    )
    formatted = _group_into_sections(placed, budget, history_tokens).select(
        "conv_id", F.inline(windows)
    )
    return formatted.withColumn("over_budget", F.col("n_tokens") > budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse windows again: add their own ``turns`` as role and text, and the ``loss_text`` under their mask."""

    def parsed(turn: Column) -> Column:
        parts = F.split(F.substring(turn, len(TURN_START) + 1, F.length(turn)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def masked(span: Column) -> Column:
        return unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    pieces = F.array_remove(F.split("text", rf"\Q{TURN_END}\E"), "")
    own = F.filter(pieces, lambda _, place: place >= F.col("repeated_turns"))
    with_turns = windows.withColumn("turns", evaluate_once(F.transform(own, parsed)))
    return with_turns.withColumn(
        "loss_text", F.array_join(F.transform("loss_spans", masked), "")
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say when read back: counts and SHA-256 of its turns and its loss text.

    This is an audit, not part of formatting: a digest needs all text of a conversation in one row.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "first_turn", F.array_join(lines, "").alias("transcript"), "loss_text"
    )
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.transcript", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("parts.loss_text", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("bigint").alias("n_windows"),
    )
