"""Convert conversations into training examples, one per assistant turn.

An example is the conversation up to and including a reply, and the loss covers only that reply:

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>

A role without dedicated markers is formatted as `[ROLE]name[/ROLE]text[/TURN]`. Marker-like sequences
in texts and role names are escaped with an extra backslash after the opening bracket. Every marker in an
example therefore comes from the template, and `parse_turns` recovers the conversation exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_or_empty

BOS_TOKEN = "<s>"
ASSISTANT_ROLE = "assistant"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT_ROLE: ("[REPLY]", "</s>"),
}
NAME_START = "[ROLE]"
NAME_END = "[/ROLE]"
TURN_END = "[/TURN]"

_OPENING_MARKERS = [*(opener for opener, _ in ROLE_MARKERS.values()), NAME_START]
_CLOSING_MARKERS = [*(closer for _, closer in ROLE_MARKERS.values()), TURN_END]
_MARKER_SUFFIX_PATTERN = "|".join(
    re.escape(marker[1:])
    for marker in (BOS_TOKEN, NAME_END, *_OPENING_MARKERS, *_CLOSING_MARKERS)
)


def expand_replies(
    conversations: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Return one example per assistant turn: `conv_id`, `n_turns`, `is_whole`, `text`, `loss_start`, `loss_end`.

    The loss mask is the zero-based code point range [`loss_start`, `loss_end`), which covers the
    escaped reply without its markers. `is_whole` flags the example that contains every turn.

    Input rows (`conv_id`, `turn`, `role`, `text`) are ordered by turn (nulls last), then by role and escaped text.
    Duplicate rows are kept as separate turns, a null role or text is treated as empty, and rows with a null
    `conv_id` form one conversation. Each conversation is formatted once and its examples are streamed from
    the result, so a task only needs memory for the longest example.

    Args:
        keep_unanswered: If a conversation doesn't end in a reply, also emit the full conversation with
            an empty loss mask, so that no turn is dropped.
    """
    # Shuffle and sort only the escaped text. Markers and lengths are added afterwards.
    role, body = F.col("role"), F.col("body")
    turns = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        escape(text_or_empty()).alias("body"),
    ).repartition("conv_id")
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, body
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reply = role == ASSISTANT_ROLE
    is_whole = F.col("is_whole")
    turns_with_offsets = turns.withColumns(
        {
            "n_turns": F.count("*").over(cumulative_window),
            "end": F.sum(F.length(body) + F.length(_format_turn(role, F.lit("")))).over(
                cumulative_window
            )
            + len(BOS_TOKEN),
            "is_whole": F.lead(role).over(turn_window).isNull(),
        }
    )
    loss_end = F.col("end") - F.when(
        is_reply, len(ROLE_MARKERS[ASSISTANT_ROLE][1])
    ).otherwise(0)
    loss_start = loss_end - F.when(is_reply, F.length(body)).otherwise(0)
    example = F.struct(
        "n_turns",
        "is_whole",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    formatted = turns_with_offsets.groupBy("conv_id").agg(
        F.concat(
            F.lit(BOS_TOKEN), _concat_in_turn_order(_format_turn(role, body))
        ).alias("whole"),
        F.collect_list(F.when(is_reply | (is_whole & keep_unanswered), example)).alias(
            "examples"
        ),
    )
    return formatted.select("conv_id", "whole", F.inline("examples")).select(
        "conv_id",
        "n_turns",
        "is_whole",
        F.left("whole", "end").alias("text"),
        "loss_start",
        "loss_end",
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the examples, for reconciliation with the source.

    `n_turns` and `turns_sha256` cover the role and text of every turn in the `is_whole` example, each followed
    by a newline. `loss_chars` and `loss_sha256` cover the unescaped text of all loss masks, in order.
    `formatted_chars` is the total length of all examples.
    """
    parsed = examples.select(
        "conv_id",
        "n_turns",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        extract_loss_text().alias("trained"),
        F.length("text").alias("chars"),
    )
    per_conversation = parsed.groupBy("conv_id").agg(
        F.first("turns", ignorenulls=True).alias("turns"),
        _concat_in_turn_order(F.col("trained")).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return per_conversation.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    """Escape the template markers in `text`, leaving everything else unchanged."""
    return _rewrite_brackets(
        text, rf"[<\[](?=\\*+(?:{_MARKER_SUFFIX_PATTERN}))", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return _rewrite_brackets(
        text, rf"([<\[])\\(?=\\*+(?:{_MARKER_SUFFIX_PATTERN}))", "$1"
    )


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def parse_turns(example: Column) -> Column:
    """Parse a formatted example into an array of (`role`, `text`) structs, one per turn."""
    pieces = F.split(
        F.substr(example, F.lit(len(BOS_TOKEN) + 1)),
        "|".join(map(re.escape, _CLOSING_MARKERS)),
    )
    return F.transform(F.filter(pieces, lambda piece: piece != ""), _parse_turn)


def _rewrite_brackets(text: Column, pattern: str, replacement: str) -> Column:
    """Apply the regex only to texts with a bracket. Most have none, and a byte search avoids decoding them."""
    return F.when(
        text.contains("<") | text.contains("["),
        F.regexp_replace(text, pattern, replacement),
    ).otherwise(text)


def _parse_turn(piece: Column) -> Column:
    def strip_prefix(marker: str) -> Column:
        return F.substr(piece, F.lit(len(marker) + 1))

    def build_turn(role: Column, body: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    known_role_cases = [
        F.when(piece.startswith(opener), build_turn(F.lit(role), strip_prefix(opener)))
        for role, (opener, _) in ROLE_MARKERS.items()
    ]
    custom_role_turn = build_turn(
        F.substring_index(strip_prefix(NAME_START), NAME_END, 1),
        F.substring_index(piece, NAME_END, -1),
    )
    return F.coalesce(*known_role_cases, custom_role_turn)


def _format_turn(role: Column, body: Column) -> Column:
    known_role_cases = [
        F.when(role == name, F.concat(F.lit(markers[0]), body, F.lit(markers[1])))
        for name, markers in ROLE_MARKERS.items()
    ]
    return F.coalesce(
        *known_role_cases,
        F.concat(
            F.lit(NAME_START), escape(role), F.lit(NAME_END), body, F.lit(TURN_END)
        ),
    )


def _concat_in_turn_order(text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("n_turns", text.alias("text"))))["text"],
        "",
    )
