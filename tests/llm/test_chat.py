"""Tests for chat formatting. The conversations defined here are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from tests.llm.support import read_sample_rows
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.chat import (
    audit_examples,
    expand_replies,
    parse_turns,
    extract_loss_text,
)
from tillhouse.llm.corpus import read_table
from tillhouse.operators.frames import create_literal_df


def conversations(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def sha256_hex(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_each_reply_yields_one_example_with_loss_on_that_reply_only(spark):
    turns = [
        ("system", "S"),
        ("user", "😀"),
        ("assistant", "A</s>"),
        ("tool", "T"),
        ("assistant", "B"),
        ("user", "U"),
    ]
    examples = expand_replies(
        conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    ).orderBy("n_turns")
    first_example = r"<s>[SYS]S[/SYS][INST]😀[/INST][REPLY]A<\/s></s>"
    assert [
        (row.text, row.text[row.loss_start : row.loss_end])
        for row in examples.collect()
    ] == [
        (first_example, r"A<\/s>"),
        (first_example + "[ROLE]tool[/ROLE]T[/TURN][REPLY]B</s>", "B"),
    ]


def test_texts_and_roles_containing_template_markers_round_trip(spark):
    rng = Random(0)
    fragments = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "[/TURN]"]
    fragments += ["[", "<", "\\", "/", "s>", "SYS]", "$1", "\n"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", "system", random_text()]), random_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    examples = expand_replies(conversations(spark, rows))
    parsed_rows = examples.select(
        "conv_id", "n_turns", parse_turns(F.col("text")), extract_loss_text()
    ).collect()
    assert len(parsed_rows) == sum(role == "assistant" for _, _, role, _ in rows)
    for conv_id, n_turns, turns, loss_text in parsed_rows:
        assert (
            list(map(tuple, turns)) == chats[conv_id][:n_turns]
            and ("assistant", loss_text) == turns[-1]
        )


def test_sample_audit_matches_the_source(spark, samples):
    chats = defaultdict(list)
    for row in sorted(
        read_sample_rows(samples, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    ):
        chats[row["conv_id"]].append((row["role"], row["text"]))
    expected = []
    for conv_id, turns in chats.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        lines = [f"{role}\n{text}\n" for role, text in turns]
        expected.append(
            (conv_id, len(turns), sha256_hex(lines), len(replies), sha256_hex(replies))
        )
    audit_df = audit_examples(
        expand_replies(
            read_table(spark, samples, "conversations"), keep_unanswered=True
        )
    )
    assert collect_sorted_rows(audit_df.drop("formatted_chars")) == expected


def test_formatting_and_audit_share_one_shuffle(spark, samples):
    audit_df = audit_examples(
        expand_replies(read_table(spark, samples, "conversations"))
    )
    assert get_physical_plan(audit_df).count("hashpartitioning") == 1


def test_handles_edge_case_rows(spark):
    long_text = "\\" * 200_000 + "[" * 200_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 0, None, None),
        *[(None, 1, "user", text) for text in "baa"],
    ]
    chats = conversations(spark, [*rows, (2, 0, "user", "")]).withColumns(
        {"piece": F.lit(1), "n_turns": F.lit(1)}
    )
    lines = ["\n\n", "user\na\n", "user\na\n", "user\nb\n", f"assistant\n{long_text}\n"]
    assert collect_sorted_rows(
        audit_examples(expand_replies(chats, keep_unanswered=True)).drop(
            "formatted_chars"
        )
    ) == [
        (2, 1, sha256_hex("user\n\n"), 0, sha256_hex("")),
        (None, 5, sha256_hex(lines), len(long_text), sha256_hex(long_text)),
    ]
    assert audit_examples(expand_replies(chats.limit(0))).isEmpty()
