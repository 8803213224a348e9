"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from billferry.llm.chat import (
    CHAT_MARKUP,
    ChatTemplate,
    Role,
    format_conversations,
    format_turns,
)
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import get_final_plan, rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_loss_applies_only_to_assistant_text(frame):
    turns = frame(
        TURNS_SCHEMA,
        (1, 2, "assistant", "Four."),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "2 + 2?"),
    )
    formatted = format_conversations(
        with_conflicting_columns(turns).selectExpr("*", "7 AS position", "7 AS state")
    )
    (row,) = formatted.collect()
    assert row.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2 + 2?<|im_end|>\n"
        "<|im_start|>assistant\nFour.<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["Four."]
    assert (row.n_turns, row.first_violation, row.complete) == (3, None, True)
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas")
        if node in get_final_plan(formatted)
    ]


def test_state_machine_finds_first_invalid_transition(frame):
    expected = {
        "system user assistant tool tool assistant": (None, True),
        "user assistant user": (None, False),
        "assistant": (0, True),
        "user user assistant assistant": (1, True),
        "user assistant system": (2, False),
        "user narrator assistant": (1, True),
    }
    rows = [
        (conv_id, *turn, "")
        for conv_id, roles in enumerate(expected)
        for turn in enumerate(roles.split())
    ]
    actual = (
        format_conversations(frame(TURNS_SCHEMA, *rows))
        .orderBy("conv_id")
        .select("first_violation", "complete")
    )
    assert rows_of(actual) == list(expected.values())


def test_state_machine_matches_reference_on_all_short_conversations(frame):
    allowed_transitions = {
        None: "system user",
        "system": "user",
        "user": "assistant",
        "assistant": "user tool",
        "tool": "assistant tool",
    }
    roles = ("system", "user", "assistant", "tool", "narrator")
    conversations = [
        turns for length in range(1, 6) for turns in product(roles, repeat=length)
    ]

    def validate_turns(turns):
        transitions = enumerate(pairwise((None, *turns)))
        violations = (
            position
            for position, (state, role) in transitions
            if role not in allowed_transitions.get(state, "").split()
        )
        return next(violations, None), turns[-1] == "assistant"

    rows = [
        (conv_id, *turn, "")
        for conv_id, turns in enumerate(conversations)
        for turn in enumerate(turns)
    ]
    actual = (
        format_conversations(frame(TURNS_SCHEMA, *rows))
        .orderBy("conv_id")
        .select("first_violation", "complete")
    )
    assert rows_of(actual) == list(map(validate_turns, conversations))


def test_adversarial_roles_and_texts_round_trip(frame):
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_",
        "end|>",
        "␛",
        "2;",
        "\n",
        "\\",
        "😀",
    ]
    texts = ["".join(triple) for triple in product(fragments, repeat=3)] + [
        "",
        prose(50_000, 0),
    ]
    turns = [(texts[-3 - index % 100], text) for index, text in enumerate(texts)]
    formatted = format_conversations(
        frame(TURNS_SCHEMA, *((1, index, *turn) for index, turn in enumerate(turns)))
    )
    text, parsed_turns = formatted.select(
        "text", CHAT_MARKUP.read_turns(F.col("text"))
    ).first()
    assert [tuple(turn) for turn in parsed_turns] == turns
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)


def test_handles_nulls_ties_and_duplicate_rows(frame):
    rows = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        *[(None, 5, "user", "a")] * 2,
        (None, 0, None, None),
    ]
    formatted = format_conversations(frame(TURNS_SCHEMA, *rows))
    conv_id, parsed_turns = formatted.select(
        "conv_id", CHAT_MARKUP.read_turns(F.col("text"))
    ).first()
    assert conv_id is None
    assert [tuple(turn) for turn in parsed_turns] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_skewed_conversation_is_validated_and_split_into_parts(spark, configure):
    configure(
        {
            SKEW_THRESHOLD_SETTING: "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    role_expr = "IF(id % 2 = 0 OR id = 401, 'user', 'assistant') AS role"
    turns = spark.range(502).selectExpr(
        "IF(id < 500, NULL, 1) AS conv_id",
        "id AS turn",
        role_expr,
        "string(id) AS text",
    )
    assert sorted(
        rows_of(format_turns(turns).where("NOT allowed").select("position"))
    ) == [(401,), (402,)]
    parts = (
        format_conversations(turns, turns_per_row=200)
        .where("conv_id IS NULL")
        .orderBy("part")
    )
    parsed_texts = rows_of(parts.select(CHAT_MARKUP.read_turns(F.col("text"))["text"]))
    assert parsed_texts == [
        ([str(index) for index in range(start, min(start + 200, 500))],)
        for start in (0, 200, 400)
    ]


def test_custom_template(frame):
    roles = {"q": Role(then=("a",)), "a": Role(then=(), trained=True, final=True)}
    template = ChatTemplate("[turn]", "[/turn]", ("q",), roles, train_on_turn_end=True)
    (row,) = format_conversations(
        frame(TURNS_SCHEMA, (1, 0, "q", "[/turn]"), (1, 1, "a", "no")), template
    ).collect()
    assert row.text == "[turn]q\n␛2;[/turn]\n[turn]a\nno[/turn]\n"
    assert [segment.text for segment in row.segments if segment.loss] == [
        "no",
        "[/turn]\n",
    ]
    for invalid_fields in (
        {"turn_end": "###"},
        {"turn_end": ""},
        {"opening_roles": ("nobody",)},
    ):
        with pytest.raises(ValueError):
            replace(template, **invalid_fields)


def test_empty_input_returns_no_rows(frame):
    assert format_conversations(frame(TURNS_SCHEMA)).isEmpty()
