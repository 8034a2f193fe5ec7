"""Tests for chat formatting and round-trip parsing. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventweir.llm.chat import (
    DEFAULT_TEMPLATE,
    format_conversations,
    parse_formatted_conversations,
    validate_conversations,
)
from tests.feeds import collect_sorted_rows
from tests.llm.corpora import table

TAGGED_TEMPLATE = replace(
    DEFAULT_TEMPLATE,
    turn_start="<|go|>",
    text_start="\n",
    turn_end="<|stop|>",
    escapes={"<|": "L"},
)
FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "Assistant: ",
    "</turn>",
    "</turn",
    "\n",
    "S",
    "E",
    "L",
    "<",
    "|",
    "<|stop|>",
    "é",
]
texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def make_conversations_df(spark, rows):
    extra_columns = {
        name: F.lit("extra") for name in ("state", "loss", "place", "tie", "_piece")
    }
    return table(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).withColumns(extra_columns)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | texts, texts)))
def test_turns_round_trip_and_control_strings_are_escaped(template, turns):
    segments = [template.segments(*turn) for turn in turns]
    assert template.parse("".join(text for turn in segments for text, _ in turn)) == (
        turns,
        "",
    )
    assert not any(
        control in body for _, (body, _), _ in segments for control in template.escapes
    )


def test_segments_and_loss_flags(spark):
    turns_df = make_conversations_df(
        spark, [(1, 7, "assistant", r"\### no </turn>"), (1, 3, "user", "hi")]
    )
    assert collect_sorted_rows(
        format_conversations(turns_df, replace(DEFAULT_TEMPLATE, train_turn_end=True))
    ) == [
        (1, 0, 0, "### User: ", False, "asked"),
        (1, 0, 1, "hi", False, "asked"),
        (1, 0, 2, "</turn>\n", False, "asked"),
        (1, 1, 0, "### Assistant: ", False, "answered"),
        (1, 1, 1, r"\\\S no \E", True, "answered"),
        (1, 1, 2, "</turn>\n", True, "answered"),
    ]


def test_validates_role_order_across_partitions(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    role_orders = [
        "ua",
        "suaua",
        "uau",
        "a",
        "uuaa",
        "uasua",
        "uta",
        "ua" * 200,
        "ua" * 150 + "a" + "ua" * 50,
    ]
    rows = [
        (conv_id, turn, roles[role], "x")
        for conv_id, order in enumerate(role_orders)
        for turn, role in enumerate(order)
    ]
    segments_df = format_conversations(make_conversations_df(spark, rows[::-1]))
    results = [
        row[1:] for row in collect_sorted_rows(validate_conversations(segments_df))
    ]
    assert results[:7] == [
        (True, None),
        (True, None),
        (False, None),
        (False, 0),
        (False, 1),
        (False, 2),
        (False, 1),
    ]
    assert results[7:] == [(True, None), (False, 300)]
    assert (
        segments_df.select("conv_id", F.spark_partition_id())
        .filter("conv_id = 7")
        .distinct()
        .count()
        > 4
    )


def test_edge_case_rows_round_trip(spark):
    long_text = "é</turn>\n" * 200_000
    rows = [
        (None, None, "assistant", long_text),
        (None, -5, None, None),
        *[(None, 2, "assistant", "😀")] * 2,
    ]
    (parsed,) = parse_formatted_conversations(
        format_conversations(make_conversations_df(spark, rows))
    ).collect()
    assert parsed[:3] == (
        None,
        4,
        sha256(f"\n\nassistant\n😀\nassistant\n😀\nassistant\n{long_text}\n"),
    )
    assert (parsed.loss_chars, parsed.loss_sha256, parsed.valid) == (
        len(long_text) + 2,
        sha256(f"😀😀{long_text}"),
        False,
    )
    assert parse_formatted_conversations(
        format_conversations(make_conversations_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"turn_end": "\n"},
        {"turn_end": "###"},
        {"escapes": {"</turn>": "t"}},
        {"labels": {"a": "X", "b": "X"}},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, **change)
