"""Tests for chat formatting. All turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from txnlake.llm.chat import ChatTemplate, format_conversations, format_turns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PIPE_TEMPLATE = ChatTemplate(
    "<|start|>", ":", "<|end|>", "~", reserved=("<|endoftext|>",)
)


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_arbitrary_text_round_trips_and_loss_covers_only_assistant_turns(
    spark, template
):
    fragments = [
        template.opening,
        template.closing,
        template.escape,
        *template.reserved,
    ]
    fragments += [*"012#<>|:\né\U0001f600", "turn", "/", "start", " "]
    rng, chats = random.Random(0), {}

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    for conv_id in [None, *range(200)]:
        roles = rng.choices(
            ["user", "assistant", "assistant", None, generate_random_text()], k=5
        )
        chats[conv_id] = [
            (role, rng.choice([generate_random_text(), generate_random_text(), None]))
            for role in roles
        ]
    chats[200] = [("assistant", "long " * 200_000)]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"place": F.lit(0), "state": F.lit(0)}
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    result = format_conversations(turns_df, template).withColumns(
        {
            "read": template.parse(F.col("text")),
            "learned": F.transform(loss_texts, lambda text: template.unescaped(text)),
        }
    )
    for row in result.collect():
        expected_turns = [
            (role or "", text or "") for role, text in chats.pop(row.conv_id)
        ]
        assert [tuple(turn) for turn in row.read] == expected_turns
        assert row.learned == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert row.text == "".join(segment.text for segment in row.segments)
        assert row.text.count(template.closing.strip()) == len(expected_turns)
        assert template.reserved[0] not in row.text
    assert not chats


def test_state_machine_reports_first_role_order_violation(spark):
    expected_problems = {
        "user assistant user assistant": None,
        "system user assistant tool tool assistant": None,
        "assistant": "assistant in state start",
        "user user assistant assistant": "user in state asked",
        "user assistant system user assistant": "system in state answered",
        "user narrator assistant": "unknown role",
        "user assistant user": "ends in state asked",
    }
    rows = [
        (conv_id, turn, role, "hi")
        for conv_id, roles in enumerate(expected_problems)
        for turn, role in enumerate(roles.split())
    ]
    result = (
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert [row.problem for row in result] == list(expected_problems.values())
    assert [row.valid for row in result] == [
        problem is None for problem in expected_problems.values()
    ]


def test_orders_tied_duplicate_and_unnumbered_turns_deterministically(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    row = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).first()
    assert row.text == "".join(f"<turn>user\n{text}</turn>\n" for text in "aabz")


def test_breaks_turn_ties_by_full_text(spark):
    # Synthetic answers that differ only in their last character.
    texts = [f"{'the same opening ' * 20}{suffix}" for suffix in "abcdefgh"]
    turns_df = spark.createDataFrame(
        [(1, 0, "assistant", text) for text in texts[::-1]], TURNS_SCHEMA
    )
    segments = format_conversations(turns_df).first().segments
    assert [segment.text for segment in segments if segment.loss] == texts
    formatted_turns = format_turns(turns_df).orderBy("place").collect()
    assert [segment for row in formatted_turns for segment in row.segments] == segments


def test_validates_conversation_across_partition_boundaries(spark):
    role = F.when((F.col("id") % 2 == 0) | (F.col("id") == 300_001), "user").otherwise(
        "assistant"
    )
    turns_df = spark.range(400_000).select(F.lit(1), "id", role, F.lit("hi"))
    formatted_df = format_turns(turns_df.toDF("conv_id", "turn", "role", "text"))
    violations = formatted_df.filter("problem IS NOT NULL").collect()
    assert sorted(row.place.turn for row in violations) == [300_001, 300_002]


def test_loss_can_include_closing_marker(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "assistant", "b")], TURNS_SCHEMA
    )
    row = format_conversations(turns_df, ChatTemplate(loss_on_closing=True)).first()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "b",
        "</turn>\n",
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "change", [{"opening": "###"}, {"escape": "<"}, {"closing": "\n"}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(ChatTemplate(), **change)
