"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from liftledger.llm.chat import format_conversations, format_pages, extract_loss_texts
from liftledger.llm.chat_template import ChatTemplate
from liftledger.llm.queries import chat_round_trip
from tests.llm.corpora import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formatting_applies_markers_escaping_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "Bye </s>"), (1, 0, "user", r"[INST] a\b")]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"page": lit(9), "segments": lit("mine")}
    )
    result = format_conversations(turns_df)
    (row,) = result.collect()
    assert (
        row.formatted
        == "<s><|user|>\n[\\INST] a\\\\b</s>\n<|assistant|>\nBye <\\/s></s>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Bye <\\/s>"]
    assert [segment.loss for segment in row.segments] == [False] * 5 + [True, False]
    assert not re.search(
        "Python|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("page_turns", [1024, 2])
def test_state_machine_validates_turn_order(spark, page_turns):
    cases = {
        "system user assistant tool assistant": (True, True, None),
        "user assistant user": (True, False, None),
        "assistant user": (False, False, 0),
        "user assistant user system user assistant": (False, False, 3),
        "user user": (False, False, 1),
    }
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    result = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), page_turns=page_turns
    ).collect()
    actual = [(row.valid, row.complete, row.first_error) for row in sorted(result)]
    assert actual == list(cases.values())


def test_arbitrary_rows_round_trip(spark):
    rng, template = random.Random(0), ChatTemplate()
    parts = [*template.controls, "<", "|", ">", "\\", "\n", "/s>", "😀", "$1", "ok"]

    def random_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    def random_role():
        return rng.choice(["user", "assistant", "assistant", None, random_text()])

    ids = [None, *range(40)]
    turns = [None, -3, *range(9)]
    rows = [
        (rng.choice(ids), rng.choice(turns), random_role(), random_text() or None)
        for _ in range(600)
    ]
    rows += rows[:20] + [(50, 0, "assistant", "é\\" * 100_000)]
    rows += [(51, turn, "assistant", str(turn)) for turn in range(3000)]
    result = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), page_turns=4
    ).select(
        "conv_id",
        template.parse(col("formatted")),
        extract_loss_texts(col("formatted"), col("loss_spans")),
    )
    actual = {
        conv_id: (parsed, loss_texts)
        for conv_id, parsed, loss_texts in result.collect()
    }
    assert set(actual) == {row[0] for row in rows}
    for conv_id, (parsed, loss_texts) in actual.items():
        expected = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        assert parsed == [turn[2:] for turn in expected]
        assert loss_texts == [
            text for *_, role, text in expected if role == "assistant"
        ]


def test_long_conversation_is_parsed_per_page_before_aggregation(spark):
    # Synthetic turns spanning three pages.
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é{turn}</s>")
        for turn in range(2500)
    ]
    result = chat_round_trip(make_df(spark, rows, TURNS_SCHEMA))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    conversation_plan, page_plan = plan.split("Aggregate [conv_id", 1)
    for expression in ("regexp_extract_all(", "regexp_replace(", "split("):
        assert expression in page_plan and expression not in conversation_plan

    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    loss_text = "".join(text for *_, role, text in rows if role == "assistant")
    (row,) = result.collect()
    assert row.turns_sha256 == sha256(transcript.encode()).hexdigest()
    assert row.loss_sha256 == sha256(loss_text.encode()).hexdigest()
    assert (row.n_turns, row.loss_chars, row.complete) == (2500, len(loss_text), True)
    conversation = format_conversations(make_df(spark, rows, TURNS_SCHEMA)).first()
    assert row.formatted_chars == len(conversation.formatted)


def test_format_pages_with_custom_template(spark):
    template = ChatTemplate(
        transitions={"even": {"q": "odd"}, "odd": {"a": "even"}},
        final_states=("even",),
        opening="",
        role_start="{{",
        role_end="}}",
        turn_end="<END>",
        loss_roles=("a",),
        loss_on_turn_end=True,
    )
    turns_df = make_df(
        spark, [(1, turn, "qa"[turn % 2], str(turn)) for turn in range(6)], TURNS_SCHEMA
    )
    pages = sorted(format_pages(turns_df, template, page_turns=4).collect())
    assert [(page.n_turns, page.complete) for page in pages] == [(4, True), (2, True)]
    assert [text for text, loss in pages[1].segments if loss] == ["5", "<END>"]


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert not format_conversations(make_df(spark, [], TURNS_SCHEMA)).collect()
    for overrides in (
        {"turn_end": "\n"},
        {"reserved": ("#",)},
        {"final_states": ("nowhere",)},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**overrides)
