"""Tests for prefix-target expansion of conversations, using synthetic chat turns."""

import hashlib
import random
from itertools import groupby

import pytest

from sideline.llm.chat import ChatTemplate, audit_examples, expand_conversations
from sideline.sources.tables import read_table
from tests.support import assert_rows, get_physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, rows in groupby(turns, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        target_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(transcript), len(target_text), sha256(
            target_text
        )


def render_and_audit(turns_df, template):
    examples_df = expand_conversations(turns_df, template, keep_unanswered=True)
    return audit_examples(examples_df, template).drop("formatted_chars", "n_examples")


def test_each_reply_becomes_an_example_with_full_history(table):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "So long"),
    ]
    turns = [
        (1, turn, *row) for turn, row in enumerate([*messages, ("user", "Unanswered")])
    ]
    examples_df = expand_conversations(
        table(TURN_SCHEMA, *reversed(turns), (2, 0, "user", "Anyone?"))
    )
    first, second = sorted(examples_df.collect())
    assert (
        first.text
        == "<turn>user<says>Hi 😀</turn>\n<turn>assistant<says>Hello</turn>\n"
    )
    assert second.text.startswith(first.text) and (first.n_turns, second.n_turns) == (
        2,
        4,
    )
    targets = [row.text[row.loss_start :][: row.loss_chars] for row in (first, second)]
    assert targets == ["Hello", "So long"]


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[a", "[b", "$1")])
def test_text_containing_template_markers_round_trips(table, template):
    rng = random.Random(1)
    fragments = [
        template.start,
        template.separator,
        template.end,
        *"\\\\\n<[$1a 😀",
        "turn>",
        "/",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (n // 5, n, rng.choice(["assistant", random_text()]), random_text())
        for n in range(500)
    ]
    assert_rows(render_and_audit(table(TURN_SCHEMA, *turns), template), digests(turns))


def test_handles_nulls_ties_duplicates_and_long_conversations(table):
    turns = [
        (1, 0, None, None),
        *[(1, 1, "assistant", text) for text in (None, "a", "a", "b")],
    ]
    turns += [(1, None, "user", "x" * 2_000_000), (None, 0, "system", "")]
    turns += [(3, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(600)]
    reversed_df = table(TURN_SCHEMA, *reversed(turns)).selectExpr(
        "*", "1 AS block", "2 AS n_turns"
    )
    assert_rows(render_and_audit(reversed_df, ChatTemplate()), digests(turns))
    assert render_and_audit(table(TURN_SCHEMA), ChatTemplate()).isEmpty()


def test_conversations_table_uses_one_shuffle_and_no_python_udfs(spark, data_dir, duck):
    result_df = render_and_audit(
        read_table(spark, data_dir, "conversations"), ChatTemplate()
    )
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert_rows(
        result_df,
        digests(duck.sql("SELECT * FROM conversations ORDER BY ALL").fetchall()),
    )


@pytest.mark.parametrize(
    "markers", [("<a", "<ab", "<c"), ("##", "<b", "<c"), ("<", "[b", "[c")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="cannot be told"):
        ChatTemplate(*markers)
