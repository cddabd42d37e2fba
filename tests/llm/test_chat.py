"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby
from operator import itemgetter

import pytest

from boxledger.llm import plans
from boxledger.llm.chat import CONTROL_STRINGS, audit_examples, format_conversations
from boxledger.llm.statements import TURN_DIGESTS_SQL
from tests.llm import corpus
from tests.llm.corpus import TURNS_SCHEMA
from tests.llm.trees import group_conversations
from tests.support.tables import assert_same_rows, physical_plan, collect_tuples


def reference_format_chat(
    turns: list[tuple[str, str]],
) -> tuple[str, list[tuple[int, int]]]:
    def escape_markers(raw: str) -> str:
        patterns = (
            f"(?<={re.escape(marker[0])})(?=\\\\*{re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        )
        return re.sub("|".join(patterns), r"\\", raw)

    text, spans = "", []
    for role, role_turns in groupby(turns, itemgetter(0)):
        for i, (_, content) in enumerate(role_turns):
            text += "[NEXT]" if i else f"<s>[ROLE]{escape_markers(role)}[/ROLE]"
            start = len(text)
            text = text + escape_markers(content)
            spans += [(start, len(text))] if role == "assistant" else []
        text += "</s>"
    return text, spans


def reassemble_parts(examples) -> dict:
    conversations = {}
    for row in sorted(examples.collect(), key=lambda row: row.part):
        text, spans = conversations.get(row.conv_id, ("", []))
        shifted_spans = [
            (start + len(text), end + len(text)) for start, end in row.loss_spans
        ]
        conversations[row.conv_id] = text + row.text, spans + shifted_spans
    return conversations


def test_merges_adjacent_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "user", "é"),
        (1, 2, "assistant", "🐕"),
        (1, 1, "user", "a < b[0]"),
    ]
    (row,) = format_conversations(
        corpus.make_documents_df(spark, turns, TURNS_SCHEMA)
    ).collect()
    assert (
        row.text
        == r"<s>[ROLE]user[/ROLE]é[NEXT]a < b[0]</s><s>[ROLE]assistant[/ROLE]🐕[NEXT]b<\/s></s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["🐕", r"b<\/s>"]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(marker[1:] for marker in CONTROL_STRINGS),
        *"<[\\\n$é🐕 ",
        "\\\\",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[/ROLE]</s>"]
    column_choices = [None, *range(40)], [None, *range(-1, 12)], roles
    turns = [
        (*map(rng.choice, column_choices), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(900)
    ]
    turns += turns[:20] + [
        (50, n, "assistant", text)
        for n, text in enumerate([*corpus.EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    turns_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, turns, TURNS_SCHEMA)
    )
    examples = format_conversations(turns_df, turns_per_part=turns_per_part)
    reference_digests = corpus.run_reference_sql(
        TURN_DIGESTS_SQL, "conversations", corpus.table(TURNS_SCHEMA, turns)
    )
    expected = {
        conv_id: reference_format_chat(conv_turns)
        for conv_id, conv_turns in group_conversations(turns).items()
    }
    assert reassemble_parts(examples) == expected
    assert_same_rows(
        audit_examples(examples),
        [(*row, len(expected[row[0]][0])) for row in collect_tuples(reference_digests)],
    )


def test_separate_parts_are_complete_examples(spark):
    turns = corpus.make_documents_df(
        spark, [(1, i, "user", str(i)) for i in range(3)], TURNS_SCHEMA
    )
    examples = format_conversations(
        turns, turns_per_part=2, separate_parts=True
    ).select("part", "text")
    assert_same_rows(
        examples,
        [(0, "<s>[ROLE]user[/ROLE]0[NEXT]1</s>"), (1, "<s>[ROLE]user[/ROLE]2</s>")],
    )


def test_splits_long_conversation_into_parts(spark):
    turns = spark.range(50_000).selectExpr(
        "1L AS conv_id", "id AS turn", "string(id % 2) AS role", "'hi' AS text"
    )
    turn_counts = [
        row.text.count("hi") for row in format_conversations(turns).collect()
    ]
    assert (sum(turn_counts), max(turn_counts)) == (50_000, 1024)


@pytest.mark.parametrize(("turn", "text"), [("null", "'hi' || id"), ("id % 3", "'hi'")])
def test_null_and_duplicate_turn_numbers_produce_fixed_size_parts(
    spark, like_a_cluster, turn, text
):
    columns = (
        "bigint(null) AS conv_id",
        f"bigint({turn}) AS turn",
        "'user' AS role",
        f"{text} AS text",
    )
    examples = format_conversations(spark.range(10_500).selectExpr(*columns)).collect()
    assert sorted((row.part, row.text.count("hi")) for row in examples) == [
        *enumerate([1024] * 10 + [260])
    ]


def test_sparse_turn_numbers_stay_in_one_example(spark):
    turns = [
        (1, 5000, "user", "a"),
        (1, 10**12, "user", "b"),
        (1, 2**63 - 1, "assistant", "c"),
    ]
    (row,) = format_conversations(
        corpus.make_documents_df(spark, turns, TURNS_SCHEMA)
    ).collect()
    assert (row.part, row.text) == (
        0,
        "<s>[ROLE]user[/ROLE]a[NEXT]b</s><s>[ROLE]assistant[/ROLE]c</s>",
    )


def test_plan_has_no_python_udfs_shuffles_once_and_is_lossless(spark):
    examples = plans.chat_examples(spark, corpus.sample_data_dir())
    assert (
        not re.search("Python|Arrow", physical_plan(examples))
        and physical_plan(examples).count("Exchange") == 1
    )
    assert_same_rows(
        audit_examples(examples).drop("formatted_chars"),
        corpus.run_reference_sql(TURN_DIGESTS_SQL, "conversations"),
    )


def test_empty_input_produces_no_examples(spark):
    assert (
        audit_examples(
            format_conversations(corpus.make_documents_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
