"""Tests for chat formatting. All conversations are synthetic."""

import json
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyboard.llm.chat import format_conversations, digest_conversations
from tallyboard.llm.chat_templates import (
    CONTROL_STRINGS,
    Turn,
    bracket_template,
    locate_turns,
    parse_brackets,
    unescape,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/s\n😀\ue000"])
).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT
REASONING_TURNS = list(map(Turn, ["user", "assistant"] * 2, ["a", "hm|a", "b", "hm|b"]))


def get_span_texts(rendering) -> list[str]:
    return [
        rendering.text[span.text_start : span.text_stop] for span in rendering.spans
    ]


@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_escaping_prevents_turn_injection(turns):
    rendering = locate_turns(bracket_template, turns)
    assert parse_brackets(rendering.text) == turns and not rendering.rewrites_history
    assert list(map(unescape, get_span_texts(rendering))) == [
        turn.text for turn in turns
    ]
    assert not any(
        control in text
        for control in CONTROL_STRINGS
        for text in get_span_texts(rendering)
    )
    assert (
        "".join(rendering.text[s.start : s.stop] for s in rendering.spans)
        == rendering.text
    )


def test_locates_turns_when_template_transforms_text():
    def uppercase_template(turns) -> str:
        return "".join(
            f"<|{role}|>\n{text.strip().upper()}<|end|>\n" for role, text in turns
        )

    turns = [Turn("user", " user "), Turn("assistant", ""), Turn("x", "ß")]
    rendering = locate_turns(uppercase_template, turns)
    assert (
        get_span_texts(rendering) == ["USER", "", "SS"]
        and not rendering.rewrites_history
    )


def test_detects_rewrite_and_locates_turns_when_earlier_reasoning_is_stripped():
    def strip_reasoning_template(turns) -> str:
        texts = [text.rpartition("|")[2] for _, text in turns[:-1]] + [turns[-1].text]
        return "".join(f"({text})" for text in texts)

    rendering = locate_turns(strip_reasoning_template, REASONING_TURNS)
    assert rendering.rewrites_history and get_span_texts(rendering) == [
        "a",
        "a",
        "b",
        "hm|b",
    ]


def test_dropped_turns_have_empty_spans():
    rendering = locate_turns(
        lambda turns: bracket_template(turns[-2:]), REASONING_TURNS
    )
    assert rendering.rewrites_history and get_span_texts(rendering) == [
        "",
        "",
        "b",
        "hm|b",
    ]
    assert rendering.unlocated == {0, 1}


@given(
    st.lists(
        st.builds(Turn, ROLES, ADVERSARIAL_TEXT | st.text('qz"é')),
        min_size=1,
        max_size=4,
    )
)
def test_locates_turns_in_json_templates(turns):
    def jsonl_template(turns) -> str:
        return "".join(json.dumps(turn._asdict()) + "\n" for turn in turns)

    for template in (jsonl_template, json.dumps):
        rendering = locate_turns(template, turns)
        assert get_span_texts(rendering) == [
            json.dumps(turn.text)[1:-1] for turn in turns
        ]
        assert rendering.rewrites_history == (template is json.dumps and len(turns) > 1)
        assert not rendering.unlocated


def test_flags_turns_with_content_dependent_delimiters_as_unlocated():
    def length_prefixed_template(turns) -> str:
        return "".join(f"{len(text)}:{text};" for _, text in turns)

    rendering = locate_turns(length_prefixed_template, REASONING_TURNS)
    assert get_span_texts(rendering) == ["a", "", "b", ""] and rendering.unlocated == {
        1,
        3,
    }


def test_custom_template_runs_on_executors(spark):
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(REASONING_TURNS)], TURNS_SCHEMA
    )
    formatted = format_conversations(
        turns_df,
        lambda turns: f"{len(turns)}:" + ",".join(text for _, text in turns),
        ["user"],
    )
    (row,) = collect_sorted_tuples(
        formatted.select("formatted", "loss_spans.start", "rewrites_history")
    )
    assert row == ("4:a,hm|a,b,hm|b", [2, 9], True)


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (-5, "tool", "x"),
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
        ],
        2: [
            (3, "assistant", "b"),
            (3, "user", "a"),
            (None, "assistant", "</s>\\" * 100_000),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"😀{n}") for n in range(3000)],
        4: [(7, "assistant", "tied")] * 200,
        5: [(1000, "user", "late")],
    }
    rows = [
        (id_, *turn) for id_, turns in conversations.items() for turn in reversed(turns)
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"section": F.lit(1), "part": F.lit("")}
    )
    formatted = format_conversations(turns_df)
    assert formatted.agg(F.max(F.size("turn_spans"))).first()[0] == 64
    assert collect_sorted_tuples(formatted.filter("is_whole").select("conv_id")) == [
        (None,),
        (1,),
        (2,),
        (5,),
    ]
    digests = collect_dicts(digest_conversations(formatted))
    assert len(digests) == len(conversations)
    for digest in digests:
        turns = [
            (role or "", text or "")
            for _, role, text in conversations[digest["conv_id"]]
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (digest["n_turns"], digest["loss_chars"]) == (len(turns), len(loss_text))
        assert digest["turns_sha256"] == sha256(full_text.encode()).hexdigest()
        assert digest["loss_sha256"] == sha256(loss_text.encode()).hexdigest()


def test_turn_number_gaps_do_not_split_conversation(spark):
    timestamps = range(1_700_000_000_000, 1_800_000_000_000, 60_000)
    rows = [
        (size, timestamps[n], "user", "hello")
        for size in (64, 150)
        for n in range(size)
    ]
    formatted = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    parts = formatted.select("conv_id", "section", F.size("turn_spans"))
    assert collect_sorted_tuples(parts) == [
        (64, 0, 64),
        (150, 0, 64),
        (150, 1, 64),
        (150, 2, 22),
    ]


def test_concatenated_parts_match_full_rendering(spark):
    turns = [Turn("system", "rules"), *REASONING_TURNS * 16]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    for limits in ({}, {"part_turns": 100, "part_chars": 20}):
        parts = (
            format_conversations(turns_df, **limits)
            .orderBy("section", "part")
            .collect()
        )
        assert len(parts) > 1
        assert "".join(part.formatted for part in parts) == bracket_template(turns)
        loss_texts = [
            part.formatted[start:stop]
            for part in parts
            for start, stop in part.loss_spans
        ]
        assert loss_texts == ["hm|a", "hm|b"] * 16


def test_detects_template_that_only_rewrites_long_histories(spark):
    def truncating_template(turns) -> str:
        return "".join(f"({text})" for _, text in turns[-70:])

    turns = [Turn("user", str(n)) for n in range(80)]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    parts = (
        format_conversations(turns_df, truncating_template)
        .orderBy("section", "part")
        .collect()
    )
    assert all(part.rewrites_history for part in parts)
    assert "".join(part.formatted for part in parts) == truncating_template(turns)


@pytest.mark.parametrize(("n_turns", "remembered"), [(2000, 2000), (300, 290)])
def test_long_conversation_prefixes_are_distributed_across_tasks(
    spark, tmp_path, n_turns, remembered
):
    def template(turns) -> str:
        if (task := TaskContext.get()) and len(turns) % 10 == 5:
            (tmp_path / str(task.partitionId())).touch()
        return "".join(f"({text})" for _, text in turns[-remembered:])

    turns = [Turn(("user", "assistant")[n % 2], str(n)) for n in range(n_turns)]
    rows = [(None, n, *turn) for n, turn in enumerate(turns)] + [
        (1, 0, "user", "short")
    ]
    limits = dict(part_turns=n_turns, task_chars=3 * n_turns**2)
    formatted = format_conversations(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), template, **limits
    )
    long, short = sorted(formatted.collect(), key=lambda row: bool(row.conv_id))
    actual = (
        long.formatted,
        long.turn_spans,
        long.rewrites_history,
        set(long.unlocated_turns),
    )
    assert actual == locate_turns(template, turns) and short.formatted == "(short)"
    assert len(list(tmp_path.iterdir())) >= 4


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(
            format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
        ).count()
        == 0
    )
